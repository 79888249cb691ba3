"""MLlib compatibility for histogram boosting: candidate split thresholds and the model format."""

import json
import math
import time
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from cartcast.models.boosting import Node, ModelSpec
from cartcast.models.tree_scoring import TreeScorer
from cartcast.sources.literals import literal_df
from cartcast.workspace import scratch_scope

# MLlib samples about this many rows to compute thresholds. The trees are fitted on all rows.
THRESHOLD_ROWS = 10_000
BINS = 32

_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""
# Scoring and feature importances do not need node variance, so sums of squares are not computed.
_PLACEHOLDER_STAT = -1.0


def sample_for_thresholds(df: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Sample the rows MLlib would use for thresholds. ``DataFrame.sample`` picks different rows."""
    if row_count <= THRESHOLD_ROWS:
        return df
    spark, jdf = df.sparkSession, df._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = jdf.javaRDD().sample(False, THRESHOLD_ROWS / row_count, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )


def compute_bin_thresholds(sample: np.ndarray, row_count: int) -> np.ndarray:
    """Return midpoint thresholds for quantile bins, zero-padding the sample to its expected size."""
    expected_size = min(row_count, THRESHOLD_ROWS / row_count * row_count)
    num_bins = min(row_count, BINS)
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    if zero_count > 0 and not math.isclose(expected_size, counts.sum()):
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= num_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    target = expected_size / num_bins
    thresholds = []
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += expected_size / num_bins
    return np.array(thresholds)


def as_mllib_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    spec: ModelSpec,
    trees: Sequence[Node],
    thresholds: Sequence[np.ndarray],
) -> tuple[GBTClassificationModel, TreeScorer]:
    """Save the trees in MLlib's format and return the loaded model along with a scorer."""
    metadata = {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": classifier.uid,
        "paramMap": {},
        "defaultParamMap": {},
    }
    trees_metadata = [
        (i, json.dumps(metadata), spec.weight(i)) for i in range(len(trees))
    ]
    metadata |= {
        "class": "org.apache.spark.ml.classification.GBTClassificationModel",
        "paramMap": {
            param.name: value for param, value in classifier.extractParamMap().items()
        },
        "numFeatures": len(spec.slots),
        "numTrees": len(trees),
    }
    nodes = serialize_trees(trees, spec.slots, thresholds)
    with scratch_scope(spark) as scratch_dir:
        for name, file_format, rows, schema in (
            ("metadata", "text", [(json.dumps(metadata),)], "value string"),
            (
                "treesMetadata",
                "parquet",
                trees_metadata,
                "treeID int, metadata string, weights double",
            ),
            ("data", "parquet", nodes, _NODES_SCHEMA),
        ):
            literal_df(spark, rows, schema).coalesce(1).write.save(
                f"{scratch_dir}/{name}", file_format
            )
        model = GBTClassificationModel.load(scratch_dir)
    return model, TreeScorer(nodes, model.treeWeights)


def as_scorer(
    spec: ModelSpec, trees: Sequence[Node], thresholds: Sequence[np.ndarray]
) -> TreeScorer:
    """Build only the scorer, without triggering a Spark job."""
    weights = [spec.weight(tree_idx) for tree_idx in range(len(trees))]
    return TreeScorer(serialize_trees(trees, spec.slots, thresholds), weights)


def serialize_trees(
    trees: Sequence[Node], slots: Sequence[int], thresholds: Sequence[np.ndarray]
) -> list[tuple]:
    """Serialize every node as a (tree index, node data) pair in MLlib's format."""
    return [
        (tree_idx, node)
        for tree_idx, root in enumerate(trees)
        for node in _serialize_nodes(root, 0, slots, thresholds)
    ]


def _serialize_nodes(
    node: Node, node_id: int, slots: Sequence[int], thresholds: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Serialize a node and its descendants, assigning IDs in preorder from ``node_id``."""
    impurity_stats = [float(node.rows), node.rows * node.mean, _PLACEHOLDER_STAT]
    node_fields = (
        node_id,
        node.mean,
        _PLACEHOLDER_STAT,
        impurity_stats,
        node.rows,
        node.gain,
    )
    if not node.children:
        yield (*node_fields, -1, -1, (-1, [], -1))
        return
    left_nodes = list(
        _serialize_nodes(node.children[0], node_id + 1, slots, thresholds)
    )
    right_id = node_id + 1 + len(left_nodes)
    split = (slots.index(node.slot), [float(thresholds[node.slot][node.last_bin])], -1)
    yield (*node_fields, node_id + 1, right_id, split)
    yield from left_nodes
    yield from _serialize_nodes(node.children[1], right_id, slots, thresholds)
