"""Explain basket predictions with per-feature contributions.

Each split on the path from a tree's root to a leaf changes the expected output, and that change is
attributed to the split feature. Summed over all trees, a candidate's contributions plus the
model's base value equal its log-odds exactly. Contributions depend only on the leaf, so they are
precomputed per leaf and looked up per row.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from cartcast.features.candidates import materialize_model_rows
from cartcast.functions.eval_sets import is_test, is_train
from cartcast.models.baskets import reaches
from cartcast.models.inputs import imputed_value, imputed_values
from cartcast.models.published import PublishedModel
from cartcast.models.reorder_model import ReorderModel, fit_final_model
from cartcast.models.validation import holdout_scores, model_cutoff
from cartcast.sources.literals import literal_value
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize, scratch_scope

NUM_TOP_FEATURES = 3


def with_contributions(model: ReorderModel, df: DataFrame) -> DataFrame:
    """Score ``df`` and add ``base_log_odds`` and ``contributions`` (one per feature slot)."""
    trees = _load_tree_nodes(df.sparkSession, model)
    # MLlib's GBT margin is half the log-odds.
    scales = [2 * weight for weight in model.classifier.treeWeights]
    base_log_odds = sum(
        scale * nodes[0].prediction for nodes, scale in zip(trees, scales)
    )
    zeros = np.zeros(len(model.medians))
    tree_contribs = [dict(_leaf_contributions(nodes, 0, zeros)) for nodes in trees]
    if model.scorer:
        node_contribs = [
            scale
            * np.array([leaf_contribs.get(node_id, zeros) for node_id in sorted(nodes)])
            for nodes, leaf_contribs, scale in zip(trees, tree_contribs, scales)
        ]
        feature_cols = [imputed_value(name, model.medians) for name in model.medians]
        total_contribs = model.scorer.leaf_sums(node_contribs, feature_cols)
        new_cols = {
            "base_log_odds": lit(base_log_odds),
            "contributions": total_contribs,
        }
        return model.score(df).withColumns(new_cols)

    leaf_indices = vector_to_array("leaves")
    contrib_cols = []
    for tree_idx, (leaf_contribs, scale) in enumerate(zip(tree_contribs, scales)):
        scaled_contribs = scale * np.array(list(leaf_contribs.values()))
        leaf_lookup = literal_value(scaled_contribs.tolist(), "array<array<double>>")
        contrib_cols.append(leaf_lookup[leaf_indices[tree_idx].cast("int")])

    classifier_with_leaves = model.classifier.copy().setLeafCol("leaves")
    model_with_leaves = replace(model, classifier=classifier_with_leaves)
    total_contribs = reduce(
        lambda left, right: zip_with(left, right, lambda a, b: a + b), contrib_cols
    )
    new_cols = {"base_log_odds": lit(base_log_odds), "contributions": total_contribs}
    return model_with_leaves.score(df).withColumns(new_cols).drop("leaves")


def top_contributing_features(
    model: ReorderModel,
    df: DataFrame,
    cutoff: int | None,
    top_n: int = NUM_TOP_FEATURES,
) -> DataFrame:
    """Return the top contributing features for each candidate that meets ``cutoff`` / 100.

    ``contribution`` is in log-odds, and ``feature_value`` is the model input after imputation. The
    top-ranked feature is always included, even if no contribution is positive.
    """
    feature_names = lit(list(model.medians))
    sort_keys = transform(
        "contributions",
        lambda contrib, slot: struct((-contrib).alias("drop"), slot.alias("slot")),
    )
    top_features = F.slice(sort_array(sort_keys), 1, top_n)
    slot = col("reason.slot")
    if model.scorer:
        # Few candidates meet the cutoff, and Spark would compute contributions before filtering.
        selected_df = model.score(df).filter(reaches("probability", cutoff))
        df = materialize(selected_df.drop("probability"), "listed-candidates")
    return (
        with_contributions(model, df)
        .filter(reaches("probability", cutoff))
        .select("*", posexplode(top_features).alias("place", "reason"))
        .select(
            "order_id",
            "product_id",
            "probability",
            (col("place") + 1).alias("reason_rank"),
            feature_names[slot].alias("feature"),
            imputed_values(model.medians)[slot].alias("feature_value"),
            col("contributions")[slot].alias("contribution"),
        )
        .filter((col("contribution") > 0) | (col("reason_rank") == 1))
    )


def _load_tree_nodes(spark: SparkSession, model: ReorderModel) -> list[dict[int, Row]]:
    """Load each tree's nodes by ID. PySpark only exposes them in a saved model's Parquet files."""
    with scratch_scope(spark) as scratch_dir:
        model.classifier.save(f"{scratch_dir}/trees")
        node_rows = spark.read.parquet(f"{scratch_dir}/trees/data").collect()
    trees = [{} for _ in range(model.classifier.getNumTrees)]
    for row in node_rows:
        trees[row.treeID][row.nodeData.id] = row.nodeData
    return trees


def _leaf_contributions(
    nodes: dict[int, Row], node_id: int, contribs: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (leaf ID, feature contributions) for a subtree, in MLlib's left-to-right leaf order."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield node_id, contribs
        return
    for child_id in (node.leftChild, node.rightChild):
        child_contribs = contribs.copy()
        child_contribs[node.split.featureIndex] += (
            nodes[child_id].prediction - node.prediction
        )
        yield from _leaf_contributions(nodes, child_id, child_contribs)


def explain_predictions(
    spark: SparkSession, data_dir: str, *, run_dir: str | None = None
) -> DataFrame:
    """Return the top three contributing features for each product in a predicted test basket.

    If ``run_dir`` is given, explains the products in that run's prediction file. Otherwise, fits a
    model with default parameters and chooses its cutoff on the validation users.
    """
    tables = Tables(spark, data_dir)
    df = materialize_model_rows(tables)
    if run_dir:
        model, cutoff = PublishedModel.load(spark, run_dir)
    else:
        cutoff = model_cutoff(
            holdout_scores(df.filter(is_train())), tables.train_lines
        ).cutoff
        model = fit_final_model(df)
    return top_contributing_features(model, df.filter(is_test()), cutoff)
