"""Histogram-based random forest training for datasets too large for MLlib's trainer.

As in MLlib, each tree uses Poisson bootstrap sampling, and each node considers sqrt(num_features)
features. For binary labels, Gini impurity and variance select the same splits. A row's bootstrap
counts depend only on its seed, so the forest is independent of how the rows are partitioned.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from cartcast.models.boosted_model import serialize_trees
from cartcast.models.boosting import Block, Node, Path, build_binned_blocks, grow
from cartcast.models.tree_scoring import TreeScorer
from cartcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Poisson(1) CDF: the probability that a tree samples a row at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(13)])
# Fixed-point resolution of the label sums. A split's gain must exceed its square.
_FIXED_POINT_UNIT = 0.5**20


class ForestScorer(TreeScorer):
    """Averages tree predictions, where each leaf holds the mean of labels encoded as -1 or 1."""

    def _chances(self, margins: np.ndarray) -> np.ndarray:
        return ((1 + margins) / 2).clip(0, 1)


class _RandomTreeSpec(NamedTuple):
    """Training configuration for a single tree."""

    number: int
    features: int
    min_leaf_rows: int
    max_depth: int

    def slots_at(self, path: Path) -> Sequence[int]:
        rng = np.random.default_rng([self.number, len(path), *chain(*path)])
        return rng.permutation(self.features)[: math.ceil(self.features**0.5)].tolist()


def fit_forest(
    classifier: RandomForestClassifier,
    train_df: DataFrame,
    row_count: int,
    thresholds: Sequence[np.ndarray],
) -> ForestScorer:
    """Fit a random forest on rows of one double per feature, a 0/1 label and a random long seed."""
    num_trees = classifier.getNumTrees()
    num_features = len(thresholds)
    tree_params = classifier.getMinInstancesPerNode(), classifier.getMaxDepth()
    specs = [
        _RandomTreeSpec(tree_no, num_features, *tree_params)
        for tree_no in range(num_trees)
    ]
    blocks = build_binned_blocks(train_df, row_count, thresholds).map(
        partial(_with_bootstrap_counts, num_trees)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        roots = grow(
            blocks,
            thresholds,
            specs,
            range(num_trees),
            _bootstrap_weighted_labels,
            _FIXED_POINT_UNIT,
        )
    finally:
        blocks.unpersist()
    for root in roots:
        _prune(root)
    return ForestScorer(
        serialize_trees(roots, range(num_features), thresholds),
        [1 / num_trees] * num_trees,
    )


def _prune(node: Node) -> None:
    """Merge sibling leaves that predict the same class, as MLlib does."""
    for child in node.children:
        _prune(child)
    classes = {child.mean > 0 for child in node.children}
    if len(classes) == 1 and not any(child.children for child in node.children):
        node.children = []


def _with_bootstrap_counts(trees: int, block: Block) -> Block:
    """Replace each row's seed with its bootstrap sample count for every tree."""
    bins, signed_labels, seed_bytes = block
    seeds = np.ascontiguousarray(seed_bytes.T).view(np.uint64).ravel()
    bootstrap_counts = np.empty((trees, len(signed_labels)), np.int8)
    for tree_counts in bootstrap_counts:
        seeds = (seeds ^ seeds >> 31) * np.uint64(0xBF58476D1CE4E5B9)
        tree_counts[:] = _POISSON_CDF.searchsorted(seeds / 2.0**64)
    return bins, signed_labels, bootstrap_counts


def _bootstrap_weighted_labels(
    block: Block, tree_no: int, rows: np.ndarray
) -> np.ndarray:
    _, signed_labels, bootstrap_counts = block
    sample_weights = bootstrap_counts[tree_no].take(rows)
    weighted_labels = sample_weights.astype(complex)
    weighted_labels.imag = sample_weights * signed_labels.take(rows) / _FIXED_POINT_UNIT
    return weighted_labels
