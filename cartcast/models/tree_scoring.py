"""Batch scoring for boosted trees, which avoids building an MLlib vector for every row."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cartcast.operators.matrices import as_matrix, unpack_bits, matrix_row, pack_bits
from cartcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Sized so that a chunk's row bitmasks for all nodes of a tree fit in the CPU cache.
_ROWS_PER_CHUNK = 1 << 15


class _Tree:
    """A tree stored as arrays indexed by node id. Per-node bitmasks route 64 rows at a time."""

    def __init__(
        self, nodes: Sequence[tuple], weight: float, split_ids: Mapping[tuple, int]
    ):
        self.outputs = np.zeros(len(nodes))
        depths = np.zeros(len(nodes), np.intp)
        nodes_by_depth, leaves = defaultdict(list), []
        for node_id, mean, *_, left, right, (feature_index, thresholds, _) in sorted(
            nodes
        ):
            self.outputs[node_id] = weight * mean
            if left >= 0:
                nodes_by_depth[depths[node_id]].append(
                    (node_id, split_ids[feature_index, thresholds[0]], left, right)
                )
                depths[[left, right]] = depths[node_id] + 1
            else:
                leaves.append(node_id)
        self._levels = [
            np.array(nodes_by_depth[depth]).T for depth in sorted(nodes_by_depth)
        ]
        bit_positions = reversed(range(max(leaves).bit_length()))
        self._with_digit = [
            [leaf for leaf in leaves if leaf >> bit & 1] for bit in bit_positions
        ]

    def leaves(self, left_masks: np.ndarray, row_count: int) -> np.ndarray:
        """Return each row's leaf id, given one bitmask per split marking the rows that go left."""
        node_masks = np.empty((len(self.outputs), left_masks.shape[1]), np.uint64)
        node_masks[0] = pack_bits(np.ones(row_count, bool))
        for parents, split_ids, left, right in self._levels:
            in_parent = node_masks[parents]
            goes_left = left_masks[split_ids]
            node_masks[left], node_masks[right] = (
                in_parent & goes_left,
                in_parent & ~goes_left,
            )
        leaf_ids = np.zeros(row_count, np.min_scalar_type(len(self.outputs)))
        for leaves in self._with_digit:
            leaf_ids += leaf_ids + unpack_bits(
                np.bitwise_or.reduce(node_masks[leaves]), row_count
            )
        return leaf_ids


class TreeScorer:
    """Scores boosted trees from MLlib's saved (tree id, node) records and the tree weights."""

    def __init__(self, saved_nodes: Iterable[tuple], weights: Sequence[float]):
        nodes_by_tree = [[] for _ in weights]
        distinct_splits = set()
        for tree_id, node in saved_nodes:
            nodes_by_tree[tree_id].append(node)
            *_, (feature_index, thresholds, _) = node
            distinct_splits.update(
                (feature_index, threshold) for threshold in thresholds
            )
        self._splits = {
            split: split_id for split_id, split in enumerate(sorted(distinct_splits))
        }
        self._trees = [
            _Tree(*tree, self._splits) for tree in zip(nodes_by_tree, weights)
        ]

    def chance(self, features: Sequence[Column]) -> Column:
        """Return the probability of label 1, given the imputed features in vector order."""
        num_features = len(features)

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.chances_of(as_matrix(batch.flatten(), num_features).T))

        return arrow_udf(score_batch, "double")(matrix_row(features))

    def chances_of(self, values: np.ndarray) -> np.ndarray:
        """Compute label 1 probabilities within a task, from an array of shape (features, rows)."""
        return self._chances(self._sums([tree.outputs for tree in self._trees], values))

    def leaf_sums(
        self, node_values: Sequence[np.ndarray], features: Sequence[Column]
    ) -> Column:
        """Sum the arrays at each row's leaves, given one array per node for each tree."""
        num_features = len(features)

        def sum_leaf_values(batch: pa.Array) -> pa.Array:
            sums = self._sums(node_values, as_matrix(batch.flatten(), num_features).T)
            return pa.ListArray.from_arrays(
                sums.shape[1] * np.arange(len(sums) + 1), sums.ravel()
            )

        return arrow_udf(sum_leaf_values, "array<double>")(matrix_row(features))

    def _sums(
        self, node_values: Sequence[np.ndarray], values: np.ndarray
    ) -> np.ndarray:
        """Sum leaf values across trees, evaluating each distinct split only once per row."""
        sums = []
        for chunk in np.hsplit(
            values, range(_ROWS_PER_CHUNK, values.shape[1], _ROWS_PER_CHUNK)
        ):
            features, row_count = np.ascontiguousarray(chunk), chunk.shape[1]
            left_masks = np.empty(
                (len(self._splits), math.ceil(row_count / 64)), np.uint64
            )
            for mask, (feature_index, threshold) in zip(left_masks, self._splits):
                mask[:] = pack_bits(features[feature_index] <= threshold)
            leaf_ids = (tree.leaves(left_masks, row_count) for tree in self._trees)
            sums.append(
                sum(
                    table.take(ids, axis=0) for table, ids in zip(node_values, leaf_ids)
                )
            )
        return np.concatenate(sums)

    def _chances(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * margins))
