"""Build word-level suffix subtrees and find maximal repeats from their deep internal nodes.

Subtrees are built as in ERA (Mansour et al., 2011), from the sorted leaves and the depth at which
each leaf branches from its predecessor. The leaves under an internal node share its path and then
diverge, so the node represents a right-maximal repeat. Comparing the left contexts of these leaves
makes the repeat left-maximal as well.

Suffixes are rows of a matrix of positive word ids, padded with at least one zero.
"""

from typing import NamedTuple, Self

import numpy as np

from cartcast.llm.arrays import flag_run_starts, concat_ranges, run_bounds


class InternalNodes(NamedTuple):
    """The depth in words and the leaf range of each internal node."""

    depth: np.ndarray
    first_leaf: np.ndarray
    leaf_count: np.ndarray


class Subtrees(NamedTuple):
    """Concatenated subtrees of several prefixes. Adjacent subtrees branch above both roots."""

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> Self:
        leaves = _argsort_rows(suffixes)
        return cls(leaves, _common_prefix_lengths(suffixes[leaves]))

    def internal_nodes(self, min_depth: int) -> InternalNodes:
        """Return the nodes at least ``min_depth`` words deep. ``min_depth`` must be at least 1."""
        node_arrays = [np.zeros((3, 0), np.int64)]
        for depth in np.unique(self.branch_depths[self.branch_depths >= min_depth]):
            bounds = run_bounds(self.branch_depths < depth)
            has_branch = np.logical_or.reduceat(
                self.branch_depths == depth, bounds[:-1]
            )
            first_leaves = bounds[:-1][has_branch]
            leaf_counts = np.diff(bounds)[has_branch]
            node_arrays.append(
                np.stack((np.full(len(first_leaves), depth), first_leaves, leaf_counts))
            )
        return InternalNodes(*np.concatenate(node_arrays, axis=1))


def find_maximal_repeats(
    suffixes: np.ndarray, left_contexts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix index, left length and right length of each long repeat occurrence.

    Lengths are in words, measured from the start of the suffix. ``left_contexts`` holds the words
    before each suffix in reverse order. Among the repeats that end at the same node, each leaf is
    assigned the one that extends furthest to the left.
    """
    trees = Subtrees.of(suffixes)
    nodes = trees.internal_nodes(max(min_length - (left_contexts.shape[1] - 1), 1))
    node_ids = np.repeat(np.arange(len(nodes.depth)), nodes.leaf_count)
    suffix_ids = trees.leaves[concat_ranges(nodes.first_leaf, nodes.leaf_count)]

    context_rank = np.argsort(_argsort_rows(left_contexts))
    suffix_ids = suffix_ids[np.lexsort((context_rank[suffix_ids], node_ids))]
    context_lcp = _common_prefix_lengths(left_contexts[suffix_ids]) * ~flag_run_starts(
        node_ids
    )
    left_lengths = np.maximum(context_lcp, np.roll(context_lcp, -1))
    right_lengths = nodes.depth[node_ids]
    is_long = left_lengths + right_lengths >= min_length
    return suffix_ids[is_long], left_lengths[is_long], right_lengths[is_long]


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    return np.argsort(rows.astype(">u4").view(f"S{4 * rows.shape[1]}").ravel())


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    lengths = np.zeros(len(rows), np.int64)
    lengths[1:] = ((rows[1:] != rows[:-1]) | (rows[1:] == 0)).argmax(axis=1)
    return lengths
