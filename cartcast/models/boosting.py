"""Histogram-based gradient boosting for datasets too large for MLlib's trainer.

MLlib caches several objects per row for every fit. Here each row takes one byte per feature and
is shared by all models on a training set. One Spark job adds a level to each model's current tree.
The thresholds, loss and split criterion match MLlib's, as does the resulting model.
Residuals are summed as integers, so the trees do not depend on how the rows are partitioned.
Models whose trees are identical so far share their margins and histograms.
Ties in split gain go to the first feature, whereas in MLlib they depend on rounding error.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

from cartcast.operators.matrices import as_matrix, unpack_bits, matrix_row, pack_bits
from cartcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_ROWS = 1 << 17
_MAX_ROWS_PER_TASK = 4_000_000
_REDUCE_FAN_IN = 64
# Residuals are at most 4, so with this many fractional bits a block's sum is exact as a double.
_MAX_FRACTION_BITS = 33

# Path from the root to a node: (feature slot, last left bin, side) per split, where side 0 is left.
Path = tuple[tuple[int, int, int], ...]


class ModelSpec(NamedTuple):
    """Configuration for one model: the feature slots it may split on and its hyperparameters."""

    slots: Sequence[int]
    min_leaf_rows: int
    max_depth: int
    step_size: float

    def weight(self, tree_idx: int) -> float:
        return self.step_size if tree_idx else 1.0

    def slots_at(self, path: Path) -> Sequence[int]:
        return self.slots


@dataclass
class Node:
    """A tree node. Rows whose bin in ``slot`` is at most ``last_bin`` go to the first child."""

    rows: int = 0
    mean: float = 0.0
    gain: float = -1.0
    slot: int = -1
    last_bin: int = -1
    children: list["Node"] = field(default_factory=list)
    path: Path = ()


# A block of rows: bins per feature, labels as -1 or 1, and state vectors such as margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps (block, state vector index, row indices) to each row's weight + 1j * weighted target.
WeightFn = Callable[[Block, int, np.ndarray], np.ndarray]


def boost(
    examples: DataFrame | RDD,
    row_count: int,
    thresholds: Sequence[np.ndarray],
    recipes: Sequence[ModelSpec],
    rounds: int,
) -> list[tuple[Node, ...]]:
    """Fit each spec's trees on binned blocks, or on double feature columns and a 0/1 label."""
    unit = 0.5 ** min(_MAX_FRACTION_BITS, 60 - row_count.bit_length())
    is_binned = isinstance(examples, RDD)
    blocks = (
        examples if is_binned else build_binned_blocks(examples, row_count, thresholds)
    )
    state_indices, cached_rdds, roots_by_round = [0] * len(recipes), [], []
    try:
        for tree_idx in range(rounds):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            roots = grow(
                blocks,
                thresholds,
                recipes,
                state_indices,
                partial(_residuals, unit),
                unit,
            )
            roots_by_round.append(roots)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            steps = [
                (state_idx, tuple(_leaf_outputs(root, spec.weight(tree_idx))))
                for state_idx, root, spec in zip(state_indices, roots, recipes)
            ]
            distinct_steps = list(dict.fromkeys(steps))
            state_indices = [distinct_steps.index(step) for step in steps]
            blocks = blocks.map(partial(_update_margins, distinct_steps))
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return list(zip(*roots_by_round))


def balanced_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the smallest task count that bounds task size and balances load across cores."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK))
    return min(cores * waves, math.ceil(row_count / BLOCK_ROWS))


def build_binned_blocks(
    examples: DataFrame, row_count: int, thresholds: Sequence[np.ndarray]
) -> RDD:
    """Bin the examples into evenly partitioned blocks.

    Each byte of any long column after the label becomes a state vector.
    """
    tasks = balanced_task_count(examples.sparkSession, row_count)
    renamed_df = examples.toDF(*[f"column_{i}" for i in range(len(examples.columns))])
    columns = [renamed_df[name] for name in renamed_df.columns]
    num_features = len(thresholds)
    matrix_df = renamed_df.select(
        matrix_row(columns[:num_features]), *columns[num_features:]
    )
    pack = partial(_pack_blocks, thresholds, tasks)
    packed_df = matrix_df.mapInArrow(pack, "task int, lines long, cells binary")
    return packed_df.repartitionById(tasks, "task").rdd.map(
        partial(_unpack_block, num_features)
    )


def grow(
    blocks: RDD,
    thresholds: Sequence[np.ndarray],
    recipes: Sequence[ModelSpec],
    lines: Sequence[int],
    weigh: WeightFn,
    unit: float,
) -> list[Node]:
    """Grow one tree per spec, using the state vector at its index in ``lines``.

    Only the smaller sibling's histogram is aggregated; the other is derived by subtraction.
    """
    roots = [Node() for _ in recipes]
    num_bins = 1 + max(map(len, thresholds))
    level = [(*entry, None, None) for entry in zip(recipes, lines, roots)]
    reduce_depth = 1 if blocks.getNumPartitions() <= _REDUCE_FAN_IN else 2
    while level:
        node_keys = sorted(
            {(smaller.path, state_idx) for _, state_idx, smaller, _, _ in level}
        )
        histograms = blocks.map(
            partial(_build_histograms, node_keys, num_bins, weigh)
        ).treeReduce(add, reduce_depth)
        histograms_by_key = dict(zip(node_keys, histograms))
        next_level = []
        for spec, state_idx, smaller, sibling, parent_hist in level:
            smaller_hist = histograms_by_key[smaller.path, state_idx]
            node_histograms = [(smaller, smaller_hist)] + (
                [(sibling, parent_hist - smaller_hist)] if sibling else []
            )
            for node, histogram in node_histograms:
                _split_node(node, histogram, spec, unit)
                if node.children and len(node.path) + 1 < spec.max_depth:
                    children_by_size = sorted(
                        node.children, key=lambda child: child.rows
                    )
                    next_level.append((spec, state_idx, *children_by_size, histogram))
        level = next_level
    return roots


def _split_node(
    node: Node, histogram: np.ndarray, spec: ModelSpec, unit: float
) -> None:
    """Apply the split that most reduces residual variance, if any. Ties go to the first split."""
    slots = spec.slots_at(node.path)
    left_counts, left_sums = histogram[:, slots].cumsum(axis=2)
    row_count = int(left_counts[0, -1])
    total = int(left_sums[0, -1])
    node.rows, node.mean = row_count, total * unit / max(row_count, 1)
    sizes = np.stack([left_counts, row_count - left_counts])
    means = np.stack([left_sums, total - left_sums]) * unit / np.maximum(sizes, 1)
    gains = (sizes / max(row_count, 1)).prod(axis=0) * (means[0] - means[1]) ** 2
    gains[sizes.min(axis=0) < spec.min_leaf_rows] = 0
    best = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best] > unit**2:
        node.gain, node.slot = float(gains[best]), slots[best[0]]
        node.last_bin = int(best[1])
        for side in (0, 1):
            path = (*node.path, (node.slot, node.last_bin, side))
            node.children.append(
                Node(int(sizes[side][best]), float(means[side][best]), path=path)
            )


def _pack_blocks(
    thresholds: Sequence[np.ndarray], tasks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack batches into bounded byte matrices with one row per feature, then labels and state."""
    task_counter = itertools.count(TaskContext.get().partitionId())

    def build_block(chunks: list[np.ndarray]) -> pa.RecordBatch:
        task = np.array([next(task_counter) % tasks], np.int32)
        matrix = np.hstack(chunks)
        return pa.record_batch(
            {"task": task, "lines": [len(matrix)], "cells": [matrix.tobytes()]}
        )

    buffer, buffered_rows = [], 0
    for batch in batches:
        columns = as_matrix(batch["cells"].flatten(), len(thresholds)).T.copy()
        labels, *state_cols = (column.to_numpy() for column in batch.columns[1:])
        state = [
            vector
            for column in state_cols
            for vector in column.view(np.int8).reshape(-1, 8).T
        ]
        matrix = np.array([*map(bins_of, thresholds, columns), labels, *state], np.int8)
        for start in range(0, len(labels), BLOCK_ROWS):
            chunk = matrix[:, start : start + BLOCK_ROWS]
            if buffered_rows + chunk.shape[1] > BLOCK_ROWS:
                yield build_block(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(chunk)
            buffered_rows += chunk.shape[1]
    if buffer:
        yield build_block(buffer)


def bins_of(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index, which is the number of thresholds it exceeds.

    With so few thresholds, comparing against all of them is faster than a binary search.
    """
    return len(thresholds) - (values <= thresholds[:, None]).view(np.int8).sum(
        0, np.int8
    )


def _unpack_block(features: int, row: Row) -> Block:
    matrix = np.frombuffer(row.cells, np.int8).reshape(row.lines, -1)
    return matrix[:features], 2 * matrix[features] - 1, matrix[features + 1 :]


class _NodeRowIndex:
    """Index of the rows in a block that reach each node. Caches one row bitmask per path."""

    def __init__(self, bins: np.ndarray):
        self._bins = bins
        self._bits = {(): pack_bits(np.ones(bins.shape[1], bool))}
        self._going_left = {}

    def of(self, path: Path) -> np.ndarray:
        return np.flatnonzero(
            unpack_bits(self._reaching(path), self._bins.shape[1]).view(bool)
        )

    def leaf_numbers(self, leaf_paths: Sequence[Path]) -> np.ndarray:
        """Return the index of the leaf each row reaches, computed one bit at a time."""
        leaf_indices = np.zeros(
            self._bins.shape[1], np.min_scalar_type(len(leaf_paths))
        )
        for bit in reversed(range((len(leaf_paths) - 1).bit_length())):
            masks = (
                self._reaching(path)
                for i, path in enumerate(leaf_paths)
                if i >> bit & 1
            )
            leaf_indices += leaf_indices + unpack_bits(
                reduce(or_, masks), len(leaf_indices)
            )
        return leaf_indices

    def _reaching(self, path: Path) -> np.ndarray:
        if path not in self._bits:
            slot, last_bin, side = path[-1]
            if (slot, last_bin) not in self._going_left:
                self._going_left[slot, last_bin] = pack_bits(
                    self._bins[slot] <= last_bin
                )
            left_mask = self._going_left[slot, last_bin]
            self._bits[path] = self._reaching(path[:-1]) & (
                ~left_mask if side else left_mask
            )
        return self._bits[path]


def _residuals(unit: float, block: Block, line: int, rows: np.ndarray) -> np.ndarray:
    """Return 1 + 1j * target for each row, with the target quantized in steps of ``unit``.

    Targets are the labels for the first tree and the negative log loss gradient for later trees.
    """
    _, labels, margins = block
    targets = labels.take(rows).astype(float)
    if len(margins):
        targets = 4 * targets / (1 + np.exp(2 * targets * margins[line].take(rows)))
    row_stats = np.ones(len(rows), complex)
    row_stats.imag = np.rint(targets / unit)
    return row_stats


def _build_histograms(
    asked: Sequence[tuple[Path, int]], width: int, weigh: WeightFn, block: Block
) -> np.ndarray:
    """Sum weights and targets by feature and bin for each (node path, state index) in ``asked``.

    A single complex addition replaces four: it adds the weight and the target to the joint bin of
    two features.
    """
    bins = block[0]
    num_pairs = math.ceil(len(bins) / 2)
    node_index = _NodeRowIndex(bins)
    joint_bins = bins[:num_pairs].astype(np.int16) * width + bins[-num_pairs:]
    joint_hist = np.empty((num_pairs, width, width), complex)
    histograms = np.zeros((len(asked), len(bins), width), complex)
    for path, node_entries in itertools.groupby(
        zip(*zip(*asked), histograms), lambda entry: entry[0]
    ):
        row_indices = node_index.of(path)
        if not len(row_indices):
            continue
        node_bins = joint_bins.take(row_indices, axis=1) if path else joint_bins
        for _, state_idx, histogram in node_entries:
            row_stats = weigh(block, state_idx, row_indices)
            joint_hist.fill(0)
            for pair_hist, pair_bins in zip(
                joint_hist.reshape(num_pairs, -1), node_bins
            ):
                np.add.at(pair_hist, pair_bins.astype(np.intp), row_stats)
            histogram[:num_pairs], histogram[-num_pairs:] = joint_hist.sum(
                axis=2
            ), joint_hist.sum(axis=1)
    return np.stack([histograms.real, histograms.imag], axis=1).astype(np.int64)


def _leaf_outputs(node: Node, weight: float) -> Iterator[tuple[Path, float]]:
    if not node.children:
        yield node.path, weight * node.mean
    for child in node.children:
        yield from _leaf_outputs(child, weight)


def _update_margins(
    steps: Sequence[tuple[int, Sequence[tuple[Path, float]]]], block: Block
) -> Block:
    """Compute one margin vector per step by adding a tree's leaf outputs to its previous margins."""
    bins, labels, margins = block
    node_index = _NodeRowIndex(bins)
    new_margins = np.empty((len(steps), len(labels)))
    for (state_idx, outputs), margin in zip(steps, new_margins):
        leaf_paths, leaf_values = zip(*outputs)
        margin[:] = np.take(leaf_values, node_index.leaf_numbers(leaf_paths))
        if len(margins):
            margin += margins[state_idx]
    return bins, labels, new_margins
