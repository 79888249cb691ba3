"""NumPy helpers for batches of variable-length sequences stored in one flat array.

``bounds`` holds the sequence offsets and has one more entry than there are sequences: sequence
``i`` is the slice from ``bounds[i]`` to ``bounds[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sequence_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sum_per_sequence(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return totals


def count_per_sequence(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the set flags in each sequence. Fast when the flags are sparse."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test membership in ``sorted_values`` by binary search. Fast even for large arrays."""
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs that start at the flagged elements."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    starts, ends = merge_intervals(starts, ends)
    bounds = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    bounds = run_bounds(is_run_start)
    return starts[bounds[:-1]], max_ends[bounds[1:] - 1]


def slice_by_weight(weights: np.ndarray, capacity: int) -> Iterator[slice]:
    """Yield consecutive slices, each weighing at most ``capacity`` excluding its last element."""
    bounds = run_bounds(flag_run_starts(lengths_to_bounds(weights)[:-1] // capacity))
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def time_step_indices(bounds: np.ndarray, backward: bool = False) -> list[np.ndarray]:
    """Return element indices per time step: each sequence's first element, its second, and so on.

    Sequences are sorted longest first, so those active at a step are a prefix of those active at
    the previous step.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, direction = (
        (bounds[1:][order] - 1, -1) if backward else (bounds[:-1][order], 1)
    )
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + direction * step for step, count in enumerate(batch_sizes)]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers in place. The mapping is collision-free."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, length: int, span: int = 1) -> np.ndarray:
    """Hash each sliding window of ``length`` symbols, given hashes of ``span``-symbol windows."""
    while span < length:
        step = min(span, length - span)
        multiplier = mix_bits(np.array([span], np.uint64))[0] | np.uint64(1)
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes, span = combined, span + step
    return mix_bits(hashes.copy())


def label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the minimum row index in its connected component.

    A column with no edges is labelled with the number of rows.
    """
    n_rows = len(adjacency)
    row_labels = np.arange(n_rows, dtype=np.int32)
    while True:
        col_labels = np.where(adjacency, row_labels[:, None], n_rows).min(
            axis=0, initial=n_rows
        )
        propagated = np.where(adjacency, col_labels, n_rows).min(axis=1, initial=n_rows)
        if (propagated >= row_labels).all():
            return row_labels, col_labels
        np.minimum.at(row_labels, row_labels.copy(), propagated)
        while not np.array_equal(parent_labels := row_labels[row_labels], row_labels):
            row_labels = parent_labels
