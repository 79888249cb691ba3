"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge by interleave refinement.

Each shard sorts only its own suffixes. The merge (Holt and McMillan, 2014) needs only the shards'
BWTs: given an interleave of their rows sorted by the first h symbols, one LF-mapping step produces
one sorted by h + 1. The iteration in which two adjacent rows split gives their longest common
prefix (LCP) length (Egidi and Manzini, 2017). A block of rows can split only if the block that
follows it in the text has just split, so each iteration visits only those blocks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cartcast.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    concat_ranges,
    run_bounds,
)

# Value v is encoded as symbol v + 1. A terminator matches nothing, not even another terminator.
END_SYMBOL = 0


class BwtShard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and position of each sorted suffix."""

    transform: np.ndarray
    positions: np.ndarray


class MergedBwt(NamedTuple):
    """Row indices into the concatenated shards, in merged order, and each row's LCP length with
    the previous row."""

    interleave: np.ndarray
    common_prefixes: np.ndarray


def append_terminators(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode and terminate strings, returning symbols and bounds. Values must be below 65,535."""
    symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], END_SYMBOL)
    return symbols, bounds + np.arange(len(bounds))


def build_shard(symbols: np.ndarray, positions: np.ndarray) -> BwtShard:
    """Build a shard's BWT by prefix doubling. ``positions`` must cover whole strings."""
    text = symbols[positions]
    order = np.argsort(text, kind="stable")
    first_column = text[order]
    ranks = np.empty(len(text), np.int64)
    indices = np.arange(len(text))
    suffixes = order
    is_start = flag_run_starts(first_column) | (first_column == END_SYMBOL)
    span = 1
    while len(indices):
        ranks[suffixes] = np.maximum.accumulate(indices * is_start)
        tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        indices, suffixes = indices[tied], suffixes[tied]
        *rank_keys, suffixes = _sort_triples(
            ranks[suffixes], ranks[suffixes + span], suffixes, len(text)
        )
        is_start = flag_run_starts(*rank_keys)
        span = 2 * span
        order[indices] = suffixes
    return BwtShard(text[order - 1], positions[order])


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Interleave the shards' rows by their first ``depth`` symbols, capping LCPs at ``depth``."""
    bwt = np.concatenate(transforms)
    offsets = lengths_to_bounds([len(transform) for transform in transforms])
    inverse_lf = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(transforms, offsets)
        ]
    )
    indices = np.arange(len(bwt))
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[inverse_lf] = indices

    first_column = bwt[inverse_lf]
    rows = np.argsort(first_column, kind="stable")
    first_column = first_column[rows]
    is_start = flag_run_starts(first_column) | (first_column == END_SYMBOL)
    common_prefixes = np.where(is_start, 0, depth).astype(np.int32)
    blocks = np.maximum.accumulate(indices * is_start)
    block_of_row = np.empty(len(rows), np.int32)
    block_of_row[rows] = blocks

    # A block's id is its start index. ``rows`` have just split, and ``blocks`` holds their new ids.
    for prefix_length in range(1, depth):
        rows = lf_mapping.take(rows)
        old_blocks, blocks, rows = _sort_triples(
            block_of_row.take(rows), blocks, rows, len(bwt)
        )
        bounds = run_bounds(flag_run_starts(old_blocks, blocks))
        old_blocks = old_blocks.take(bounds[:-1])
        is_first = flag_run_starts(old_blocks)
        split_runs = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        if not len(split_runs):
            break
        starts = bounds.take(split_runs)
        is_first = is_first.take(split_runs)
        sizes = bounds.take(split_runs + 1) - starts
        indices = (
            old_blocks.take(split_runs)
            + starts
            - np.maximum.accumulate(starts * is_first)
        )
        rows = rows.take(concat_ranges(starts, sizes))
        blocks = indices.repeat(sizes)
        block_of_row[rows] = blocks.astype(np.int32)
        common_prefixes[indices.compress(~is_first)] = prefix_length
    rows = np.arange(len(bwt))
    return MergedBwt(
        _sort_triples(block_of_row, rows, rows, len(bwt))[2], common_prefixes
    )


def _sort_triples(
    major: np.ndarray, minor: np.ndarray, rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort triples of integers below ``size``, packing each into one int64 key when it fits."""
    bits = size.bit_length()
    if 3 * bits > 63:
        order = np.lexsort((rows, minor, major))
        return major[order], minor[order], rows[order]
    keys = major.astype(np.int64)
    for part in (minor, rows):
        keys <<= bits
        keys |= part
    keys.sort()
    mask = (1 << bits) - 1
    return keys >> 2 * bits, keys >> bits & mask, keys & mask
