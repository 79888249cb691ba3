"""Shingle sets and partition-based signatures for set similarity joins (Deng et al., 2015).

Sets are grouped into bands by size, and each band partitions the shingle hash space into its own
number of segments. Two similar sets differ in at most H shingles. A mismatched segment accounts for
at least one difference, and at least two unless one subset is the other with a shingle deleted. So
if a set's probe signatures account for any H + 1 differences, a similar set must match one of them.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple, Self

import numpy as np

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    flag_run_starts,
    count_per_sequence,
    sequence_indices,
    concat_ranges,
    mix_bits,
    window_hashes,
)
from cartcast.llm.text import TextBatch


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes, each in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: TextBatch, length: int) -> Self:
        """Build each text's set of ``length``-word shingles after ASCII lowercasing.

        A non-blank text with fewer than ``length`` words produces a single shingle.
        """
        words = texts.lower().words()
        counts = np.diff(words.bounds)
        padding = np.where(counts > 0, np.maximum(length - counts, 0), 0)
        hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], padding), GOLDEN_RATIO_64
        )
        shingle_counts = np.maximum(counts + padding - length + 1, 0)
        starts = concat_ranges(lengths_to_bounds(counts + padding)[:-1], shingle_counts)
        tokens = window_hashes(hashes, length)[starts]
        bounds = lengths_to_bounds(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            tokens[start:end].sort()
        is_first = flag_run_starts(tokens)
        is_first[bounds[bounds < len(tokens)]] = True
        return cls(
            tokens[is_first],
            bounds - lengths_to_bounds(count_per_sequence(~is_first, bounds)),
        )


class BandPartition(NamedTuple):
    """Selected ``rows`` from a batch of sets, each partitioned into the segments of one ``band``.

    ``signatures`` and ``filled`` have one entry per segment, with each row's offsets in ``bounds``.
    ``segment`` and ``terms`` have one per shingle: its segment index and its signature contribution.
    """

    rows: np.ndarray
    band: np.ndarray
    is_own_band: bool
    bounds: np.ndarray
    signatures: np.ndarray
    filled: np.ndarray
    segment: np.ndarray
    terms: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return the 1-deletion signatures: each shingle's segment with that shingle removed."""
        return self.signatures[self.segment] - self.terms


class JaccardThreshold(NamedTuple):
    """A minimum Jaccard similarity, in percent, and the bounds derived from it."""

    percent: int

    def is_reached(self, overlap, left_size, right_size):
        """Check whether the similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def differences_to_any(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and any similar set."""
        return (100 - self.percent) * sizes // self.percent

    def differences_to_smaller(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Like ``differences_to_any``, but for similar sets in ``band`` of equal or smaller size."""
        combined_size = sizes + np.minimum(sizes, _max_size_in_band(band))
        return (100 - self.percent) * combined_size // (100 + self.percent)

    def partitions(self, sets: ShingleSets) -> Iterator[BandPartition]:
        """Partition each set for its own band, then for each lower band that may hold a similar set."""
        sizes = np.diff(sets.bounds)
        own_band = _size_band(sizes)
        min_band = _size_band(-(-self.percent * sizes // 100))
        for band_offset in count():
            rows = np.flatnonzero((own_band - band_offset >= min_band) & (sizes > 0))
            if not len(rows):
                return
            band = own_band[rows] - band_offset
            max_differences = self.differences_to_any(_max_size_in_band(band))
            segment_counts = max_differences + 1 + segment_margin(max_differences)
            bounds = lengths_to_bounds(segment_counts)
            tokens = sets.tokens[concat_ranges(sets.bounds[rows], sizes[rows])]
            high_bits = (tokens >> np.uint64(32)).view(np.int64)
            segment = high_bits * np.repeat(segment_counts, sizes[rows]) >> 32
            segment += np.repeat(bounds[:-1], sizes[rows])
            signatures = mix_bits(
                concat_ranges(band << 40, segment_counts).view(np.uint64)
            )
            terms = mix_bits(tokens)
            np.add.at(signatures, segment, terms)
            filled = np.zeros(len(signatures), bool)
            filled[segment] = True
            yield BandPartition(
                rows, band, band_offset == 0, bounds, signatures, filled, segment, terms
            )


def segment_margin(segment_counts: np.ndarray) -> np.ndarray:
    """Return a margin for segments that are empty or shared by unrelated sets by chance."""
    return 3 + segment_counts // 12


def intersection_sizes(
    left: ShingleSets, right: ShingleSets, columns_at_once: int = 2048
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    common_tokens = np.intersect1d(left.tokens, right.tokens)

    def iter_incidence_blocks(sets: ShingleSets) -> Iterator[np.ndarray]:
        matches = np.flatnonzero(np.isin(sets.tokens, common_tokens))
        rows = sequence_indices(sets.bounds)[matches]
        columns = np.searchsorted(common_tokens, sets.tokens[matches])
        order = np.argsort(columns)
        for start in range(0, len(common_tokens), columns_at_once):
            end = min(start + columns_at_once, len(common_tokens))
            block_indices = order[
                slice(*np.searchsorted(columns, [start, end], sorter=order))
            ]
            matrix = np.zeros((len(sets.bounds) - 1, end - start), np.float32)
            matrix[rows[block_indices], columns[block_indices] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left.bounds) - 1, len(right.bounds) - 1), np.int64)
    for left_block, right_block in zip(
        iter_incidence_blocks(left), iter_incidence_blocks(right)
    ):
        overlaps += (left_block @ right_block.T).astype(np.int64)
    return overlaps


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _max_size_in_band(band: np.ndarray) -> np.ndarray:
    return (1 << band) - 1
