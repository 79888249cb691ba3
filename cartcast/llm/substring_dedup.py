"""Word-level deduplication of long repeated passages, using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. Only suffixes that start at an anchor are
indexed, and every window contains an anchor (see ``repeats``). Spark groups the suffixes by prefix.
Groups too large for one task are split on longer prefixes, so prefix length varies with frequency.
Each group forms one subtree, whose deep internal nodes identify the repeats (see ``suffix_trees``).
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartcast.llm.arrays import (
    lengths_to_bounds,
    count_per_sequence,
    interval_mask,
    sequence_indices,
    sum_per_sequence,
    window_hashes,
)
from cartcast.llm.frames import unpack_row
from cartcast.llm.repeats import (
    GROUP_SEGMENTS,
    RepeatSearch,
    Spans,
    flatten_spans,
    with_repeated_spans,
)
from cartcast.llm.suffix_trees import find_maximal_repeats
from cartcast.llm.text import TextBatch, binary_array, chunked_udf


class _WordSequences:
    def __init__(self, texts: TextBatch):
        self._words = texts.words()
        self.bounds = self._words.bounds

    @cached_property
    def values(self) -> np.ndarray:
        return self._words.hashes()

    def hashes(self, length: int) -> np.ndarray:
        return window_hashes(self.values, length)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._words.starts[starts], self._words.ends[ends - 1]


def remove_repeated_passages(
    docs: DataFrame,
    window: int,
    single_spaces: bool = False,
    segments_per_group: int = GROUP_SEGMENTS,
) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``n_removed`` and ``kept_text`` columns.

    A word of ``text`` is removed if it is part of ``window`` consecutive words that also occur at
    another position in any document. Matches are computed on the input and ignore whitespace, and
    every occurrence is removed. Each word is removed with its trailing whitespace. The remaining
    text is unchanged unless ``single_spaces`` is set, which joins its words with single spaces.

    Null text is treated as empty. Each row is a separate document, so duplicate rows match each
    other, and ``doc_id`` may be null or non-unique. Existing output columns are overwritten.
    """
    spans_df = with_repeated_spans(
        docs, RepeatSearch(_WordSequences, repeated_spans, window, segments_per_group)
    )
    remove_spans = partial(_remove_spans, single_spaces=single_spaces)
    remove_spans_udf = chunked_udf(
        remove_spans, "n_words long, n_removed long, kept binary"
    )
    return unpack_row(
        spans_df.select(
            "row", remove_spans_udf(col("row.text"), col("spans")).alias("cut")
        ),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        kept_text=col("cut.kept").cast("string"),
    )


def repeated_spans(segments: pa.RecordBatch, window: int) -> Spans:
    """Return the word spans covered by maximal repeats around each segment's suffix start."""
    words = TextBatch.of(segments["text"]).words()
    word_ids = words.strings().dictionary_encode().indices.to_numpy() + 1
    # Two leaves are enough to detect a repeat, regardless of the number of copies.
    segment_ids = np.repeat(
        np.arange(len(segments)), np.minimum(segments["copies"].to_numpy(), 2)
    )
    suffix_offsets = segments["lead"].to_numpy()
    suffix_starts = (words.bounds[:-1] + suffix_offsets)[segment_ids]

    def gather_padded_ids(
        starts: np.ndarray, lengths: np.ndarray, direction: int
    ) -> np.ndarray:
        offsets = np.arange(lengths.max() + 1)
        gathered = word_ids.take(starts[:, None] + direction * offsets, mode="clip")
        return gathered * (offsets < lengths[:, None])

    suffixes = gather_padded_ids(
        suffix_starts, words.bounds[segment_ids + 1] - suffix_starts, 1
    )
    suffix_ids, left_lengths, right_lengths = find_maximal_repeats(
        suffixes,
        gather_padded_ids(suffix_starts - 1, suffix_offsets[segment_ids], -1),
        window,
    )
    max_extents = np.zeros((len(segments), 2), np.int64)
    np.maximum.at(
        max_extents,
        segment_ids[suffix_ids],
        np.column_stack((left_lengths, right_lengths)),
    )
    matched = np.flatnonzero(max_extents[:, 1])
    return (
        matched,
        suffix_offsets[matched] - max_extents[matched, 0],
        suffix_offsets[matched] + max_extents[matched, 1],
    )


def _remove_spans(
    column: pa.Array, spans: pa.Array, single_spaces: bool
) -> dict[str, pa.Array | np.ndarray]:
    texts = TextBatch.of(column)
    words = texts.words()
    is_removed = interval_mask(*flatten_spans(spans, words.bounds), len(words.starts))
    removed_indices = np.flatnonzero(is_removed)
    n_removed = count_per_sequence(is_removed, words.bounds)
    removed_bounds = lengths_to_bounds(n_removed)
    byte_starts = words.starts[removed_indices]
    next_word_starts = np.append(words.starts, len(texts.data))[removed_indices + 1]
    byte_ends = np.minimum(
        next_word_starts, texts.bounds[sequence_indices(removed_bounds) + 1]
    )
    remaining = TextBatch(
        texts.data[~interval_mask(byte_starts, byte_ends, len(texts.data))],
        texts.bounds
        - lengths_to_bounds(sum_per_sequence(byte_ends - byte_starts, removed_bounds)),
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": n_removed,
        "kept": binary_array(
            *(remaining.single_spaced() if single_spaces else remaining)
        ),
    }
