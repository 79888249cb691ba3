"""Byte-level deduplication of long repeated substrings, using merged Burrows-Wheeler transforms.

Spark shuffles the text around each anchor to a single task, which splits it into shards, transforms
each shard and merges the transforms (see ``bwt``). Adjacent suffixes whose common prefix reaches
the minimum length form a repeated interval.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartcast.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    interval_mask,
    concat_ranges,
    run_bounds,
    sum_per_sequence,
    merge_intervals,
    window_hashes,
)
from cartcast.llm.bwt import build_shard, merge_transforms, append_terminators
from cartcast.llm.frames import unpack_row
from cartcast.llm.repeats import (
    GROUP_SEGMENTS,
    RepeatSearch,
    Spans,
    flatten_spans,
    with_repeated_spans,
)
from cartcast.llm.text import TextBatch, binary_array, chunked_udf, sliding_uint64

SHARDS_PER_MERGE = 16

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_REMOVAL_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {_SPANS_TYPE}, kept binary"
)


class _ByteSequences:
    def __init__(self, texts: TextBatch):
        self.values, self.bounds = texts

    def hashes(self, length: int) -> np.ndarray:
        if length < 8:
            return window_hashes(self.values.astype(np.uint64), length)
        return window_hashes(sliding_uint64(self.values)[:-7].copy(), length, span=8)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


def remove_repeated_bytes(
    docs: DataFrame, min_length: int, segments_per_group: int = GROUP_SEGMENTS
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the merged ``removed_spans`` and ``kept_bytes`` columns.

    A UTF-8 byte of ``text`` is removed if it is part of a substring of ``min_length`` bytes that
    also occurs at another position in any document. Matches are computed on the input, and every
    occurrence is removed. ``kept_bytes`` is binary because a span may split a multi-byte character.

    Null text is treated as empty. Each row is a separate document, so duplicate rows match each
    other, and ``doc_id`` may be null or non-unique. Existing output columns are overwritten.
    """
    spans_df = with_repeated_spans(
        docs,
        RepeatSearch(_ByteSequences, repeated_spans, min_length, segments_per_group),
    )
    removal_result = chunked_udf(_remove_spans, _REMOVAL_SCHEMA)(
        col("row.text"), col("spans")
    )
    return unpack_row(
        spans_df.select("row", removal_result.alias("cut")),
        n_bytes=col("cut.n_bytes"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.removed_spans"),
        kept_bytes=col("cut.kept"),
    )


def repeated_spans(segments: pa.RecordBatch, min_length: int) -> Spans:
    """Return the byte spans covered by repeated intervals in the segments' merged transform."""
    texts = TextBatch.of(segments["text"])
    # Repeats never span two anchors. Separate alphabets make suffixes of different anchors
    # differ at the first symbol.
    alphabet_offsets = (
        np.cumsum(flag_run_starts(segments["anchor"].to_numpy())) % 255 << 8
    ).astype(np.uint16)
    symbols, bounds = append_terminators(
        texts.data | alphabet_offsets.repeat(np.diff(texts.bounds)), texts.bounds
    )
    lengths = np.diff(bounds)
    # Shard round-robin so that the merge resolves the long common prefixes of an anchor's segments.
    shard_slices = [
        slice(start, None, SHARDS_PER_MERGE) for start in range(SHARDS_PER_MERGE)
    ]
    shards = [
        build_shard(symbols, concat_ranges(bounds[:-1][rows], lengths[rows]))
        for rows in shard_slices
    ]
    merged = merge_transforms([shard.transform for shard in shards], min_length)

    positions = np.concatenate([shard.positions for shard in shards])[merged.interleave]
    copy_counts = np.repeat(
        np.minimum(segments["copies"].to_numpy(), 2).astype(np.int8), lengths
    )
    copy_counts[
        interval_mask(
            bounds[1:] - np.minimum(lengths, min_length), bounds[1:], len(symbols)
        )
    ] = 0
    intervals = run_bounds(merged.common_prefixes < min_length)
    is_repeated = sum_per_sequence(copy_counts[positions], intervals) > 1
    starts = np.sort(positions[np.repeat(is_repeated, np.diff(intervals))])
    starts, ends = merge_intervals(starts, starts + min_length)
    segment_ids = np.searchsorted(bounds, starts, side="right") - 1
    return segment_ids, starts - bounds[segment_ids], ends - bounds[segment_ids]


def _remove_spans(
    column: pa.Array, spans: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    texts = TextBatch.of(column)
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_bounds = texts.bounds + np.arange(len(texts.bounds))
    starts, ends = merge_intervals(*flatten_spans(spans, padded_bounds))
    text_ids = np.searchsorted(padded_bounds, starts, side="right") - 1
    span_bounds = np.searchsorted(starts, padded_bounds)
    n_bytes = np.diff(texts.bounds)
    n_removed = sum_per_sequence(ends - starts, span_bounds)
    relative_spans = {
        "start": starts - padded_bounds[text_ids],
        "end": ends - padded_bounds[text_ids],
    }
    merged_spans = pa.record_batch(relative_spans).to_struct_array()
    remaining = texts.data[
        ~interval_mask(starts - text_ids, ends - text_ids, len(texts.data))
    ]
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed_spans": pa.ListArray.from_arrays(
            pa.array(span_bounds, pa.int32()), merged_spans
        ),
        "kept": binary_array(remaining, lengths_to_bounds(n_bytes - n_removed)),
    }
