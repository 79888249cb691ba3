"""Co-locate all occurrences of a repeated window in one task, so a suffix index can compare them.

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Identical
windows have identical anchors, and adjacent windows usually share one. Texts are therefore split
into overlapping *segments*, each covering the windows around one anchor, so an index over an
anchor's segments sees every occurrence of their windows.

No repeats are missed. A segment is dropped only if its anchor occurs once in the corpus. Identical
segments are deduplicated and shuffled once, with a copy count. If an anchor still has too many
segments for one task, they are split again using longer anchors, and finally whole windows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from cartcast.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    concat_ranges,
    run_bounds,
    slice_by_weight,
)
from cartcast.llm.frames import digest, pack_row
from cartcast.llm.text import TextBatch, binary_array, iter_chunks, text_bytes
from cartcast.operators.joins import group_summary, shuffle_join
from cartcast.settings import task_count
from cartcast.workspace import materialize, materialize_with_cleanup

# Maximum number of distinct segments indexed together for one anchor.
GROUP_SEGMENTS = 512
# Anchor groups are indexed in batches of up to roughly this many bytes of text.
INDEX_BYTES = 1 << 18

_POSITION_MASK = np.uint64((1 << 32) - 1)
_OCCURRENCES_SCHEMA = (
    "key binary, start int, length int, lead int, stretch int, copies long, anchor long, "
    "segment binary"
)
_SEGMENTS_SCHEMA = (
    "text binary, key binary, anchor long, lead int, copies long, is_crowded boolean"
)

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class Symbols(Protocol):
    """A batch of texts encoded as the symbols that make up windows."""

    # One value per symbol (equal symbols have equal values), and each text's offsets into them.
    values: np.ndarray
    bounds: np.ndarray

    def hashes(self, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` symbols."""

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to byte ranges within the batch."""


@dataclass(frozen=True)
class RepeatSearch:
    """Configures how texts are read as symbols and which index finds repeats among segments.

    ``index`` takes complete anchor groups of segments (anchor, text, copies, and lead: the anchor's
    offset in symbols) and the window length. It returns the row, start and end of each repeated span.
    """

    read: Callable[[TextBatch], Symbols]
    index: Callable[[pa.RecordBatch, int], Spans]
    window: int
    group_segments: int = GROUP_SEGMENTS

    def anchor_lengths(self) -> list[int]:
        """Return ascending anchor lengths. Short anchors yield few segments; longer ones split skewed groups."""
        min_length = math.ceil(0.3 * self.window)
        n_candidates = self.window - min_length + 1
        return sorted(
            {min_length, self.window + 1 - math.isqrt(2 * n_candidates), self.window}
        )

    def cut(
        self, batches: Iterator[pa.RecordBatch], anchor_length: int
    ) -> Iterator[pa.RecordBatch]:
        """Split texts into one row per segment.

        Consecutive identical segments, as in periodic text, collapse into one row whose ``stretch``
        is the offset from the first to the last.
        """
        for chunk in iter_chunks(batches):
            symbols = self.read(TextBatch.of(chunk["text"]))
            if len(symbols.values) < self.window:
                continue
            hashes = symbols.hashes(anchor_length)
            row, starts, ends, anchors = _segment_by_anchor(
                hashes, symbols.bounds, self.window, anchor_length
            )
            content = memoryview(symbols.values)
            spans = zip(starts.tolist(), ends.tolist())
            digests = b"".join(
                [xxhash.xxh3_128_digest(content[start:end]) for start, end in spans]
            )
            digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)
            runs = run_bounds(flag_run_starts(row, *digests.T))
            first, last = runs[:-1], runs[1:] - 1
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row[first]),
                    "start": pa.array(
                        (starts - symbols.bounds[row])[first], pa.int32()
                    ),
                    "length": pa.array((ends - starts)[first], pa.int32()),
                    "lead": pa.array((anchors - starts)[first], pa.int32()),
                    "stretch": pa.array(starts[last] - starts[first], pa.int32()),
                    "copies": chunk["copies"].to_numpy()[row[first]] * np.diff(runs),
                    "anchor": hashes[anchors[first]].view(np.int64),
                    "segment": binary_array(
                        digests[first].ravel(), 2 * np.arange(len(runs))
                    ),
                }
            )

    def extract(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the segments listed in each text's ``requests``."""
        for chunk in iter_chunks(batches):
            texts = TextBatch.of(chunk["text"])
            symbols = self.read(texts)
            start, length, *metadata = chunk["requests"].flatten().flatten()
            starts = (
                _text_start_offsets(chunk["requests"], symbols.bounds)
                + start.to_numpy()
            )
            byte_starts, byte_ends = symbols.byte_ranges(
                starts, starts + length.to_numpy()
            )
            for part in slice_by_weight(byte_ends - byte_starts, INDEX_BYTES):
                sizes = (byte_ends - byte_starts)[part]
                text = binary_array(
                    texts.data[concat_ranges(byte_starts[part], sizes)],
                    lengths_to_bounds(sizes),
                )
                names = ["text", "key", "anchor", "lead", "copies", "is_crowded"]
                yield pa.record_batch(
                    [text, *(column[part] for column in metadata)], names
                )

    def index_groups(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans in each segment. The input must be sorted by anchor."""
        for segments in _rebatch_by_anchor(batches):
            row, start, end = self.index(segments, self.window)
            spans = [pa.array(start, pa.int32()), pa.array(end, pa.int32())]
            yield pa.record_batch(
                [segments["key"].take(row), *spans], ["key", "start", "end"]
            )


def with_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each document as a ``row`` struct with its repeated ``spans``, which may overlap."""
    if search.window < 1 or search.group_segments < 1:
        raise ValueError("Windows and groups cannot be empty.")
    # Salt the key with doc_id to spread duplicate texts across tasks.
    key = digest(
        concat(xxhash64("doc_id").cast("string"), lit(" "), "text").cast("binary")
    )
    texts = docs.filter(octet_length("text") >= search.window).select(
        key.alias("key"),
        text_bytes("text").alias("text"),
        lit(1).cast("long").alias("copies"),
    )
    find_spans = partial(_find_repeated_spans, search, texts, search.anchor_lengths())
    repeated_spans = materialize_with_cleanup(
        docs.sparkSession, find_spans, "repeated-spans"
    )
    spans_by_key = group_summary(
        repeated_spans, ["key"], collect_set(struct("start", "end")).alias("spans")
    )
    return shuffle_join(pack_row(docs, key=key), spans_by_key, "key", "left").drop(
        "key"
    )


def _find_repeated_spans(
    search: RepeatSearch, texts: DataFrame, anchor_lengths: list[int]
) -> DataFrame:
    """Return the repeated spans (key, start, end) in texts that each occur ``copies`` times."""
    spark, (anchor_length, *remaining_lengths) = texts.sparkSession, anchor_lengths
    find_shared = partial(_find_shared_occurrences, search, texts, anchor_length)
    shared = materialize_with_cleanup(spark, find_shared, "shared-occurrences")
    fetch_segments = partial(
        _deduplicate_segments, search, shared, texts, bool(remaining_lengths)
    )
    segments = materialize_with_cleanup(spark, fetch_segments, "segments")

    groups = segments.filter(~col("is_crowded")).repartition(
        task_count(spark), "anchor"
    )
    spans = groups.sortWithinPartitions("anchor").mapInArrow(
        search.index_groups, "key binary, start int, end int"
    )
    skewed = segments.filter("is_crowded").select("key", "text", "copies")
    if remaining_lengths and not skewed.isEmpty():
        spans = spans.union(
            materialize(
                _find_repeated_spans(search, skewed, remaining_lengths), "crowded-spans"
            )
        )
    spans = materialize(spans.toDF("segment", "first", "last"), "segment-spans")
    return shuffle_join(shared, spans, "segment").select(
        "key",
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last") + col("stretch")).alias("end"),
    )


def _find_shared_occurrences(
    search: RepeatSearch, texts: DataFrame, anchor_length: int
) -> DataFrame:
    """Return the positions of segments whose anchor occurs more than once."""
    segmented = texts.mapInArrow(
        lambda batches: search.cut(batches, anchor_length), _OCCURRENCES_SCHEMA
    )
    occurrences = materialize(segmented, "occurrences")
    totals = group_summary(occurrences, ["anchor"], F.sum("copies").alias("total"))
    return shuffle_join(
        occurrences, totals.filter(col("total") > 1), "anchor", "left_semi"
    )


def _deduplicate_segments(
    search: RepeatSearch, shared: DataFrame, texts: DataFrame, can_split: bool
) -> DataFrame:
    """Return one row per distinct segment, with its text extracted from one occurrence."""
    distinct = shared.groupBy("segment", "anchor", "length", "lead").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("source")
    )
    distinct = materialize(distinct, "distinct-segments")
    is_skewed = (count("*") > search.group_segments) & lit(can_split)
    groups = group_summary(distinct, ["anchor"], is_skewed.alias("is_crowded"))
    request = struct(
        "source.start", "length", "segment", "anchor", "lead", "copies", "is_crowded"
    )
    requests = shuffle_join(distinct, groups, "anchor").withColumn(
        "key", col("source.key")
    )
    requests_by_key = group_summary(
        requests, ["key"], collect_list(request).alias("requests")
    )
    texts_with_requests = shuffle_join(texts, requests_by_key, "key").select(
        "text", "requests"
    )
    return texts_with_requests.mapInArrow(search.extract, _SEGMENTS_SCHEMA).distinct()


def flatten_spans(spans: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of span lists into start and end offsets relative to the batch."""
    text_offsets, (starts, ends) = (
        _text_start_offsets(spans, bounds),
        spans.flatten().flatten(),
    )
    return text_offsets + starts.to_numpy(), text_offsets + ends.to_numpy()


def _text_start_offsets(lists: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return the start offset of the row's text for each element in a list column."""
    return np.repeat(bounds[:-1], lists.value_lengths().fill_null(0).to_numpy())


def _segment_by_anchor(
    hashes: np.ndarray, bounds: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start, end and anchor position of each run of windows sharing an anchor."""
    minimizers = hashes & ~_POSITION_MASK
    minimizers |= np.arange(len(hashes), dtype=np.uint64)
    span, n_candidates = 1, window - anchor_length + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    is_run_start = flag_run_starts(minimizers)
    is_run_start[bounds[bounds < len(is_run_start)]] = True
    runs = run_bounds(is_run_start)
    starts = runs[:-1]
    row = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(runs[1:] - 1 + window, bounds[row + 1])
    is_valid = ends - starts >= window
    return (
        row[is_valid],
        starts[is_valid],
        ends[is_valid],
        (minimizers[starts[is_valid]] & _POSITION_MASK).view(np.int64),
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor so that no anchor group is split across batches."""
    pending = []
    for chunk in iter_chunks(batches, INDEX_BYTES):
        rows = pa.concat_batches([*pending, chunk])
        last_group_start = run_bounds(flag_run_starts(rows["anchor"].to_numpy()))[-2]
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending
