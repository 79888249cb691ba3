"""Detect boilerplate: short lines shared by unrelated documents, such as licences and footers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, inline, lit, when

from cartcast.llm.arrays import flag_run_starts, sequence_indices, run_bounds
from cartcast.llm.frames import digest
from cartcast.llm.line_features import Lines
from cartcast.llm.text import chunked_udf, text_bytes
from cartcast.operators.joins import broadcast_if_small, shuffle_join
from cartcast.workspace import materialize, materialize_with_cleanup

# Maximum word count and minimum document frequency of a boilerplate line.
_STOCK_WORDS, _STOCK_DOCUMENTS = 25, 3
_LINE_STATS_SCHEMA = "lines array<struct<line: long, words: long, times: long>>"


def find_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """Materialize the hash (``line``) of each short line that recurs in mostly unique texts.

    A text is mostly unique if more than half of its words are in lines found in no other text.
    Every ``text`` is counted, but duplicate texts and duplicate lines within a text count only once
    towards a line's document frequency.
    """

    def build() -> DataFrame:
        line_counts = materialize(_count_lines_per_text(docs), "held-lines")
        recurring = materialize(_find_frequent_lines(line_counts, 2), "recurring-lines")
        recurring = broadcast_if_small(recurring, recurring.count())
        flagged = line_counts.join(
            recurring.withColumn("recurs", lit(True)), "line", "left"
        )
        total_words = col("words") * col("times")
        unique_margin = F.sum(
            when(col("recurs"), -total_words).otherwise(total_words)
        ).alias("own_lead")
        is_candidate = col("recurs") & (col("words") <= _STOCK_WORDS)
        candidates = collect_list(when(is_candidate, col("line"))).alias("lines")
        mostly_unique = (
            flagged.groupBy("key")
            .agg(unique_margin, candidates)
            .filter(col("own_lead") > 0)
        )
        return _find_frequent_lines(
            mostly_unique.select(explode("lines").alias("line")), _STOCK_DOCUMENTS
        )

    return materialize_with_cleanup(docs.sparkSession, build, "stock-lines")


def with_boilerplate_lines(df: DataFrame, boilerplate_lines: DataFrame) -> DataFrame:
    """Add ``stock``: the hashes of the boilerplate lines in each ``text``, or null if none."""
    matched = shuffle_join(_count_lines_per_text(df), boilerplate_lines, "line")
    hashes_by_text = materialize(
        matched.groupBy("key").agg(collect_list("line").alias("stock")), "stock"
    )
    keyed = df.withColumn("key", digest(text_bytes("text")))
    return keyed.join(hashes_by_text, "key", "left").drop("key")


def collect_sorted_hashes(boilerplate_lines: DataFrame) -> np.ndarray:
    """Collect the boilerplate line hashes to the driver and sort them. The input must be small."""
    return np.sort(boilerplate_lines.toArrow()["line"].to_numpy().view(np.uint64))


def _find_frequent_lines(lines: DataFrame, min_texts: int) -> DataFrame:
    return (
        lines.groupBy("line").count().filter(col("count") >= min_texts).select("line")
    )


def _count_lines_per_text(docs: DataFrame) -> DataFrame:
    """Count the ``words`` and occurrences (``times``) per distinct text (``key``) and ``line``."""
    line_stats = chunked_udf(_compute_line_stats, _LINE_STATS_SCHEMA)(col("text"))
    stats_by_text = docs.select(
        digest(text_bytes("text")).alias("key"), line_stats.alias("found")
    )
    return stats_by_text.select("key", inline("found.lines")).distinct()


def _compute_line_stats(texts: pa.Array) -> dict[str, pa.Array]:
    lines = Lines(texts)
    text_ids = sequence_indices(lines.bounds)
    order = np.lexsort((lines.hashes, text_ids))
    runs = run_bounds(flag_run_starts(text_ids, lines.hashes[order]))
    first_indices = order[runs[:-1]]
    columns = (
        lines.hashes[first_indices].view(np.int64),
        lines.word_counts[first_indices],
        np.diff(runs),
    )
    entries = pa.StructArray.from_arrays(columns, ["line", "words", "times"])
    offsets = pa.array(np.searchsorted(runs, lines.bounds), pa.int32())
    return {"lines": pa.ListArray.from_arrays(offsets, entries)}
