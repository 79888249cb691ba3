"""Document quality filtering based on the proportion of content versus boilerplate.

A conditional random field (CRF) labels each document's lines jointly, using neighbouring lines as
well as each line's own features. There are no line-level labels, so they are derived from document
labels: all lines of a low-quality document are boilerplate, as are duplicate lines and the short
stock lines shared by unrelated documents. All other lines are content.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit

from cartcast.llm.arrays import (
    lengths_to_bounds,
    interval_mask,
    isin_sorted,
    sequence_indices,
    sum_per_sequence,
)
from cartcast.llm.crf import LinearChainCrf
from cartcast.llm.frames import pack_row, unpack_row
from cartcast.llm.line_features import FEATURE_COUNT, Lines
from cartcast.llm.stock_lines import (
    find_boilerplate_lines,
    collect_sorted_hashes,
    with_boilerplate_lines,
)
from cartcast.llm.text import binary_array, chunked_udf
from cartcast.llm.training import SampleLimit, join_labels, sample_per_label
from cartcast.settings import BROADCAST_ROWS
from cartcast.workspace import scratch_scope

# Boilerplate has two states because junk spans many consecutive lines, while stock lines are isolated.
STATES = CONTENT, STOCK, JUNK = range(3)
SAMPLE_PER_LABEL = SampleLimit(rows=1500, bytes=3 << 20)
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_CONTENT_SHARE = 0.25

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "content_words"))
    + ", content binary"
)


@dataclass(frozen=True)
class LineLabeller:
    field: LinearChainCrf
    stock_lines: DataFrame

    @classmethod
    def fit(
        cls, good_texts: pa.Array, poor_texts: pa.Array, stock_lines: DataFrame
    ) -> Self:
        lines = Lines(pa.concat_arrays([good_texts, poor_texts]))
        hashes = pa.table({"line": np.unique(lines.hashes).view(np.int64)})
        sample_hashes = broadcast(stock_lines.sparkSession.createDataFrame(hashes))
        stock_hashes = collect_sorted_hashes(
            stock_lines.join(sample_hashes, "line", "left_semi")
        )
        is_stock = isin_sorted(lines.hashes, stock_hashes)
        is_poor = sequence_indices(lines.bounds) >= len(good_texts)
        states = np.select(
            [lines.is_duplicate | is_stock, is_poor], [STOCK, JUNK], CONTENT
        )
        features = lines.features(is_stock)
        shape = (FEATURE_COUNT, len(STATES))
        return cls(
            LinearChainCrf.fit(features, lines.bounds, states, shape), stock_lines
        )

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct, with its text metrics in ``found``.

        A small stock line table is broadcast to avoid shuffling the texts; a large one is joined.
        """
        spark = docs.sparkSession
        crf = self.field
        rows = pack_row(docs, text=col("text"))
        if self.stock_lines.count() <= BROADCAST_ROWS.of(spark):
            broadcast_hashes = spark.sparkContext.broadcast(
                collect_sorted_hashes(self.stock_lines)
            )
            metrics_udf = chunked_udf(
                lambda texts: _compute_text_metrics(crf, texts, broadcast_hashes.value),
                _METRICS_SCHEMA,
            )
            return rows.select("row", metrics_udf("text").alias("found"))

        def compute_joined_metrics(texts: pa.Array, stock_hashes: pa.Array) -> dict:
            return _compute_text_metrics(
                crf, texts, np.unique(stock_hashes.flatten().to_numpy().view(np.uint64))
            )

        metrics_udf = chunked_udf(compute_joined_metrics, _METRICS_SCHEMA)
        joined = with_boilerplate_lines(rows, self.stock_lines)
        return joined.select("row", metrics_udf("text", "stock").alias("found"))


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SAMPLE_PER_LABEL
) -> LineLabeller:
    """Fit a labeller on documents sampled per ``quality`` label (1 for good, 0 for poor).

    Null labels and labels for unknown documents are ignored. With no labels, every line is content.

    The sample is only used to fit the weights. Stock lines are counted over all documents, labelled
    or not, and stored in scratch space, so use the labeller within the scratch scope it was fitted in.
    """
    with scratch_scope(docs.sparkSession):
        examples = join_labels(docs.select("doc_id", "text"), labels, "quality")
        poor_texts, good_texts = sample_per_label(examples, sample_limit)
    return LineLabeller.fit(good_texts, poor_texts, find_boilerplate_lines(docs))


def assess_quality(
    docs: DataFrame,
    labeller: LineLabeller,
    min_content_share: float = LEAST_CONTENT_SHARE,
) -> DataFrame:
    """Add metrics for the full ``text``, the extracted content, and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in
    5-grams repeated within the text). ``base_failed`` flags documents with fewer than ten words or
    more than 20% repeated words. Any other document is kept if its ``content_share``, by word
    count, is at least ``min_content_share``. ``content_text`` holds the content lines.

    Null text is treated as empty: its counts and share are 0, and it fails. Each row is evaluated
    independently, regardless of its other columns. Existing columns with an output name are replaced.
    """
    rows = labeller.measure(docs)
    metrics = col("found")
    word_count = metrics["n_words"]
    is_repetitive = 100 * metrics["n_repeat_words"] > MOST_REPEATED_PERCENT * word_count
    base_failed = (word_count < LEAST_WORDS) | is_repetitive
    content_share = metrics["content_words"] / greatest(word_count, lit(1))
    return unpack_row(
        rows,
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        base_failed=base_failed,
        kept=~base_failed & (content_share >= min_content_share),
        content_share=content_share,
        content_text=metrics["content"].cast("string"),
    )


def _compute_text_metrics(
    crf: LinearChainCrf, texts: pa.Array, sorted_stock_hashes: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Return the counts, content lines and content word count for each text."""
    lines = Lines(texts)
    features = lines.features(isin_sorted(lines.hashes, sorted_stock_hashes))
    is_content = crf.decode(features, lines.bounds) == CONTENT
    data = lines.texts.data
    content = data[
        interval_mask(lines.starts[is_content], lines.ends[is_content], len(data))
    ]
    content_bytes = sum_per_sequence(
        (lines.ends - lines.starts) * is_content, lines.bounds
    )
    return {
        **lines.text_counts(),
        "content_words": sum_per_sequence(lines.word_counts * is_content, lines.bounds),
        "content": binary_array(content, lengths_to_bounds(content_bytes)),
    }
