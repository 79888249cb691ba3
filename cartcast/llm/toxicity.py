"""Score documents for toxicity and apply per-language thresholds (see ``text_cnn``)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
)

from cartcast.llm.frames import pack_row, unpack_row
from cartcast.llm.text import chunked_udf
from cartcast.llm.text_cnn import TextCnn
from cartcast.llm.training import SampleLimit, join_labels, sample_per_label
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.shipping import broadcast_object
from cartcast.sources.tables import write_parquet
from cartcast.workspace import scratch_path, scratch_scope

SAMPLE_PER_LABEL = SampleLimit(rows=5000, bytes=20 << 20)
DEFAULT_THRESHOLD = 0.5
# Minimum number of examples per label required to calibrate a language's threshold.
MIN_EXAMPLES = 20

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityFilter:
    """A fixed-size broadcast ``TextCnn`` and the materialized ``threshold`` for each ``lang``."""

    network: Broadcast
    thresholds: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity ``score``, per-language ``threshold`` and ``rejected`` flag.

        The score depends only on the full ``text``; null text is treated as empty. A null or
        uncalibrated ``lang`` uses the default threshold. Every row is scored, including
        duplicates. Existing output columns are overwritten.
        """
        scored = pack_row(docs, lang=col("lang"), score=_toxicity_score(self.network))
        thresholds = broadcast_if_small(self.thresholds, self.thresholds.count())
        threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
        return unpack_row(
            scored.join(thresholds, "lang", "left"),
            score=col("score"),
            threshold=threshold,
            rejected=col("score") >= threshold,
        )


def fit_toxicity_filter(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SAMPLE_PER_LABEL,
    seed: int = 0,
) -> ToxicityFilter:
    """Fit the network on a sample of each label and calibrate thresholds on all labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null labels and labels with no matching
    document are ignored. If there are no toxic examples, the filter rejects nothing.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "thresholds")
    with scratch_scope(spark):
        examples = join_labels(docs.select("doc_id", "text", "lang"), labels, "toxic")
        network = broadcast_object(spark, _fit_network(examples, sample_limit, seed))
        scored = examples.select(
            "lang", "label", _toxicity_score(network).alias("score")
        )
        return ToxicityFilter(
            network, write_parquet(calibrate_thresholds(scored), path)
        )


def _fit_network(examples: DataFrame, sample_limit: SampleLimit, seed: int) -> TextCnn:
    texts = sample_per_label(examples, sample_limit)
    texts, labels = pa.concat_arrays(texts), np.repeat([0, 1], list(map(len, texts)))
    return TextCnn.fit(texts, labels, seed)


def calibrate_thresholds(
    scored: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Select the threshold that maximizes F1 for each ``lang``, in steps of 0.01.

    Ties are broken by choosing the threshold closest to the default.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        F.sum("label").alias("toxic"), count("*").alias("rows")
    )
    cutoffs = sequence(lit(1), lit(_THRESHOLD_STEPS - 1))
    candidates = histogram.withColumn("cut", explode(cutoffs))
    is_rejected = (col("step") >= col("cut")).cast("int")
    n_toxic = F.sum("toxic")
    n_clean = F.sum("rows") - F.sum("toxic")
    true_positives = F.sum(is_rejected * col("toxic"))
    n_rejected = F.sum(is_rejected * col("rows"))
    f1 = try_divide(2 * true_positives, n_rejected + n_toxic)
    metrics = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(f1.alias("f1"), least(n_toxic, n_clean).alias("examples"))
    distance = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank_window = Window.partitionBy("lang").orderBy(desc("f1"), distance, "threshold")
    rank = row_number().over(rank_window)
    ranked = metrics.filter(col("examples") >= min_examples).withColumn("place", rank)
    return ranked.filter(col("place") == 1).select("lang", "threshold")


def _toxicity_score(network: Broadcast) -> Column:
    score_udf = chunked_udf(
        lambda texts: {"score": network.value.scores(texts)}, "score double"
    )
    return score_udf(col("text"))["score"]
