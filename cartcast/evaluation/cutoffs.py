"""Select the score cutoff for including a candidate in the predicted basket.

Scores are first binned into at most 101 buckets of width 0.01, so the cost of sweeping all cutoffs
is independent of data size. Buckets and cutoffs are integers, so comparisons are exact.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    try_divide,
    when,
)

from cartcast.features.orders import compute_train_totals
from cartcast.features.purchases import compute_basket_sizes
from cartcast.functions.arithmetic import harmonic_mean, sum_or_zero
from cartcast.operators.joins import shuffle_join
from cartcast.workspace import materialize

logger = logging.getLogger(__name__)

LOWEST_CUTOFF, HIGHEST_CUTOFF = 1, 98


@dataclass(frozen=True)
class CutoffChoice:
    """A sweep and its best result. ``cutoff`` (in hundredths) is None if every F1 is null."""

    sweep: DataFrame
    cutoff: int | None = None
    f1: float | None = None
    reorder_share: float | None = None

    def at(self, cutoff: int | None) -> "CutoffChoice":
        """Return this sweep's result at a cutoff chosen on another dataset."""
        if cutoff is None or self.cutoff is None:
            return CutoffChoice(self.sweep)
        row = self.sweep.filter(col("cutoff") == cutoff).first()
        return CutoffChoice(self.sweep, cutoff, row.f1 or 0.0, self.reorder_share)


def count_by_score_bucket(train_rows: DataFrame, score_bucket: Column) -> DataFrame:
    """Count rows and positive labels per ``score_bucket``."""
    return train_rows.groupBy(score_bucket.cast("int").alias("score_bucket")).agg(
        count("*").alias("num_rows"), F.sum("reordered").alias("positives")
    )


def group_by_cutoff(buckets: DataFrame) -> GroupedData:
    """Replicate all buckets per ``cutoff`` and group by it. Groups exist even for empty input."""
    cutoff = explode(sequence(lit(LOWEST_CUTOFF), lit(HIGHEST_CUTOFF))).alias("cutoff")
    placeholder_rows = buckets.sparkSession.range(1, numPartitions=1).select(cutoff)
    exploded_buckets = buckets.select("*", cutoff)
    return exploded_buckets.unionByName(
        placeholder_rows, allowMissingColumns=True
    ).groupBy("cutoff")


def sum_at_or_above_cutoff(col_name: str) -> Column:
    """Sum a column over the buckets at or above the cutoff. Use with ``group_by_cutoff``."""
    return sum_or_zero(when(col("score_bucket") >= col("cutoff"), col(col_name)))


def compute_pooled_metrics(
    selected_col: str, hits_col: str, reorder_share: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from the given count columns and ``positives``.

    First-time purchases are never candidates, but they are part of the actual basket. Dividing
    the positives by the reorder share accounts for them as false negatives.
    """
    precision = try_divide(hits_col, selected_col)
    recall = try_divide(hits_col, try_divide("positives", reorder_share))
    return {
        "precision": precision,
        "recall": recall,
        "f1": harmonic_mean(precision, recall),
    }


def choose_cutoff(buckets: DataFrame, train_lines: DataFrame) -> CutoffChoice:
    """Select the cutoff that maximizes pooled F1, breaking ties by the lowest cutoff."""
    counts = group_by_cutoff(buckets).agg(
        sum_at_or_above_cutoff("num_rows").alias("selected"),
        sum_at_or_above_cutoff("positives").alias("hits"),
        sum_or_zero("positives").alias("positives"),
    )
    reorder_share = compute_train_totals(train_lines).select("reorder_share").scalar()
    metrics = compute_pooled_metrics("selected", "hits", col("reorder_share"))
    sweep = materialize(
        counts.withColumn("reorder_share", reorder_share).withColumns(metrics), "sweep"
    )
    # Round so that F1 values differing only by floating-point error count as ties.
    best_row = (
        sweep.filter(isnotnull("f1"))
        .orderBy(F.round("f1", 13).desc(), "cutoff")
        .first()
    )
    if best_row is None:
        logger.warning("No cutoff selects a product that was bought.")
        return CutoffChoice(sweep.withColumn("is_best", lit(False)))
    logger.info(
        "Chose the cutoff %.2f, with an F1 of %.4f.", best_row.cutoff / 100, best_row.f1
    )
    flagged_sweep = sweep.withColumn("is_best", col("cutoff") == best_row.cutoff)
    return CutoffChoice(
        flagged_sweep, best_row.cutoff, best_row.f1, best_row.reorder_share
    )


def sweep_mean_order_f1(
    train_rows: DataFrame, score_bucket: Column, train_lines: DataFrame
) -> DataFrame:
    """Compute the mean per-order F1 at every cutoff.

    As the cutoff decreases, an order's F1 changes only when one of its buckets is selected.
    Summing those deltas per bucket avoids a cross join of orders and cutoffs.
    """
    order_buckets = train_rows.groupBy(
        "order_id", score_bucket.alias("score_bucket")
    ).agg(count("*").alias("added"), F.sum("reordered").alias("added_hits"))
    # Window partitions are bounded: an order has at most 101 buckets.
    order_window = Window.partitionBy("order_id").orderBy(desc("score_bucket"))
    predicted = F.sum("added").over(order_window)
    hits = F.sum("added_hits").over(order_window)
    basket_size = coalesce("basket_size", lit(0))

    def compute_f1(num_hits: Column, num_predicted: Column) -> Column:
        return coalesce(try_divide(2 * num_hits, num_predicted + basket_size), lit(1.0))

    f1_before = compute_f1(hits - col("added_hits"), predicted - col("added"))
    f1_steps = shuffle_join(
        order_buckets, compute_basket_sizes(train_lines), "order_id", "left"
    ).select(
        "score_bucket",
        (predicted == col("added")).alias("is_top_bucket"),
        f1_before.alias("f1_before"),
        compute_f1(hits, predicted).alias("f1_after"),
    )
    buckets = f1_steps.groupBy("score_bucket").agg(
        count_if("is_top_bucket").alias("orders"),
        F.sum(when(col("is_top_bucket"), col("f1_before"))).alias("f1_if_empty"),
        F.sum(col("f1_after") - col("f1_before")).alias("f1_change"),
    )
    total_f1 = sum_or_zero("f1_if_empty") + sum_at_or_above_cutoff("f1_change")
    return group_by_cutoff(buckets).agg(
        sum_or_zero("orders").alias("num_orders"),
        (sum_or_zero("orders") - sum_at_or_above_cutoff("orders")).alias(
            "empty_predictions"
        ),
        try_divide(total_f1, sum_or_zero("orders")).alias("mean_f1"),
    )
