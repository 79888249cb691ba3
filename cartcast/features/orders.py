"""Order-level features: order counts and timelines per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.functions.eval_sets import is_prior
from cartcast.operators.sequences import slice_hot_groups, with_running_totals
from cartcast.sources.tables import Tables

# order_number is not unique within a user, so order_id is the tiebreaker.
HISTORY_SORT_KEYS = ("order_number", "order_id")


def with_timeline_columns(orders: DataFrame) -> DataFrame:
    """Add ``history_position`` and ``days_since_first_order`` to every order.

    Orders have no date, only the days since the previous order, so elapsed time is a running sum
    per user. Only prior orders contribute to either column. The ``slice`` column is retained for
    downstream ordered scans of each user's purchases.
    """
    gap_days = coalesce(when(is_prior(), col("days_since_prior_order")), lit(0.0))
    return with_running_totals(
        slice_hot_groups(orders, "user_id", HISTORY_SORT_KEYS),
        ["user_id"],
        HISTORY_SORT_KEYS,
        {
            "history_position": is_prior().cast("long"),
            "days_since_first_order": gap_days,
        },
    )


def build_prior_timeline(orders: DataFrame) -> DataFrame:
    """Filter to prior orders and add the timeline columns."""
    return with_timeline_columns(orders.filter(is_prior()))


def compute_history_lengths(orders: DataFrame) -> DataFrame:
    """Count prior orders for each user who has any. This equals the last ``history_position``."""
    return (
        orders.filter(is_prior())
        .groupBy("user_id")
        .agg(count("*").alias("uf_num_orders"))
    )


def compute_user_spans(timeline: DataFrame) -> DataFrame:
    """Aggregate prior orders into a count and a span in days per user (null if all gaps are null).

    The span is taken from the timeline rather than summed again, so it exactly equals the last
    order's day and their difference is zero, with no floating-point error.
    """
    has_gap = count("days_since_prior_order") > 0
    return (
        timeline.filter(is_prior())
        .groupBy("user_id")
        .agg(
            count("*").alias("uf_num_orders"),
            when(has_gap, F.max("days_since_first_order")).alias(
                "uf_days_bw_first_last_order"
            ),
        )
    )


def compute_prior_totals(orders: DataFrame) -> DataFrame:
    """Aggregate prior orders into a single row of user, order and repeat order counts."""
    user_counts = (
        orders.filter(is_prior())
        .groupBy("user_id")
        .agg(
            count("*").alias("placed"),
            count_if(col("order_number") > 1).alias("repeats"),
        )
    )
    return user_counts.agg(
        count("*").alias("num_users_tot"),
        sum_or_zero("placed").alias("num_orders_tot"),
        sum_or_zero("repeats").alias("num_reorder_tot"),
    )


def compute_train_totals(train_lines: DataFrame) -> DataFrame:
    """Return a single row with the train basket line count and the share flagged as reorders."""
    return train_lines.agg(
        count("*").alias("train_lines"), avg("reordered").alias("reorder_share")
    )


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's prior orders and the days they span (null if all gaps are null)."""
    return (
        Tables(spark, data_dir)
        .orders.filter(is_prior())
        .groupBy("user_id")
        .agg(
            count("*").alias("num_orders"),
            F.sum("days_since_prior_order").alias("days_bw_first_last_order"),
        )
    )


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prior order with the days elapsed since its user's first order."""
    timeline = build_prior_timeline(Tables(spark, data_dir).orders)
    return timeline.select(
        "order_id", "user_id", "order_number", "days_since_first_order"
    )


def history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product feature denominators and the reorder share used to adjust recall."""
    tables = Tables(spark, data_dir)
    train_totals = compute_train_totals(tables.train_lines)
    train_subquery = train_totals.select(struct(*train_totals.columns)).scalar()
    prior_totals = compute_prior_totals(tables.orders)
    return prior_totals.withColumn("train", train_subquery).select(
        *prior_totals.columns, "train.*"
    )
