"""Repeat purchase analysis: intervals, survival curves, streaks and due dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    log1p,
    try_divide,
    when,
)

from cartcast.features.orders import build_prior_timeline, compute_user_spans
from cartcast.features.purchases import (
    get_distinct_basket_products,
    get_prior_purchases,
    with_categories,
)
from cartcast.features.sequences import (
    PURCHASE_SORT_KEYS,
    USER_PRODUCT_KEYS,
    build_purchase_timeline,
    with_purchase_number,
)
from cartcast.functions.arithmetic import sum_or_zero
from cartcast.operators.histograms import with_cumulative_counts
from cartcast.operators.joins import shuffle_join
from cartcast.operators.sequences import with_previous, with_running_totals
from cartcast.operators.top_k import top_k
from cartcast.sources.tables import Tables

MIN_HABIT_PURCHASES = 3
LAPSE_INTERVALS = 3


def summarize_repurchase_intervals(purchases: DataFrame) -> DataFrame:
    """Compute each product's mean, median and 90th percentile of days between a user's purchases.

    The percentiles are exact. They are computed from a histogram of the intervals, so even for a
    very popular product the cost is bounded by the number of distinct interval lengths.
    """
    day_col = "days_since_first_order"
    lagged_purchases = with_previous(
        with_purchase_number(purchases),
        USER_PRODUCT_KEYS,
        PURCHASE_SORT_KEYS,
        day_col,
        "day_before",
    )
    histogram = (
        lagged_purchases.filter(col("purchase_no") > 1)
        .groupBy("product_id", (col(day_col) - col("day_before")).alias("days"))
        .agg(
            count("*").alias("intervals"),
            count_if(col("purchase_no") == 2).alias("users"),
        )
    )

    def compute_decile(decile: int) -> Column:
        meets_threshold = 10 * col("intervals_so_far") >= decile * col(
            "intervals_in_all"
        )
        return F.min(when(meets_threshold, col("days")))

    return (
        with_cumulative_counts(histogram, "product_id", "days", ["intervals"])
        .groupBy("product_id")
        .agg(
            F.sum("intervals").alias("num_intervals"),
            F.sum("users").alias("num_users"),
            (F.sum(col("days") * col("intervals")) / F.sum("intervals")).alias(
                "mean_days"
            ),
            compute_decile(5).alias("median_days"),
            compute_decile(9).alias("p90_days"),
        )
    )


def compute_survival_curves(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each department's Kaplan-Meier curve of orders between first and second purchase.

    User-product pairs with no second purchase are right-censored at the user's last prior order.
    """
    first_two_purchases = top_k(
        purchases, USER_PRODUCT_KEYS, PURCHASE_SORT_KEYS, 2, "purchase_no"
    )
    second_position = when(col("purchase_no") == 2, col("history_position"))
    observations = first_two_purchases.groupBy(*USER_PRODUCT_KEYS).agg(
        F.min("history_position").alias("tried_at"),
        F.max(second_position).alias("repeated_at"),
        F.max("last_position").alias("last_position"),
    )
    duration = coalesce("repeated_at", "last_position") - col("tried_at")
    histogram = (
        with_categories(observations, products)
        .filter(duration > 0)
        .groupBy("department_id", duration.alias("orders_waited"))
        .agg(count("*").alias("ended"), count("repeated_at").alias("repurchased"))
    )
    at_risk = col("ended_in_all") - col("ended_so_far") + col("ended")
    event_table = with_cumulative_counts(
        histogram, "department_id", "orders_waited", ["ended"]
    )

    # Compute the cumulative product as a running sum of logs. A factor of 0 empties the risk set,
    # so it can only occur at a department's last step.
    has_survivors = col("repurchased") < at_risk
    log_factor = when(has_survivors, log1p(-col("repurchased") / at_risk)).otherwise(
        0.0
    )
    curves = with_running_totals(
        event_table, ["department_id"], ["orders_waited"], {"log_survival": log_factor}
    )
    return curves.select(
        "department_id",
        "orders_waited",
        at_risk.alias("at_risk"),
        "repurchased",
        when(has_survivors, exp("log_survival")).otherwise(0.0).alias("survival"),
    )


def summarize_streaks(purchases: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive orders containing each product."""
    # Gaps and islands: the number of earlier orders without the product is constant in a streak.
    streak_id = col("history_position") - col("purchase_no")
    orders_after = col("last_position") - col("history_position")
    streaks = (
        with_purchase_number(purchases)
        .groupBy(*USER_PRODUCT_KEYS, streak_id.alias("orders_without"))
        .agg(count("*").alias("length"), F.min(orders_after).alias("orders_after"))
    )
    return streaks.groupBy(*USER_PRODUCT_KEYS).agg(
        count("*").alias("num_streaks"),
        F.max("length").alias("longest_streak"),
        sum_or_zero(when(col("orders_after") == 0, col("length"))).alias(
            "current_streak"
        ),
        F.min("orders_after").alias("orders_missed"),
    )


def estimate_due_dates(timeline: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Estimate when each recurring purchase is next due, in days after the user's last prior order.

    A purchase is recurring if it appears in at least ``MIN_HABIT_PURCHASES`` orders, not all on
    the same day. It is ``upcoming`` until its mean interval has elapsed, then ``overdue``, and
    ``lapsed`` once ``LAPSE_INTERVALS`` intervals have elapsed.
    """
    day_col = "days_since_first_order"
    purchase_count = count("*")
    recurring_purchases = (
        get_prior_purchases(timeline, get_distinct_basket_products(prior_lines))
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            purchase_count.alias("times_bought"),
            try_divide(F.max(day_col) - F.min(day_col), purchase_count - 1).alias(
                "usual_days"
            ),
            F.max(day_col).alias("last_day"),
        )
        .filter((col("times_bought") >= MIN_HABIT_PURCHASES) & (col("usual_days") > 0))
    )
    mean_interval = col("usual_days")
    elapsed_days = col("uf_days_bw_first_last_order") - col("last_day")
    status = when(elapsed_days < mean_interval, "upcoming").when(
        elapsed_days < LAPSE_INTERVALS * mean_interval, "overdue"
    )
    return shuffle_join(
        recurring_purchases, compute_user_spans(timeline), "user_id"
    ).select(
        *USER_PRODUCT_KEYS,
        "times_bought",
        "usual_days",
        (mean_interval - elapsed_days).alias("due_in_days"),
        status.otherwise("lapsed").alias("status"),
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between repeat purchases of each product."""
    tables = Tables(spark, data_dir)
    return summarize_repurchase_intervals(
        build_purchase_timeline(tables.orders, tables.prior_lines)
    )


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per department, the share of first purchases not yet repeated after n orders."""
    tables = Tables(spark, data_dir)
    return compute_survival_curves(
        build_purchase_timeline(tables.orders, tables.prior_lines), tables.products
    )


def purchase_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase streaks per user and product to distinguish active from lapsed buyers."""
    tables = Tables(spark, data_dir)
    return summarize_streaks(build_purchase_timeline(tables.orders, tables.prior_lines))


def reorder_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each recurring purchase is due from the user's mean repurchase interval."""
    tables = Tables(spark, data_dir)
    return estimate_due_dates(build_prior_timeline(tables.orders), tables.prior_lines)
