"""Aggregate basket lines to one row per user and product.

This is the only step that scans every basket line. User, product and user-product features
are all derived from its much smaller result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when
from pyspark.sql.types import StructType

from cartcast.features.orders import build_prior_timeline
from cartcast.functions.eval_sets import is_prior
from cartcast.operators.joins import broadcast_if_small, shuffle_join
from cartcast.operators.spreading import (
    skew_sample,
    repartition_groups,
    find_skewed_keys,
    task_count_for_rows,
)
from cartcast.settings import TASK_ROWS
from cartcast.sources.tables import Tables

STATS_SCHEMA = (
    StructType()
    .add("user_id", "long")
    .add("product_id", "long")
    .add("num_orders", "long")
    .add("num_reorders", "long")
    .add("first_order_number", "long")
    .add("first_order_day", "double")
    .add("last_order_number", "long")
    .add("last_order_day", "double")
    .add("avg_cart_order", "double")
)


def partition_by_order(stored_lines: DataFrame) -> DataFrame:
    """Split basket lines into partitions of bounded size for grouping or joining by order."""
    return repartition_groups(stored_lines, "order_id", "product_id")


def get_distinct_basket_products(lines: DataFrame) -> DataFrame:
    """Deduplicate basket lines to distinct ``(order_id, product_id)`` pairs."""
    return lines.select("order_id", "product_id").distinct()


def compute_basket_sizes(lines: DataFrame) -> DataFrame:
    """Count the distinct products in each non-empty order."""
    return lines.groupBy("order_id").agg(
        count_distinct("product_id").alias("basket_size")
    )


def get_prior_purchases(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Join basket lines to prior orders on ``order_id``."""
    return shuffle_join(prior_lines, orders.filter(is_prior()), "order_id")


def with_categories(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add aisle and department ids, dropping products that are missing from the catalogue."""
    return df.join(
        products.select("product_id", "aisle_id", "department_id"), "product_id"
    )


def _volume_aggregates() -> list[Column]:
    """Return line count aggregates over all of a user's orders, regardless of ``eval_set``."""
    return [
        count("*").alias("lines"),
        F.sum("reordered").alias("reordered_lines"),
        count_if(col("order_number") > 1).alias("lines_after_first_order"),
    ]


def _stat_aggregates() -> list[Column]:
    """Return aggregates for the non-key columns of ``STATS_SCHEMA``, over prior orders only."""

    def null_unless_prior(name: str) -> Column:
        return when(is_prior(), col(name))

    order_number = null_unless_prior("order_number")
    order_day = null_unless_prior("days_since_first_order")
    return [
        count_if(is_prior()).alias("num_orders"),
        F.sum(null_unless_prior("reordered")).alias("num_reorders"),
        F.min(order_number).alias("first_order_number"),
        F.min(order_day).alias("first_order_day"),
        F.max(order_number).alias("last_order_number"),
        F.max(order_day).alias("last_order_day"),
        avg(null_unless_prior("add_to_cart_order")).alias("avg_cart_order"),
    ]


def _aggregate_by_user_product(
    orders: DataFrame, prior_lines: DataFrame, aggregates: list[Column]
) -> DataFrame:
    """Aggregate lines by user and product, first repartitioning large, unskewed inputs by user.

    After the join on ``order_id``, a user's purchases of a product are in different partitions.
    Map-side partial aggregation would emit nearly as many rows as its input, and much wider ones.
    It only helps when a skewed user has enough rows to fill a task.
    """
    lines = shuffle_join(prior_lines, orders, "order_id")
    line_count = prior_lines.count()
    if line_count > TASK_ROWS.of(lines.sparkSession):
        sampled_lines = skew_sample(prior_lines, "order_id")
        sampled_purchases = orders.join(
            broadcast_if_small(sampled_lines, sampled_lines.count()), "order_id"
        )
        if not find_skewed_keys(sampled_purchases, "user_id"):
            # Round up to a power of two so that partitions align with tables bucketed by user.
            num_partitions = (
                1
                << (
                    task_count_for_rows(lines.sparkSession, line_count) - 1
                ).bit_length()
            )
            lines = lines.repartition(num_partitions, "user_id")
    return lines.groupBy("user_id", "product_id").agg(*aggregates)


def compute_purchase_volumes(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Compute the user-product line counts used to build user and product features."""
    return _aggregate_by_user_product(orders, prior_lines, _volume_aggregates())


def compute_purchase_stats(timeline: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Compute user-product frequency, timing and cart position, without deduplicating lines."""
    return _aggregate_by_user_product(
        timeline.filter(is_prior()), prior_lines, _stat_aggregates()
    )


def summarize_purchases(timeline: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Compute volumes and statistics in one pass; ``num_orders`` is 0 without a prior purchase."""
    return _aggregate_by_user_product(
        timeline, prior_lines, _volume_aggregates() + _stat_aggregates()
    )


def user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prior purchases per user and product, including uncatalogued products."""
    tables = Tables(spark, data_dir)
    return compute_purchase_stats(
        build_prior_timeline(tables.orders), tables.prior_lines
    )
