"""Reorder rates broken down by order attributes and cart position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cartcast.features.purchases import get_prior_purchases
from cartcast.sources.tables import Tables


def _factor_struct(name: str) -> Column:
    return struct(lit(name).alias("factor"), floor(name).alias("factor_value"))


def compute_rates_by_factor(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Compute the line count, order count and reorder rate for each value of five factors.

    First orders cannot contain reorders and are excluded. Lines are pre-aggregated by order and
    cart position, with a rollup row per order (null position), so a plain row count gives the
    number of distinct orders.
    """
    position_with_rollup = explode(array("add_to_cart_order", lit(None)))
    line_counts = (
        prior_lines.withColumn("add_to_cart_order", position_with_rollup)
        .groupBy("order_id", "add_to_cart_order")
        .agg(count("*").alias("lines"), F.sum("reordered").alias("reorders"))
    )
    order_factors = (
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
        "order_number",
    )
    factors = when(
        isnull("add_to_cart_order"), array(*map(_factor_struct, order_factors))
    ).otherwise(array(_factor_struct("add_to_cart_order")))
    return (
        get_prior_purchases(orders.filter(col("order_number") > 1), line_counts)
        .select(inline(factors), "lines", "reorders")
        .groupBy("factor", "factor_value")
        .agg(
            F.sum("lines").alias("num_lines"),
            count("*").alias("num_orders"),
            (F.sum("reorders") / F.sum("lines")).alias("reorder_rate"),
        )
    )


def reorder_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the reorder rate down by weekday, hour, order gap, order number and cart position."""
    tables = Tables(spark, data_dir)
    return compute_rates_by_factor(tables.orders, tables.prior_lines)
