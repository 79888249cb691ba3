"""Assemble baskets from a stream of orders and a stream of order lines.

A stream-stream join without a time bound would keep every row of both streams in state
indefinitely. Instead, both streams are upserted into a table with one row per order. That row
buffers lines until the order header arrives, and late-arriving lines update it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.functions.eval_sets import is_prior
from cartcast.sources import schemas
from cartcast.sources.keyed_table import KeyedTable
from cartcast.streaming.runner import Pace, is_batch_applied, read_stream, run_stream
from cartcast.workspace import output_folder

_HEADER_COLUMNS = ["order_id", "user_id", "order_number"]
_BASKET_SCHEMA = (
    "order_id long, user_id long, order_number long, num_lines long, "
    "items array<struct<add_to_cart_order: long, product_id: long>>"
)


def assemble_baskets(headers_and_lines: DataFrame) -> DataFrame:
    """Aggregate order headers and lines into one basket per order.

    Lines are aggregated by product first, so each product appears once in ``items``.
    """
    common_aggs = [
        F.max("user_id").alias("user_id"),
        F.max("order_number").alias("order_number"),
        sum_or_zero("num_lines").alias("num_lines"),
    ]
    item = when(isnotnull("product_id"), struct("add_to_cart_order", "product_id"))
    return (
        headers_and_lines.groupBy("order_id", "product_id")
        .agg(*common_aggs, F.min("add_to_cart_order").alias("add_to_cart_order"))
        .groupBy("order_id")
        .agg(*common_aggs, sort_array(collect_list(item)).alias("items"))
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per item. Only a basket's first item keeps ``num_lines``."""
    exploded = baskets.select("*", posexplode_outer("items").alias("place", "item"))
    line_count = when(col("place") == 0, col("num_lines"))
    return exploded.select(*_HEADER_COLUMNS, line_count.alias("num_lines"), "item.*")


def stream_basket_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge streamed prior orders and their lines into baskets, with products in cart order."""
    folder = output_folder(spark, output_dir)
    baskets = KeyedTable(spark, f"{folder}/baskets", _BASKET_SCHEMA, ["order_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(baskets, batch_id):
            existing_df = explode_baskets(baskets.lookup(batch_df))
            baskets.upsert(
                assemble_baskets(batch_df.unionByName(existing_df)), version=batch_id
            )

    headers = (
        read_stream(spark, data_dir, schemas.ORDERS, pace)
        .filter(is_prior())
        .select(*_HEADER_COLUMNS)
    )
    lines = read_stream(spark, data_dir, schemas.PRIOR_LINES, pace).select(
        "order_id", "product_id", "add_to_cart_order", lit(1).alias("num_lines")
    )
    stream_df = headers.unionByName(lines, allowMissingColumns=True)
    run_stream(stream_df, f"{folder}/checkpoints/baskets", process_batch, pace)
    complete_df = baskets.read().filter(isnotnull("user_id") & (col("num_lines") > 0))
    return complete_df.select(
        *_HEADER_COLUMNS, "num_lines", col("items.product_id").alias("product_ids")
    )
