"""Incrementally update purchase counts from a stream of order lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from cartcast.features.purchases import (
    get_prior_purchases,
    compute_purchase_volumes,
    with_categories,
)
from cartcast.sources import schemas
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import Tables
from cartcast.streaming.order_lookup import OrderLookup
from cartcast.streaming.runner import (
    Pace,
    upsert_totals,
    is_batch_applied,
    read_stream,
    run_stream,
)
from cartcast.workspace import materialize, output_folder

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_LINE_COLUMNS = schemas.TYPED_TABLES[schemas.PRIOR_LINES].names
_PRODUCT_COMBINERS = dict.fromkeys(("num_lines", "num_reorders", "num_users"), F.sum)
_USER_PRODUCT_COMBINERS = {
    "num_lines": F.sum,
    "num_reorders": F.sum,
    "first_order_number": F.min,
    "last_order_number": F.max,
    "cart_order_sum": F.sum,
}


def _counts_table(
    spark: SparkSession, path: str, keys: list[str], metrics: Iterable[str] = ()
) -> KeyedTable:
    return KeyedTable(
        spark, path, ", ".join(f"{name} long" for name in (*keys, *metrics)), keys
    )


def stream_product_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain line, reorder and exact distinct buyer counts for each product in the catalog."""
    tables = Tables(spark, data_dir)
    order_lookup = OrderLookup(tables)
    folder = output_folder(spark, output_dir)
    counts = _counts_table(
        spark, f"{folder}/product_counts", ["product_id"], _PRODUCT_COMBINERS
    )
    buyers = _counts_table(spark, f"{folder}/product_buyers", _USER_PRODUCT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(buyers, batch_id):
            return
        volumes = compute_purchase_volumes(order_lookup.orders_for(batch_df), batch_df)
        volumes = materialize(volumes, "batch-volumes")
        known_buyers = buyers.lookup(volumes).withColumn("is_known", lit(True))
        flagged_volumes = volumes.join(known_buyers, _USER_PRODUCT_KEY, "left")
        totals = flagged_volumes.groupBy("product_id").agg(
            F.sum("lines").alias("num_lines"),
            F.sum("reordered_lines").alias("num_reorders"),
            count_if(isnull("is_known")).alias("num_users"),
        )
        # Upsert buyers last so that replaying a partially applied batch still treats them as new.
        upsert_totals(counts, totals, _PRODUCT_COMBINERS, batch_id)
        buyers.upsert(flagged_volumes.filter(isnull("is_known")), version=batch_id)

    stream_df = read_stream(spark, data_dir, schemas.PRIOR_LINES, pace).drop(
        "add_to_cart_order"
    )
    run_stream(stream_df, f"{folder}/checkpoints/product_counts", process_batch, pace)
    return with_categories(counts.read(), tables.products).select(
        "product_id", "aisle_id", "department_id", *_PRODUCT_COMBINERS
    )


def stream_user_product_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain purchase counts per user and product, deduplicating redelivered lines.

    Previously seen lines are tracked in a table. A streaming ``dropDuplicates`` would keep them
    all in state indefinitely and shuffle every duplicate of a line to the same task.
    """
    order_lookup = OrderLookup(Tables(spark, data_dir))
    folder = output_folder(spark, output_dir)
    state = _counts_table(
        spark,
        f"{folder}/user_product_state",
        _USER_PRODUCT_KEY,
        _USER_PRODUCT_COMBINERS,
    )
    seen_lines = _counts_table(spark, f"{folder}/seen_lines", _LINE_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(seen_lines, batch_id):
            return
        deduped = batch_df.distinct().join(
            seen_lines.lookup(batch_df), _LINE_COLUMNS, "left_anti"
        )
        new_lines = materialize(deduped, "unseen-lines")
        purchases = get_prior_purchases(order_lookup.orders_for(new_lines), new_lines)
        totals = purchases.groupBy(*_USER_PRODUCT_KEY).agg(
            count("*").alias("num_lines"),
            F.sum("reordered").alias("num_reorders"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("last_order_number"),
            F.sum("add_to_cart_order").alias("cart_order_sum"),
        )
        # Upsert lines last so that replaying a partially applied batch still treats them as new.
        upsert_totals(state, totals, _USER_PRODUCT_COMBINERS, batch_id)
        seen_lines.upsert(new_lines, version=batch_id)

    stream_df = read_stream(spark, data_dir, schemas.PRIOR_LINES, pace)
    run_stream(
        stream_df, f"{folder}/checkpoints/user_product_state", process_batch, pace
    )
    avg_cart_order = col("cart_order_sum") / col("num_lines")
    return (
        state.read().withColumn("avg_cart_order", avg_cart_order).drop("cart_order_sum")
    )
