"""Incrementally update per-user order timelines, handling out-of-order arrivals."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.features.orders import with_timeline_columns
from cartcast.functions.eval_sets import is_prior
from cartcast.sources import schemas
from cartcast.sources.keyed_table import KeyedTable
from cartcast.streaming.runner import Pace, is_batch_applied, read_stream, run_stream
from cartcast.workspace import materialize, output_folder

_ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "days_since_prior_order",
]
_TIMELINE_KEY = ["user_id", "order_id"]
_POSITION_COLUMNS = ["history_position", "days_since_first_order"]
_TIMELINE_SCHEMA = (
    "order_id long, user_id long, eval_set string, order_number long, "
    "days_since_prior_order double, history_position long, days_since_first_order double"
)


def timeline_changes(timeline: KeyedTable, new_orders: DataFrame) -> DataFrame:
    """Return timeline rows for new orders and for existing orders whose position has changed."""
    existing = materialize(
        timeline.lookup(new_orders, on=["user_id"]), "affected-orders"
    )
    recomputed = with_timeline_columns(
        existing.select(*_ORDER_COLUMNS).union(new_orders.select(*_ORDER_COLUMNS))
    )
    return recomputed.join(existing, ["order_id", *_POSITION_COLUMNS], "left_anti")


def stream_order_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the timeline table, correcting later orders when an earlier one arrives late."""
    folder = output_folder(spark, output_dir)
    timeline = KeyedTable(
        spark, f"{folder}/order_timeline", _TIMELINE_SCHEMA, _TIMELINE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(timeline, batch_id):
            timeline.upsert(timeline_changes(timeline, batch_df), version=batch_id)

    orders = read_stream(spark, data_dir, schemas.ORDERS, pace).filter(is_prior())
    run_stream(
        orders.select(*_ORDER_COLUMNS),
        f"{folder}/checkpoints/order_timeline",
        process_batch,
        pace,
    )
    return timeline.read().select(
        "order_id", "user_id", "order_number", *_POSITION_COLUMNS
    )
