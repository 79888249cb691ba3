"""Streaming basket predictions for incoming test orders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, zeroifnull
from pyspark.sql.types import StructType

from cartcast.features.candidates import (
    join_upcoming_orders,
    build_features,
    get_held_out_orders,
    build_model_rows,
)
from cartcast.features.columns import MODEL_TABLE_SCHEMA
from cartcast.functions.eval_sets import is_test
from cartcast.models.baskets import SERVING_CUTOFF, chosen_products
from cartcast.models.reorder_model import ReorderModel, fit_final_model
from cartcast.models.scoring import model_path
from cartcast.settings import BROADCAST_ROWS
from cartcast.sources import schemas
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.tables import Tables
from cartcast.streaming.runner import (
    Pace,
    append_batch,
    read_appended,
    read_stream,
    run_stream,
)
from cartcast.workspace import materialize, output_folder, scratch_scope

HISTORY_FEATURES = "history_features"
LIVE_PREDICTIONS = "live_predictions"
_ORDER_COLUMNS = (
    "order_id",
    "eval_set",
    "reordered",
    "upf_days_since_last_order",
    "upf_orders_since_last_order",
)
_HISTORY_KEY = ("user_id", "product_id")
_HISTORY_SCHEMA = StructType(
    [field for field in MODEL_TABLE_SCHEMA if field.name not in _ORDER_COLUMNS]
)
_PREDICTION_SCHEMA = "order_id long, user_id long, candidates long, products string"


def prepare_serving(spark: SparkSession, data_dir: str, folder: str) -> KeyedTable:
    """Build and save the history features and final model if missing. Return the feature table."""
    tables = Tables(spark, data_dir)
    history = KeyedTable(
        spark, f"{folder}/{HISTORY_FEATURES}", _HISTORY_SCHEMA, _HISTORY_KEY
    )
    has_model = ReorderModel.is_saved(spark, model_path(folder))
    if has_model and history.version >= 0:
        return history
    with scratch_scope(spark):
        held_out = get_held_out_orders(
            tables.orders, tables.train_lines, tables.products
        )
        if history.version < 0:
            features = build_features(
                tables.orders, tables.prior_lines, tables.products, held_out
            )
            history.replace(features.history)
            model_df = features.model_rows
        else:
            model_df = build_model_rows(history.read(), held_out)
        if not has_model:
            fit_final_model(materialize(model_df, "model-rows")).save(
                spark, model_path(folder)
            )
    return history


def predict_orders(
    orders: DataFrame, history: KeyedTable, model: ReorderModel, cutoff: int
) -> DataFrame:
    """Predict a basket for each of the materialized ``orders``, even for users with no history.

    A batch too large to broadcast would shuffle the entire history table, so it is hash-partitioned
    by user into chunks. Chunks are scored sequentially, each reading only its own buckets.
    """
    broadcast_limit = BROADCAST_ROWS.of(orders.sparkSession)
    num_chunks = (
        1 << (orders.count() // broadcast_limit).bit_length() if broadcast_limit else 1
    )
    if num_chunks == 1:
        return _predict_chunk(orders, history, model, cutoff)
    chunk_id = pmod(F.hash("user_id"), lit(num_chunks))
    baskets = [
        materialize(
            _predict_chunk(orders.filter(chunk_id == i), history, model, cutoff),
            "baskets",
        )
        for i in range(num_chunks)
    ]
    return reduce(DataFrame.union, baskets)


def _predict_chunk(
    orders: DataFrame, history: KeyedTable, model: ReorderModel, cutoff: int
) -> DataFrame:
    candidates = join_upcoming_orders(history.lookup(orders, on=["user_id"]), orders)
    baskets = (
        model.score(candidates)
        .groupBy("order_id")
        .agg(count("*").alias("candidates"), chosen_products("probability", cutoff))
    )
    return orders.join(baskets, "order_id", "left").select(
        "order_id", "user_id", zeroifnull("candidates").alias("candidates"), "products"
    )


def stream_basket_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    cutoff: int = SERVING_CUTOFF,
) -> DataFrame:
    """Append a predicted basket for each new test order, using the saved features and model."""
    folder = output_folder(spark, output_dir)
    history = prepare_serving(spark, data_dir, folder)
    model = ReorderModel.load(spark, model_path(folder))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        baskets = predict_orders(batch_df, history, model, cutoff)
        append_batch(baskets, folder, LIVE_PREDICTIONS, batch_id)

    test_orders = read_stream(spark, data_dir, schemas.ORDERS, pace).filter(is_test())
    run_stream(
        test_orders, f"{folder}/checkpoints/{LIVE_PREDICTIONS}", process_batch, pace
    )
    return read_appended(spark, folder, LIVE_PREDICTIONS, _PREDICTION_SCHEMA)
