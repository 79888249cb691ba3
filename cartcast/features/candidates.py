"""Build the model table: one row per held-out order and product its user previously purchased."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from cartcast.features.columns import MODEL_TABLE_SCHEMA
from cartcast.features.history import (
    build_product_features,
    build_history_features,
    build_user_histories,
)
from cartcast.functions.eval_sets import is_held_out, is_train
from cartcast.operators.joins import broadcast_if_small, fan_out_join, shuffle_join
from cartcast.settings import BROADCAST_ROWS, MODEL_TABLE_DIR, TASK_ROWS
from cartcast.sources.tables import Tables, table_path, write_parquet, write_table
from cartcast.workspace import materialize, output_folder, scratch_path, scratch_scope

MODEL_TABLE = "model_table"
# Schema metadata key that records the location of a saved model table's source tables.
_SOURCE = "built_from"
_ORDER_COLUMNS = ("order_id", "eval_set", "order_number", "days_since_prior_order")
_POPULARITY_COLUMNS = ("product_id", "lines", "reordered_lines")


class Features(NamedTuple):
    """History features (one row per user and product) and the model table built from them."""

    history: DataFrame
    model_rows: DataFrame


def join_upcoming_orders(history: DataFrame, upcoming_orders: DataFrame) -> DataFrame:
    """Join each order to its user's history and add product recency features."""
    return _with_recency(fan_out_join(history, upcoming_orders, "user_id", "order_id"))


def _with_recency(candidates: DataFrame) -> DataFrame:
    days_since_purchase = col("uf_days_bw_first_last_order") - col("upf_last_order_day")
    return candidates.withColumns(
        {
            "upf_days_since_last_order": days_since_purchase
            + col("days_since_prior_order"),
            "upf_orders_since_last_order": col("order_number")
            - col("upf_last_order_number"),
        }
    )


def get_held_out_orders(
    orders: DataFrame, train_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return train and test orders with ``basket``, the catalogue products in their train lines.

    The array is bounded by the catalogue size. Attaching it to the order allows candidates to be
    labelled without another shuffle by order and product.
    """
    baskets = (
        train_lines.join(products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("basket"))
    )
    return shuffle_join(orders.filter(is_held_out()), baskets, "order_id", "left")


def with_labels(candidates: DataFrame) -> DataFrame:
    """Replace ``basket`` with ``reordered``: 1 or 0 for train orders, null for test orders."""
    is_in_basket = coalesce(array_contains("basket", col("product_id")), lit(False))
    label = when(is_train(), is_in_basket.cast("long"))
    return candidates.withColumn("reordered", label).drop("basket")


def build_model_rows(history: DataFrame, held_out_orders: DataFrame) -> DataFrame:
    """Build model table rows for the given held-out orders from history features."""
    return with_labels(join_upcoming_orders(history, held_out_orders)).select(
        *MODEL_TABLE_SCHEMA.names
    )


def build_features(
    orders: DataFrame,
    prior_lines: DataFrame,
    products: DataFrame,
    held_out_orders: DataFrame,
) -> Features:
    """Materialize user histories once and derive both tables from them without a shuffle."""
    joined_histories = _join_histories_to_held_out(
        orders, prior_lines, products, held_out_orders
    )
    # Sort by eval_set so that a filter on train or test can skip the other set's Parquet pages.
    purchase_summary = materialize(
        joined_histories.sortWithinPartitions("eval_set"), "purchase-summary"
    )
    deduped_histories = _deduplicate_histories(purchase_summary)
    product_features = broadcast_if_small(
        build_product_features(deduped_histories, orders), products.count()
    )
    return Features(
        build_history_features(deduped_histories, product_features),
        _build_candidates(purchase_summary, product_features),
    )


def _join_histories_to_held_out(
    orders: DataFrame,
    prior_lines: DataFrame,
    products: DataFrame,
    held_out_orders: DataFrame,
) -> DataFrame:
    """Left join user histories to held-out orders while they are still partitioned by user.

    A user's history is duplicated for each of their held-out orders, numbered by ``copy_no``.
    """
    copy_no = row_number().over(Window.partitionBy("user_id").orderBy("order_id"))
    upcoming_orders = held_out_orders.select(
        "user_id", *_ORDER_COLUMNS, "basket", copy_no.alias("copy_no")
    )
    histories = build_user_histories(orders, prior_lines, products)
    return with_labels(
        fan_out_join(histories, upcoming_orders, "user_id", "copy_no", "left")
    )


def _deduplicate_histories(joined_histories: DataFrame) -> DataFrame:
    """Keep one copy of each user's history to avoid double counting in product features."""
    return joined_histories.filter(zeroifnull("copy_no") <= 1)


def _build_candidates(
    purchase_summary: DataFrame, product_features: DataFrame
) -> DataFrame:
    candidates = build_history_features(
        purchase_summary.filter(isnotnull("copy_no")),
        product_features,
        *_ORDER_COLUMNS,
        "reordered",
    )
    return _with_recency(candidates).select(*MODEL_TABLE_SCHEMA.names)


def build_model_table(tables: Tables) -> DataFrame:
    """Build each candidate's features and label. Only the label depends on the train baskets."""
    held_out_orders = get_held_out_orders(
        tables.orders, tables.train_lines, tables.products
    )
    return build_features(
        tables.orders, tables.prior_lines, tables.products, held_out_orders
    ).model_rows


def read_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the model table that an earlier job wrote to ``folder``."""
    return spark.read.schema(MODEL_TABLE_SCHEMA).parquet(
        table_path(folder, MODEL_TABLE)
    )


def read_reusable_model_table(tables: Tables) -> DataFrame | None:
    """Read the model table configured for reuse in the session, or return None if unset.

    Raises ``ValueError`` if it was built from different source tables.
    """
    spark = tables.spark
    folder = tables.spark.conf.get(MODEL_TABLE_DIR, None)
    if not folder:
        return None
    stored_schema = spark.read.parquet(table_path(folder, MODEL_TABLE)).schema
    source = stored_schema["user_id"].metadata.get(_SOURCE)
    if source != tables.location:
        raise ValueError(
            f"The model table in {folder} is of {source}, not of {tables.location}."
        )
    return read_model_table(spark, folder)


def model_rows(tables: Tables) -> DataFrame:
    """Reuse or build the model table, for callers that read it only once."""
    existing_table = read_reusable_model_table(tables)
    return build_model_table(tables) if existing_table is None else existing_table


def materialize_model_rows(
    tables: Tables, eval_sets: Sequence[str] = ("train", "test")
) -> DataFrame:
    """Return model table rows backed by storage, for callers that read them repeatedly."""
    spark = tables.spark
    eval_set_filter = col("eval_set").isin(*eval_sets)
    existing_table = read_reusable_model_table(tables)
    if existing_table is not None:
        return existing_table.filter(eval_set_filter)
    is_large = tables.prior_lines.count() > TASK_ROWS.of(spark)
    if is_large and tables.products.count() <= BROADCAST_ROWS.of(spark):
        return _derive_rows_from_histories(tables, eval_set_filter)
    path = scratch_path(spark, "model-rows")
    with scratch_scope(spark):
        return write_parquet(build_model_table(tables).filter(eval_set_filter), path)


def _derive_rows_from_histories(tables: Tables, eval_set_filter: Column) -> DataFrame:
    """Derive model table rows lazily from materialized histories.

    Recomputing the rows on each read is cheaper than writing a copy.
    """
    held_out_orders = get_held_out_orders(
        tables.orders.filter(eval_set_filter), tables.train_lines, tables.products
    )
    joined_histories = _join_histories_to_held_out(
        tables.orders, tables.prior_lines, tables.products, held_out_orders
    )
    # Users outside the selected eval sets only contribute to product features. Null out their
    # other columns, since nulls are very cheap to write.
    detail_cols = joined_histories.drop(*_POPULARITY_COLUMNS).columns
    masked_cols = {name: when(isnotnull("copy_no"), col(name)) for name in detail_cols}
    purchase_summary = materialize(
        joined_histories.withColumns(masked_cols), "purchase-summary", "eval_set"
    )
    product_features = materialize(
        build_product_features(_deduplicate_histories(purchase_summary), tables.orders),
        "popularity",
    )
    return _build_candidates(
        purchase_summary.filter(eval_set_filter), broadcast(product_features)
    )


def stored_train_rows(tables: Tables) -> DataFrame:
    return materialize_model_rows(tables, ["train"])


def model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model table, overwrite any existing output and return the written table."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    with scratch_scope(spark):
        df = build_model_table(tables).withMetadata(
            "user_id", {_SOURCE: tables.location}
        )
        write_table(df, folder, MODEL_TABLE)
    return read_model_table(spark, folder)
