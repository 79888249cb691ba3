"""Predict the timing and basket size of a user's next order.

Both models are ridge regressions on a few aggregates of the user's prior orders. Short histories
are noisy, so the aggregates are weighted by history length, and the regression learns how much to
shrink towards the population mean.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from cartcast.features.orders import HISTORY_SORT_KEYS
from cartcast.features.purchases import compute_basket_sizes, partition_by_order
from cartcast.functions.arithmetic import clamp
from cartcast.functions.eval_sets import is_held_out, is_prior, is_test, is_train
from cartcast.models.splits import FIT, user_split
from cartcast.operators.joins import fan_out_join, shuffle_join
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize

MAX_GAP_DAYS = 30.0
_RIDGE_PENALTY = 0.01


def _user_history_stats(prior_orders: DataFrame, value: Column) -> DataFrame:
    """Return the count, mean and latest of each user's non-null values across prior orders."""
    sort_key = when(value.isNotNull(), struct(*HISTORY_SORT_KEYS))
    return prior_orders.groupBy("user_id").agg(
        count(value).alias("observed"),
        avg(value).alias("usual"),
        max_by(value, sort_key).alias("latest"),
    )


def _history_features() -> list[Column]:
    shrinkage = 1 / (col("observed") + 1)
    return [
        col("usual"),
        col("latest") - col("usual"),
        shrinkage,
        shrinkage * col("usual"),
    ]


def _fit_and_predict(
    df: DataFrame, features: Sequence[Column], label_col: str, train_filter: Column
) -> DataFrame:
    """Add ``prediction`` to all rows, using the user's mean if there is no training data."""
    feature_array = array(
        *[coalesce(value.cast("double"), lit(0.0)) for value in features]
    )
    df = materialize(df, "regression-rows").withColumn(
        "features", array_to_vector(feature_array)
    )
    train_df = df.filter(train_filter & isnotnull(label_col))
    if train_df.isEmpty():
        return df.withColumn("prediction", coalesce("usual", lit(0.0)))
    regression = LinearRegression(
        labelCol=label_col, regParam=_RIDGE_PENALTY, solver="normal"
    )
    return regression.fit(train_df).transform(df)


def predict_sizes(
    orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Predict the number of distinct products in each held-out order of a known user."""
    prior_lines = partition_by_order(prior_lines)
    train_lines = partition_by_order(train_lines)
    size = coalesce("basket_size", lit(0))
    prior = shuffle_join(
        orders.filter(is_prior()), compute_basket_sizes(prior_lines), "order_id", "left"
    )
    held_out = orders.filter(is_held_out())
    held_out = shuffle_join(
        held_out, compute_basket_sizes(train_lines), "order_id", "left"
    )
    df = fan_out_join(
        _user_history_stats(prior, size), held_out, "user_id", "order_id"
    ).withColumns(
        {
            "side": when(is_test(), "test").otherwise(user_split()),
            "actual_size": when(is_train(), size),
        }
    )
    # Include an interaction term, since users restock more after a longer gap between orders.
    features = [*_history_features(), col("usual") * col("days_since_prior_order")]
    return _fit_and_predict(df, features, "actual_size", col("side") == FIT).select(
        "order_id",
        "user_id",
        "eval_set",
        "side",
        col("usual").alias("mean_prior_size"),
        "actual_size",
        greatest("prediction", lit(0.0)).alias("predicted_size"),
    )


def predict_gaps(orders: DataFrame) -> DataFrame:
    """Fit on train orders and predict the gap in days before each test order of a known user."""
    gap_col = "days_since_prior_order"
    user_stats = _user_history_stats(orders.filter(is_prior()), col(gap_col))
    df = fan_out_join(user_stats, orders.filter(is_held_out()), "user_id", "order_id")
    return (
        _fit_and_predict(df, _history_features(), gap_col, is_train())
        .filter(is_test())
        .select(
            "order_id",
            "user_id",
            col("usual").alias("mean_prior_days"),
            col(gap_col).alias("actual_days"),
            clamp(col("prediction"), 0.0, MAX_GAP_DAYS).alias("predicted_days"),
        )
    )


def next_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how many products each held-out order will contain."""
    tables = Tables(spark, data_dir)
    return predict_sizes(tables.orders, tables.prior_lines, tables.train_lines)


def next_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of days until each test order, for scheduling reminders."""
    return predict_gaps(Tables(spark, data_dir).orders)
