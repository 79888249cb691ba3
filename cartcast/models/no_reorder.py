"""Predict the probability that an order has no reorders, making an empty basket correct."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    when,
)

from cartcast.features.candidates import model_rows
from cartcast.functions.eval_sets import is_test
from cartcast.models.splits import FIT, user_split
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize


def build_order_features(model_df: DataFrame) -> DataFrame:
    """Aggregate a model table to one row per order, with its split, label and feature vector."""
    rate = col("upf_perc_all_orders")
    recency = greatest("upf_orders_since_last_order", lit(1))
    aggregates = [
        count("*"),
        F.sum(rate),
        F.sum(rate / recency),
        F.max(rate),
        F.sum("upf_perc_reorder"),
        F.max("upf_perc_reorder"),
        F.sum(rate * col("pf_perc_reorder")),
        F.max("uf_num_orders"),
        F.max("uf_perc_reorder"),
        F.min("upf_days_since_last_order"),
    ]
    features = array(*[log1p(greatest(aggregate, lit(0))) for aggregate in aggregates])
    split = when(is_test(), "test").otherwise(user_split()).alias("side")
    return model_df.groupBy("order_id", "user_id", split).agg(
        count("*").alias("candidates"),
        (1 - F.max("reordered")).cast("int").alias("no_reorder"),
        array_to_vector(features).alias("features"),
    )


def no_reorder_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out order contains no reordered products.

    If the fit split lacks either class, every order gets that split's Laplace-smoothed base rate.
    """
    orders = materialize(
        build_order_features(model_rows(Tables(spark, data_dir))), "orders"
    )
    fit_orders = orders.filter(col("side") == FIT)
    total, positives = fit_orders.agg(
        count("*"), count_if(col("no_reorder") == 1)
    ).first()
    if positives in (0, total):
        return orders.drop("features").withColumn(
            "probability", lit((positives + 1) / (total + 2))
        )
    model = LogisticRegression(labelCol="no_reorder", regParam=0.005).fit(fit_orders)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(orders).select(*orders.drop("features").columns, probability)
