"""Baseline model that scores each product by its purchase rate in the user's prior orders.

These functions accept either model table rows or the cheaper ``baseline_candidates``.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, lit, rint

from cartcast.evaluation.cutoffs import (
    CutoffChoice,
    choose_cutoff,
    count_by_score_bucket,
)
from cartcast.features.candidates import (
    get_held_out_orders,
    read_reusable_model_table,
    with_labels,
)
from cartcast.features.orders import compute_history_lengths
from cartcast.features.purchases import partition_by_order, get_prior_purchases
from cartcast.functions.arithmetic import rounded_percent
from cartcast.functions.eval_sets import is_test, is_train
from cartcast.models.baskets import predicted_baskets, publish_baskets
from cartcast.operators.joins import fan_out_join, shuffle_join
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize, output_folder, scratch_scope

PURCHASE_RATE = "upf_perc_all_orders"


def baseline_candidates(tables: Tables) -> DataFrame:
    """Return model table rows with at least the keys, label, order count and purchase rate."""
    model_df = read_reusable_model_table(tables)
    if model_df is not None:
        return model_df
    valid_lines = partition_by_order(tables.prior_lines).join(
        tables.products, "product_id", "left_semi"
    )
    purchase_counts = (
        get_prior_purchases(tables.orders, valid_lines)
        .groupBy("user_id", "product_id")
        .count()
    )
    history = shuffle_join(
        purchase_counts, compute_history_lengths(tables.orders), "user_id"
    )
    held_out_orders = get_held_out_orders(
        tables.orders, tables.train_lines, tables.products
    )
    return with_labels(
        fan_out_join(history, held_out_orders, "user_id", "order_id")
    ).select(
        "order_id",
        "user_id",
        "product_id",
        "eval_set",
        "reordered",
        "uf_num_orders",
        (col("count") / col("uf_num_orders")).alias(PURCHASE_RATE),
    )


def baseline_bucket() -> Column:
    """Return the purchase rate as a percentage, rounded from exact counts and capped at 100."""
    order_count = col("uf_num_orders")
    purchase_count = rint(col(PURCHASE_RATE) * order_count).cast("long")
    return rounded_percent(least(purchase_count, order_count), order_count).cast("int")


def baseline_buckets(candidates: DataFrame) -> DataFrame:
    """Count training rows and positive labels per baseline score bucket."""
    return count_by_score_bucket(candidates.filter(is_train()), baseline_bucket())


def baseline_cutoff(candidates: DataFrame, train_lines: DataFrame) -> CutoffChoice:
    """Choose the best baseline cutoff. No model is fitted, so all training rows are used."""
    return choose_cutoff(baseline_buckets(candidates), train_lines)


def with_calibrated_probability(
    df: DataFrame, observed_buckets: DataFrame
) -> DataFrame:
    """Add ``calibrated``, the purchase probability for each row's ``score_bucket``.

    Fits an isotonic regression to the materialized ``observed_buckets`` and interpolates between
    them. The probability is 0 if there are no observations.
    """
    if observed_buckets.isEmpty():
        return df.withColumn("calibrated", lit(0.0))
    return (
        _fit_calibration(observed_buckets)
        .transform(_with_score_vector(df))
        .drop("score")
    )


def _with_score_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("score", array_to_vector(array("score_bucket")))


def _fit_calibration(buckets: DataFrame) -> IsotonicRegressionModel:
    observed = _with_score_vector(buckets).withColumn(
        "rate", col("positives") / col("num_rows")
    )
    return IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="num_rows",
        predictionCol="calibrated",
    ).fit(observed)


def baseline_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed reorder rate for each baseline score bucket."""
    buckets = baseline_buckets(baseline_candidates(Tables(spark, data_dir)))
    return buckets.withColumn("observed_rate", col("positives") / col("num_rows"))


def baseline_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's precision, recall and pooled F1 at each cutoff, flagging the best."""
    tables = Tables(spark, data_dir)
    return baseline_cutoff(baseline_candidates(tables), tables.train_lines).sweep


def baseline_test_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Write test predictions using the baseline at its best cutoff, without fitting a model."""
    tables = Tables(spark, data_dir)
    with scratch_scope(spark):
        candidates = materialize(baseline_candidates(tables), "candidates")
        cutoff = baseline_cutoff(candidates, tables.train_lines).cutoff
        baskets = predicted_baskets(candidates.filter(is_test()), PURCHASE_RATE, cutoff)
        return publish_baskets(baskets, output_folder(spark, output_dir), single_file)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration curve that maps purchase rate to purchase probability."""
    buckets = materialize(
        baseline_buckets(baseline_candidates(Tables(spark, data_dir))), "buckets"
    )
    return with_calibrated_probability(buckets, buckets)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many test orders reorder each product by summing calibrated probabilities."""
    group_keys = ["eval_set", "product_id", baseline_bucket().alias("score_bucket")]
    counts = (
        baseline_candidates(Tables(spark, data_dir))
        .groupBy(*group_keys)
        .agg(count("*").alias("num_rows"), F.sum("reordered").alias("positives"))
    )
    counts = materialize(counts, "product-buckets")
    observed_buckets = (
        counts.filter(is_train())
        .groupBy("score_bucket")
        .agg(F.sum("num_rows").alias("num_rows"), F.sum("positives").alias("positives"))
    )
    return (
        with_calibrated_probability(counts.filter(is_test()), observed_buckets)
        .groupBy("product_id")
        .agg(
            F.sum("num_rows").alias("candidate_orders"),
            F.sum(col("num_rows") * col("calibrated")).alias("expected_orders"),
        )
    )
