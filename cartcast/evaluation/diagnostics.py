"""Data quality and feature diagnostics to run on the model table before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
)

from cartcast.features.candidates import model_rows, stored_train_rows
from cartcast.features.columns import FEATURES
from cartcast.functions.eval_sets import is_test, is_train
from cartcast.operators.correlation import pairwise_correlations
from cartcast.operators.histograms import (
    area_under_roc,
    compare_samples,
    with_cumulative_counts,
)
from cartcast.sources.tables import Tables


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column of ``df`` with its train and test null counts, in a single pass."""
    is_train_row, is_test_row = is_train(), is_test()
    train_count = count_if(is_train_row).alias("train_rows")
    test_count = count_if(is_test_row).alias("test_rows")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            train_count,
            count_if(is_train_row & is_null).alias("train_nulls"),
            test_count,
            count_if(is_test_row & is_null).alias("test_nulls"),
        )
        for name, is_null in zip(df.columns, map(isnull, df.columns))
    ]
    null_only_in_test = (col("test_nulls") > 0) & (col("train_nulls") == 0)
    return (
        df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .withColumn("null_only_in_test", null_only_in_test)
    )


def compute_recency_curve(train_rows: DataFrame) -> DataFrame:
    """Count rows and positives by orders since the last purchase, with cumulative shares."""
    histogram = train_rows.groupBy(
        col("upf_orders_since_last_order").alias("orders_since")
    ).agg(
        lit(0).alias("series"),
        count("*").alias("num_rows"),
        F.sum("reordered").alias("positives"),
    )
    return with_cumulative_counts(
        histogram, "series", "orders_since", ["num_rows", "positives"]
    ).select(
        "orders_since",
        "num_rows",
        "positives",
        try_divide("num_rows_so_far", "num_rows_in_all").alias("rows_kept"),
        try_divide("positives_so_far", "positives_in_all").alias("positives_kept"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per model table column, and flag columns with nulls only in the test set."""
    return count_nulls(model_rows(Tables(spark, data_dir)))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact univariate ROC AUC against the reorder label."""
    train_rows = model_rows(Tables(spark, data_dir)).filter(is_train())
    auc_scores = area_under_roc(train_rows, FEATURES, col("reordered") == 1)
    return auc_scores.withColumnRenamed("column_name", "feature")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label to identify redundant features."""
    train_rows = stored_train_rows(Tables(spark, data_dir))
    correlations = pairwise_correlations(train_rows, sorted([*FEATURES, "reordered"]))
    return correlations.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's distribution between the train and test sets."""
    comparison = compare_samples(
        model_rows(Tables(spark, data_dir)), FEATURES, is_train()
    )
    return comparison.toDF(
        "feature",
        "train_values",
        "test_values",
        "train_mean",
        "test_mean",
        "ks_distance",
    )


def candidate_recency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between row count and recall when pruning candidates by recency."""
    return compute_recency_curve(model_rows(Tables(spark, data_dir)).filter(is_train()))
