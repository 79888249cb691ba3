"""Median imputation and feature vector assembly for model table rows."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, coalesce, col, isnull, lit

from cartcast.features.candidates import model_rows, materialize_model_rows
from cartcast.features.columns import DAY_FEATURES, FEATURES
from cartcast.functions.eval_sets import is_train
from cartcast.operators.histograms import column_medians
from cartcast.sources.tables import Tables

FEATURES_COL = "features"


def feature_value(name: str) -> Column:
    """Return the feature as a model input: ids stay numeric, and days are truncated to integers."""
    return col(name).cast("long").alias(name) if name in DAY_FEATURES else col(name)


def median_table(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each feature's non-null count, null count and median (0 if it has no values)."""
    medians_df = column_medians(df.select(*map(feature_value, features)), features)
    return medians_df.fillna(0).toDF(
        "feature", "num_values", "num_nulls", "median_value"
    )


def fit_medians(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, float]:
    """Compute medians for all features, even those without nulls, as scoring data may have some."""
    medians = {
        row.feature: row.median_value for row in median_table(df, features).collect()
    }
    return {name: medians[name] for name in features}


def imputed_value(name: str, medians: Mapping[str, float]) -> Column:
    return coalesce(feature_value(name), lit(medians[name]))


def imputed_values(medians: Mapping[str, float]) -> Column:
    """Return an array of the features named in ``medians``, in that order, with nulls imputed."""
    return array(*[imputed_value(name, medians) for name in medians])


def with_feature_vector(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Add the imputed features as an MLlib vector column."""
    return df.withColumn(FEATURES_COL, array_to_vector(imputed_values(medians)))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's median over the train rows, used to impute its nulls."""
    return median_table(model_rows(Tables(spark, data_dir)).filter(is_train()))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's 24 features in vector order, and the imputed positions (1-based)."""
    model_df = materialize_model_rows(Tables(spark, data_dir))
    index_if_null = [
        isnull(name).cast("int") * index for index, name in enumerate(FEATURES, 1)
    ]
    return model_df.select(
        "order_id",
        "product_id",
        "eval_set",
        col("reordered").cast("int").alias("label"),
        imputed_values(fit_medians(model_df.filter(is_train()))).alias("features"),
        array_remove(array(*index_if_null), 0).alias("filled_slots"),
    )
