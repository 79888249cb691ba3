"""Partition sizing by row count, where Spark would use bytes or a fixed number of tasks.

Parquet compresses ids so well that one file split holds tens of millions of basket lines. Grouping
them without repartitioning would build a hash table of about that many entries in one task.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cartcast.operators.hot_keys import find_hot_keys
from cartcast.settings import TASK_ROWS, task_count

# Expected number of rows sampled from a group large enough to fill a task during skew detection.
_SKEW_SAMPLE_ROWS = 1000


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the session's task count, increased if needed to stay within ``TASK_ROWS`` each."""
    return max(task_count(spark), math.ceil(row_count / TASK_ROWS.of(spark)))


def repartition_groups(
    materialized_df: DataFrame, key: str, secondary_key: str
) -> DataFrame:
    """Repartition by ``key``, and by ``secondary_key`` within hot groups, to bound partition size.

    Unless a group is hot, grouping or joining by the key needs no further shuffle.
    """
    spark = materialized_df.sparkSession
    row_count = materialized_df.count()
    if row_count <= TASK_ROWS.of(spark):
        return materialized_df
    hot_keys = find_skewed_keys(skew_sample(materialized_df, key), key)
    salt_cols = [when(col(key).isin(hot_keys), col(secondary_key))] if hot_keys else []
    return materialized_df.repartition(
        task_count_for_rows(spark, row_count), key, *salt_cols
    )


def skew_sample(materialized_df: DataFrame, key: str) -> DataFrame:
    """Sample just enough of the key column to detect groups large enough to fill a task."""
    fraction = min(_SKEW_SAMPLE_ROWS / TASK_ROWS.of(materialized_df.sparkSession), 1.0)
    return materialized_df.select(key).sample(fraction, seed=0)


def find_skewed_keys(sample: DataFrame, key: str) -> list:
    """Return the skewed keys in a ``skew_sample`` or in the result of a join with one."""
    return list(
        find_hot_keys(
            sample, key, min(_SKEW_SAMPLE_ROWS, TASK_ROWS.of(sample.sparkSession))
        )
    )
