"""Detection of hot keys that would overload a single task."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cartcast.settings import task_count

# Splits are hash-partitioned, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 4


def find_hot_keys(df: DataFrame, key: str, row_threshold: int) -> dict:
    """Return row counts by key for the largest groups with more than ``row_threshold`` rows.

    At most one key per task is returned, since any other key has fewer rows than the average task.
    """
    key_counts = df.filter(col(key).isNotNull()).groupBy(key).count()
    hot_key_counts = key_counts.filter(col("count") > row_threshold).orderBy(
        desc("count"), key
    )
    return dict(hot_key_counts.take(task_count(df.sparkSession)))


def hot_key_split_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the number of splits to use for ``row_count`` hot-key rows."""
    return _SPLITS_PER_TASK * min(
        math.ceil(row_count / rows_per_task), task_count(spark)
    )
