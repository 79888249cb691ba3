"""Join strategies for cases where Spark's size estimates are unreliable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartcast.operators.hot_keys import find_hot_keys, hot_key_split_count
from cartcast.settings import BROADCAST_ROWS, FAN_OUT_ROWS, task_count
from cartcast.sources.literals import literal_df
from cartcast.workspace import materialize


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data, broadcasting neither.

    Parquet compresses ids so well that a million basket lines can look small enough to broadcast.
    A sort-merge join spills rather than fails, and adaptive execution splits its skewed partitions.
    """
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)


def group_summary(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` for use in a skewed join.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. The
    extra grouping column, derived from the keys, forces a separate shuffle after the aggregation.
    """
    key_hash = F.hash(*keys).alias("_spread")
    return df.groupBy(*keys, key_hash).agg(*aggregates).drop("_spread")


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast ``df`` if the upper bound on its row count is within the broadcast threshold.

    Spark estimates an aggregate of a large table to be large, and corrects the estimate only after
    it has already shuffled the other side of the join.
    """
    return (
        broadcast(df) if row_count_bound <= BROADCAST_ROWS.of(df.sparkSession) else df
    )


def _is_small(materialized_batch: DataFrame) -> bool:
    return materialized_batch.count() <= BROADCAST_ROWS.of(
        materialized_batch.sparkSession
    )


def distinct_join_keys(materialized_batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a batch's distinct keys for a semi join with a large table.

    The keys are broadcast if the batch is small. Otherwise they are materialized, because Spark
    cannot split a skewed join whose other side is an aggregation.
    """
    keys_df = materialized_batch.select(*keys).distinct()
    return (
        broadcast(keys_df)
        if _is_small(materialized_batch)
        else materialize(keys_df, "keys")
    )


def prefilter_by_batch(
    table: DataFrame, materialized_batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to a batch's join keys if they can be broadcast to avoid a shuffle."""
    if not _is_small(materialized_batch):
        return table
    return table.join(
        broadcast(materialized_batch.select(*keys).distinct()), list(keys), "left_semi"
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, right_id: str, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-many inner or left join, salting hot keys.

    A key with many rows on both sides has a small input but a large output. Its right rows are
    salted by a hash of ``right_id`` and its left rows are replicated for every salt value. For a
    left join, ``right_id`` must never be null.
    """
    spark = left.sparkSession
    max_rows = FAN_OUT_ROWS.of(spark)
    hot_keys = find_hot_keys(right, key, max_rows)
    if not hot_keys:
        return shuffle_join(left, right, key, how)
    salt_counts = [
        (value, hot_key_split_count(spark, size, max_rows))
        for value, size in hot_keys.items()
    ]
    schema = StructType([right.schema[key]]).add("shares", "long")
    salt_counts_df = broadcast_if_small(
        literal_df(spark, salt_counts, schema), len(hot_keys)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts_df, key, "left").withColumn("salt", salt).drop("shares")
        )

    salt_count = coalesce("shares", lit(1))
    replicated_left = with_salt(left, explode(sequence(lit(0), salt_count - 1)))
    salted_right = with_salt(right, pmod(xxhash64(right_id), salt_count))
    repartitioned_left = replicated_left.repartition(task_count(spark), key, "salt")
    joined_df = shuffle_join(repartitioned_left, salted_right, [key, "salt"], how).drop(
        "salt"
    )
    is_unmatched_replica = isnull(right_id) & col(key).isin(list(hot_keys)).eqNullSafe(
        True
    )
    return joined_df if how == "inner" else joined_df.filter(~is_unmatched_replica)
