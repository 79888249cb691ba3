"""Skew-tolerant running totals and lag/lead values over ordered groups.

A plain window sends a whole group to one task. To avoid this, ``slice_hot_groups`` range-partitions
the largest groups into slices. Each slice is windowed independently, and one summary row per slice
propagates the result across slice boundaries. When no group is hot, the slice is a null literal and
the optimizer reduces every function below to a single ordinary window.

The ordering columns must uniquely identify a row within its group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cartcast.operators.hot_keys import find_hot_keys, hot_key_split_count
from cartcast.settings import HOT_GROUP_ROWS, task_count
from cartcast.workspace import materialize

SLICE_COL = "slice"
_HOT_GROUPS_METADATA = {"has_hot_groups": True}


def slice_hot_groups(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``slice`` column that increases with ``order_by`` in hot groups and is null elsewhere.

    A group is hot if it exceeds both ``HOT_GROUP_ROWS`` and twice the average rows per task. The
    slices also apply to subgroups with the same key and ordering, such as a user's purchases of
    one product.
    """
    spark = df.sparkSession
    row_threshold = HOT_GROUP_ROWS.of(spark)
    large_groups = find_hot_keys(df, key, row_threshold)
    avg_task_rows = df.count() / task_count(spark) if large_groups else 0
    hot_groups = {
        value: size for value, size in large_groups.items() if size > 2 * avg_task_rows
    }
    if not hot_groups:
        return df.withColumn(SLICE_COL, lit(None).cast("int"))

    slice_count = hot_key_split_count(spark, sum(hot_groups.values()), row_threshold)
    is_hot = col(key).isin(list(hot_groups))
    partitioned_df = df.filter(is_hot).repartitionByRange(slice_count, key, *order_by)
    # Range boundaries are sampled, so materialize to keep them consistent in downstream steps.
    sliced_df = materialize(
        partitioned_df.withColumn(SLICE_COL, spark_partition_id()), "hot-groups"
    )
    unsliced_df = df.filter(~is_hot | isnull(key))
    return unsliced_df.unionByName(sliced_df, allowMissingColumns=True).withMetadata(
        SLICE_COL, _HOT_GROUPS_METADATA
    )


def materialize_if_sliced(df: DataFrame, label: str) -> DataFrame:
    """Materialize an expensive DataFrame if sliced, as each function below then reads it twice."""
    return (
        materialize(df, label)
        if df.schema[SLICE_COL].metadata == _HOT_GROUPS_METADATA
        else df
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running sum per group for each named non-null expression in ``totals``."""
    running_window = (
        Window.partitionBy(*keys, SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_df = df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = _aggregate_per_slice(
        partial_df, keys, max_by(struct(*totals), struct(*order_by))
    )
    offsets = struct(
        *[
            F.sum(f"summary.{name}").over(preceding_window).alias(name)
            for name in totals
        ]
    )
    running_totals = {
        name: col(name) + zeroifnull(f"carried.{name}") for name in totals
    }
    return (
        _join_slice_carryover(partial_df, keys, slice_totals, offsets)
        .withColumns(running_totals)
        .drop("carried")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add the sum over the whole group for each named expression in ``totals``."""
    slice_sums = struct(*[F.sum(value).alias(name) for name, value in totals.items()])
    group_window = Window.partitionBy(*keys)
    group_sums = struct(
        *[F.sum(f"summary.{name}").over(group_window).alias(name) for name in totals]
    )
    slice_window = Window.partitionBy(*keys, SLICE_COL)
    partial_df = df.withColumns(
        {name: F.sum(totals[name]).over(slice_window) for name in totals}
    )
    return (
        _join_slice_carryover(
            partial_df, keys, _aggregate_per_slice(df, keys, slice_sums), group_sums
        )
        .withColumns({name: coalesce(f"carried.{name}", name) for name in totals})
        .drop("carried")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``; null on a group's first row."""
    return _with_shifted_value(df, keys, order_by, value_col, output_col, lag, max_by)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the next row's ``value_col`` as ``output_col``; null on a group's last row."""
    return _with_shifted_value(df, keys, order_by, value_col, output_col, lead, min_by)


def _with_shifted_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    shift_fn: Callable[[Column | str], Column],
    boundary_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Wrap in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped_value = struct(col(value_col).alias("value"))
    within_slice_value = shift_fn(wrapped_value).over(
        Window.partitionBy(*keys, SLICE_COL).orderBy(*order_by)
    )
    slice_boundaries = _aggregate_per_slice(
        df, keys, boundary_fn(wrapped_value, struct(*order_by))
    )
    cross_slice_value = shift_fn("summary").over(
        Window.partitionBy(*keys).orderBy(SLICE_COL)
    )
    return (
        _join_slice_carryover(
            df.withColumn(output_col, within_slice_value),
            keys,
            slice_boundaries,
            cross_slice_value,
        )
        .withColumn(output_col, coalesce(output_col, "carried")["value"])
        .drop("carried")
    )


def _aggregate_per_slice(
    df: DataFrame, keys: Sequence[str], aggregate: Column
) -> DataFrame:
    return (
        df.filter(col(SLICE_COL).isNotNull())
        .groupBy(*keys, SLICE_COL)
        .agg(aggregate.alias("summary"))
    )


def _join_slice_carryover(
    df: DataFrame, keys: Sequence[str], summaries: DataFrame, carryover: Column
) -> DataFrame:
    """Join each row of a hot group to its slice's carryover from the group's other slices."""
    join_keys = [*keys, SLICE_COL]
    return df.join(
        summaries.select(*join_keys, carryover.alias("carried")), join_keys, "left"
    )
