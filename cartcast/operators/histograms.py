"""Exact rank statistics computed from value counts."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from cartcast.functions.arithmetic import sum_or_zero
from cartcast.operators.matrices import as_matrix, matrix_row
from cartcast.operators.sequences import (
    slice_hot_groups,
    with_group_totals,
    with_running_totals,
)
from cartcast.operators.shipping import register_pickle_by_value
from cartcast.sources.literals import literal_df
from cartcast.workspace import materialize

register_pickle_by_value(__name__)

_COUNT_BATCH_SIZE = 200_000
VALUE_COUNTS_SCHEMA = "column_no int, value double, rows long"


def with_cumulative_counts(
    histogram: DataFrame, key: str, value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add each count column's running sum, ordered by ``value_col``, and its total per ``key``.

    The new columns are ``<count>_so_far`` and ``<count>_in_all``. Keys with many distinct
    values are split across multiple tasks.
    """
    sliced_df = slice_hot_groups(materialize(histogram, "histogram"), key, [value_col])
    running_totals = {f"{name}_so_far": col(name) for name in count_cols}
    group_totals = {f"{name}_in_all": col(name) for name in count_cols}
    return with_group_totals(
        with_running_totals(sliced_df, [key], [value_col], running_totals),
        [key],
        group_totals,
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``num_values``, ``num_nulls`` and the lower ``median`` for each column.

    The median is null if the column has no non-null values. Unlike a quantile sketch, the result
    does not depend on row order.
    """
    matrix_df = df.select(matrix_row(map(col, columns)))
    counts = matrix_df.mapInArrow(
        partial(_count_values, len(columns)), VALUE_COUNTS_SCHEMA
    )
    return medians_from_counts(counts, columns)


def medians_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``column_medians`` result from partial counts in ``VALUE_COUNTS_SCHEMA``."""
    non_null_count, null_count = (
        when(predicate("value"), col("rows")) for predicate in (isnotnull, isnull)
    )
    histogram = counts.groupBy("column_no", zeroifnull("value").alias("level")).agg(
        sum_or_zero(non_null_count).alias("present"),
        sum_or_zero(null_count).alias("missing"),
    )
    reaches_median = 2 * col("present_so_far") >= greatest("present_in_all", lit(1))
    return _aggregate_per_column(
        with_cumulative_counts(histogram, "column_no", "level", ["present"]),
        columns,
        sum_or_zero("present").alias("num_values"),
        sum_or_zero("missing").alias("num_nulls"),
        F.min(when(reaches_median, col("level"))).alias("median"),
    )


def two_sample_histogram(
    df: DataFrame, columns: Sequence[str], in_first_sample: Column
) -> DataFrame:
    """Count the rows in each of two samples by column index and non-null value.

    The counts are ``first`` and ``second``, with cumulative sums ordered by ``value``.
    """
    histogram = (
        df.select(in_first_sample.alias("in_first"), _unpivot_columns(columns))
        .filter(isnotnull("value"))
        .groupBy("column_no", "value")
        .agg(
            count_if("in_first").alias("first"),
            count_if(~col("in_first")).alias("second"),
        )
    )
    return with_cumulative_counts(histogram, "column_no", "value", ["first", "second"])


def area_under_roc(
    df: DataFrame, score_cols: Sequence[str], is_positive: Column
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` for each score column.

    Ties count as half and null scores are ignored. The AUC is null unless both classes occur.
    """
    negatives_below = col("second_so_far") - col("second") / 2
    positives = sum_or_zero("first")
    negatives = sum_or_zero("second")
    u_statistic = F.sum(col("first") * negatives_below)
    return _aggregate_per_column(
        two_sample_histogram(df, score_cols, is_positive),
        score_cols,
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def compare_samples(
    df: DataFrame, columns: Sequence[str], in_first_sample: Column
) -> DataFrame:
    """Compute two samples' sizes, means and exact Kolmogorov-Smirnov distance for each column."""

    def empirical_cdf(sample: str) -> Column:
        return try_divide(f"{sample}_so_far", f"{sample}_in_all")

    def mean(sample: str) -> Column:
        return try_divide(F.sum(col("value") * col(sample)), F.sum(sample))

    return _aggregate_per_column(
        two_sample_histogram(df, columns, in_first_sample),
        columns,
        sum_or_zero("first").alias("first_values"),
        sum_or_zero("second").alias("second_values"),
        mean("first").alias("first_mean"),
        mean("second").alias("second_mean"),
        F.max(F.abs(empirical_cdf("first") - empirical_cdf("second"))).alias(
            "ks_distance"
        ),
    )


def _count_values(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial value counts for each column without exploding to one row per value."""

    def count_buffered(
        buffer: list[list[np.ndarray]], buffered_rows: int
    ) -> Iterator[pa.RecordBatch]:
        for column_index, chunks in enumerate(zip(*buffer)):
            values, counts = np.unique(np.concatenate(chunks), return_counts=True)
            values = pa.concat_arrays([pa.array(values), pa.nulls(1, pa.float64())])
            column_indices = np.full(len(values), column_index, np.int32)
            counts = np.r_[counts, buffered_rows - counts.sum()]
            counts_batch = pa.record_batch(
                {"column_no": column_indices, "value": values, "rows": counts}
            )
            yield counts_batch.filter(counts > 0)

    buffer, buffered_rows = [], 0
    for batch in batches:
        cells = batch["cells"].flatten()
        values, is_valid = (
            as_matrix(cells, width).T,
            as_matrix(cells.is_valid(), width).T,
        )
        buffer.append(
            [column[mask] for column, mask in zip(values.copy(), is_valid.copy())]
        )
        buffered_rows += len(batch)
        if buffered_rows >= _COUNT_BATCH_SIZE:
            yield from count_buffered(buffer, buffered_rows)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from count_buffered(buffer, buffered_rows)


def _unpivot_columns(columns: Sequence[str]) -> Column:
    """Unpivot to one row per column, with its index ``column_no`` and its ``value`` as a double."""
    return posexplode(array(*columns).cast("array<double>")).alias("column_no", "value")


def _aggregate_per_column(
    histogram: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``column_name``, using placeholder rows to retain columns with no values."""
    names_df = literal_df(
        histogram.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return (
        histogram.unionByName(names_df.select("column_no"), allowMissingColumns=True)
        .join(names_df, "column_no")
        .groupBy("column_name")
        .agg(*aggregates)
    )
