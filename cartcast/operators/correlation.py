"""Pearson correlation across many columns, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, when

from cartcast.functions.arithmetic import clamp, sum_or_zero
from cartcast.operators.shipping import register_pickle_by_value
from cartcast.sources.literals import literal_df

register_pickle_by_value(__name__)

_SUMS = ("rows", "a", "b", "aa", "bb", "ab")
_EXTREMES = ("min_a", "min_b", "max_a", "max_b")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair: ``column_a``, ``column_b``, ``num_rows``, ``correlation``.

    The correlation is null if either column is constant over the pair's rows. Each partition is
    reduced to one set of moments per pair using a few matrix products, because one ``corr``
    aggregate per pair would be too wide for code generation. ``df`` is scanned twice.
    """
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    # Centre on the means to avoid catastrophic cancellation in the variance of large values.
    means = np.array(
        [mean or 0.0 for mean in numeric_df.agg(*map(avg, columns)).first()]
    )
    schema = ", ".join(
        ["pair_no long", *[f"{name} double" for name in _SUMS + _EXTREMES]]
    )
    moments_df = numeric_df.mapInArrow(partial(_partition_moments, means), schema)

    def comoment(left: str, right: str) -> Column:
        return F.sum(left + right) - try_divide(
            F.sum(left) * F.sum(right), F.sum("rows")
        )

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    sum_sq_product = comoment("a", "a") * comoment("b", "b")
    correlation = clamp(try_divide(comoment("a", "b"), sqrt(sum_sq_product)), -1.0, 1.0)
    pairs_df = literal_df(
        df.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(combinations(columns, 2))],
        "pair_no long, column_a string, column_b string",
    )
    return (
        moments_df.unionByName(pairs_df.select("pair_no"), allowMissingColumns=True)
        .groupBy("pair_no")
        .agg(
            sum_or_zero("rows").cast("long").alias("num_rows"),
            when(both_vary & (sum_sq_product > 0), correlation).alias("correlation"),
        )
        .join(pairs_df, "pair_no")
        .select("column_a", "column_b", "num_rows", "correlation")
    )


def _partition_moments(
    means: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments, minima and maxima for each column pair.

    In every matrix, entry [i, j] describes column i over the rows where column j is not missing.
    """
    num_cols = len(means)
    counts, sums, sum_squares, cross_products = np.zeros((4, num_cols, num_cols))
    minima = np.full((num_cols, num_cols), np.inf)
    maxima = np.full((num_cols, num_cols), -np.inf)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_present = ~np.isnan(values)
        indicators = is_present.astype(float)
        centred = np.where(is_present, values - means[:, None], 0.0)
        counts += indicators @ indicators.T
        sums += centred @ indicators.T
        sum_squares += (centred * centred) @ indicators.T
        cross_products += centred @ centred.T
        for j, has_value in enumerate(is_present):
            subset = values if has_value.all() else values.compress(has_value, axis=1)
            minima[:, j] = np.fmin(
                minima[:, j], np.fmin.reduce(subset, axis=1, initial=np.inf)
            )
            maxima[:, j] = np.fmax(
                maxima[:, j], np.fmax.reduce(subset, axis=1, initial=-np.inf)
            )

    a, b = np.triu_indices(num_cols, k=1)
    moments = [
        counts[a, b],
        sums[a, b],
        sums[b, a],
        sum_squares[a, b],
        sum_squares[b, a],
        cross_products[a, b],
    ]
    extremes = [minima[a, b], minima[b, a], maxima[a, b], maxima[b, a]]
    yield pa.record_batch(
        [np.arange(len(a)), *moments, *extremes], ["pair_no", *_SUMS, *_EXTREMES]
    )
