"""DataFrame helpers shared by the corpus operators."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)

from cartcast.sources.literals import literal_value
from cartcast.workspace import materialize

# monotonically_increasing_id() stores the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def digest(data: Column) -> Column:
    """Hash a binary column to a 128-bit key (truncated SHA-256)."""
    return unhex(substring(sha2(data, 256), 1, 32))


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return rows.select(struct("*").alias("row"), *aliased)


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns of the same name."""
    columns = {name: col("row")[name] for name in rows.schema["row"].dataType.names}
    merged = {
        name.lower(): column.alias(name) for name, column in (columns | results).items()
    }
    return rows.select(*merged.values())


def with_global_rank(rows: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Materialize the rows and add a consecutive, zero-based ``rank`` ordered by ``sort_keys``.

    Each task numbers one range partition, and only the partition row counts are collected to the
    driver. Tied rows share a partition, so if there may be many ties, end the sort keys with a
    unique column to avoid skew.
    """
    partitioned = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ranked = materialize(
        partitioned.withColumn("rank", monotonically_increasing_id()), "ranked"
    )
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    counts = dict(ranked.groupBy(partition_id).count().collect())
    sizes = (counts.get(i, 0) for i in range(max(counts, default=0)))
    offsets = literal_value(list(accumulate(sizes, initial=0)), "array<long>")
    return ranked.withColumn(
        "rank", offsets[partition_id] + col("rank") % (1 << _ROW_BITS)
    )
