"""Partitioning of pairwise comparisons within a group into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartcast.operators.joins import group_summary


def with_blocks(
    df: DataFrame, group_cols: Sequence[str], id_col: str, block_rows: int
) -> DataFrame:
    """Hash each group's rows into blocks of about ``block_rows`` rows.

    Adds the block index ``block`` and the group's block count ``blocks``. A tile compares one block
    with another, so a large group is split into many tasks of the same size. Single-row groups
    have no pairs to compare and are dropped.
    """
    group_sizes = group_summary(df, group_cols, count("*").alias("count")).filter(
        col("count") > 1
    )
    block_counts = group_sizes.select(
        *group_cols, ceil(col("count") / block_rows).alias("blocks")
    )
    block_index = pmod(xxhash64(id_col), "blocks")
    return df.join(block_counts, list(group_cols)).withColumn("block", block_index)


def replicate_across_blocks(blocked_df: DataFrame) -> DataFrame:
    """Replicate each row once per block in its group, indexed by ``other_block``."""
    return blocked_df.withColumn(
        "other_block", explode(sequence(lit(0), col("blocks") - 1))
    )
