"""Load deliveries from the ``raw_csv_lines`` staging table, which has one row per CSV line.

Loaded rows keep their source file name and line number, and are not deduplicated. They are written
to ``delivered_<table>``, so a load can never overwrite the table that they are meant to update.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartcast.concurrency import map_concurrently
from cartcast.sources import schemas
from cartcast.sources.csv_lines import (
    QUARANTINE,
    classify_lines,
    delivered_rows,
    rejected_rows,
)
from cartcast.sources.tables import Tables, write_table
from cartcast.workspace import output_folder

_LINEAGE_COLUMNS = ("file_name", "line_no")


def load_tables(
    lines: DataFrame, targets: Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each target's previous load in ``output_dir`` and return the written tables."""

    def load_table(target: str) -> DataFrame:
        return write_table(
            delivered_rows(lines, target, *_LINEAGE_COLUMNS),
            output_dir,
            f"delivered_{target}",
        )

    return dict(zip(targets, map_concurrently(lines.sparkSession, load_table, targets)))


def _stack(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the loaded tables by column name, tagging each row with its ``target_table``."""
    tagged_dfs = [
        df.select(
            *_LINEAGE_COLUMNS,
            lit(target).alias("target_table"),
            *df.drop(*_LINEAGE_COLUMNS).columns,
        )
        for target, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid CSV lines to the quarantine table with their rejection reason."""
    classified_lines = classify_lines(Tables(spark, data_dir).delivered_lines)
    return write_table(
        rejected_rows(classified_lines), output_folder(spark, output_dir), QUARANTINE
    )


def load_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered order files into a typed table."""
    lines = Tables(spark, data_dir).delivered_lines
    return load_tables(lines, [schemas.ORDERS], output_folder(spark, output_dir))[
        schemas.ORDERS
    ]


def load_basket_lines_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered prior and train basket files into two typed tables."""
    lines = Tables(spark, data_dir).delivered_lines
    targets = [schemas.PRIOR_LINES, schemas.TRAIN_LINES]
    return _stack(load_tables(lines, targets, output_folder(spark, output_dir)))


def load_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered product, aisle and department files, preserving names verbatim."""
    lines = Tables(spark, data_dir).delivered_lines
    targets = [schemas.PRODUCTS, schemas.AISLES, schemas.DEPARTMENTS]
    renamed_tables = {}
    for target, df in load_tables(
        lines, targets, output_folder(spark, output_dir)
    ).items():
        id_col, name_col = schemas.TYPED_TABLES[target].names[:2]
        renamed_tables[target] = df.withColumnsRenamed(
            {id_col: "entry_id", name_col: "entry_name"}
        )
    return _stack(renamed_tables)
