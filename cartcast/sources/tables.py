"""Read and write Parquet tables at ``<folder>/<name>.parquet``, either a file or a directory.

Batch jobs also accept ``catalog:<database>`` instead of an input directory to read tables by name
from the session catalog. A bare ``catalog:`` uses temporary views and the current database.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartcast.sources import schemas
from cartcast.sources.filesystem import (
    glob_exists,
    list_child_names,
    is_complete,
    uri_prefix,
)

CATALOG_PREFIX = "catalog:"
# Subdirectory for each micro-batch that a stream appends, alongside any bulk-loaded files.
BATCH_FOLDER = "batch={}"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any extra partition columns."""
    schema = schemas.SCHEMAS[name]
    if data_dir.startswith(CATALOG_PREFIX):
        database = data_dir.removeprefix(CATALOG_PREFIX)
        return cast_to_schema(
            spark.table(f"{database}.{name}" if database else name), schema
        )
    return read_parquet(spark, table_path(data_dir, name), schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, including bulk-loaded files and any appended micro-batches."""
    has_batches = glob_exists(spark, f"{path}/{BATCH_FOLDER.format('*')}")
    reader = spark.read.schema(schema).option("recursiveFileLookup", has_batches)
    return reader.parquet(path).select(*schema.names)


class Tables:
    """Lazy accessor for the input tables in a data directory. Only accessed tables must exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def location(self) -> str:
        """The normalized location of the tables: a fully qualified URI or a catalog reference."""
        is_catalog = self.data_dir.startswith(CATALOG_PREFIX)
        return self.data_dir if is_catalog else uri_prefix(self.spark, self.data_dir)

    def create_views(self) -> None:
        """Register each input table in the directory as a temporary view of the same name."""
        entry_names = list_child_names(self.spark, self.data_dir)
        for name in schemas.SCHEMAS:
            if f"{name}.parquet" in entry_names:
                self[name].createOrReplaceTempView(name)

    @property
    def orders(self) -> DataFrame:
        return self[schemas.ORDERS]

    @property
    def prior_lines(self) -> DataFrame:
        return self[schemas.PRIOR_LINES]

    @property
    def train_lines(self) -> DataFrame:
        return self[schemas.TRAIN_LINES]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCTS]

    @property
    def aisles(self) -> DataFrame:
        return self[schemas.AISLES]

    @property
    def departments(self) -> DataFrame:
        return self[schemas.DEPARTMENTS]

    @property
    def delivered_lines(self) -> DataFrame:
        return self[schemas.RAW_CSV_LINES]


class NamedTables(Tables):
    """Input tables read from the session catalog using the given name mapping."""

    def __init__(self, spark: SparkSession, names: Mapping[str, str]):
        super().__init__(spark, CATALOG_PREFIX)
        self.names = names

    def __getitem__(self, name: str) -> DataFrame:
        return cast_to_schema(self.spark.table(self.names[name]), schemas.SCHEMAS[name])


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in order. Integer casts truncate toward zero."""
    return rows.select(*[col(field.name).cast(field.dataType) for field in schema])


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a ``_SUCCESS`` marker on commit."""
    return rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet data at ``path`` and read it back. Fails unless the write committed."""
    spark = rows.sparkSession
    overwrite_writer(rows).parquet(path, partitionBy=list(partition_by) or None)
    if not is_complete(spark, path):
        raise OSError(f"The write to {path} was not committed.")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the named table in ``folder`` and read it back."""
    return write_parquet(rows, table_path(folder, name), partition_by)
