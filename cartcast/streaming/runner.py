"""Read tables as streams and apply each micro-batch exactly once.

Late data is always accepted, so there are no watermarks. Spark replays an incomplete batch with the
same batch ID and rows. Writes are idempotent: each is tagged with the batch ID and skipped if
already committed. A job restarted with the same output directory resumes where it stopped.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.sources.filesystem import exists, is_complete, publish
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.literals import empty_df
from cartcast.sources.schemas import SCHEMAS
from cartcast.sources.tables import (
    BATCH_FOLDER,
    read_parquet,
    table_path,
    write_parquet,
)
from cartcast.workspace import materialize, scratch_scope

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options for a stream.

    Without a ``poll_interval`` (such as ``"1 minute"``), the job processes all available data and
    then stops.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None

    def trigger(self) -> dict:
        if self.poll_interval:
            return {"processingTime": self.poll_interval}
        return {"availableNow": True}


def read_stream(spark: SparkSession, data_dir: str, name: str, pace: Pace) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    schema = SCHEMAS[name]
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # Use a glob pattern to support single-file tables, since a plain path must be a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}")).select(*schema.names)


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, blocking until the query terminates.

    Each batch is materialized and read back in the caller's session. This makes it cheap to count
    and reuse, and its joins are planned like those of a regular batch job.
    """
    spark = stream_df.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark) as scratch:
            batch_df.write.parquet(f"{scratch}/batch")
            process_batch(
                spark.read.schema(batch_df.schema).parquet(f"{scratch}/batch"), batch_id
            )

    writer = stream_df.writeStream.foreachBatch(materialize_and_process).trigger(
        **pace.trigger()
    )
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_applied(table: KeyedTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to the table, which indicates a replay."""
    version = table.version
    if version > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its stream. Has the checkpoint been lost?"
        )
    return version == batch_id


def upsert_totals(
    table: KeyedTable,
    batch_totals: DataFrame,
    combiners: Mapping[str, Callable[[str], Column]],
    batch_id: int,
) -> None:
    """Merge a batch's totals (one row per key) into the table's running totals."""
    if is_batch_applied(table, batch_id):
        return
    if table.version >= 0:
        batch_totals = materialize(batch_totals, "batch-totals")
        batch_totals = (
            table.lookup(batch_totals)
            .unionByName(batch_totals)
            .groupBy(*table.keys)
            .agg(*[combine(name).alias(name) for name, combine in combiners.items()])
        )
    table.upsert(batch_totals, version=batch_id)


def append_batch(rows: DataFrame, folder: str, name: str, batch_id: int) -> None:
    """Append a micro-batch to a table unless it is already committed.

    Rows are written to a staging directory outside the table and then renamed into place, so
    readers never see a partial batch.
    """
    path = f"{table_path(folder, name)}/{BATCH_FOLDER.format(batch_id)}"
    if not is_complete(rows.sparkSession, path):
        staging_path = f"{folder}/_pending/{name}-{batch_id}-{uuid.uuid4().hex}"
        write_parquet(rows, staging_path)
        publish(rows.sparkSession, staging_path, path)


def read_appended(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read a table's bulk-loaded and appended rows. A missing table is treated as empty."""
    path = table_path(folder, name)
    if not exists(spark, path):
        return empty_df(spark, schema)
    return read_parquet(spark, path, StructType.fromDDL(schema))
