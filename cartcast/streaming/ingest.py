"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, date_from_unix_date, floor, unix_seconds

from cartcast.concurrency import map_concurrently
from cartcast.sources import schemas
from cartcast.sources.csv_lines import (
    LOADED,
    REJECTED,
    SKIPPED,
    classify_lines,
    has_status,
    rows_by_destination,
)
from cartcast.sources.keyed_table import KeyedTable
from cartcast.streaming.runner import (
    Pace,
    upsert_totals,
    append_batch,
    read_stream,
    run_stream,
)
from cartcast.workspace import output_folder

_STATUS_BY_COUNT_COLUMN = {
    "skipped_lines": SKIPPED,
    "rejected_lines": REJECTED,
    "loaded_rows": LOADED,
}
_COUNTS_KEY = ("target_table", "export_day")
_COUNTS_SCHEMA = (
    "target_table string, export_day date, skipped_lines long, rejected_lines long, "
    "loaded_rows long, last_exported_at timestamp"
)


def daily_counts(classified_lines: DataFrame) -> DataFrame:
    """Count lines by status per target table and UTC export day, ignoring the session time zone."""
    epoch_day = floor(unix_seconds("exported_at") / (24 * 60 * 60)).cast("int")
    export_day = date_from_unix_date(epoch_day).alias("export_day")
    return classified_lines.groupBy("target_table", export_day).agg(
        *[
            count_if(has_status(status)).alias(name)
            for name, status in _STATUS_BY_COUNT_COLUMN.items()
        ],
        F.max("exported_at").alias("last_exported_at"),
    )


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append incoming CSV lines to the typed tables or the quarantine, and update daily counts."""
    folder = output_folder(spark, output_dir)
    counts = KeyedTable(spark, f"{folder}/daily_loads", _COUNTS_SCHEMA, _COUNTS_KEY)
    combiners = {
        **dict.fromkeys(_STATUS_BY_COUNT_COLUMN, F.sum),
        "last_exported_at": F.max,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = rows_by_destination(batch_df)
        map_concurrently(
            spark,
            lambda name: append_batch(outputs[name], folder, name, batch_id),
            outputs,
        )
        upsert_totals(counts, daily_counts(batch_df), combiners, batch_id)

    lines = read_stream(spark, data_dir, schemas.RAW_CSV_LINES, pace)
    run_stream(
        classify_lines(lines), f"{folder}/checkpoints/ingest", process_batch, pace
    )
    return counts.read()
