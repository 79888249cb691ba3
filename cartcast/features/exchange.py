"""Import a model table from a JSON export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from cartcast.features.candidates import model_rows
from cartcast.features.columns import COUNT_FEATURES, DAY_FEATURES, MODEL_TABLE_SCHEMA
from cartcast.functions.eval_sets import is_test, is_train
from cartcast.sources.json_export import read_json_export, write_json_export
from cartcast.sources.tables import Tables, cast_to_schema, table_path, write_table
from cartcast.workspace import output_folder, scratch_scope

TRAINING_INPUT = "training_input"

_INT_FIELDS = {
    name: StructField(name, IntegerType()) for name in (*DAY_FEATURES, *COUNT_FEATURES)
}
_INPUT_SCHEMA = StructType(
    [_INT_FIELDS.get(field.name, field) for field in MODEL_TABLE_SCHEMA]
).add("label", IntegerType())


def import_model_table(
    spark: SparkSession, export_path: str, output_dir: str
) -> DataFrame:
    """Write an exported model table as training input and return the written table.

    Truncates days to whole numbers, casts days and counts to 32-bit integers, and adds ``label``.
    The output is partitioned by ``eval_set``, so train and test reads can use partition pruning.
    """
    raw_df = read_json_export(spark, export_path, MODEL_TABLE_SCHEMA)
    typed_df = cast_to_schema(
        raw_df.withColumn("label", col("reordered")), _INPUT_SCHEMA
    )
    return write_table(typed_df, output_dir, TRAINING_INPUT, partition_by=["eval_set"])


def read_training_input(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the imported training input from ``folder`` as (train, test) DataFrames."""
    df = spark.read.schema(_INPUT_SCHEMA).parquet(table_path(folder, TRAINING_INPUT))
    df = df.select(*_INPUT_SCHEMA.names)
    return df.filter(is_train()), df.filter(is_test())


def model_table_json_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the model table to temporary JSON and import it as typed training input."""
    with scratch_scope(spark) as scratch_dir:
        export_path = f"{scratch_dir}/model_table.json"
        with scratch_scope(spark):
            write_json_export(
                model_rows(Tables(spark, data_dir)), export_path, compressed=True
            )
        return import_model_table(spark, export_path, output_folder(spark, output_dir))
