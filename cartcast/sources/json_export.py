"""Read and write JSON Lines in the format used for data warehouse exports.

64-bit integers are serialized as strings because many JSON readers would lose precision. Null
fields are omitted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from cartcast.sources.tables import cast_to_schema, overwrite_writer
from cartcast.workspace import releasing_shuffle_files

# Every line repeats the field names, so uncompressed output is many times the size of the table.
# Gzip is not splittable (one task reads a whole file), so cap the records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "TWO",
    "maxRecordsPerFile": 250_000,
}


def write_json_export(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite the JSON export at ``path``, using gzip if ``compressed`` is true."""
    writer = overwrite_writer(cast_to_schema(df, _to_export_schema(df.schema)))
    if compressed:
        writer = writer.options(**_GZIP_OPTIONS)
    with releasing_shuffle_files(df.sparkSession):
        writer.json(path, ignoreNullFields=True)


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON export as ``schema``, without schema inference. Fails on malformed records."""
    return cast_to_schema(
        spark.read.json(path, schema=_to_export_schema(schema), mode="FAILFAST"), schema
    )


def _to_export_schema(schema: StructType) -> StructType:
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, IntegralType)
                else field
            )
            for field in schema
        ]
    )
