"""Build DataFrames and columns from small Python collections, such as model metrics."""

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def literal_value(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal, sent to the JVM in one call (``lit`` needs one per element)."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame as a local relation, which has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return literal_df(spark, [], schema).limit(0)
