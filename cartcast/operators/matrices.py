"""Helpers for passing many numeric columns to NumPy as a single array column.

Spark sums the sizes of all Arrow columns after every row it writes. With two dozen columns,
that overhead exceeds the cost of writing the values.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from cartcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def matrix_row(columns: Iterable[Column]) -> Column:
    """Combine columns into one array of doubles named ``cells``."""
    return array(*[column.cast("double") for column in columns]).alias("cells")


def as_matrix(cells: pa.Array, width: int) -> np.ndarray:
    """Reshape a batch's flattened arrays into one matrix row per record. Nulls become NaN."""
    return cells.to_numpy(zero_copy_only=False).reshape(-1, width)


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack flags into 64-bit words so that one bitwise operation processes 64 rows."""
    words = np.zeros(math.ceil(len(flags) / 64), np.uint64)
    packed = np.packbits(flags)
    words.view(np.uint8)[: len(packed)] = packed
    return words


def unpack_bits(words: np.ndarray, count: int) -> np.ndarray:
    """Unpack the first ``count`` bits into one byte each."""
    return np.unpackbits(words.view(np.uint8), count=count)


def to_bytes(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to one binary value that Spark can transfer without per-row overhead."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(pa.py_buffer(packed)).read_next_batch()


def from_arrow_batches(spark: SparkSession, batches: RDD, schema: str) -> DataFrame:
    """Create a DataFrame from an RDD of Arrow batches without building a Python object per row."""

    def deserialize(packed: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            from_bytes(payload.as_py())
            for outer_batch in packed
            for payload in outer_batch["batch"]
        )

    packed = batches.map(lambda batch: (to_bytes(batch),))
    return spark.createDataFrame(packed, "batch binary").mapInArrow(deserialize, schema)
