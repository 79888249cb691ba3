"""Training utilities for the small classifiers: label joins, bounded sampling and an optimizer."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from cartcast.operators.joins import broadcast_if_small
from cartcast.sources.literals import literal_df
from cartcast.workspace import materialize

Parameters = dict[str, np.ndarray]


class SampleLimit(NamedTuple):
    """The maximum number of rows and total text bytes to collect for training."""

    rows: int
    bytes: int


def is_held_out() -> Column:
    """Flag documents in the 20% holdout set excluded from training. Null ids are never held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % 5 == 0, lit(False))


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Materialize documents joined to a 0 or 1 ``label``, taking the maximum if there are several."""
    valid_labels = labels.filter(col(label_col).cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = materialize(
        valid_labels.agg(F.max(label_col).cast("int").alias("label")), "labels"
    )
    return materialize(
        docs.join(broadcast_if_small(valid_labels, valid_labels.count()), "doc_id"),
        "labelled",
    )


def bounded_sample(df: DataFrame, text_col: str, limit: SampleLimit) -> pa.Array:
    """Sample distinct, untruncated texts in hash order, within the row and byte limits."""
    hashed = df.filter(col(text_col).isNotNull()).select(
        text_col, xxhash64(text_col).alias("lot")
    )
    sizes = (
        hashed.select("lot", octet_length(text_col))
        .distinct()
        .orderBy("lot")
        .take(limit.rows)
    )
    selected_hashes, remaining_bytes = [], limit.bytes
    for text_hash, size in sizes:
        if size <= remaining_bytes:
            selected_hashes.append((text_hash,))
            remaining_bytes -= size
    selected_df = broadcast(literal_df(df.sparkSession, selected_hashes, "lot long"))
    sample = hashed.join(selected_df, "lot", "left_semi").distinct().toArrow()
    return sample.sort_by("lot")[text_col].combine_chunks()


def sample_per_label(examples: DataFrame, limit: SampleLimit) -> list[pa.Array]:
    """Return two bounded text samples, the first for label 0 and the second for label 1."""
    label_dfs = (examples.filter(col("label") == label) for label in (0, 1))
    return [bounded_sample(df, "text", limit) for df in label_dfs]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates named parameters in place."""

    def __init__(self, parameters: Parameters, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
