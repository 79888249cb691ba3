"""A large training set that is read once and reused to fit and evaluate multiple models.

Transferring rows to Python costs more than any later fitting step, so they are transferred once
and partitioned evenly as dictionary-encoded Arrow batches. Medians, bins and imputed values are
computed from each batch's small dictionaries, and later jobs reuse the same shuffle output.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartcast.features.columns import FEATURES
from cartcast.models.boosting import BLOCK_ROWS, Block, bins_of, balanced_task_count
from cartcast.models.inputs import feature_value
from cartcast.models.tree_scoring import TreeScorer
from cartcast.operators.histograms import VALUE_COUNTS_SCHEMA, medians_from_counts
from cartcast.operators.matrices import (
    as_matrix,
    from_bytes,
    matrix_row,
    from_arrow_batches,
    to_bytes,
)
from cartcast.operators.shipping import register_pickle_by_value
from cartcast.settings import CACHED_FIT_ROWS

register_pickle_by_value(__name__)

ROW_KEY = ("order_id", "product_id")
KEY_AND_LABEL = (*ROW_KEY, "reordered")

_PREDICTION_SCHEMA = (
    "order_id long, product_id long, reordered long, probability double"
)


@dataclass(frozen=True)
class EncodedRows:
    """Encoded, labelled model table rows. ``by_fold`` holds (fold, serialized batch) pairs."""

    spark: SparkSession
    by_fold: RDD

    @classmethod
    def of(
        cls, materialized_df: DataFrame, row_count: int, fold: Column | None = None
    ) -> Self:
        spark = materialized_df.sparkSession
        tasks = balanced_task_count(spark, row_count)
        fold = (lit(0) if fold is None else fold).alias("fold")
        features_col = matrix_row(map(feature_value, FEATURES))
        key_and_label_cols = [
            col(name).cast("long").alias(name) for name in KEY_AND_LABEL
        ]
        matrix_df = materialized_df.select(features_col, *key_and_label_cols, fold)
        encoded_df = matrix_df.mapInArrow(
            partial(_distribute_batches, tasks), "task int, fold int, batch binary"
        )
        return cls(
            spark, encoded_df.repartitionById(tasks, "task").select("fold", "batch").rdd
        )

    def only(self, fold: int) -> Self:
        return replace(self, by_fold=self.by_fold.filter(lambda row: row.fold == fold))

    def without(self, fold: int) -> Self:
        return replace(self, by_fold=self.by_fold.filter(lambda row: row.fold != fold))

    def medians(self) -> dict[str, float]:
        """Return each feature's exact lower median, or 0 if it has no values."""
        counts = from_arrow_batches(
            self.spark, self._batches().map(_value_counts), VALUE_COUNTS_SCHEMA
        )
        medians_df = (
            medians_from_counts(counts, FEATURES)
            .fillna(0)
            .select("column_name", "median")
        )
        medians_by_name = dict(medians_df.collect())
        return {name: medians_by_name[name] for name in FEATURES}

    def values_at(self, keys_df: DataFrame, medians: Mapping[str, float]) -> np.ndarray:
        """Return imputed values, shaped (features, rows), for all rows matching ``keys_df``.

        The keys are collected to the driver, so ``keys_df`` must be small.
        """
        keys = keys_df.dropna().toArrow()
        return np.hstack(
            self._batches().map(partial(_lookup_features, keys, medians)).collect()
        )

    def binned(
        self, medians: Mapping[str, float], thresholds: Sequence[np.ndarray]
    ) -> RDD:
        """Return binned blocks for tree training."""
        return self._batches().map(partial(_bin_batch, medians, thresholds))

    def scored(
        self, medians: Mapping[str, float], scorers: Sequence[TreeScorer]
    ) -> RDD:
        """Return Arrow batches with each row's label and its probability from each scorer."""
        return self._batches().map(partial(_score_batch, medians, scorers))

    def chances(self, medians: Mapping[str, float], scorer: TreeScorer) -> DataFrame:
        """Return each row's key, label and predicted ``probability``."""
        return from_arrow_batches(
            self.spark,
            self._batches().map(partial(_score_batch_with_keys, medians, scorer)),
            _PREDICTION_SCHEMA,
        )

    def _batches(self) -> RDD:
        return self.by_fold.values().map(from_bytes)


def encode_if_large(materialized_df: DataFrame, fold: Column) -> EncodedRows | None:
    """Encode the rows by ``fold``, or return None if the dataset is small enough for MLlib."""
    row_count = materialized_df.count()
    if row_count <= CACHED_FIT_ROWS.of(materialized_df.sparkSession):
        return None
    return EncodedRows.of(materialized_df, row_count, fold)


def _distribute_batches(
    tasks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each fold's rows in batches of bounded size and assign them to tasks round-robin."""
    task_counters = defaultdict(
        partial(itertools.count, TaskContext.get().partitionId())
    )
    buffers = defaultdict(list)
    buffered_rows = Counter()

    def flush(fold: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffers.pop(fold))
        encoded = pa.record_batch(list(map(_coded, table.columns)), table.column_names)
        task_and_fold = np.array(
            [[next(task_counters[fold]) % tasks], [fold]], np.int32
        )
        del buffered_rows[fold]
        return pa.record_batch(
            [*task_and_fold, [to_bytes(encoded)]], ["task", "fold", "batch"]
        )

    for batch in batches:
        flat_values, folds = batch["cells"].flatten(), batch["fold"].to_numpy()
        values, is_null = (
            as_matrix(array, len(FEATURES))
            for array in (flat_values, flat_values.is_null())
        )
        for fold in np.unique(folds).tolist():
            fold_indices = np.flatnonzero(folds == fold)
            for indices in np.split(
                fold_indices, range(BLOCK_ROWS, len(fold_indices), BLOCK_ROWS)
            ):
                if buffered_rows[fold] + len(indices) > BLOCK_ROWS:
                    yield flush(fold)
                features = zip(
                    FEATURES, values[indices].T.copy(), is_null[indices].T.copy()
                )
                columns = {name: _with_nulls(*column) for name, *column in features}
                columns |= {name: batch[name].take(indices) for name in KEY_AND_LABEL}
                buffers[fold].append(pa.record_batch(columns))
                buffered_rows[fold] += len(indices)
    yield from map(flush, list(buffers))


def _with_nulls(values: np.ndarray, is_null: np.ndarray) -> pa.Array:
    return pa.array(values, mask=is_null if is_null.any() else None)


def _coded(column: pa.ChunkedArray) -> pa.DictionaryArray:
    """Dictionary-encode a column, including nulls, using the narrowest index type that fits."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return pa.DictionaryArray.from_arrays(
        pa.array(codes), encoded.dictionary, safe=False
    )


def _value_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = batch.select(FEATURES).columns
    cardinalities = [len(column.dictionary) for column in columns]
    return pa.record_batch(
        {
            "column_no": np.arange(len(columns), dtype=np.int32).repeat(cardinalities),
            "value": pa.concat_arrays([column.dictionary for column in columns]),
            "rows": np.concatenate(
                [np.bincount(column.indices.to_numpy()) for column in columns]
            ),
        }
    )


def _iter_encoded_features(
    medians: Mapping[str, float], batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each feature's dictionary values and row codes, imputing nulls with the median."""
    for name, median in medians.items():
        yield batch[name].dictionary.fill_null(median).to_numpy(), batch[
            name
        ].indices.to_numpy()


def _imputed_matrix(medians: Mapping[str, float], batch: pa.RecordBatch) -> np.ndarray:
    return np.array(
        [values.take(codes) for values, codes in _iter_encoded_features(medians, batch)]
    )


def _decode_labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["reordered"].dictionary_decode().to_numpy().astype(np.int8)


def _lookup_features(
    keys: pa.Table, medians: Mapping[str, float], batch: pa.RecordBatch
) -> np.ndarray:
    """Return the imputed features of the rows matching ``keys``.

    Keys are matched on their pair of dictionary codes and skipped if the batch lacks either one.
    """
    orders, products = batch.select(ROW_KEY).columns
    codes = [pc.index_in(keys[name], batch[name].dictionary) for name in ROW_KEY]
    lookup_keys, batch_keys = (
        order_codes.to_numpy().astype(np.int64) * len(products.dictionary)
        + product_codes.to_numpy()
        for order_codes, product_codes in (
            pa.table(codes, ROW_KEY).drop_null().columns,
            (orders.indices, products.indices),
        )
    )
    return _imputed_matrix(
        medians, batch.take(np.flatnonzero(pc.is_in(batch_keys, pa.array(lookup_keys))))
    )


def _bin_batch(
    medians: Mapping[str, float],
    thresholds: Sequence[np.ndarray],
    batch: pa.RecordBatch,
) -> Block:
    features = zip(thresholds, _iter_encoded_features(medians, batch))
    bins = np.array(
        [bins_of(edges, values).take(codes) for edges, (values, codes) in features]
    )
    return bins, 2 * _decode_labels(batch) - 1, bins[:0]


def _score_batch(
    medians: Mapping[str, float], scorers: Sequence[TreeScorer], batch: pa.RecordBatch
) -> pa.RecordBatch:
    features = _imputed_matrix(medians, batch)
    probabilities = {
        f"chance_{i}": scorer.chances_of(features) for i, scorer in enumerate(scorers)
    }
    return pa.record_batch({"is_bought": _decode_labels(batch) == 1, **probabilities})


def _score_batch_with_keys(
    medians: Mapping[str, float], scorer: TreeScorer, batch: pa.RecordBatch
) -> pa.RecordBatch:
    key_and_label_cols = {
        name: batch[name].dictionary_decode() for name in KEY_AND_LABEL
    }
    return pa.record_batch(
        {
            **key_and_label_cols,
            "probability": scorer.chances_of(_imputed_matrix(medians, batch)),
        }
    )
