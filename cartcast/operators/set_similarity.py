"""Set similarity search using MinHash locality-sensitive hashing (LSH) and exact verification.

Only sets that match on a whole band of min-hashes are compared. Band length grows with the number
of sets, which keeps random collisions linear rather than quadratic in that number. Identical sets
are deduplicated, so each is hashed and compared only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    greatest,
    least,
    lit,
    sha2,
    to_json,
)

from cartcast.operators.joins import fan_out_join, group_summary, shuffle_join
from cartcast.operators.shipping import register_pickle_by_value
from cartcast.operators.spreading import task_count_for_rows
from cartcast.operators.tiles import replicate_across_blocks, with_blocks
from cartcast.settings import BUFFER_ITEMS, FAN_OUT_ROWS, task_count
from cartcast.workspace import materialize

register_pickle_by_value(__name__)

_ROUNDING_TOLERANCE = 1e-9
_BAND_KEYS_SCHEMA = "id long, size int, bucket long"
_PACKED_KEYS_SCHEMA = "band int, part int, id binary, size binary, bucket binary"
_PACKED_KEY_DTYPES = {"id": np.int64, "size": np.int32, "bucket": np.int64}


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with ``bands`` hash keys per set, each made of ``length`` min-hashes."""

    length: int
    bands: int

    @classmethod
    def choose(cls, set_count: int, threshold: float, miss_chance: float) -> "Banding":
        """Choose a scheme whose false negative rate at ``threshold`` is at most ``miss_chance``."""
        length = max(3, round(math.log10(max(set_count, 1))))
        mismatch_prob = 1 - threshold**length
        return cls(
            length,
            math.ceil(math.log(miss_chance, mismatch_prob)) if mismatch_prob else 1,
        )

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one batch of ``id``, ``size`` and ``bucket`` per band for each input batch.

        Input batches must have ``id`` and non-empty ``items``.
        """
        seeds = _mix64(np.arange(1, self.bands * self.length + 1, dtype=np.uint64))
        for batch in batches:
            encoded = batch["items"].flatten().dictionary_encode()
            items = encoded.dictionary.to_numpy().view(np.uint64)
            codes = encoded.indices.to_numpy()
            sizes = batch["items"].value_lengths().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            for band_seeds in seeds.reshape(self.bands, self.length):
                key = np.zeros(len(offsets), dtype=np.uint64)
                for seed in band_seeds:
                    key = _mix64(
                        key
                        ^ np.minimum.reduceat(_mix64(items ^ seed).take(codes), offsets)
                    )
                yield pa.record_batch(
                    {"id": batch["id"], "size": sizes, "bucket": key.view("i8")}
                )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_similar_sets(
    sets: DataFrame, threshold: float, miss_chance: float = 0.02
) -> DataFrame:
    """Find pairs ``id < other_id`` with their ``shared`` item count and Jaccard ``similarity``.

    ``sets`` has a 64-bit ``id`` and ``items``, a sorted non-empty array of distinct 64-bit ids.
    Reported similarities are exact and never below ``threshold``.
    """
    fingerprint = sha2(to_json("items"), 256)
    sets = materialize(sets.withColumn("fingerprint", fingerprint), "sets")
    duplicates = _find_duplicate_sets(sets)
    unique_sets = sets.join(
        duplicates.filter(col("id") != col("original")), "id", "left_anti"
    )

    set_count = sets.count()
    banding = Banding.choose(set_count, threshold, miss_chance)
    band_keys = shared_band_keys(unique_sets, set_count, banding)
    candidates = candidate_pairs(materialize(band_keys, "band-keys"), threshold)
    verified_pairs = _verify(candidates, sets, threshold)
    for id_col in ("id", "other_id"):
        verified_pairs = _expand_to_duplicates(verified_pairs, id_col, duplicates)
    similar_pairs = verified_pairs.withColumns(
        {"id": least("id", "other_id"), "other_id": greatest("id", "other_id")}
    )
    duplicate_pairs = _self_join_by_tile(
        _assign_blocks(duplicates, "original"), "original"
    ).select("id", "other_id", "shared", lit(1.0).alias("similarity"))
    return duplicate_pairs.unionByName(similar_pairs)


def shared_band_keys(sets: DataFrame, set_count: int, banding: Banding) -> DataFrame:
    """Return ``id``, ``size`` and ``bucket`` for band keys shared by at least two sets.

    Most keys belong to only one set. They are shuffled once in packed binary chunks and never
    expanded into rows. Each band is partitioned by key so that each partition fits in a buffer.
    """
    spark = sets.sparkSession
    parts = len(_PACKED_KEY_DTYPES) * set_count // BUFFER_ITEMS.of(spark) + 1
    return (
        sets.select("id", "items")
        .mapInArrow(partial(_pack_band_keys, banding, parts), _PACKED_KEYS_SCHEMA)
        .repartition(
            task_count_for_rows(spark, set_count * banding.bands), "band", "part"
        )
        .groupBy("band", "part")
        .applyInArrow(_filter_shared_keys, _BAND_KEYS_SCHEMA)
    )


def _pack_band_keys(
    banding: Banding, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_index, keys in enumerate(banding.keys(batches)):
        columns = {
            name: keys[name].to_numpy().astype(dtype)
            for name, dtype in _PACKED_KEY_DTYPES.items()
        }
        partition_ids = (columns["bucket"] % parts).astype(np.int32)
        sort_indices = np.argsort(partition_ids, kind="stable")
        unique_partitions, offsets = np.unique(
            partition_ids[sort_indices], return_index=True
        )
        packed = {
            name: list(map(_byte_shuffle, np.split(values[sort_indices], offsets[1:])))
            for name, values in columns.items()
        }
        band = np.full(len(unique_partitions), batch_index % banding.bands, np.int32)
        yield pa.record_batch({"band": band, "part": unique_partitions, **packed})


def _byte_shuffle(numbers: np.ndarray) -> bytes:
    """Group bytes by their position within each value so that the high bytes compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _byte_unshuffle(packed: list[bytes], dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    byte_planes = np.hstack(
        [np.frombuffer(chunk, np.uint8).reshape(width, -1) for chunk in packed]
    )
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def _filter_shared_keys(parcels: pa.Table) -> pa.Table:
    columns = {
        name: _byte_unshuffle(parcels[name].to_pylist(), dtype)
        for name, dtype in _PACKED_KEY_DTYPES.items()
    }
    _, bucket_indices, bucket_sizes = np.unique(
        columns["bucket"], return_inverse=True, return_counts=True
    )
    return pa.table(columns).filter(bucket_sizes[bucket_indices] > 1)


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return all ids of duplicated sets, with each set's minimum id as ``original``."""
    aggregates = F.min("id").alias("original"), count("*").alias("owners")
    duplicate_groups = group_summary(sets, ["fingerprint"], *aggregates).filter(
        col("owners") > 1
    )
    size = F.size("items").cast("long").alias("shared")
    return materialize(
        sets.join(duplicate_groups, "fingerprint").select("id", "original", size),
        "copies",
    )


def _assign_blocks(df: DataFrame, group_col: str) -> DataFrame:
    return with_blocks(df, [group_col], "id", FAN_OUT_ROWS.of(df.sparkSession))


def _self_join_by_tile(
    blocked_df: DataFrame, group_col: str, *extra_cols: str
) -> DataFrame:
    """Self-join groups by tile into pairs ``id < other_id``, with both sides' ``extra_cols``."""
    tiled_df = replicate_across_blocks(blocked_df)
    tile_keys = [group_col, "block", "other_block"]
    transposed_df = tiled_df.select(
        group_col, "other_block", "block", "id", *extra_cols
    )
    right = transposed_df.toDF(
        *tile_keys, *[f"other_{name}" for name in ("id", *extra_cols)]
    )
    left = tiled_df.repartition(task_count(blocked_df.sparkSession), *tile_keys)
    return shuffle_join(left, right, tile_keys).filter(col("id") < col("other_id"))


def candidate_pairs(band_keys: DataFrame, threshold: float) -> DataFrame:
    """Return distinct id pairs that share a bucket and whose size ratio meets ``threshold``."""
    min_size = least("size", "other_size")
    max_size = greatest("size", "other_size")
    pairs = _self_join_by_tile(_assign_blocks(band_keys, "bucket"), "bucket", "size")
    return (
        pairs.filter(min_size >= max_size * threshold - _ROUNDING_TOLERANCE)
        .select("id", "other_id")
        .distinct()
    )


def _verify(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    for prefix in ("", "other_"):
        items = sets.select("id", "items").toDF(f"{prefix}id", f"{prefix}items")
        candidates = shuffle_join(candidates, items, f"{prefix}id")
    overlaps = candidates.select(
        "id",
        "other_id",
        F.size(array_intersect("items", "other_items")).cast("long").alias("shared"),
        (F.size("items") + F.size("other_items")).alias("sizes"),
    )
    intersection_size = col("shared")
    total_size = col("sizes")
    similar_pairs = overlaps.filter(
        intersection_size * (1 + threshold)
        >= total_size * threshold - _ROUNDING_TOLERANCE
    )
    return similar_pairs.withColumn(
        "similarity", intersection_size / (total_size - intersection_size)
    ).drop("sizes")


def _expand_to_duplicates(
    pairs: DataFrame, id_col: str, duplicates: DataFrame
) -> DataFrame:
    """Replicate each pair for every duplicate of the set identified by ``id_col``."""
    pairs = materialize(pairs, "similar-pairs")
    duplicate_ids = (
        duplicates.filter("id != original")
        .select("original", "id")
        .toDF(id_col, "owner")
    )
    replicated_pairs = (
        fan_out_join(pairs, duplicate_ids, id_col, "owner")
        .drop(id_col)
        .withColumnRenamed("owner", id_col)
    )
    return pairs.unionByName(replicated_pairs)
