"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Groups are processed from largest to smallest, and each is assigned to the shard with the least
remaining capacity that fits it. Groups of equal size are interchangeable, so the packing is computed
on a size histogram, and Spark maps each group to its shard by the group's rank in that order.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cartcast.llm.frames import pack_row, with_global_rank, unpack_row
from cartcast.operators.joins import broadcast_if_small, shuffle_join
from cartcast.sources.literals import literal_df
from cartcast.sources.tables import write_parquet
from cartcast.workspace import materialize

# Sizes are rounded up to this many significant bits. Sizes below 2**14 are exact, larger ones grow
# by at most 0.013%, and the histogram has fewer than 420,000 entries regardless of the group count.
SIZE_BITS = 14

_RANKS_PER_JOIN_KEY = 1024


class Placement(NamedTuple):
    """Assignment of the groups ranked ``first`` to ``last`` (inclusive) to ``shard``."""

    first: int
    last: int
    shard: int


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class OpenShards:
    """Shards ordered by remaining capacity, stored in a treap (randomized binary search tree)."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, shard: int) -> None:
        lower, upper = _treap_split(self._root, (free_space, shard))
        self._root = _treap_merge(
            _treap_merge(lower, _Node((free_space, shard), self._priorities.random())),
            upper,
        )

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the best-fit ``(free_space, shard)`` for ``size``, or None if none fits."""
        node, best_fit = self._root, None
        while node:
            node, best_fit = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_fit)
            )
        if best_fit:
            self._root = _treap_remove(self._root, best_fit)
        return best_fit


def _treap_split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, upper = _treap_split(node.right, key)
        return node, upper
    lower, node.left = _treap_split(node.left, key)
    return lower, node


def _treap_merge(lower: _Node | None, upper: _Node | None) -> _Node | None:
    if lower is None or upper is None:
        return lower or upper
    if lower.priority > upper.priority:
        lower.right = _treap_merge(lower.right, upper)
        return lower
    upper.left = _treap_merge(lower, upper.left)
    return upper


def _treap_remove(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key == node.key:
        return _treap_merge(node.left, node.right)
    if key < node.key:
        node.left = _treap_remove(node.left, key)
    else:
        node.right = _treap_remove(node.right, key)
    return node


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Pack ``(size, count)`` entries, sorted largest first. An oversized group gets its own shard.

    A shard remains the best fit while groups of the same size fit, so they are assigned in one step.
    """
    open_shards = OpenShards()
    placements = []
    rank = 0
    n_shards = 0
    for size, count in histogram:
        while count:
            free_space, shard = open_shards.pop_tightest(size) or (capacity, n_shards)
            n_placed = min(count, max(free_space // size, 1))
            placements.append(Placement(rank, rank + n_placed - 1, shard))
            rank = rank + n_placed
            count = count - n_placed
            n_shards = max(n_shards, shard + 1)
            if free_space - n_placed * size >= histogram[-1][0]:
                open_shards.add(free_space - n_placed * size, shard)
    return placements


def find_min_capacity_packing(
    histogram: Sequence[tuple[int, int]], shards: int
) -> list[Placement]:
    """Find the minimum-capacity packing into at most ``shards`` shards, to a tolerance of 0.1%."""

    def try_pack(capacity: int) -> list[Placement] | None:
        placements = best_fit_decreasing(histogram, capacity)
        return (
            placements
            if all(placement.shard < shards for placement in placements)
            else None
        )

    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in histogram:
        if size * remaining_shards > remaining_size:
            remaining_size = remaining_size - size * count
            remaining_shards = remaining_shards - count
    lower_bound = max(-(-remaining_size // remaining_shards), 1) - 1
    step = tolerance = max(lower_bound // 1000, 1)
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (candidate := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = candidate
    return best


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both zero-based and contiguous.

    Pass ``capacity`` to pack into as few shards of that size as the heuristic allows, or ``shards``
    to balance across a fixed number of shards. With too few groups, the last shards stay empty.

    Rows with the same ``group_key``, including null, get consecutive slots in one shard. A group
    over capacity gets its own shard. A null or negative ``size`` counts as 0, and a group's size is
    at least 1. Duplicate rows each get a slot. Existing columns with an output name are replaced.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    sized = pack_row(
        df,
        size=greatest(size.cast("long"), lit(0)),
        group=struct(group_key.alias("key")),
        serial=monotonically_increasing_id(),
    )
    materialized = materialize(sized, "sized-rows")
    totals = materialized.groupBy("group").agg(
        greatest(F.sum("size"), lit(1)).alias("size")
    )
    groups = with_global_rank(
        totals.withColumn("size", _round_up_size(col("size"))), desc("size"), "group"
    )
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    placements = (
        find_min_capacity_packing(histogram, shards)
        if shards
        else best_fit_decreasing(histogram, capacity)
    )

    assigned = shuffle_join(
        materialized, _map_groups_to_shards(groups, placements), "group"
    )
    ranked = with_global_rank(
        assigned, "shard", "group", xxhash64(to_json("row")), "serial"
    )
    shard_offsets = ranked.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    with_offsets = ranked.join(
        broadcast_if_small(shard_offsets, len(placements)), "shard"
    )
    return unpack_row(
        with_offsets, shard=col("shard"), slot=col("rank") - col("first_rank")
    )


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write assigned rows as Parquet, partitioned by shard and sorted by slot."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_parquet(sorted_rows, path, partition_by=["shard"])


def _round_up_size(size: Column) -> Column:
    dropped_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return size + pmod(-size, F.pow(2, dropped_bits).cast("long"))


def _map_groups_to_shards(
    groups: DataFrame, placements: Sequence[Placement]
) -> DataFrame:
    def to_bucket(rank_col: str) -> Column:
        return expr(f"{rank_col} div {_RANKS_PER_JOIN_KEY}")

    rank_ranges = literal_df(
        groups.sparkSession, placements, "low long, high long, shard int"
    )
    bucketed_ranges = rank_ranges.withColumn(
        "block", explode(sequence(to_bucket("low"), to_bucket("high")))
    )
    joined = shuffle_join(
        groups.withColumn("block", to_bucket("rank")), bucketed_ranges, "block"
    )
    return joined.filter("rank BETWEEN low AND high").select("group", "shard")
