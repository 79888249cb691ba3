"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each document is split into full-length sequences and one shorter remainder. The remainders are
packed one sequence at a time (Gupta and Ho, 1999): take the longest, then solve a subset-sum
problem for the lengths that best fill the remaining space. Documents are hash-partitioned into
pools of a few megabytes, which also randomizes their order, and each pool is tokenized and packed
by one task.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartcast.llm.arrays import lengths_to_bounds
from cartcast.llm.memory import release_freed_memory
from cartcast.llm.text import binary_array
from cartcast.llm.tokenizing import TextEncoder
from cartcast.operators.shipping import broadcast_object
from cartcast.settings import task_count
from cartcast.workspace import materialize

POOL_BYTES = 6 << 20

# Per-row overhead used when sizing pools, so that empty texts cannot accumulate in a single pool.
_ROW_BYTES = 64
_POOL_SHIFT = 32
_PIECE_SCHEMA = (
    "row_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start``. ``document`` is a row index within the pool."""

    document: int
    start: int
    length: int


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], max_sum: int
) -> Counter[int]:
    """Return how many of each length to take to maximize the sum without exceeding ``max_sum``.

    ``lengths`` must be sorted in ascending order. Reachable sums are tracked in an integer bitset,
    where bit s is set if sum s is reachable. Lengths are added longest first, in batches of 1, 2,
    4, ... copies, and the solution is recovered by backtracking through the saved bitsets.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for index in range(bisect_right(lengths, max_sum) - 1, -1, -1):
        length = lengths[index]
        remaining = min(counts[length], max_sum // length)
        batch_size = 1
        while remaining:
            history.append((reachable, length, batch_size))
            reachable |= (reachable << length * batch_size) & mask
            remaining -= batch_size
            batch_size = min(2 * batch_size, remaining)
        if reachable >> max_sum:
            break
    selected, total = Counter(), reachable.bit_length() - 1
    while total:
        first_with_total = bisect_left(
            history, 1, key=lambda step: step[0] >> total & 1
        )
        _, length, batch_size = history[first_with_total - 1]
        selected[length] += batch_size
        total -= length * batch_size
    return selected


def pack_minimum_slack_bins(
    pieces: Sequence[Piece], capacity: int
) -> Iterator[list[Piece]]:
    """Yield bins of pieces, reusing each packing pattern while enough pieces remain."""
    pending = defaultdict(list)
    for piece in pieces:
        pending[piece.length].append(piece)
    lengths = sorted(pending)
    counts = {length: len(group) for length, group in pending.items()}
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        pattern = solve_subset_sum(lengths, counts, capacity - longest) + Counter(
            [longest]
        )
        counts[longest] += 1
        for _ in range(
            min(counts[length] // per_bin for length, per_bin in pattern.items())
        ):
            yield [pending[length].pop() for length in pattern.elements()]
        for length in pattern:
            counts[length] = len(pending[length])
            if not counts[length]:
                del lengths[bisect_left(lengths, length)]


def plan_sequences(
    doc_tokens: Sequence[int], capacity: int, max_slack: int
) -> list[list[Piece]]:
    """Assign each token to exactly one sequence, splitting and repacking bins over ``max_slack``."""
    sequences, remainders, to_repack = [], [], []
    for doc_index, num_tokens in enumerate(doc_tokens):
        remainder_start = num_tokens - num_tokens % capacity
        sequences.extend(
            [Piece(doc_index, start, capacity)]
            for start in range(0, remainder_start, capacity)
        )
        if remainder_start < num_tokens:
            remainders.append(
                Piece(doc_index, remainder_start, num_tokens - remainder_start)
            )
    for pieces in pack_minimum_slack_bins(remainders, capacity):
        if capacity - sum(piece.length for piece in pieces) <= max_slack:
            sequences.append(pieces)
        else:
            to_repack.extend(pieces)
    free_space = 0
    for doc_index, start, length in to_repack:
        while length:
            if not free_space:
                sequences.append([])
                free_space = capacity
            piece_length = min(length, free_space)
            sequences[-1].append(Piece(doc_index, start, piece_length))
            start, length, free_space = (
                start + piece_length,
                length - piece_length,
                free_space - piece_length,
            )
    return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    max_padding: float = 0.01,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as the token ids of its ``text`` followed by ``eos_id``; a null or
    empty text yields only ``eos_id``. Each piece has a ``doc_id``, a ``start`` and ``length`` within
    the document's ``doc_tokens`` tokens, a ``sequence_id`` and ``offset``, and its ``ids`` as
    little-endian unsigned 32-bit integers. Rows with null or duplicate ids are also packed, and
    ``row_id`` distinguishes them. Other columns are ignored. Row and sequence ids are unique but
    not consecutive.

    Except for one sequence per pool, the padding fraction is at most ``max_padding``. When it is 1,
    documents are split only as often as their length requires.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    encoder = broadcast_object(spark, TextEncoder(tokenizer_path))
    max_slack = int(max_padding * capacity)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pieces = _pack_pool(
            pool.sort_by("lot"), encoder.value, capacity, eos_id, max_slack
        )
        release_freed_memory()
        return pieces

    id_type = docs.select("doc_id").schema[0].dataType
    schema = StructType(
        [*StructType().add("doc_id", id_type), *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    pools = (
        _with_pool(docs, pool_bytes)
        .repartition(task_count(spark), "pool")
        .groupBy("pool")
    )
    return pools.applyInArrow(pack_pool, schema)


def build_padded_sequences(
    pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and the piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(4, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            rpad(ids, 4 * capacity, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _with_pool(docs: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign rows to pools by hash, salting heavily duplicated rows to avoid skew."""
    hashed = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("lot"))
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    key_stats = hashed.groupBy("lot").agg(
        F.sum(row_bytes).alias("bytes"), count("*").alias("rows")
    )
    key_stats = materialize(key_stats, "pool-lots")
    num_pools = math.ceil((key_stats.agg(F.sum("bytes")).first()[0] or 1) / pool_bytes)
    skewed_keys = key_stats.filter((col("rows") > 2) & (col("bytes") > pool_bytes))
    hot_keys = skewed_keys.orderBy(desc("bytes"), "lot").take(
        task_count(docs.sparkSession)
    )
    salt = when(
        col("lot").isin([row.lot for row in hot_keys]), monotonically_increasing_id()
    )
    assigned = hashed.withColumn(
        "pool", pmod(xxhash64("lot", *[salt] * bool(hot_keys)), lit(num_pools))
    )
    # The salt depends on row order, so materialize it to keep pools stable across task retries.
    return materialize(assigned, "salted-pools") if hot_keys else assigned


def _pack_pool(
    pool: pa.Table, encoder: TextEncoder, capacity: int, eos_id: int, max_slack: int
) -> pa.Table:
    ids, bounds = encoder.encode(pool["text"].combine_chunks())
    ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
    doc_tokens = np.diff(bounds) + 1
    placements = []
    for sequence_index, pieces in enumerate(
        plan_sequences(doc_tokens.tolist(), capacity, max_slack)
    ):
        offset = 0
        for piece in pieces:
            placements.append((*piece, sequence_index, offset))
            offset += piece.length
    doc_index, start, length, sequence_index, offset = np.array(sorted(placements)).T
    base_id = pool["pool"][0].as_py() << _POOL_SHIFT
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(doc_index),
            "row_id": base_id + doc_index,
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": base_id + sequence_index,
            "offset": offset,
            "ids": binary_array(ids, lengths_to_bounds(length)),
        }
    )
