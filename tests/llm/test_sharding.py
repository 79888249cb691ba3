import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, octet_length

from cartcast.llm import queries
from cartcast.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity_packing,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sorted_table,
    with_conflicting_columns,
)
from tests.sessions import to_sorted_pandas

SIZES_STRATEGY = st.lists(st.integers(1, 30), max_size=60).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def expand_shard_assignments(assignments) -> list[int]:
    return [shard for first, last, shard in assignments for _ in range(first, last + 1)]


def assert_contiguous_slots(rows) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )


@given(SIZES_STRATEGY, st.integers(1, 50))
def test_histogram_packing_matches_sequential_best_fit(sizes, capacity):
    remaining_capacities, expected = [], []
    for size in sizes:
        candidates = [
            (remaining, shard)
            for shard, remaining in enumerate(remaining_capacities)
            if remaining >= size
        ]
        remaining, shard = min(
            candidates, default=(capacity, len(remaining_capacities))
        )
        remaining_capacities[shard : shard + 1] = [remaining - size]
        expected.append(shard)
    assert (
        expand_shard_assignments(
            best_fit_decreasing(list(Counter(sizes).items()), capacity)
        )
        == expected
    )


@given(SIZES_STRATEGY, st.integers(1, 8))
def test_min_capacity_packing_respects_shard_count(sizes, num_shards):
    shard_ids = expand_shard_assignments(
        find_min_capacity_packing(list(Counter(sizes).items()), num_shards)
    )
    loads = Counter()
    for shard, size in zip(shard_ids, sizes, strict=True):
        loads[shard] += size
    assert set(shard_ids) <= set(range(num_shards))
    assert all(load <= sum(sizes) / num_shards + sizes[0] for load in loads.values())


def test_fixed_capacity_sharding_handles_edge_cases_and_oversized_group(
    spark, tight_limits, tmp_path
):
    rng, capacity = random.Random(0), 60_000
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng, rng.randrange(400)) for _ in range(300)),
        "y" * 40_001,
    ]
    texts += ["hot " * 200] * 150
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "shard", "size"
    )
    sharded_df = assign_shards(
        docs, octet_length("text"), col("text"), capacity=capacity
    )
    actual = to_sorted_pandas(
        write_shards(sharded_df.drop("a.b"), f"{tmp_path}/shards"), "position"
    )
    assert len(actual) == len(texts) and set(actual["size"]) == {"mine"}
    assert actual.groupby("text", dropna=False).shard.nunique().max() == 1
    loads = (
        actual.text.fillna("")
        .map(lambda text: len(text.encode()))
        .groupby(actual.shard)
        .sum()
    )
    assert loads[0] == 150 * 800 and loads[1:].max() <= capacity
    assert len(loads) - 1 == -(-loads[1:].sum() // capacity)
    assert_contiguous_slots(actual)


def test_empty_input_returns_no_shards_and_count_or_capacity_is_required(spark):
    args = create_documents_df(spark, []), lit(1), col("text")
    assert assign_shards(*args, shards=3).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(*args)


def test_query_balances_shards_and_colocates_duplicate_texts(spark, sample_dir):
    texts = [
        text.encode()
        for text in read_sorted_table(sample_dir, "documents")["text"].to_pylist()
    ]
    actual = to_sorted_pandas(
        queries.document_shards(spark, sample_dir), "doc_id"
    ).assign(text=texts)
    assert actual["size"].tolist() == [len(text) + 8 for text in texts]
    assert actual.text_crc32.tolist() == list(map(zlib.crc32, texts))
    loads = actual.groupby("shard")["size"].sum()
    assert loads.index.tolist() == list(range(24)) and loads.max() < 1.03 * loads.min()
    assert actual.groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(actual)
