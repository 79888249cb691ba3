import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import jaccard_join, queries, sql
from cartcast.llm.jaccard_join import (
    allocate_probes,
    drop_near_duplicates,
    find_jaccard_components,
)
from cartcast.llm.signatures import ShingleSets, JaccardThreshold, intersection_sizes
from cartcast.llm.text import TextBatch
from cartcast.sources.literals import literal_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm.brute_force import (
    find_connected_components,
    shingles_of,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    collect_in_input_order,
    generate_text,
    read_sorted_table,
    with_conflicting_columns,
)
from tests.sessions import to_sorted_tuples


def generate_near_threshold_texts() -> list[str | None]:
    """Generate clusters of varied-length texts near the similarity threshold, plus a long chain."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "É", "é"]
    for size in (*range(5, 30), 36, 67, 68, 75, 131, 140, 260, 300, 520):
        words = generate_text(rng, size).split()
        texts += [
            apply_random_edits(rng, " ".join(words), rng.randrange(2 + size // 35))
            for _ in range(5)
        ]
        other_words = generate_text(rng, size).split()
        texts += [
            " ".join(other_words),
            " ".join(other_words[: 4 - (-4 * (size - 4) // 5) - size % 2]),
        ]
    chain_words = generate_text(rng, 700).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 600, 10)]
    cluster_text = generate_text(rng, 150)
    long_text = generate_text(rng, 20_000)
    texts += [
        apply_random_edits(rng, cluster_text, rng.randrange(2, 4)) for _ in range(150)
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 300)]
    return rng.sample(texts, len(texts))


@given(
    st.lists(st.none() | st.text("aAb ", max_size=24), min_size=1), st.integers(1, 5)
)
@settings(deadline=None)
def test_intersection_sizes_count_shared_shingles(texts, length):
    sets = ShingleSets.of_shingles(TextBatch.of(pa.array(texts, pa.string())), length)
    reference_sets = [shingles_of(text, length) for text in texts]
    expected = [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]
    assert intersection_sizes(sets, sets, columns_at_once=3).tolist() == expected


@given(
    st.integers(1, 300), st.integers(0, 80), st.integers(0, 80), st.integers(30, 100)
)
@settings(max_examples=300)
def test_similar_sets_share_a_band_that_covers_their_symmetric_difference(
    overlap, left_only, size_diff, percent
):
    threshold = JaccardThreshold(percent)
    sizes = np.array([overlap + left_only, overlap + left_only + size_diff])
    if threshold.is_reached(overlap, *sizes):
        sets = ShingleSets(
            np.zeros(sizes.sum(), np.uint64), np.append(0, sizes.cumsum())
        )
        first_partition, *_ = partitions = list(threshold.partitions(sets))
        assert first_partition.band[0] in [
            partition.band[-1] for partition in partitions if partition.rows[-1] == 1
        ]
        max_differences = threshold.differences_to_smaller(
            sizes[1], first_partition.band[0]
        )
        assert 2 * left_only + size_diff <= min(
            max_differences, *threshold.differences_to_any(sizes)
        )
        assert max_differences < first_partition.bounds[1]


def test_allocate_probes_drops_costliest_steps_but_never_step_1_before_step_2(spark):
    steps = [
        (0, 1, 900),
        (0, 2, 1),
        (1, 1, 800),
        (2, 1, 1),
        (2, 2, 3),
        (3, 2, 4),
        (3, 2, 4),
    ]
    schema = "node long, band int, spare_steps int, segment int, step int, cost long"
    probes_df = allocate_probes(
        literal_df(spark, [(1, 1, 5, *step) for step in steps], schema)
    )
    assert to_sorted_tuples(probes_df.select("segment", "step")) == [(2, 1), (2, 2)]


@pytest.mark.parametrize(
    ("words", "percent", "limits"), [(5, 80, "tight_limits"), (2, 45, "spark")]
)
def test_components_match_brute_force(spark, request, words, percent, limits):
    request.getfixturevalue(limits)
    texts = generate_near_threshold_texts()
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "component_id", "size"
    )
    actual = collect_in_input_order(
        find_jaccard_components(docs, words, percent, block_shingles=10_000)
    )
    sets = [shingles_of(text, words) for text in texts]
    assert actual["n_shingles"] == list(map(len, sets))
    assert actual["component_id"] == find_connected_components(
        len(texts), find_similar_pairs(sets, percent)
    )


def test_large_near_duplicate_group_is_connected_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(4)
    probe_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(candidates_df, *args):
        probe_counts.append(candidates_df.filter("NOT is_member").count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    base_text = generate_text(rng, 200)
    texts = [
        *(apply_random_edits(rng, base_text, 1) for _ in range(600)),
        *[base_text] * 600,
    ]
    assert set(
        collect_in_input_order(
            find_jaccard_components(create_documents_df(spark, texts))
        )["component_id"]
    ) == {0}
    assert probe_counts[0] < 60


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(5)
    first, second, third = (generate_text(rng, 100) for _ in range(3))
    rows = [(7, first), (7, first), (7, f"{first} more"), (None, first), (9, first)]
    rows += [(None, second), (None, second), (7, third), (3, None), (3, None), (4, " ")]
    doc_ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "identity"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_in_input_order(deduplicated_df)["doc_id"] == [7, None, 7, 3, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    docs = read_sorted_table(sample_dir, "documents")
    expected = run_sql(sample_dir, sql.JACCARD_COMPONENTS, documents=docs)
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)
