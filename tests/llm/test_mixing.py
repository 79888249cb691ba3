import random
import re

import numpy as np
import pandas as pd
import pytest

from cartcast.llm import queries
from cartcast.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from cartcast.sources.literals import literal_df
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sorted_table,
    with_conflicting_columns,
)
from tests.sessions import to_sorted_pandas, get_physical_plan, to_sorted_tuples

SCHEMA = "doc_id long, source string, text string"


def compute_expected_targets(sizes: pd.Series) -> pd.Series:
    """Compute targets for ordered sources: cyclic weights 3, 1, 2, 150% budget, two-copy cap."""
    weights = pd.Series(np.resize([3, 1, 2], len(sizes)), sizes.index)
    is_capped = sizes < 0
    while True:
        scale = (1.5 * sizes.sum() - 2 * sizes[is_capped].sum()) / weights[
            ~is_capped
        ].sum()
        targets = (scale * weights).mask(is_capped, 2 * sizes)
        if not any(targets > 2 * sizes):
            return targets
        is_capped |= targets > 2 * sizes


def assert_meets_targets(mixed: pd.DataFrame) -> None:
    by_source = mixed.assign(taken=mixed.copies * mixed["size"]).groupby(
        "source", dropna=False
    )
    targets = compute_expected_targets(by_source["size"].sum())
    np.testing.assert_allclose(by_source.target.first(), targets)
    assert all(by_source.source_size.first() == by_source["size"].sum())
    assert all(
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2 + 1e-6
    )
    assert mixed.copies.between(0, 2).all()


def test_edge_cases_and_skewed_source_meet_targets_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(0)
    sources = rng.choices(["hot", "B", "a", "é", "", None], [10, 1, 3, 3, 1, 2], k=500)
    rows = [
        (doc_id, source, generate_text(rng, rng.randrange(40)))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, "a", text) for text in EDGE_CASE_TEXTS] + [
        (1, "hot", "a repeated row")
    ] * 250
    docs = with_conflicting_columns(
        literal_df(spark, [*rows, (2, "mute", None)], SCHEMA), "size"
    )
    results = []
    for num_partitions in (2, 7):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        repartitioned_df = docs.repartition(num_partitions)
        mixed_df = mix_sources(
            repartitioned_df,
            assign_cyclic_weights(repartitioned_df, (3, 1, 2)),
            budget=1.5,
            fan_in=8,
        )
        results.append(to_sorted_pandas(mixed_df, "doc_id", "source", "text", "copies"))
    assert results[0].equals(results[1]) and len(results[0]) == len(rows) + 1
    assert all(results[0]["size"] == results[0].text.fillna("").map(words_of).map(len))
    assert_meets_targets(results[0])
    assert explode_copies(mixed_df).count() == results[0].copies.sum()


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'a' AS source", "repeat('w ', if(id % 2 = 0, 1, 30)) AS text"
    )
    mixed = to_sorted_pandas(
        mix_sources(docs, assign_cyclic_weights(docs, [1]), budget=0.3)
    )
    np.testing.assert_allclose(mixed.groupby("size").copies.mean(), 0.3, atol=0.02)
    assert abs((mixed.copies * mixed["size"]).sum() - mixed.target[0]) <= 15


def test_excess_budget_caps_weighted_sources_at_max_copies(spark):
    docs = literal_df(spark, [(1, "a", "x y"), (2, "b", "z")], SCHEMA)
    weights_df = literal_df(spark, [("a", 1), ("c", 1)], "source string, weight int")
    mixed_df = mix_sources(docs, weights_df, budget=9)
    assert to_sorted_tuples(mixed_df.select("target", "copies")) == [(0, 0), (4, 2)]
    with pytest.raises(ValueError, match="fan_in"):
        mix_sources(docs, weights_df, fan_in=1)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_production_mix(create_documents_df(spark, [])).collect() == []


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
    actual = to_sorted_pandas(mixed_df, "doc_id")
    assert (
        actual.doc_id.tolist()
        == read_sorted_table(sample_dir, "documents")["doc_id"].to_pylist()
    )
    assert all(actual.taken == actual.copies * actual["size"])
    assert_meets_targets(actual)
