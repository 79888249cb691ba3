"""Compare each operator against a brute-force implementation on skewed input."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, spark_partition_id, zeroifnull

from cartcast.operators import graphs, histograms, sequences, set_similarity
from cartcast.operators.correlation import pairwise_correlations
from cartcast.operators.joins import fan_out_join
from cartcast.operators.neighbours import nearest_in_group
from cartcast.operators.set_similarity import (
    Banding,
    candidate_pairs,
    find_similar_sets,
)
from cartcast.settings import BUFFER_ITEMS, FAN_OUT_ROWS, HOT_GROUP_ROWS
from cartcast.sources.literals import literal_df
from tests.comparing import assert_same_rows
from tests.made_up import LARGE_ID_BASE
from tests.sessions import to_sorted_pandas, to_sorted_tuples

SETS_SCHEMA = "id long, items array<long>"


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def groups(spark):
    rng = random.Random(1)
    keys = rng.choices(
        [0, LARGE_ID_BASE, None, *range(1, 41)], [40, 40, 2, *[1] * 40], k=1000
    )
    rows = [
        (key, position, rng.choice([None, 1, 5])) for position, key in enumerate(keys)
    ]
    return literal_df(
        spark, rng.sample(rows, len(rows)), "key long, place long, value long"
    )


def generate_skewed_sets(count: int, seed: int) -> dict[int, list[int]]:
    """Generate ``count`` small sets, most containing item 0, plus two with all or most items."""
    rng = random.Random(seed)
    items = [0, -3, LARGE_ID_BASE, *range(10, 600, 10)]
    weights = [1 / (rank + 0.2) for rank in range(len(items))]
    sets = [rng.choices(items, weights, k=rng.randrange(9)) for _ in range(count)]
    return {
        id_: sorted(set(members))
        for id_, members in enumerate([*sets, items, items[5:]])
    }


def test_sliced_sequences_match_native_window_functions(groups, any_limits):
    partition_by = ["key"]
    order_by = ["place"]
    amount = zeroifnull("value")
    df = sequences.slice_hot_groups(groups, "key", order_by)
    df = sequences.with_running_totals(df, partition_by, order_by, {"so_far": amount})
    df = sequences.with_group_totals(df, partition_by, {"in_all": col("value")})
    df = sequences.with_previous(df, partition_by, order_by, "value", "before")
    df = sequences.with_next(df, partition_by, order_by, "value", "after")
    window = Window.partitionBy("key")
    expected_columns = {
        "so_far": F.sum(amount).over(window.orderBy("place")),
        "in_all": F.sum("value").over(window),
        "before": lag("value").over(window.orderBy("place")),
        "after": lead("value").over(window.orderBy("place")),
    }
    assert_same_rows(df.drop(sequences.SLICE_COL), groups.withColumns(expected_columns))


def test_skewed_group_is_split_into_small_slices(groups, tight_limits):
    sliced_df = sequences.slice_hot_groups(groups, "key", ["place"]).where("key = 0")
    slice_sizes = to_sorted_pandas(sliced_df).groupby(sequences.SLICE_COL).size()
    assert slice_sizes.sum() > 300 and slice_sizes.max() < 30


def test_join_key_skewed_on_both_sides_is_split_across_partitions(spark, tight_limits):
    left_df = spark.range(90).selectExpr("if(id < 60, 0, id) AS key", "id AS left_id")
    right_df = spark.range(90).selectExpr("if(id < 70, 0, id) AS key", "id AS right_id")
    joined_df = fan_out_join(left_df, right_df, "key", "right_id")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_ids = to_sorted_pandas(
        joined_df.select(spark_partition_id().alias("task"))
    ).task
    assert partition_ids.value_counts(normalize=True).max() < 0.5


def test_connected_components_handles_chain_star_and_ring_graphs(spark):
    nodes = random.Random(4).sample(
        [*range(-50, 250), *range(LARGE_ID_BASE, LARGE_ID_BASE + 100)], 400
    )
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(max(star), node) for node in star if node != max(star)]
    actual_df = graphs.connected_components(
        literal_df(spark, edges, "src long, dst long")
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert to_sorted_tuples(actual_df) == sorted(expected)


def test_pagerank_matches_power_iteration(spark, any_limits):
    weights = np.triu(np.random.default_rng(5).integers(0, 4, (12, 12)), k=1)
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    weights = weights + weights.T
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.2 / 12 + 0.8 * (scores / weights.sum(axis=1)) @ weights
    edges = literal_df(spark, edges, "src long, dst long, weight long")
    actual = to_sorted_pandas(
        graphs.weighted_pagerank(edges, iterations=7, damping=0.8), "node"
    )
    np.testing.assert_allclose(actual.score, scores)
    assert actual.degree.tolist() == np.count_nonzero(weights, axis=1).tolist()


def test_similar_sets_have_exact_scores_and_high_recall(spark, configure):
    configure({FAN_OUT_ROWS.key: 3})
    rng = random.Random(6)
    base_sets = [rng.sample(range(-100, 300), 20) for _ in range(12)]
    sets = [{*rng.sample(rng.choice(base_sets), 15), LARGE_ID_BASE} for _ in range(90)]
    sets += [sets[0]] * 10 + [sets[1]] * 2 + [{1, 2, 3}, {2, 3, 4}]
    expected = {
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if 2 * len(set_a & set_b) >= len(set_a | set_b)
    }
    actual = to_sorted_tuples(
        find_similar_sets(
            literal_df(spark, enumerate(map(sorted, sets)), SETS_SCHEMA), 0.5
        )
    )
    assert len(actual) == len(expected.intersection(actual)) >= 0.97 * len(expected)
    assert (102, 103, 2, 0.5) in actual


def test_candidate_pairs_are_deduplicated_and_filtered_by_size_ratio(spark):
    band_keys = [
        (id_, size, bucket)
        for id_, size in enumerate((10, 20, 21))
        for bucket in range(30)
    ]
    pairs_df = candidate_pairs(
        literal_df(spark, band_keys, "id long, size int, bucket long"), 0.5
    )
    assert to_sorted_tuples(pairs_df) == [(0, 1), (1, 2)]


def test_pairs_of_heavily_duplicated_set_are_split_across_partitions(
    spark, tight_limits
):
    variants = [[*range(10), 100 + i] for i in range(20)]
    sets = [list(range(10))] * 40 + variants + [[1000 + i] for i in range(60)]
    pairs_df = find_similar_sets(literal_df(spark, enumerate(sets), SETS_SCHEMA), 0.5)
    actual = to_sorted_pandas(pairs_df.withColumn("task", spark_partition_id()))
    assert len(actual) == 60 * 59 // 2
    for subset in (
        actual[actual.other_id < 40],
        actual[(actual.id < 40) & (actual.other_id >= 40)],
    ):
        assert subset.task.value_counts(normalize=True).max() < 0.4


@pytest.mark.parametrize("set_count", [0, 10**3, 10**6, 10**9])
def test_banding_meets_false_negative_rate_at_any_scale(set_count):
    banding = Banding.choose(set_count, threshold=0.5, miss_chance=0.02)
    assert 0.015 < (1 - 0.5**banding.length) ** banding.bands <= 0.02


def test_blocked_nearest_neighbours_match_brute_force_search(spark):
    vectors = np.random.default_rng(7).normal(size=(60, 5))
    group_ids = [0] * 45 + [1] * 14 + [2]
    points = [
        (id_, group_ids[id_], vectors[id_].tolist(), [id_ + 1]) for id_ in range(60)
    ]
    schema = "id long, aisle long, vector array<double>, excluded array<long>"
    actual_df = nearest_in_group(
        literal_df(spark, points, schema), "aisle", k=3, block_rows=8
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for id_, similarities in enumerate(unit_vectors @ unit_vectors.T):
        ranked_ids = [
            other
            for other in np.argsort(-similarities)
            if group_ids[other] == group_ids[id_]
        ]
        eligible_ids = [
            other
            for other in ranked_ids
            if other - id_ not in (0, 1) and similarities[other] > 0
        ]
        expected += [
            (id_, rank, other) for rank, other in enumerate(eligible_ids[:3], start=1)
        ]
    assert to_sorted_tuples(actual_df.select("id", "rank", "other_id")) == expected


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(8)
    noise = rng.integers(0, 100, 200).astype(float)
    pdf = pd.DataFrame(
        {"noise": noise, "large": 1e12 + noise + rng.integers(0, 50, 200)}
    )
    pdf["sparse"] = pdf.noise.where(noise > 50) ** 2
    pdf["constant_where_sparse"] = np.minimum(noise, 0.1)
    pdf["missing"] = np.nan
    rows = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    df = literal_df(spark, rows, ", ".join(f"{name} double" for name in pdf))
    actual = pairwise_correlations(df, list(pdf)).collect()
    expected = pdf.assign(large=pdf.large - 1e12).corr()
    assert len(actual) == 10
    for a, b, count, correlation in actual:
        assert count == len(pdf[[a, b]].dropna())
        assert correlation == (
            None if np.isnan(expected[a][b]) else pytest.approx(expected[a][b])
        )


def test_rank_statistics_with_ties_and_nulls(spark):
    rows = zip([True, True, True, False, False], [-1, 3, None, -1, 2], [None] * 5)
    df = literal_df(spark, rows, "label boolean, score long, unset double")
    columns = ["score", "unset"]
    label = col("label")
    medians_df = histograms.column_medians(df, columns)
    assert to_sorted_tuples(medians_df) == [
        ("score", 4, 1, -1.0),
        ("unset", 0, 5, None),
    ]
    auc_df = histograms.area_under_roc(df, columns, label)
    assert to_sorted_tuples(auc_df) == [("score", 2, 2, 2.5 / 4), ("unset", 0, 0, None)]
    drift_df = histograms.compare_samples(df, columns, label)
    assert to_sorted_tuples(drift_df) == [
        ("score", 2, 2, 1.0, 0.5, 0.5),
        ("unset", 0, 0, None, None, None),
    ]


def test_shared_band_keys_excludes_singleton_buckets(spark, any_limits):
    rng = random.Random(0)
    rows = [
        (LARGE_ID_BASE - id_, sorted(rng.sample(range(40), 6))) for id_ in range(120)
    ]
    sets_df = literal_df(spark, rows, SETS_SCHEMA)
    banding = Banding(length=3, bands=5)
    all_keys = to_sorted_tuples(
        sets_df.mapInArrow(banding.keys, "id long, size int, bucket long")
    )
    bucket_sizes = Counter(bucket for *_, bucket in all_keys)
    shared_keys = [key for key in all_keys if bucket_sizes[key[-1]] > 1]
    assert 0 < len(shared_keys) < len(all_keys)
    assert (
        to_sorted_tuples(set_similarity.shared_band_keys(sets_df, len(rows), banding))
        == shared_keys
    )
