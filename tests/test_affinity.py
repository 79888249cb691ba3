import random

import numpy as np
import pandas as pd
import pytest

from cartcast.affinity import itemsets, recommendations, shoppers, sql, substitutes
from cartcast.features.sql import CATALOGUED_PURCHASES
from tests.comparing import run_sql
from tests.made_up import make_order_lines, make_order_row, write_tables
from tests.sessions import to_sorted_pandas, to_sorted_tuples


@pytest.mark.parametrize(
    "job",
    [
        recommendations.first_time_recommendations,
        shoppers.shopper_segments,
        substitutes.product_substitutes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_all_subsets_of_repeated_basket_are_frequent_itemsets(spark, tmp_path):
    lines = [
        line
        for id_ in range(5)
        for line in make_order_lines(id_, *range(5, 12), 100 + id_)
    ]
    input_dir = write_tables(tmp_path, order_products_prior=lines)
    actual = to_sorted_tuples(itemsets.frequent_product_sets(spark, input_dir))
    assert len(actual) == 2**7 - 7 - 1
    assert ("5 6 7 8 9 10 11", 7, 5, 1.0) in actual


def test_similar_shoppers_have_perfect_precision_and_high_recall(spark, data_dir):
    expected = run_sql(data_dir, sql.EXACT_SIMILAR_SHOPPERS)
    expected = {tuple(row.values()) for row in expected.to_pylist()}
    actual = to_sorted_tuples(shoppers.similar_shoppers(spark, data_dir))
    assert len(actual) == len(expected.intersection(actual)) >= int(0.9 * len(expected))


def test_recommendations_match_brute_force_scoring(spark, messy_dir, tight_limits):
    purchases = run_sql(messy_dir, sql.PURCHASED_PRODUCTS).to_pandas()
    buyers = purchases.groupby("product_id").size()
    aisle_by_product = purchases.groupby("product_id").aisle_id.first()
    aisle_buyers = purchases.groupby("aisle_id").size()
    aisle_prior = recommendations.TYPICAL_PRODUCTS * aisle_buyers / len(purchases)
    actual = to_sorted_pandas(
        recommendations.first_time_recommendations(spark, messy_dir), "list_rank"
    )
    for user_id, history in purchases.groupby("user_id"):
        affinity = aisle_prior.add(history.groupby("aisle_id").size(), fill_value=0)
        scores = (
            buyers * aisle_by_product.map(affinity / affinity.sum() / aisle_buyers)
        ).drop(history.product_id)
        recommended = actual[actual.user_id == user_id]
        assert recommended.list_rank.tolist() == list(
            range(1, recommended.product_id.nunique() + 1)
        )
        np.testing.assert_allclose(recommended.score, scores.nlargest(10))
        np.testing.assert_allclose(recommended.score, scores[recommended.product_id])


def test_recommendations_approach_best_seller_hit_rate_with_higher_coverage(
    spark, sample_dir
):
    best_sellers = run_sql(sample_dir, sql.UNPURCHASED_BEST_SELLERS).to_pandas()
    purchases = run_sql(sample_dir, sql.TRAIN_PURCHASES).to_pandas()
    actual = to_sorted_pandas(
        recommendations.first_time_recommendations(spark, sample_dir)
    )
    assert len(actual) == len(best_sellers)
    assert len(actual.merge(purchases)) >= 0.9 * len(best_sellers.merge(purchases))
    assert actual.product_id.nunique() >= 2 * best_sellers.product_id.nunique()


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_converged_kmeans_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < shoppers.NUM_SEGMENTS:
        min_distances = compute_squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
        )
    for _ in range(100):
        assignments = compute_squared_distances(points, centroids).argmin(axis=1)
        centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
    return compute_squared_distances(points, centroids).min(axis=1).sum()


def test_segment_cost_is_close_to_best_of_ten_kmeans_runs(spark, sample_dir):
    lines = run_sql(sample_dir, CATALOGUED_PURCHASES).to_pandas()
    profiles = pd.crosstab(lines.user_id, lines.department_id, normalize="index")
    actual = to_sorted_pandas(
        shoppers.shopper_segments(spark, sample_dir), "user_id"
    ).set_index("user_id")
    points = profiles.to_numpy()
    distances = compute_squared_distances(
        points, profiles.groupby(actual.segment).mean().to_numpy()
    )
    assert actual.num_lines.equals(lines.groupby("user_id").size())
    assert set(actual.segment) == set(range(8))
    np.testing.assert_allclose(
        actual.squared_distance, distances[range(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    best_cost = min(compute_converged_kmeans_cost(points, seed) for seed in range(10))
    assert actual.squared_distance.sum() <= 1.15 * best_cost


def test_identical_profiles_share_a_segment_even_if_others_stay_empty(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        user_orders=[make_order_row(user_id, user_id, 1) for user_id in range(3)],
        order_products_prior=[
            *make_order_lines(0, 1),
            *make_order_lines(1, 1, 1),
            *make_order_lines(2, 2),
        ],
        products=[(1, None, 1, 1), (2, None, 2, 2)],
    )
    first, second, third = to_sorted_pandas(
        shoppers.shopper_segments(spark, input_dir), "user_id"
    ).segment
    assert first == second != third


def test_substitutes_share_co_purchases_but_are_not_bought_together(spark, tmp_path):
    # Simulate eight meals, each with two brands of its main ingredient (base_id and base_id + 1).
    # A basket contains one brand and three of the meal's six side dishes, which are in another aisle.
    rng = random.Random(0)
    lines = []
    for id_ in range(800):
        base_id = 10 * (id_ % 8)
        lines += make_order_lines(
            id_,
            base_id + rng.randrange(2),
            *rng.sample(range(base_id + 2, base_id + 8), 3)
        )
    input_dir = write_tables(
        tmp_path,
        user_orders=[make_order_row(id_, id_, 1) for id_ in range(800)],
        order_products_prior=lines,
        products=[(id_, None, int(id_ % 10 > 1), 1) for id_ in range(80)],
    )
    actual = to_sorted_pandas(substitutes.product_substitutes(spark, input_dir))
    mains = actual[actual.product_id % 10 < 2]
    sides = actual[actual.product_id % 10 >= 2]
    top_ranked = mains[mains.list_rank == 1]
    assert len(top_ranked) == 16 and all(
        top_ranked.substitute_id == top_ranked.product_id ^ 1
    )
    assert all(mains.substitute_id % 10 < 2)
    assert all(sides.substitute_id // 10 != sides.product_id // 10)


def test_finds_known_substitutes_in_large_catalogue_regardless_of_partition_count(
    spark, configure, tmp_path
):
    # Simulate 400 meals as in the previous test. The second brand of every fourth meal is bought
    # only twice, and product -1 never co-occurs with another product.
    rng, baskets = random.Random(1), [[-1]]
    for base_id in range(0, 4000, 10):
        for brand, count in enumerate((8, 8 if base_id % 40 else 2)):
            sides = range(base_id + 2, base_id + 8)
            baskets += [[base_id + brand, *rng.sample(sides, 3)] for _ in range(count)]
    lines = [
        line
        for id_, basket in enumerate(baskets)
        for line in make_order_lines(id_, *basket)
    ]
    input_dir = write_tables(
        tmp_path,
        user_orders=[make_order_row(id_, id_, 1) for id_ in range(len(baskets))],
        order_products_prior=lines,
        products=[
            (id_, None, 2 * (id_ // 500) + (id_ % 10 > 1), 1) for id_ in range(-1, 4000)
        ],
    )
    results = []
    for num_partitions in (4, 8):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        substitutes_df = substitutes.product_substitutes(spark, input_dir)
        results.append(
            to_sorted_tuples(
                substitutes_df.select("product_id", "list_rank", "substitute_id")
            )
        )
    assert results[0] == results[1]
    assert {row[0] for row in results[0]} == {
        product for basket in baskets for product in basket
    }
    assert results[0][0] == (-1, None, None)
    top_ranked = {
        product: substitute for product, rank, substitute in results[0] if rank == 1
    }
    for brands in (range(0, 4000, 10), range(1, 4000, 40)):
        assert np.mean([top_ranked.get(brand) == brand ^ 1 for brand in brands]) >= 0.9
