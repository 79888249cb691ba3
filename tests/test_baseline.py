"""Tests for jobs that need no fitted classifier: model inputs, splits, baseline and basket sizing."""

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartcast.models import baseline, expected_f1, inputs, splits, sql
from cartcast.sources.literals import literal_df
from tests.comparing import assert_matches_sql
from tests.made_up import LARGE_ID_BASE
from tests.sessions import to_sorted_pandas

JOBS = {
    inputs.feature_medians: sql.FEATURE_MEDIANS,
    inputs.feature_vectors: sql.FEATURE_VECTORS,
    baseline.baseline_score_buckets: sql.BASELINE_BUCKETS,
    baseline.baseline_cutoff_sweep: sql.BASELINE_SWEEP,
    baseline.baseline_test_baskets: sql.BASELINE_BASKETS,
    baseline.calibrate_scores: sql.CALIBRATED_BUCKETS,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job, data_dir), data_dir, JOBS[job])


def test_buckets_round_half_up(spark):
    expected = {(1, 8): 13, (23, 40): 58, (29, 200): 15, (1, 201): 0, (5, 4): 100}
    rates = [(num_lines / num_orders, num_orders) for num_lines, num_orders in expected]
    rates_df = literal_df(
        spark, rates, "upf_perc_all_orders double, uf_num_orders long"
    )
    actual = rates_df.select(baseline.baseline_bucket()).collect()
    assert [bucket for (bucket,) in actual] == list(expected.values())


def test_holdout_split_assigns_80_percent_of_users_to_fit_set(
    spark, sample_dir, sample_frame, tmp_path
):
    users_df = splits.user_holdout_split(spark, sample_dir, str(tmp_path))
    actual = to_sorted_pandas(users_df, "user_id").set_index("user_id")
    for split, num_rows in actual.groupby("side").num_rows.sum().items():
        assert (
            spark.read.parquet(f"{tmp_path}/holdout_split.parquet/side={split}").count()
            == num_rows
        )
    labels = sample_frame[sample_frame.eval_set == "train"].groupby("user_id").reordered
    assert actual.num_rows.equals(labels.size())
    assert all(actual.positives == labels.sum())
    assert (
        abs(sum(actual.side == "fit") - 0.8 * len(actual))
        <= 1.6 * math.sqrt(len(actual)) + 1
    )


def test_splits_and_folds_are_independent_and_unaffected_by_partitioning(spark):
    users_df = spark.range(30_000).select((col("id") * LARGE_ID_BASE).alias("user_id"))
    split_columns = {"side": splits.user_split(), "fold": splits.user_fold()}
    assignments = to_sorted_pandas(users_df.withColumns(split_columns), "user_id")
    assert assignments.equals(
        to_sorted_pandas(users_df.repartition(7).withColumns(split_columns), "user_id")
    )
    proportions = assignments.groupby(["side", "fold"]).size() / len(assignments)
    assert proportions.tolist() == pytest.approx(
        [0.8 / 3] * 3 + [0.2 / 3] * 3, abs=0.01
    )


def test_demand_forecast_is_calibrated_and_correlates_with_purchase_rates(
    spark, sample_dir, sample_frame
):
    actual = to_sorted_pandas(
        baseline.product_demand_forecast(spark, sample_dir), "product_id"
    )
    actual = actual.set_index("product_id")
    rates = (
        sample_frame[sample_frame.eval_set == "test"]
        .groupby("product_id")
        .upf_perc_all_orders
    )
    demand_at_train_rate = actual.candidate_orders.sum() * sample_frame.reordered.mean()
    assert actual.candidate_orders.equals(rates.size())
    assert actual.expected_orders.between(0, actual.candidate_orders).all()
    assert actual.expected_orders.sum() == pytest.approx(demand_at_train_rate, rel=0.2)
    assert actual.expected_orders.corr(rates.sum()) >= 0.9


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(0, 1), min_size=1, max_size=7))
def test_expected_f1_matches_brute_force_enumeration(probabilities):
    expected = np.zeros(len(probabilities) + 1)
    for labels in product([0, 1], repeat=len(probabilities)):
        weight = math.prod(
            p if label else 1 - p for p, label in zip(probabilities, labels)
        )
        for size in range(len(expected)):
            denominator = size + sum(labels)
            expected[size] += weight * (
                2 * sum(labels[:size]) / denominator if denominator else 1
            )
    actual = expected_f1.expected_f1_by_size(np.array(probabilities))
    np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_expected_f1_is_numerically_stable_for_large_candidate_sets():
    num_candidates, sizes = 24_000, np.arange(24_001)
    actual = expected_f1.expected_f1_by_size(np.ones(num_candidates))
    np.testing.assert_allclose(actual, 2 * sizes / (sizes + num_candidates), atol=1e-8)


def test_basket_maximises_expected_f1_for_each_test_order(
    spark, sample_dir, sample_frame
):
    baskets_df = expected_f1.expected_f1_baskets(spark, sample_dir)
    actual = {row.order_id: row for row in baskets_df.collect()}
    test_df = sample_frame[sample_frame.eval_set == "test"]
    test_df = test_df.assign(chance=test_df.upf_perc_all_orders.clip(upper=1))
    ranked = test_df.sort_values(
        ["chance", "product_id"], ascending=[False, True]
    ).groupby("order_id")
    assert len(actual) == len(ranked)
    for order_id, candidates in ranked:
        row, scores = actual[order_id], expected_f1.expected_f1_by_size(
            candidates.chance.to_numpy()
        )
        expected_products = " ".join(
            map(str, sorted(candidates.product_id.head(row.basket_size)))
        )
        assert (row.candidates, row.products) == (
            len(candidates),
            expected_products or None,
        )
        assert [row.expected_f1, scores[row.basket_size]] == pytest.approx(
            [scores.max()] * 2
        )


@pytest.mark.parametrize(
    "job",
    [
        splits.user_holdout_split,
        baseline.product_demand_forecast,
        expected_f1.expected_f1_baskets,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
