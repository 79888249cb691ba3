import numpy as np
import pytest

from cartcast.evaluation import baseline_quality, diagnostics, replay, sql
from cartcast.evaluation.cutoffs import choose_cutoff
from cartcast.models.sql import BASELINE_ROWS, BASELINE_SWEEP
from cartcast.sources.literals import literal_df
from tests.comparing import assert_matches_sql, run_sql
from tests.made_up import make_order_lines, make_order_row, write_tables
from tests.measures import sample_bootstrap_weights, compute_pooled_f1
from tests.sessions import to_sorted_pandas

JOBS = {
    baseline_quality.mean_order_f1_sweep: sql.MEAN_ORDER_F1,
    baseline_quality.held_out_coverage: sql.HELD_OUT_COVERAGE,
    diagnostics.null_profile: sql.NULL_PROFILE,
    diagnostics.feature_auc: sql.FEATURE_AUC,
    diagnostics.feature_correlations: sql.FEATURE_CORRELATIONS,
    diagnostics.train_test_drift: sql.TRAIN_TEST_DRIFT,
    diagnostics.candidate_recency_curve: sql.RECENCY_CURVE,
    replay.buy_again_ranking_quality: sql.RANKING_QUALITY,
    replay.rolling_backtest: sql.ROLLING_BACKTEST,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job, data_dir), data_dir, JOBS[job])


def choose(spark, buckets, flags):
    buckets = literal_df(
        spark, buckets, "score_bucket int, num_rows long, positives long"
    )
    return choose_cutoff(buckets, literal_df(spark, zip(flags), "reordered long"))


def test_ties_resolve_to_lowest_cutoff_and_new_products_count_as_false_negatives(spark):
    choice = choose(spark, [(10, 100, 2), (60, 10, 8)], flags=[0, 1])
    precision, recall = 8 / 10, 8 / 20
    assert choice.cutoff == 11
    assert choice.f1 == pytest.approx(2 * precision * recall / (precision + recall))
    sweep = to_sorted_pandas(choice.sweep, "cutoff").set_index("cutoff")
    assert sweep.index[sweep.is_best].tolist() == [11]
    assert sweep.index[sweep.f1.isna()].tolist() == list(range(61, 99))


def test_no_cutoff_is_chosen_without_true_positives(spark):
    choice = choose(spark, [(0, 5, 5), (50, 5, 0)], flags=[1])
    assert choice.cutoff is None
    assert to_sorted_pandas(choice.sweep).is_best.tolist() == [False] * 98


def test_backtest_30_percent_threshold_is_inclusive(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        user_orders=[
            make_order_row(order_number, 1, order_number)
            for order_number in range(1, 13)
        ],
        order_products_prior=[
            *make_order_lines(1, 50, 50),
            *make_order_lines(2, 50),
            *make_order_lines(9, 50),
        ],
    )
    actual = to_sorted_pandas(
        replay.rolling_backtest(spark, input_dir), "history_orders"
    )
    assert actual.predicted.tolist() == [1, 1, 1, 1, 1, 1, 0, 0, 1, 1, 0]
    assert actual.hits.tolist() == [1] + [0] * 10


def test_f1_confidence_interval_matches_standard_bootstrap(spark, sample_dir):
    (actual,) = baseline_quality.f1_confidence_interval(spark, sample_dir).collect()
    (best,) = run_sql(sample_dir, f"FROM ({BASELINE_SWEEP}) WHERE is_best").to_pylist()
    train_df = run_sql(
        sample_dir, f"FROM ({BASELINE_ROWS}) WHERE eval_set = 'train'"
    ).to_pandas()
    is_selected = train_df.score_bucket >= best["cutoff"]
    bootstrap_f1 = compute_pooled_f1(
        train_df, is_selected, best["reorder_share"], sample_bootstrap_weights(train_df)
    )
    assert (actual.cutoff, actual.num_users) == (
        best["cutoff"],
        train_df.user_id.nunique(),
    )
    assert actual.f1 == pytest.approx(best["f1"])
    assert actual.std_error == pytest.approx(bootstrap_f1.std(), rel=0.1)
    interval = np.percentile(bootstrap_f1, [2.5, 97.5])
    assert [actual.f1_low, actual.f1_high] == pytest.approx(
        interval, abs=bootstrap_f1.std() / 2
    )


def test_f1_confidence_interval_is_empty_without_cutoff(spark, empty_dir):
    assert baseline_quality.f1_confidence_interval(spark, empty_dir).isEmpty()
