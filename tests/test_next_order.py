import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cartcast.functions.eval_sets import is_test
from cartcast.models import next_order, sql
from cartcast.models.splits import FIT, user_split
from cartcast.sources.tables import Tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.sessions import to_sorted_pandas


def compute_rmse(predicted, actual):
    return np.sqrt(((predicted - actual) ** 2).mean())


def test_predicts_basket_size_for_all_held_out_orders_of_known_users(spark, data_dir):
    sizes_df = next_order.next_basket_size(spark, data_dir)
    assert_matches_sql(
        sizes_df.drop("side", "predicted_size"), data_dir, sql.KNOWN_SIZES
    )
    assert (
        to_sorted_pandas(sizes_df)
        .predicted_size.between(0, np.inf, inclusive="left")
        .all()
    )


def test_predicts_gap_for_all_test_orders_of_known_users(spark, data_dir):
    gaps_df = next_order.next_order_gap(spark, data_dir)
    assert_matches_sql(gaps_df.drop("predicted_days"), data_dir, sql.KNOWN_GAPS)
    assert to_sorted_pandas(gaps_df).predicted_days.between(0, 30).all()


def test_size_model_trains_only_on_fit_split_and_is_comparable_to_user_mean(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    sizes_pdf = to_sorted_pandas(
        next_order.next_basket_size(spark, sample_dir), "order_id"
    )
    val_pdf = sizes_pdf[sizes_pdf.side == "validate"]
    assert len(val_pdf) == pytest.approx(
        0.2 * sum(sizes_pdf.eval_set == "train"), rel=0.25
    )
    baseline_rmse = compute_rmse(val_pdf.mean_prior_size, val_pdf.actual_size)
    assert (
        compute_rmse(val_pdf.predicted_size, val_pdf.actual_size)
        <= 1.15 * baseline_rmse
    )

    fit_lines_df = tables.train_lines.join(
        tables.orders.where(user_split() == FIT), "order_id", "semi"
    )
    fit_only_sizes_df = next_order.predict_sizes(
        tables.orders, tables.prior_lines, fit_lines_df
    )
    np.testing.assert_allclose(
        to_sorted_pandas(fit_only_sizes_df, "order_id").predicted_size,
        sizes_pdf.predicted_size,
    )


def test_gap_model_ignores_test_order_timing_and_is_comparable_to_user_mean(
    spark, sample_dir
):
    orders_df = Tables(spark, sample_dir).orders
    gaps_df = next_order.predict_gaps(orders_df)
    gaps_pdf = to_sorted_pandas(gaps_df).dropna()
    baseline_rmse = compute_rmse(gaps_pdf.mean_prior_days, gaps_pdf.actual_days)
    assert (
        compute_rmse(gaps_pdf.predicted_days, gaps_pdf.actual_days)
        <= 1.1 * baseline_rmse
    )

    timing_columns = ("days_since_prior_order", "order_dow", "order_hour_of_day")
    masked_df = orders_df.withColumns(
        {name: when(~is_test(), col(name)) for name in timing_columns}
    )
    assert_same_rows(
        next_order.predict_gaps(masked_df).drop("actual_days"),
        gaps_df.drop("actual_days"),
    )
