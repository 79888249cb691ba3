"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from cartcast.audits.histories import reordered_flag_audit
from cartcast.features.candidates import model_rows
from cartcast.features.history import product_features
from cartcast.features.orders import order_timeline
from cartcast.features.purchases import user_product_stats
from cartcast.insights.buy_again import buy_again_top10
from cartcast.insights.habits import purchase_streaks
from cartcast.insights.reorder_rates import reorder_rate_drivers
from cartcast.models.baseline import baseline_score_buckets
from cartcast.settings import BROADCAST_ROWS
from cartcast.sources.tables import Tables
from tests.made_up import append_parquet_file, make_order_row, write_tables
from tests.sessions import get_physical_plan


@pytest.fixture(scope="module")
def one_huge_order(tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("lopsided"),
        user_orders=[make_order_row(id_, id_ % 50, id_ + 2) for id_ in range(500)]
        + [make_order_row(500, 0, 900, 1.0, "train")],
        products=[(id_, None, 1, 1) for id_ in range(20_011)],
    )
    order_lines = [
        (0 if i % 9 else i % 500, i * i % 20_011, i, 1) for i in range(20_000)
    ]
    for _ in range(4):
        append_parquet_file(input_dir, "order_products_prior", order_lines)
    return input_dir


def test_timeline_without_skew_uses_one_pruned_scan_and_one_window(spark, sample_dir):
    timeline_df = order_timeline(spark, sample_dir)
    plan = get_physical_plan(timeline_df)
    formatted_plan = get_physical_plan(timeline_df, "formatted")
    assert (plan.count("Exchange"), plan.count("Window ["), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "EqualTo(eval_set,prior)" in formatted_plan
    assert "order_dow" not in formatted_plan


def test_model_rows_avoid_python_udfs_nested_loop_joins_and_order_line_rescans(
    spark, sample_dir
):
    plan = get_physical_plan(model_rows(Tables(spark, sample_dir)), "formatted")
    assert not re.search(
        "Python|Cartesian|NestedLoop|Expand|order_products_prior", plan
    )


def test_user_skew_does_not_trigger_order_line_rescan(spark, messy_dir, tight_limits):
    plan = get_physical_plan(purchase_streaks(spark, messy_dir), "formatted")
    assert "dated-purchases" in plan and "order_products_prior" not in plan


def test_no_broadcast_above_size_thresholds(spark, sample_dir, configure):
    configure({BROADCAST_ROWS.key: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert "Broadcast" not in get_physical_plan(model_rows(Tables(spark, sample_dir)))


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        get_physical_plan(buy_again_top10(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        user_product_stats,
        product_features,
        baseline_score_buckets,
        reordered_flag_audit,
        reorder_rate_drivers,
    ],
)
def test_large_order_triggers_aqe_skew_join(spark, one_huge_order, configure, job):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    result_df = job(spark, one_huge_order)
    assert result_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[order_id", get_physical_plan(result_df)
    )
