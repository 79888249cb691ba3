"""Tests for purchase histories that exceed the per-task row limit."""

import re

import pytest

from cartcast.features.candidates import model_rows
from cartcast.features.purchases import user_product_stats
from cartcast.features.sql import MODEL_TABLE
from cartcast.operators.joins import fan_out_join
from cartcast.settings import BUCKET_ROWS, TASK_ROWS
from cartcast.sources.tables import Tables
from tests.comparing import assert_matches_sql
from tests.sessions import get_physical_plan, to_sorted_tuples


@pytest.mark.parametrize(("task_rows", "has_hot_user"), [(50_000, False), (100, True)])
def test_large_aggregation_partitions_by_user_unless_skewed(
    spark, sample_dir, configure, task_rows, has_hot_user
):
    expected = to_sorted_tuples(user_product_stats(spark, sample_dir))
    configure({TASK_ROWS.key: task_rows})
    stats_df = user_product_stats(spark, sample_dir)
    user_product_shuffle = re.search(
        r"hashpartitioning\(user_id#\d+L, product_id", get_physical_plan(stats_df)
    )
    assert bool(user_product_shuffle) == has_hot_user
    assert to_sorted_tuples(stats_df) == expected


def test_materialized_histories_are_not_reshuffled(spark, messy_dir, configure):
    tables = Tables(spark, messy_dir)
    configure({TASK_ROWS.key: tables.prior_lines.count() - 1})
    model_df = model_rows(tables)
    assert not re.search("SortMergeJoin|Window", get_physical_plan(model_df))
    assert_matches_sql(model_df, messy_dir, MODEL_TABLE)


def test_left_fan_out_join_emits_no_spurious_unmatched_rows(spark, tight_limits):
    left_df = spark.range(6).selectExpr("nullif(id % 3, 2) AS key", "id")
    right_df = spark.range(4).selectExpr("0L AS key", "id AS right_id")
    joined_df = fan_out_join(left_df, right_df, "key", "right_id", "left")
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key", "left")
    )
