"""Tests for model tables that are too large to justify materializing a second copy."""

import re

import pytest
from pyspark.sql.functions import col

from cartcast.features import candidates
from cartcast.settings import TASK_ROWS
from cartcast.sources.tables import Tables
from tests.sessions import get_physical_plan, to_sorted_tuples


@pytest.mark.parametrize("eval_sets", [["train"], ["train", "test"]])
def test_large_model_table_reuses_materialized_histories(
    spark, messy_dir, configure, monkeypatch, eval_sets
):
    tables = Tables(spark, messy_dir)
    expected_df = candidates.model_rows(tables).filter(col("eval_set").isin(eval_sets))
    configure({TASK_ROWS.key: tables.prior_lines.count() - 1})
    monkeypatch.setattr(
        candidates, "write_parquet", lambda *_: pytest.fail("They were copied.")
    )
    actual_df = candidates.materialize_model_rows(tables, eval_sets)
    assert not re.search(
        "hashpartitioning|Aggregate|Window", get_physical_plan(actual_df)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)
