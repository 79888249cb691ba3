"""Tests for runs on catalog tables, after ingestion and on held-out baskets. CSV data is synthetic."""

import numpy as np
import pytest

from cartcast.features.candidates import read_model_table
from cartcast.features.sql import MODEL_TABLE
from cartcast.ingest.sql import MERGED_ORDERS, PRODUCT_VERSIONS
from cartcast.models.no_reorder import no_reorder_chance
from cartcast.models.reorder_model import TreeParameters
from cartcast.plans import warehouse
from cartcast.sources.tables import Tables
from tests.comparing import assert_same_rows, run_sql
from tests.measures import auc
from tests.sessions import to_sorted_pandas, to_sorted_tuples


def test_catalog_model_table_is_rebuilt_when_inputs_change(spark, messy_dir):
    actual = to_sorted_pandas(
        warehouse.rebuild_named_tables(spark, messy_dir, prefix="shop_"), "run_no"
    )
    merged_tables = {
        "user_orders": run_sql(messy_dir, MERGED_ORDERS).drop_columns("outcome"),
        "products": run_sql(
            messy_dir, f"FROM ({PRODUCT_VERSIONS}) WHERE valid_to IS NULL"
        ),
    }
    expected = [
        run_sql(messy_dir, MODEL_TABLE),
        run_sql(messy_dir, MODEL_TABLE, **merged_tables),
    ]
    assert_same_rows(spark.table("shop_model_table"), expected[1])
    assert len(actual) == 14
    assert actual[actual.table_name == "model_table"].values[:, 2:].tolist() == [
        [
            len(table),
            len(table[0].unique()),
            sum(column.null_count for column in table.columns),
        ]
        for table in expected
    ]


def test_no_reorder_probability_is_calibrated_and_generalizes_to_unseen_users(
    spark, sample_dir
):
    actual = to_sorted_pandas(no_reorder_chance(spark, sample_dir), "order_id")
    rows_by_order = run_sql(sample_dir, MODEL_TABLE).to_pandas().groupby("order_id")
    np.testing.assert_array_equal(actual.candidates, rows_by_order.size())
    np.testing.assert_array_equal(actual.no_reorder, 1 - rows_by_order.reordered.max())
    fit_pdf = actual[actual.side == "fit"]
    val_pdf = actual[actual.side == "validate"]
    assert actual.probability.between(0, 1).all()
    assert fit_pdf.probability.mean() == pytest.approx(
        fit_pdf.no_reorder.mean(), rel=0.02
    )
    assert auc(val_pdf.probability, val_pdf.no_reorder) > auc(
        -val_pdf.candidates, val_pdf.no_reorder
    )
