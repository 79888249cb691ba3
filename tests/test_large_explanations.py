"""Tests for prediction explanations of models fitted on large training sets."""

import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassificationModel

from cartcast.functions.eval_sets import is_test
from cartcast.models.explanations import top_contributing_features
from cartcast.models.reorder_model import ReorderModel, TreeParameters, fit_final_model
from cartcast.settings import CACHED_FIT_ROWS
from tests.sessions import to_sorted_pandas

KEY_COLUMNS = ("order_id", "product_id", "reason_rank")


def test_explanations_match_without_mllib_scoring(
    spark, sample_rows, configure, monkeypatch, tmp_path
):
    model = fit_final_model(sample_rows, TreeParameters(max_depth=3))
    test_df = sample_rows.where(is_test())
    expected = to_sorted_pandas(
        top_contributing_features(model, test_df, 20), *KEY_COLUMNS
    )
    model.save(spark, str(tmp_path))
    configure({CACHED_FIT_ROWS.key: 0})
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("MLlib scored")
    )
    actual = to_sorted_pandas(
        top_contributing_features(ReorderModel.load(spark, str(tmp_path)), test_df, 20),
        *KEY_COLUMNS
    )
    assert len(actual)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-12)
