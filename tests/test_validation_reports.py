"""Tests for scoring and materialized intermediate results in the validation reports."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartcast.evaluation import model_quality
from cartcast.models.reorder_model import ReorderModel
from cartcast.models.tree_scoring import TreeScorer
from tests.sessions import get_physical_plan

# A single decision stump: the margin is -1 if the second feature is at most 0.5, otherwise 1.
STUMP_SCORER = TreeScorer(
    [
        (0, (0, 0.0, 1, 2, (1, [0.5], -1))),
        (0, (1, -1.0, -1, -1, (-1, [], -1))),
        (0, (2, 1.0, -1, -1, (-1, [], -1))),
    ],
    [1.0],
)


@pytest.fixture
def stored_by(spark, sample_dir, sample_rows, monkeypatch):
    """Return a function that runs a report with the stump and lists its materialized columns."""
    model = ReorderModel(
        {"aisle_id": 0.0, "upf_perc_all_orders": 0.0}, None, 1, STUMP_SCORER
    )
    train_df = sample_rows.filter("eval_set = 'train'")
    original_materialize = model_quality.materialize
    monkeypatch.setattr(model_quality, "stored_train_rows", lambda _: train_df)
    monkeypatch.setattr(model_quality, "fit_reorder_model", lambda *_: model)
    monkeypatch.setattr(
        model_quality, "holdout_scores", lambda *_: model.score(train_df)
    )

    def get_materialized_columns(report_fn) -> list[str]:
        with patch.object(
            model_quality, "materialize", wraps=original_materialize
        ) as materialize_spy:
            assert report_fn(spark, sample_dir).collect()
        return materialize_spy.call_args.args[0].columns

    return get_materialized_columns


def test_tree_scorer_uses_one_feature_array_per_row(spark):
    scored_df = spark.range(5).select(STUMP_SCORER.chance([col("id"), col("id") / 4]))
    assert "of_batch(array(" in get_physical_plan(scored_df)
    expected = 1 / (1 + np.exp([2, 2, 2, -2, -2]))
    np.testing.assert_allclose(
        [probability for (probability,) in scored_df.collect()], expected
    )


def test_gain_interval_materializes_only_required_columns(stored_by):
    assert len(stored_by(model_quality.model_gain_interval)) == 6


def test_error_slices_materialize_only_required_columns(stored_by):
    assert len(stored_by(model_quality.model_error_slices)) == 5
