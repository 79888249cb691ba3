"""Tests for grid search optimizations on large training sets."""

import numpy as np
import pytest

from cartcast.models import boosting
from cartcast.models.boosting import ModelSpec, boost
from cartcast.operators.histograms import area_under_roc


def test_models_share_margins_only_while_their_trees_are_equal(spark, monkeypatch):
    columns = (
        "double(id % 7)",
        "double(id % 5)",
        "double(id % 3)",
        "int(id % 7 + id % 11 > 8)",
    )
    train_df = spark.range(0, 2000, 1, 2).selectExpr(*columns)
    thresholds = [np.arange(6) + 0.5] * 3
    specs = [
        ModelSpec([0, 1, 2], leaf, 2, step_size)
        for leaf in (1, 2)
        for step_size in (0.1, 0.2)
    ]
    standalone_models = boost(train_df, 2000, thresholds, specs[3:], 3)
    margin_indices, original_grow = [], boosting.grow
    monkeypatch.setattr(
        boosting,
        "grow",
        lambda *args: margin_indices.append(args[3]) or original_grow(*args),
    )
    grid_models = boost(train_df, 2000, thresholds, specs, 3)
    assert margin_indices == [[0, 0, 0, 0], [0, 0, 0, 0], [0, 1, 0, 1]]
    assert grid_models[3] == standalone_models[0] != grid_models[0]
