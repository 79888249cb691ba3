"""Tests that features are passed to NumPy as one array per row."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from cartcast.models.boosting import build_binned_blocks
from cartcast.operators.histograms import column_medians
from cartcast.sources.literals import literal_df
from tests.sessions import to_sorted_tuples


@pytest.fixture
def handed_over(spark):
    """Yield a function that returns the input column count of each ``mapInArrow`` call."""
    df_cls = type(spark.range(0))
    with patch.object(
        df_cls, "mapInArrow", autospec=True, side_effect=df_cls.mapInArrow
    ) as spy:
        yield lambda: [len(call.args[0].columns) for call in spy.mock_calls]


def test_medians_distinguish_nulls_from_nans_in_array_column(spark, handed_over):
    rows = [
        (1.0, None),
        (2.0, 7),
        (3.0, None),
        (math.nan, 5),
        (math.nan, 9),
        (None, None),
    ]
    medians_df = column_medians(literal_df(spark, rows, "a double, b long"), ["a", "b"])
    assert to_sorted_tuples(medians_df) == [("a", 5, 1, 3.0), ("b", 3, 3, 7.0)]
    assert handed_over() == [1]


def test_array_column_binning_matches_binary_search(spark, handed_over):
    values = [-math.inf, 0.5, 0.75, 2.0, 2.5, math.nan]
    thresholds = [np.array([0.5, 2.0]), np.array([]), np.array([2.5])]
    rows = [(value, value, i, i % 2) for i, value in enumerate(values)]
    train_df = literal_df(
        spark, rows, "a double, b double, c long, label long"
    ).coalesce(1)
    [(bins, signed_labels, _)] = build_binned_blocks(
        train_df, len(rows), thresholds
    ).collect()
    np.testing.assert_array_equal(
        bins, list(map(np.searchsorted, thresholds, zip(*rows)))
    )
    assert signed_labels.tolist() == [-1, 1] * 3
    assert handed_over() == [2]
