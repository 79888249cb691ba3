"""Tests that a large training set, read once and encoded, gives the same results as its source rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from cartcast.features.columns import FEATURES
from cartcast.models import coded_rows
from cartcast.models.coded_rows import KEY_AND_LABEL, ROW_KEY, EncodedRows
from cartcast.models.inputs import imputed_value, fit_medians
from cartcast.models.reorder_model import ReorderModel, TreeParameters
from cartcast.models.splits import user_fold
from cartcast.models.tree_scoring import TreeScorer
from cartcast.sources.tables import Tables
from tests.sessions import to_sorted_tuples

LEAF_FIELDS = -1, -1, (-1, [], -1)
NODES = [
    (0, (0, 0.0, 1, 2, (0, [2.0], -1))),
    (0, (1, -1.0, *LEAF_FIELDS)),
    (0, (2, 0.0, 3, 4, (1, [1.0], -1))),
    (0, (3, 0.5, *LEAF_FIELDS)),
    (0, (4, 1.0, *LEAF_FIELDS)),
    (1, (0, 2.0, *LEAF_FIELDS)),
]


@pytest.mark.parametrize("rows", [0, 1, 65, 40_000])
def test_tree_scorer_routes_rows_to_correct_leaf_for_any_batch_size(rows):
    values = np.random.default_rng(0).choice([0, 1, 2, 3, math.nan], (2, rows))
    margins = np.select([values[0] <= 2, values[1] <= 1], [-1, 0.5], 1) + 0.5
    actual = TreeScorer(NODES, [1.0, 0.25]).chances_of(values)
    np.testing.assert_array_equal(actual, 1 / (1 + np.exp(-2 * margins)))


def test_encoded_rows_preserve_nulls_nans_and_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(coded_rows, "BLOCK_ROWS", 300)
    columns = {
        name: f"nullif(id % {7 + 30 * i}, 3) / 2" for i, name in enumerate(FEATURES)
    } | {
        FEATURES[1]: "if(id % 5 = 0, double('nan'), id % 4)",
        FEATURES[2]: "double(NULL)",
        "order_id": f"{2**62} + nullif(id % 40, 2)",
        "product_id": "nullif(id % 9, 1)",
        "reordered": "id % 2",
    }
    full_df = spark.range(0, 2000, 1, 2).withColumns(
        {name: F.expr(expr) for name, expr in columns.items()}
    )
    encoded = EncodedRows.of(full_df, 2000, col("id") % 3).without(1)
    train_df = full_df.filter("id % 3 != 1")
    medians = fit_medians(train_df)
    assert encoded.medians() == medians

    keys_df = full_df.filter("id < 50").select(*ROW_KEY)
    imputed_columns = [imputed_value(name, medians) for name in FEATURES]
    expected = np.array(
        train_df.join(keys_df, list(ROW_KEY), "left_semi")
        .select(imputed_columns)
        .collect()
    ).T
    np.testing.assert_array_equal(
        np.sort(encoded.values_at(keys_df, medians)), np.sort(expected)
    )

    model = ReorderModel(medians, None, 1, TreeScorer(NODES, [1.0, 0.25]))
    scored_df = model.score(train_df).select(*KEY_AND_LABEL, "probability")
    assert to_sorted_tuples(model.chances(train_df, encoded)) == to_sorted_tuples(
        scored_df
    )
