"""Tests comparing histogram-based gradient boosting with MLlib's GBTClassifier."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import lit

from cartcast.functions.eval_sets import is_train
from cartcast.models import comparison, reorder_model
from cartcast.models.reorder_model import (
    ReorderModel,
    TreeParameters,
    fit_reorder_model,
)
from cartcast.models.splits import split_by_user, user_fold
from tests.sessions import to_sorted_pandas

KEY_COLUMNS = ["order_id", "product_id"]


@pytest.fixture(scope="module")
def train_rows(sample_rows):
    return sample_rows.where(is_train())


@pytest.fixture
def treat_as_large(configure, monkeypatch):
    """Return a function that forces the large-dataset training path and makes GBTClassifier.fit fail."""

    def force_histogram_boosting():
        configure({"spark.cartcast.cachedFitRows": 0})
        monkeypatch.setattr(
            GBTClassifier, "fit", lambda *_: pytest.fail("MLlib got all the rows.")
        )

    return force_histogram_boosting


@pytest.fixture
def fitted_together(monkeypatch):
    """Record the number of models fitted by each call to ``boost``."""
    model_counts = []
    original_boost = reorder_model.boost

    def boost_spy(*args):
        ensembles = original_boost(*args)
        model_counts.append(len(ensembles))
        return ensembles

    monkeypatch.setattr(reorder_model, "boost", boost_spy)
    return model_counts


def chances(model, df):
    return to_sorted_pandas(model.score(df), *KEY_COLUMNS).probability


def test_histogram_boosting_matches_mllib_regardless_of_partitioning(
    spark, train_rows, treat_as_large, tmp_path
):
    # Zero this feature: its splits can tie with pf_perc_users, and rounding error then decides MLlib's choice.
    train_rows = train_rows.withColumn("pf_perc_all_orders", lit(0.0))
    parameters = TreeParameters(25, 4, 0.2)
    expected = fit_reorder_model(train_rows, parameters)
    treat_as_large()
    actual = fit_reorder_model(train_rows, parameters)
    np.testing.assert_allclose(
        chances(actual, train_rows), chances(expected, train_rows), atol=1e-9
    )
    importances = (
        model.classifier.featureImportances.toArray() for model in (actual, expected)
    )
    np.testing.assert_allclose(*importances, atol=1e-9)

    fit_reorder_model(train_rows.repartition(5, "aisle_id"), parameters).save(
        spark, str(tmp_path)
    )
    loaded = ReorderModel.load(spark, str(tmp_path))
    assert loaded.parameters == parameters
    assert chances(loaded, train_rows).equals(chances(actual, train_rows))


def test_ablation_models_are_fitted_in_one_boosting_run(
    train_rows, treat_as_large, fitted_together, monkeypatch
):
    monkeypatch.setattr(
        comparison, "TreeParameters", lambda: TreeParameters(max_depth=2)
    )
    expected = to_sorted_pandas(
        comparison.ablation_table(*split_by_user(train_rows)), "dropped_group"
    )
    treat_as_large()
    actual = to_sorted_pandas(
        comparison.ablation_table(*split_by_user(train_rows)), "dropped_group"
    )
    assert fitted_together == [5]
    np.testing.assert_allclose(actual.auc, expected.auc)
