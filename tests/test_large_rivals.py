"""Compare the random forest and logistic regression trainers for large datasets against MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

from cartcast.functions.eval_sets import is_train
from cartcast.models.reorder_model import TrainingSet
from cartcast.settings import CACHED_FIT_ROWS
from tests.sessions import to_sorted_pandas


@pytest.fixture
def treat_as_large(configure, monkeypatch):
    def enable_large_dataset_mode():
        configure({CACHED_FIT_ROWS.key: 0})
        for estimator_cls in (LogisticRegression, RandomForestClassifier):
            monkeypatch.setattr(
                estimator_cls, "fit", lambda *_: pytest.fail("MLlib got all the rows.")
            )

    return enable_large_dataset_mode


def fit_classifier(classifier, train_df):
    with TrainingSet(train_df) as training_set:
        return training_set.fit(classifier)


def chances(model, df):
    return to_sorted_pandas(model.score(df), "order_id", "product_id").probability


def test_large_dataset_logistic_regression_matches_mllib(sample_rows, treat_as_large):
    train_df = sample_rows.where(is_train())
    classifier = LogisticRegression(regParam=0.01, tol=1e-10)
    expected = chances(fit_classifier(classifier, train_df), train_df)
    treat_as_large()
    np.testing.assert_allclose(
        chances(fit_classifier(classifier, train_df), train_df), expected, atol=1e-4
    )
