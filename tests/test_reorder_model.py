"""Tests for the fitted reorder models, evaluated on unseen users."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from cartcast.features.columns import FEATURES
from cartcast.functions.eval_sets import is_test, is_train
from cartcast.models import (
    expected_f1,
    explanations,
    reorder_model,
    sql,
)
from cartcast.models.reorder_model import (
    ReorderModel,
    fit_final_model,
    fit_reorder_model,
)
from cartcast.models.splits import user_fold
from cartcast.settings import CONCURRENT_JOBS
from tests.comparing import run_sql
from tests.measures import auc, compute_pooled_f1
from tests.sessions import to_sorted_pandas

KEY_COLUMNS = ["order_id", "product_id"]


@pytest.fixture(scope="module")
def on_sample(result_of, sample_dir):
    return lambda job: result_of(job, sample_dir)


@pytest.fixture(scope="module")
def train_frame(sample_frame):
    return sample_frame[sample_frame.eval_set == "train"].sort_values(
        KEY_COLUMNS, ignore_index=True
    )


@pytest.fixture(scope="module")
def reorder_share(sample_dir):
    return run_sql(sample_dir, "SELECT mean(reordered) FROM order_products_train")[0][
        0
    ].as_py()


@pytest.fixture(scope="module")
def final_model(sample_rows):
    return fit_reorder_model(sample_rows.where(is_train()))


@pytest.fixture(scope="module")
def final_scores(final_model, sample_rows):
    return to_sorted_pandas(
        final_model.score(sample_rows.where(is_test())), *KEY_COLUMNS
    )


def assert_auc_meets_baseline(probabilities, pdf):
    assert probabilities.between(0, 1).all()
    baseline_auc = auc(pdf.upf_perc_all_orders, pdf.reordered)
    assert auc(probabilities[pdf.index], pdf.reordered) >= baseline_auc - 0.01


def find_best_cutoff(pdf, buckets, reorder_share):
    return max(
        range(1, 99),
        key=lambda cutoff: compute_pooled_f1(pdf, buckets >= cutoff, reorder_share),
    )


def test_multi_partition_fit_is_independent_of_cluster_parallelism(
    sample_rows, configure, monkeypatch
):
    monkeypatch.setattr(reorder_model, "_SMALL_TASK_ROWS", 1000)
    probabilities = []
    for parallelism in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        configure(
            {
                "spark.sql.shuffle.partitions": parallelism,
                CONCURRENT_JOBS.key: parallelism,
            }
        )
        with reorder_model.TrainingSet(
            sample_rows.where(is_train()).repartition(parallelism)
        ) as training_set:
            assert training_set.examples.rdd.getNumPartitions() > 3
            assert (
                training_set.examples.count() == sample_rows.where(is_train()).count()
            )
            model = training_set.fit(reorder_model.TreeParameters().classifier())
        probabilities.append(
            to_sorted_pandas(model.score(sample_rows), *KEY_COLUMNS).probability
        )
    np.testing.assert_allclose(*probabilities, rtol=1e-12)


def test_load_rejects_trees_and_medians_from_different_fits(
    spark, final_model, tmp_path
):
    slots_df = final_model.save(spark, f"{tmp_path}/whole")
    final_model.classifier.save(f"{tmp_path}/mixed/trees")
    slots_df.withColumn("trees_id", lit("an earlier fit")).write.parquet(
        f"{tmp_path}/mixed/slots"
    )
    with pytest.raises(OSError, match="not saved completely"):
        ReorderModel.load(spark, f"{tmp_path}/mixed")


def test_scoring_imputes_null_features_with_medians(final_model, sample_rows):
    row_df = sample_rows.limit(1)
    nulls_df = row_df.withColumns(dict.fromkeys(FEATURES, lit(None).cast("double")))
    medians_df = row_df.withColumns(
        {name: lit(value) for name, value in final_model.medians.items()}
    )
    first_score, second_score = to_sorted_pandas(
        final_model.score(nulls_df.union(medians_df))
    ).probability
    assert first_score == second_score


def test_raises_when_test_rows_exist_without_train_rows(sample_rows):
    with pytest.raises(ValueError, match="no train rows"):
        fit_final_model(sample_rows.where(is_test()))
    with pytest.raises(PySparkException, match="no train rows"):
        fit_reorder_model(sample_rows.limit(0)).score(sample_rows).collect()


def test_contributions_sum_to_log_odds(final_model, sample_rows):
    pdf = to_sorted_pandas(
        explanations.with_contributions(final_model, sample_rows.where(is_test()))
    )
    log_odds = np.log(pdf.probability / (1 - pdf.probability))
    reconstructed_log_odds = pdf.base_log_odds + pdf.contributions.map(sum)
    np.testing.assert_allclose(reconstructed_log_odds, log_odds, atol=1e-9)
