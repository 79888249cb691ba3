"""Evaluate the reorder model on validation users: error analysis and gain over the baseline.

Given a ``run_dir``, a report evaluates that run's hyperparameters. The model is refit on the fit
split, because the published model was trained on all train users, including validation users.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    inline,
    lit,
    log2,
    struct,
    try_divide,
    zeroifnull,
)

from cartcast.concurrency import map_concurrently
from cartcast.evaluation.bootstrap import compute_gain_interval
from cartcast.evaluation.cutoffs import (
    CutoffChoice,
    sweep_mean_order_f1,
    count_by_score_bucket,
)
from cartcast.features.candidates import stored_train_rows
from cartcast.models.baseline import PURCHASE_RATE, baseline_bucket, baseline_cutoff
from cartcast.models.published import parameters_of
from cartcast.models.reorder_model import fit_reorder_model
from cartcast.models.splits import split_by_user
from cartcast.models.validation import (
    holdout_chances,
    holdout_scores,
    model_cutoff,
    probability_bucket,
)
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize


def _power_of_two_bucket(count: str) -> Column:
    """Round the count down to a power of two, or return 0 if it is null or not positive."""
    return zeroifnull(F.pow(lit(2), floor(log2(count)))).cast("long")


def compute_slice_metrics(scored_rows: DataFrame, cutoff: int | None) -> DataFrame:
    """Compute precision, recall and calibration by department, history length and recency.

    ``recall`` is computed over candidates only, since first-time purchases belong to no slice.
    """
    dimensions = {
        "department": col("department_id"),
        "history_orders": _power_of_two_bucket("uf_num_orders"),
        "orders_since_bought": _power_of_two_bucket("upf_orders_since_last_order"),
    }
    slices = [
        struct(lit(name).alias("dimension"), value.alias("slice"))
        for name, value in dimensions.items()
    ]
    is_selected = probability_bucket() >= lit(cutoff)
    is_positive = col("reordered") == 1
    positives = count_if(is_positive)
    selected = count_if("is_selected")
    hits = count_if(col("is_selected") & is_positive)
    return (
        scored_rows.withColumn("is_selected", is_selected)
        .select(inline(array(*slices)), "is_selected", "reordered", "probability")
        .groupBy("dimension", "slice")
        .agg(
            F.count("*").alias("num_rows"),
            positives.alias("positives"),
            F.sum("probability").alias("expected_positives"),
            selected.alias("selected"),
            hits.alias("hits"),
            try_divide(hits, selected).alias("precision"),
            try_divide(hits, positives).alias("recall"),
        )
    )


def _compute_holdout_scores(tables: Tables, run_dir: str | None) -> DataFrame:
    return holdout_scores(
        stored_train_rows(tables), parameters_of(tables.spark, run_dir)
    )


def _compute_holdout_probabilities(tables: Tables, run_dir: str | None) -> DataFrame:
    return holdout_chances(
        stored_train_rows(tables), parameters_of(tables.spark, run_dir)
    )


def model_score_buckets(
    spark: SparkSession, data_dir: str, *, run_dir: str | None = None
) -> DataFrame:
    """Report the observed reorder rate per predicted probability bucket on validation users."""
    buckets = count_by_score_bucket(
        _compute_holdout_probabilities(Tables(spark, data_dir), run_dir),
        probability_bucket(),
    )
    return buckets.withColumn("observed_rate", col("positives") / col("num_rows"))


def model_order_f1_sweep(
    spark: SparkSession, data_dir: str, *, run_dir: str | None = None
) -> DataFrame:
    """Evaluate each cutoff by mean F1 per validation order, against the full actual basket."""
    tables = Tables(spark, data_dir)
    probabilities = _compute_holdout_probabilities(tables, run_dir)
    return sweep_mean_order_f1(probabilities, probability_bucket(), tables.train_lines)


def model_error_slices(
    spark: SparkSession, data_dir: str, *, run_dir: str | None = None
) -> DataFrame:
    """Report metrics by department and user segment at the best cutoff, for error analysis."""
    tables = Tables(spark, data_dir)
    slice_cols = "department_id", "uf_num_orders", "upf_orders_since_last_order"
    scored_rows = _compute_holdout_scores(tables, run_dir).select(
        *slice_cols, "reordered", "probability"
    )
    scored_rows = materialize(scored_rows, "validation-scores")
    return compute_slice_metrics(
        scored_rows, model_cutoff(scored_rows, tables.train_lines).cutoff
    )


def model_gain_interval(
    spark: SparkSession, data_dir: str, *, run_dir: str | None = None
) -> DataFrame:
    """Compute a confidence interval for the model's F1 gain over the baseline on validation users.

    Both cutoffs are chosen on the fit split to avoid leaking validation data.
    """
    tables = Tables(spark, data_dir)
    train_rows = stored_train_rows(tables)
    model = fit_reorder_model(
        split_by_user(train_rows)[0], parameters_of(spark, run_dir)
    )
    fit_rows, validation_rows = split_by_user(model.score(train_rows))
    eval_cols = (
        "user_id",
        "reordered",
        "probability",
        "uf_num_orders",
        "eval_set",
        PURCHASE_RATE,
    )
    validation_rows = materialize(
        validation_rows.select(*eval_cols), "validation-scores"
    )

    def evaluate_cutoff(
        cutoff_selector: Callable[[DataFrame, DataFrame], CutoffChoice],
    ) -> CutoffChoice:
        return cutoff_selector(validation_rows, tables.train_lines).at(
            cutoff_selector(fit_rows, tables.train_lines).cutoff
        )

    cutoff_selectors = model_cutoff, baseline_cutoff
    model_choice, baseline_choice = map_concurrently(
        spark, evaluate_cutoff, cutoff_selectors
    )
    return compute_gain_interval(
        validation_rows,
        (probability_bucket(), model_choice),
        (baseline_bucket(), baseline_choice),
    )
