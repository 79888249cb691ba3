"""Baseline evaluation: per-order F1, confidence intervals and candidate coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from cartcast.evaluation.bootstrap import compute_f1_interval
from cartcast.evaluation.cutoffs import sweep_mean_order_f1
from cartcast.features.purchases import compute_basket_sizes
from cartcast.functions.eval_sets import is_held_out, is_train
from cartcast.models.baseline import (
    baseline_bucket,
    baseline_candidates,
    baseline_cutoff,
)
from cartcast.operators.joins import shuffle_join
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize


def compute_candidate_coverage(
    candidates: DataFrame, orders: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Return each held-out order's candidate count and, for train orders, its recall ceiling."""
    candidate_counts = candidates.groupBy("order_id").agg(
        count("*").alias("candidates"), F.sum("reordered").alias("covered")
    )
    counts = (
        shuffle_join(orders.filter(is_held_out()), candidate_counts, "order_id", "left")
        .join(compute_basket_sizes(train_lines), "order_id", "left")
        .fillna(0, ["candidates", "covered", "basket_size"])
    )
    return counts.select(
        "order_id",
        "user_id",
        "eval_set",
        "candidates",
        when(is_train(), col("basket_size")).alias("basket_products"),
        when(is_train(), col("covered")).alias("covered_products"),
        when(is_train(), try_divide("covered", "basket_size")).alias("recall_ceiling"),
    )


def mean_order_f1_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline's cutoffs by mean per-order F1, weighting all orders equally."""
    tables = Tables(spark, data_dir)
    train_df = baseline_candidates(tables).filter(is_train())
    return sweep_mean_order_f1(train_df, baseline_bucket(), tables.train_lines)


def f1_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the baseline's best F1, to separate gains from noise."""
    tables = Tables(spark, data_dir)
    train_df = materialize(baseline_candidates(tables).filter(is_train()), "train-rows")
    best_cutoff = baseline_cutoff(train_df, tables.train_lines)
    return compute_f1_interval(train_df, (baseline_bucket(), best_cutoff))


def held_out_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out orders with no candidates, and the maximum achievable recall per order."""
    tables = Tables(spark, data_dir)
    return compute_candidate_coverage(
        baseline_candidates(tables), tables.orders, tables.train_lines
    )
