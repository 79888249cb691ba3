"""Bootstrap confidence intervals, resampling at the user level.

Uses the Poisson bootstrap with hash-based user weights, so all resamples are aggregated map-side
in a single pass over the users and the results are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    sequence,
    stddev,
    xxhash64,
    zeroifnull,
)

from cartcast.evaluation.cutoffs import CutoffChoice, compute_pooled_metrics
from cartcast.functions.draws import uniform_to_poisson, uniform
from cartcast.settings import task_count
from cartcast.sources.literals import empty_df

NUM_RESAMPLES = 600

# A prediction rule: a score bucket expression (in hundredths) and its chosen cutoff.
Rule = tuple[Column, CutoffChoice]

_INTERVAL_SCHEMA = "cutoff int, num_users long, f1 double, std_error double, f1_low double, f1_high double"
_GAIN_SCHEMA = (
    "num_users long, model_f1 double, baseline_f1 double, gain double, std_error double, "
    "gain_low double, gain_high double"
)


def bootstrap_f1(
    train_rows: DataFrame, rules: Mapping[str, Rule], num_resamples: int = NUM_RESAMPLES
) -> DataFrame:
    """Return one row per resample, with ``num_users`` and each rule's pooled F1."""
    is_positive = col("reordered") == 1
    count_conditions = {"positives": is_positive}
    for name, (score_bucket, choice) in rules.items():
        count_conditions[f"{name}_selected"] = score_bucket >= choice.cutoff
        count_conditions[f"{name}_hits"] = (score_bucket >= choice.cutoff) & is_positive
    user_counts = train_rows.groupBy("user_id").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    # Repartition before the explode, since the current size understates the work per partition.
    resample_counts = (
        user_counts.repartition(
            task_count(user_counts.sparkSession), xxhash64("user_id")
        )
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn(
            "weight", uniform_to_poisson(uniform("bootstrap", 0, "user_id", "resample"))
        )
        .groupBy("resample")
        .agg(
            count("*").alias("num_users"),
            *[
                F.sum(col("weight") * col(name)).alias(name)
                for name in count_conditions
            ],
        )
    )

    def compute_f1(name: str, choice: CutoffChoice) -> Column:
        metrics = compute_pooled_metrics(
            f"{name}_selected", f"{name}_hits", lit(choice.reorder_share)
        )
        return zeroifnull(metrics["f1"]).alias(name)

    return resample_counts.select(
        "num_users", *[compute_f1(name, choice) for name, (_, choice) in rules.items()]
    )


def compute_f1_interval(train_rows: DataFrame, rule: Rule) -> DataFrame:
    """Compute the standard error and 95% confidence interval of a rule's F1.

    Returns an empty DataFrame if the rule has no cutoff.
    """
    _, choice = rule
    if choice.cutoff is None:
        return empty_df(train_rows.sparkSession, _INTERVAL_SCHEMA)
    return bootstrap_f1(train_rows, {"resampled": rule}).agg(
        lit(choice.cutoff).alias("cutoff"),
        F.max("num_users").alias("num_users"),
        *_confidence_interval_columns("f1", choice.f1, col("resampled")),
    )


def compute_gain_interval(
    train_rows: DataFrame, model: Rule, baseline: Rule
) -> DataFrame:
    """Compute the standard error and 95% confidence interval of the F1 gain over the baseline.

    This is a paired bootstrap: both rules are evaluated on the same resamples, so shared sampling
    noise cancels out. Returns an empty DataFrame unless both rules have a cutoff.
    """
    model_f1, baseline_f1 = (choice.f1 for _, choice in (model, baseline))
    if model_f1 is None or baseline_f1 is None:
        return empty_df(train_rows.sparkSession, _GAIN_SCHEMA)
    return bootstrap_f1(train_rows, {"model": model, "baseline": baseline}).agg(
        F.max("num_users").alias("num_users"),
        lit(model_f1).alias("model_f1"),
        lit(baseline_f1).alias("baseline_f1"),
        *_confidence_interval_columns(
            "gain", model_f1 - baseline_f1, col("model") - col("baseline")
        ),
    )


def _confidence_interval_columns(
    name: str, observed: float, resampled: Column
) -> list[Column]:
    return [
        lit(observed).alias(name),
        stddev(resampled).alias("std_error"),
        percentile(resampled, 0.025).alias(f"{name}_low"),
        percentile(resampled, 0.975).alias(f"{name}_high"),
    ]
