"""Resumable retraining pipeline that starts from raw CSV files and skips completed stages.

Each stage writes to its own subdirectory of the output directory. A stage is complete only once its
record in ``progress`` is committed, which happens after all its output is committed. Partial output
from an interrupted stage is overwritten on retry. Use a new output directory per input dataset.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, now

from cartcast.features.candidates import model_table, read_model_table
from cartcast.functions.eval_sets import is_train
from cartcast.ingest.files import ingest_csv_folder
from cartcast.models.reorder_model import TreeParameters, fit_reorder_model
from cartcast.models.splits import split_by_user
from cartcast.models.tuning import TUNING_REPORT, TuningResult, tune
from cartcast.models.validation import model_cutoff
from cartcast.plans.prediction import CUTOFF_SWEEP, refit_and_publish
from cartcast.sources.filesystem import list_child_names, is_complete
from cartcast.sources.literals import literal_df
from cartcast.sources.tables import Tables, table_path, write_parquet, write_table
from cartcast.workspace import scratch_scope

logger = logging.getLogger(__name__)

_ATTEMPTS_DIR = "progress/attempts"
_ATTEMPT_SCHEMA = "input_dir string, first_stage string"
_STAGE_RECORD_SCHEMA = "stage_no int, stage string, attempt int, output_rows long"


@dataclass(frozen=True)
class RetrainingRun:
    """Spark session, directories and options for one retraining run."""

    spark: SparkSession
    input_dir: str
    output_dir: str
    single_file: bool = True
    tune_trees: bool = False
    skip_unmatched: bool = False

    def folder(self, name: str) -> str:
        return f"{self.output_dir}/{name}"


def ingest_stage(run: RetrainingRun) -> int:
    report = ingest_csv_folder(
        run.spark, run.input_dir, run.folder("ingest"), run.skip_unmatched
    )
    return report.agg(F.sum("loaded_rows")).first()[0]


def features_stage(run: RetrainingRun) -> int:
    return model_table(run.spark, run.folder("ingest"), run.folder("features")).count()


def cutoff_stage(run: RetrainingRun) -> int:
    train_df = read_model_table(run.spark, run.folder("features")).filter(is_train())
    train_lines = Tables(run.spark, run.folder("ingest")).train_lines
    fit_df, validation_df = split_by_user(train_df)
    if run.tune_trees:
        tuning_result = tune(fit_df)
    else:
        defaults = TreeParameters()
        tuning_result = TuningResult(
            {defaults: None}, defaults, fit_reorder_model(fit_df, defaults)
        )
    write_table(tuning_result.report(run.spark), run.folder("cutoff"), TUNING_REPORT)
    cutoff_result = model_cutoff(tuning_result.model.score(validation_df), train_lines)
    return write_table(cutoff_result.sweep, run.folder("cutoff"), CUTOFF_SWEEP).count()


def predict_stage(run: RetrainingRun) -> int:
    def read_best_rows(report_name: str) -> DataFrame:
        return run.spark.read.parquet(
            table_path(run.folder("cutoff"), report_name)
        ).filter("is_best")

    cutoff = read_best_rows(CUTOFF_SWEEP).agg(F.min("cutoff")).first()[0]
    parameters = TreeParameters(
        *read_best_rows(TUNING_REPORT).select(*TreeParameters._fields).first()
    )
    features_df = read_model_table(run.spark, run.folder("features"))
    predict_dir = run.folder("predict")
    return refit_and_publish(
        features_df, parameters, cutoff, predict_dir, run.single_file
    ).count()


# Each stage writes its output and returns the output row count.
STAGES = {
    "ingest": ingest_stage,
    "features": features_stage,
    "cutoff": cutoff_stage,
    "predict": predict_stage,
}


def retrain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    single_file: bool = True,
    stages: Mapping[str, Callable[[RetrainingRun], int]] = STAGES,
    tune_trees: bool = False,
    skip_unmatched: bool = False,
) -> DataFrame:
    """Run the pipeline from CSV input to the prediction file, resuming any interrupted run.

    Returns one row per stage, with the attempt that completed it and its output row count. With
    ``tune_trees``, tree hyperparameters are cross-validated; otherwise the defaults are used.
    """
    directories = input_dir.rstrip("/"), output_dir.rstrip("/")
    run = RetrainingRun(spark, *directories, single_file, tune_trees, skip_unmatched)
    _check_same_input(run)
    record_paths = {stage: run.folder(f"progress/finished/{stage}") for stage in stages}
    attempt = None
    for stage_no, (stage, stage_fn) in enumerate(stages.items(), start=1):
        # Running a stage invalidates the output of all downstream stages.
        if attempt is None and is_complete(spark, record_paths[stage]):
            continue
        attempt = attempt or _begin_attempt(run, stage)
        logger.info("Attempt %d starts the stage %s.", attempt, stage)
        with scratch_scope(spark):
            record = (stage_no, stage, attempt, stage_fn(run))
        write_parquet(
            literal_df(spark, [record], _STAGE_RECORD_SCHEMA), record_paths[stage]
        )
    return spark.read.schema(_STAGE_RECORD_SCHEMA).parquet(*record_paths.values())


def _check_same_input(run: RetrainingRun) -> None:
    """Raise if an earlier attempt used a different input directory, to avoid reusing its output."""
    if not list_child_names(run.spark, run.folder(_ATTEMPTS_DIR)):
        return
    attempts = run.spark.read.schema(_ATTEMPT_SCHEMA).parquet(run.folder(_ATTEMPTS_DIR))
    mismatch = attempts.filter(col("input_dir") != run.input_dir).first()
    if mismatch:
        raise ValueError(
            f"{run.output_dir} holds a run on {mismatch.input_dir}. Use a new folder."
        )


def _begin_attempt(run: RetrainingRun, first_stage: str) -> int:
    """Record the start of an attempt so that it is counted even if no stage completes."""
    attempts_dir = run.folder(_ATTEMPTS_DIR)
    attempt = len(list_child_names(run.spark, attempts_dir)) + 1
    attempt_df = literal_df(run.spark, [(run.input_dir, first_stage)], _ATTEMPT_SCHEMA)
    write_parquet(
        attempt_df.withColumn("started_at", now()), f"{attempts_dir}/attempt={attempt}"
    )
    return attempt
