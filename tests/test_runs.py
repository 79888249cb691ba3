"""End-to-end pipeline tests with table, CSV and streaming order inputs."""

import pandas as pd
import pytest
from cartcast.evaluation.model_quality import model_score_buckets
from cartcast.evaluation.sql import HELD_OUT_COVERAGE
from cartcast.features.candidates import model_table, read_model_table
from cartcast.features.sql import MODEL_TABLE
from cartcast.models.explanations import explain_predictions
from cartcast.models.reorder_model import TreeParameters
from cartcast.models.splits import user_fold
from cartcast.plans import retraining
from cartcast.sources.schemas import TYPED_TABLES
from cartcast.streaming import predictions
from tests.comparing import assert_matches_sql, run_sql
from tests.made_up import generate_dirty_dataset, write_csv_files
from tests.measures import auc
from tests.sessions import to_sorted_tuples


def read_published_baskets(output_dir):
    (file,) = (output_dir / "predictions.csv").glob("*.csv")
    header, *records = (line.split(",") for line in file.read_text().splitlines())
    assert header == ["order_id", "products"]
    return {int(order_id): products or None for order_id, products in records}


def read_best_row(path):
    (row,) = pd.read_parquet(path).query("is_best").itertuples()
    return row


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_retraining_resumes_after_interruption_and_skips_completed_stages(
    spark, messy_dir, tmp_path
):
    dataset = generate_dirty_dataset()
    output_dir = tmp_path / "out"
    input_dir = write_csv_files(tmp_path / "in", dataset)

    def fail_after_partial_write(run):
        spark.range(3).write.parquet(run.folder("cutoff/cutoff_sweep.parquet"))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        stages = {**retraining.STAGES, "cutoff": fail_after_partial_write}
        retraining.retrain(spark, input_dir, str(output_dir), stages=stages)
    completed_mtimes = get_modification_times(
        output_dir / "ingest"
    ) | get_modification_times(output_dir / "features")

    model_pdf = run_sql(messy_dir, MODEL_TABLE).to_pandas()
    test_order_ids = set(model_pdf.order_id[model_pdf.eval_set == "test"])
    expected = [
        (1, "ingest", 1, sum(len(dataset[name]) for name in TYPED_TABLES)),
        (2, "features", 1, len(model_pdf)),
        (3, "cutoff", 2, 98),
        (4, "predict", 2, len(test_order_ids)),
    ]
    assert (
        to_sorted_tuples(retraining.retrain(spark, input_dir, str(output_dir)))
        == expected
    )
    assert set(read_published_baskets(output_dir / "predict")) == test_order_ids
    assert_matches_sql(
        read_model_table(spark, f"{output_dir}/features"), messy_dir, MODEL_TABLE
    )
    mtimes_after_resume = get_modification_times(output_dir)
    assert completed_mtimes.items() <= mtimes_after_resume.items()

    assert (
        to_sorted_tuples(retraining.retrain(spark, input_dir, str(output_dir)))
        == expected
    )
    with pytest.raises(ValueError, match="Use a new folder"):
        retraining.retrain(spark, f"{tmp_path}/another delivery", str(output_dir))
    assert get_modification_times(output_dir) == mtimes_after_resume
