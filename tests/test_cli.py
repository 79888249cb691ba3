import inspect
from contextlib import nullcontext
from pathlib import Path

import pytest

from cartcast import cli
from cartcast.features.sql import USER_ORDER_STATS
from cartcast.models.sql import BASELINE_BUCKETS, FEATURE_VECTORS
from cartcast.settings import MODEL_TABLE_DIR
from cartcast.sources.filesystem import list_child_names
from tests.comparing import assert_matches_sql
from tests.made_up import (
    append_parquet_file,
    generate_dirty_dataset,
    make_order_row,
    write_tables,
)


@pytest.fixture
def command(spark, configure, monkeypatch):
    """Return a function that runs the CLI in the shared Spark session."""

    def get_shared_session(name, settings):
        configure(settings)
        return nullcontext(spark)

    monkeypatch.setattr(cli, "build_session", get_shared_session)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {job.__name__ for job in cli.JOBS} <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job.__name__ for job in cli.JOBS if f"`{job.__name__}`" not in readme] == []


def test_every_job_takes_session_input_dir_and_optional_output_dir():
    for job in cli.JOBS:
        session_arg, _, *extra_args = inspect.getfullargspec(job).args
        assert (session_arg, extra_args[:1]) in [
            ("spark", []),
            ("spark", ["output_dir"]),
        ]


def test_report_is_written_under_job_name(spark, command, messy_dir, tmp_path, capsys):
    command("user_order_stats", messy_dir, tmp_path, "--show", 2)
    report_df = spark.read.parquet(f"{tmp_path}/user_order_stats.parquet")
    assert_matches_sql(report_df, messy_dir, USER_ORDER_STATS)
    assert "days_bw_first_last_order" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        ("feature_vectors", FEATURE_VECTORS),
        ("baseline_score_buckets", BASELINE_BUCKETS),
    ],
    ids=["model", "baseline"],
)
def test_stored_model_table_is_reusable_only_for_same_input_dir(
    spark, command, messy_dir, tmp_path, job, sql
):
    input_dir = write_tables(tmp_path / "in", **generate_dirty_dataset())
    reuse_conf = f"{MODEL_TABLE_DIR}={tmp_path}"
    command("model_table", input_dir, tmp_path)
    append_parquet_file(
        input_dir,
        "order_products_prior",
        generate_dirty_dataset()["order_products_prior"][::2],
    )
    with pytest.raises(ValueError, match="not of"):
        command(job, messy_dir, tmp_path, "--conf", reuse_conf)
    command(job, f"{input_dir}/", tmp_path, "--conf", reuse_conf)
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/{job}.parquet"), messy_dir, sql)


def test_chosen_cutoff_is_logged(command, messy_dir, tmp_path, caplog):
    command("baseline_test_baskets", messy_dir, tmp_path, "--many-files")
    assert list(tmp_path.glob("predictions.csv/*.csv"))
    assert "Chose the cutoff" in caplog.text


def test_files_per_batch_limits_micro_batch_size(spark, command, tmp_path):
    input_dir = write_tables(tmp_path, user_orders=[make_order_row(1, 1, 1)])
    append_parquet_file(input_dir, "user_orders", [make_order_row(2, 1, 2)])
    command(
        "stream_order_timeline", input_dir, tmp_path / "out", "--files-per-batch", 1
    )
    assert len(list_child_names(spark, f"{tmp_path}/out/order_timeline")) == 2
