import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from cartcast.concurrency import map_concurrently
from cartcast.ingest import sql as ingest_sql
from cartcast.sources.schemas import TYPED_TABLES
from cartcast.sources.tables import Tables, write_parquet
from cartcast.streaming import assembly, counts, ingest, runner, sql, timeline
from cartcast.streaming.runner import Pace
from tests.comparing import assert_matches_sql, run_sql
from tests.made_up import (
    append_parquet_file,
    make_order_lines,
    generate_dirty_dataset,
    make_order_row,
    write_tables,
)
from tests.sessions import to_sorted_tuples

JOBS = {
    ingest.stream_ingest_files: sql.DAILY_LOADS,
    timeline.stream_order_timeline: sql.NUMBERED_TIMELINE,
    counts.stream_product_counts: sql.PRODUCT_COUNTS,
    counts.stream_user_product_state: sql.USER_PRODUCT_STATE,
    assembly.stream_basket_assembly: sql.ASSEMBLED_BASKETS,
}
STREAMED_TABLES = {
    ingest.stream_ingest_files: ["raw_csv_lines"],
    timeline.stream_order_timeline: ["user_orders"],
    counts.stream_product_counts: ["order_products_prior"],
    counts.stream_user_product_state: ["order_products_prior"],
    assembly.stream_basket_assembly: ["user_orders", "order_products_prior"],
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_and_interrupt_second_batch(df, path):
    write_parquet(df, path)
    if path.endswith("001-changes"):
        raise InterruptedError("stopped by the test")


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job, data_dir), data_dir, JOBS[job])


def test_batches_over_broadcast_limit_match_reference_sql(
    spark, tight_limits, tmp_path
):
    dataset = generate_dirty_dataset()
    input_dir = write_tables(
        tmp_path, **{name: rows[0::2] for name, rows in dataset.items()}
    )
    for name, rows in dataset.items():
        append_parquet_file(input_dir, name, rows[1::2])
    result_dfs = map_concurrently(
        spark, lambda job: job(spark, input_dir, pace=ONE_FILE_PER_BATCH), JOBS
    )
    for result_df, reference_sql in zip(result_dfs, JOBS.values()):
        assert_matches_sql(result_df, input_dir, reference_sql)


def test_partially_written_batch_is_ingested_exactly_once_and_readable_downstream(
    spark, messy_dir, tmp_path, monkeypatch
):
    def fail_before_orders_commit(df, path):
        if "user_orders" not in path:
            return write_parquet(df, path)
        no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        df.limit(5).write.options(**no_marker_options).parquet(path)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(runner, "write_parquet", fail_before_orders_commit)
        ingest.stream_ingest_files(spark, messy_dir, str(tmp_path))
    assert not list(tmp_path.glob("user_orders.parquet/*"))
    ingest.stream_ingest_files(spark, messy_dir, str(tmp_path))

    orders_sql = (
        f"SELECT * EXCLUDE (file_name, line_no) FROM ({ingest_sql.DELIVERED_ORDERS})"
    )
    assert_matches_sql(Tables(spark, str(tmp_path)).orders, messy_dir, orders_sql)
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines.parquet").drop("batch")
    assert_matches_sql(rejected_df, messy_dir, ingest_sql.REJECTED_LINES)
    timeline_df = timeline.stream_order_timeline(spark, str(tmp_path))
    assert timeline_df.count() == run_sql(str(tmp_path), sql.NUMBERED_TIMELINE).num_rows


def test_late_order_rewrites_only_subsequent_orders(spark, tmp_path):
    initial_orders = [
        make_order_row(1, 7, 1),
        make_order_row(3, 7, 3, 2.0),
        make_order_row(4, 8, 1),
    ]
    input_dir = write_tables(tmp_path, user_orders=initial_orders)
    output_dir = f"{tmp_path}/out"
    timeline.stream_order_timeline(spark, input_dir, output_dir)
    append_parquet_file(input_dir, "user_orders", [make_order_row(2, 7, 2, 5.5)])
    timeline_df = timeline.stream_order_timeline(spark, input_dir, output_dir).drop(
        "user_id", "order_number"
    )
    assert to_sorted_tuples(timeline_df) == [
        (1, 1, 0.0),
        (2, 2, 5.5),
        (3, 3, 7.5),
        (4, 1, 0.0),
    ]
    changes_df = spark.read.parquet(f"{output_dir}/order_timeline/*-changes")
    assert to_sorted_tuples(changes_df.select("order_id")) == [(2,), (3,)]


def test_basket_assembly_buffers_unmatched_lines_and_sorts_late_lines(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, order_products_prior=make_order_lines(1, 30, 20, 10)
    )

    def run_basket_assembly():
        return to_sorted_tuples(
            assembly.stream_basket_assembly(spark, input_dir, f"{tmp_path}/out")
        )

    assert run_basket_assembly() == []
    append_parquet_file(input_dir, "user_orders", [make_order_row(1, 7, 4)])
    assert run_basket_assembly() == [(1, 7, 4, 3, [30, 20, 10])]
    append_parquet_file(input_dir, "order_products_prior", make_order_lines(1, 10))
    assert run_basket_assembly() == [(1, 7, 4, 4, [10, 30, 20])]


def test_redelivered_lines_are_deduplicated_across_runs(spark, tmp_path):
    duplicate_lines = make_order_lines(1, 50) * 1000
    input_dir = write_tables(
        tmp_path,
        user_orders=[make_order_row(1, 7, 4)],
        order_products_prior=duplicate_lines,
    )
    counts.stream_user_product_state(spark, input_dir, f"{tmp_path}/out")
    append_parquet_file(input_dir, "order_products_prior", make_order_lines(1, 50, 50))
    state_df = counts.stream_user_product_state(spark, input_dir, f"{tmp_path}/out")
    assert to_sorted_tuples(state_df) == [(7, 50, 2, 0, 4, 4, 1.5)]


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    input_dir = write_tables(tmp_path, user_orders=[make_order_row(1, 7, 1)])
    job_args = (
        spark,
        input_dir,
        f"{tmp_path}/out",
        Pace(poll_interval="100 milliseconds"),
    )
    # Source files must appear atomically, so write to a staging directory and then hard-link.
    append_parquet_file(
        tmp_path / "staging", "user_orders", [make_order_row(2, 7, 2, 3.0)]
    )
    (staged_file,) = tmp_path.glob("staging/*/*.parquet")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(timeline.stream_order_timeline, *job_args)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "user_orders.parquet" / "late.parquet").hardlink_to(staged_file)
            # The first call may return based on a listing that started before the file existed.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result()) == [(1, 7, 1, 1, 0.0), (2, 7, 2, 2, 3.0)]
