"""Tests for table storage, scratch directories and write commit checks."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cartcast.concurrency import map_concurrently
from cartcast.features.history import user_features
from cartcast.features.sql import USER_FEATURES
from cartcast.settings import BUCKET_ROWS
from cartcast.sources import tables
from cartcast.workspace import materialize, scratch_scope, checkpoint_root
from tests.comparing import assert_matches_sql
from tests.made_up import append_parquet_file, make_order_lines
from tests.sessions import to_sorted_tuples

SCHEMA = "key long, value string"


def test_write_table_raises_without_commit_marker(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "is_complete", lambda *_: False)
    with pytest.raises(OSError, match="not committed"):
        tables.write_table(spark.range(1), str(tmp_path), "numbers")


def test_create_views_exposes_tables_to_sql(spark, tmp_path):
    append_parquet_file(
        tmp_path, "order_products_train", make_order_lines(1, 10, 20, reordered=[10])
    )
    session = spark.newSession()
    tables.Tables(session, str(tmp_path)).create_views()
    assert (
        session.sql("SELECT max(product_id) FROM order_products_train").first()[0] == 20
    )


def test_jobs_can_read_tables_from_catalog(spark, messy_dir):
    session = spark.newSession()
    tables.Tables(session, messy_dir).create_views()
    assert_matches_sql(user_features(session, "catalog:"), messy_dir, USER_FEATURES)


def test_materialize_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    map_concurrently(
        spark, lambda n: materialize(spark.range(n).distinct(), "step"), range(3)
    )
    assert spark.conf.getAll == original_conf


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        materialized_dfs = map_concurrently(
            spark, lambda n: materialize(spark.range(n), "inside"), [1, 2]
        )
        assert [df.count() for df in materialized_dfs] == [1, 2]
        scoped_paths = [path for df in materialized_dfs for path in get_input_paths(df)]
    assert all(path.exists() for path in unscoped_paths)
    assert not any(path.exists() for path in scoped_paths)


def test_checkpoint_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
