"""Tests for the Parquet file layout of the model table."""

from itertools import groupby

import pyarrow.parquet as pq

from cartcast.features.candidates import model_table


def test_stored_rows_are_clustered_by_eval_set(spark, sample_dir, tmp_path):
    model_table(spark, sample_dir, str(tmp_path))
    eval_sets = pq.read_table(tmp_path / "model_table.parquet")["eval_set"].to_pylist()
    assert len(list(groupby(eval_sets))) <= 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
