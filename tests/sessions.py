"""Test helpers for the shared Spark session."""

import io
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cartcast.settings import TASK_ROWS, task_count
from cartcast.sources.schemas import PRIOR_LINES
from cartcast.sources.tables import Tables


@contextmanager
def session_settings(
    spark: SparkSession, changes: Mapping[str, object]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def sum_plan_metric(collected_df: DataFrame, operator: str, metric: str) -> int:
    """Sum a metric over all operators with the given name in the executed plan."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        node_value = node.metrics().apply(metric).value() if name == operator else 0
        return node_value + sum(map(sum_subtree, children))

    return sum_subtree(collected_df._jdf.queryExecution().executedPlan())


def to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def to_sorted_pandas(data: DataFrame | pa.Table, *sort_by: str) -> pd.DataFrame:
    return to_arrow(data).to_pandas().sort_values(list(sort_by), ignore_index=True)


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_task_count_scales(
    spark: SparkSession, job: Callable, data_dir: str, table: str = PRIOR_LINES
) -> None:
    """Assert that at twice the per-task row limit, a job uses more partitions and gives the same result."""
    expected = to_sorted_tuples(job(spark, data_dir))
    input_df = Tables(spark, data_dir)[table]
    df_class = type(input_df)
    num_tasks = task_count(spark)
    with (
        session_settings(spark, {TASK_ROWS.key: input_df.count() // (2 * num_tasks)}),
        patch.object(
            df_class, "repartition", autospec=True, side_effect=df_class.repartition
        ) as repartition_spy,
    ):
        actual = to_sorted_tuples(job(spark, data_dir))
    assert any(
        isinstance(call.args[1], int) and call.args[1] > num_tasks
        for call in repartition_spy.mock_calls
    )
    assert actual == [pytest.approx(row) for row in expected]
