"""Tests that task counts scale with input rows, regardless of the session's partition setting."""

from cartcast.affinity.recommendations import first_time_recommendations
from cartcast.audits.integrity import integrity_audit
from cartcast.models.baseline import baseline_cutoff_sweep
from cartcast.models.next_order import next_basket_size
from cartcast.operators.spreading import repartition_groups
from cartcast.settings import TASK_ROWS
from tests.sessions import assert_task_count_scales


def test_skewed_group_is_repartitioned_evenly(spark, configure):
    configure({TASK_ROWS.key: 1000})
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, -1, id div 5) AS key", "id AS detail"
    )
    partition_sizes = repartition_groups(skewed_df, "key", "detail").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = partition_sizes.toArrow().to_pandas().task.value_counts()
    assert partition_sizes.sum() == 20_000 and partition_sizes.max() < 1500


def test_integrity_audit_task_count_scales_with_input(spark, messy_dir):
    assert_task_count_scales(spark, integrity_audit, messy_dir)


def test_recommendations_task_count_scales_with_input(spark, messy_dir):
    assert_task_count_scales(spark, first_time_recommendations, messy_dir)


def test_basket_size_task_count_scales_with_input(spark, messy_dir):
    assert_task_count_scales(spark, next_basket_size, messy_dir)


def test_baseline_task_count_scales_with_input(spark, messy_dir):
    assert_task_count_scales(spark, baseline_cutoff_sweep, messy_dir)
