"""Consistency checks for user order histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cartcast.functions.eval_sets import is_held_out, is_prior
from cartcast.operators.joins import shuffle_join
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize


def find_sequence_violations(orders: DataFrame) -> DataFrame:
    """Return one row per user and violated order sequence rule.

    A valid history is numbered 1 to n, with only the last order held out.
    """
    order_number = col("order_number")
    distinct_count = count_distinct(order_number)
    held_out_count = count_if(is_held_out())
    first_held_out = F.min(when(is_held_out(), order_number))
    checks = {
        "number_gap": (F.min(order_number) != 1)
        | (F.max(order_number) != distinct_count),
        "repeated_number": count("*") > distinct_count,
        "missing_days": bool_or((order_number > 1) & isnull("days_since_prior_order")),
        "no_prior": ~bool_or(is_prior()),
        "no_held_out": held_out_count == 0,
        "many_held_out": held_out_count > 1,
        "held_out_not_last": first_held_out <= F.max(when(is_prior(), order_number)),
    }
    violations = array(
        *[when(is_violated, rule) for rule, is_violated in checks.items()]
    )
    return (
        orders.groupBy("user_id")
        .agg(violations.alias("faults"), count("*").alias("num_orders"))
        .select("user_id", explode("faults").alias("fault"), "num_orders")
        .filter(isnotnull("fault"))
    )


def find_invalid_reorder_flags(
    orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Count, per order and product, the lines whose ``reordered`` flag contradicts the history.

    A line is a reorder if the user bought the product in any order with a lower order number. A
    single aggregation finds the few user-product pairs with an invalid flag, and only those are
    joined back to the lines.
    """
    lines = prior_lines.withColumn("line_set", lit("prior")).union(
        train_lines.withColumn("line_set", lit("train"))
    )
    purchases = shuffle_join(lines, orders, "order_id")
    keys = ["user_id", "product_id"]
    order_number = col("order_number")
    flagged_too_early = F.min(when(col("reordered") == 1, order_number)) == F.min(
        order_number
    )
    missing_flag = F.max(when(col("reordered") == 0, order_number)) > F.min(
        order_number
    )
    histories = purchases.groupBy(*keys).agg(
        F.min(order_number).alias("first_number"),
        (flagged_too_early | missing_flag).alias("is_faulty"),
    )
    invalid_pairs = materialize(histories.filter("is_faulty"), "faulty-pairs")
    # Group by a struct so the aggregation does not reuse the join's partitioning, which lets Spark
    # split the skewed partition of a very large order.
    line_key = struct(
        "line_set", "order_id", "product_id", "user_id", order_number, "expected_flag"
    )
    return (
        purchases.join(invalid_pairs, keys)
        .withColumn("expected_flag", (order_number > col("first_number")).cast("long"))
        .filter(col("reordered") != col("expected_flag"))
        .groupBy(line_key.alias("line"))
        .agg(count("*").alias("wrong_lines"))
        .select("line.*", "wrong_lines")
    )


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's violations of the order sequence rules that features and labels assume."""
    return find_sequence_violations(Tables(spark, data_dir).orders)


def reordered_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the basket lines whose reordered flag contradicts the user's recorded purchases."""
    tables = Tables(spark, data_dir)
    return find_invalid_reorder_flags(
        tables.orders, tables.prior_lines, tables.train_lines
    )
