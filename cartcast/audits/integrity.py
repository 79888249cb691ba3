"""Checks for orphaned foreign keys and duplicates, which make joins silently drop or add rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cartcast.features.purchases import partition_by_order
from cartcast.functions.arithmetic import sum_or_zero
from cartcast.functions.eval_sets import is_held_out, is_prior, is_train
from cartcast.sources import schemas
from cartcast.sources.tables import Tables


def _build_finding(
    table: str, rule: str, checked_rows: Column, bad_rows: Column
) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(rule).alias("rule"),
        checked_rows.alias("checked_rows"),
        bad_rows.alias("bad_rows"),
    )


def _aggregate_findings(df: DataFrame, findings: list[Column]) -> DataFrame:
    """Evaluate all findings in one aggregation and return one row for each."""
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))


def _with_exists_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if the row's key exists in ``lookup``, otherwise null."""
    return df.join(lookup.select(key, lit(True).alias(flag_col)), key, "left")


def _count_lines_per_order(
    lines: DataFrame, products: DataFrame, output_col: str
) -> DataFrame:
    """Count total, unknown-product and duplicate lines per order in the struct ``output_col``."""
    per_product = partition_by_order(lines).groupBy("order_id", "product_id").count()
    counts = struct(
        F.sum("count").alias("lines"),
        F.sum(when(isnull("is_listed"), col("count"))).alias("unknown"),
        F.sum(col("count") - 1).alias("repeated"),
    )
    flagged = _with_exists_flag(per_product, products, "product_id", "is_listed")
    return flagged.groupBy("order_id").agg(counts.alias(output_col))


def _build_line_findings(table: str, is_expected_eval_set: Column) -> list[Column]:
    counts = col(table)
    bad_lines = {
        "unknown_order": when(isnull("eval_set"), counts["lines"]),
        "wrong_eval_set": when(~is_expected_eval_set, counts["lines"]),
        "unknown_product": counts["unknown"],
        "repeated_product": counts["repeated"],
    }
    total = sum_or_zero(counts["lines"])
    return [
        _build_finding(table, rule, total, sum_or_zero(count))
        for rule, count in bad_lines.items()
    ]


def audit_orders_and_lines(
    orders: DataFrame,
    prior_lines: DataFrame,
    train_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return integrity findings for the orders and both basket tables, scanning each once."""
    prior = schemas.PRIOR_LINES
    train = schemas.TRAIN_LINES
    per_order = orders.join(
        _count_lines_per_order(prior_lines, products, prior), "order_id", "full"
    ).join(_count_lines_per_order(train_lines, products, train), "order_id", "full")
    bad_orders = {
        "bad_eval_set": ~(is_prior() | is_held_out()),
        "no_lines": (is_prior() & isnull(prior)) | (is_train() & isnull(train)),
    }
    order_findings = [
        _build_finding(schemas.ORDERS, rule, F.count("eval_set"), count_if(is_bad))
        for rule, is_bad in bad_orders.items()
    ]
    line_findings = _build_line_findings(prior, is_prior()) + _build_line_findings(
        train, is_train()
    )
    return _aggregate_findings(per_order, line_findings + order_findings)


def audit_catalog(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return findings for products that reference an unknown aisle or department."""
    flagged = _with_exists_flag(products, aisles, "aisle_id", "aisle")
    flagged = _with_exists_flag(flagged, departments, "department_id", "department")
    findings = [
        _build_finding(
            schemas.PRODUCTS, f"unknown_{dim}", F.count("*"), count_if(isnull(dim))
        )
        for dim in ("aisle", "department")
    ]
    return _aggregate_findings(flagged, findings)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checked and failing rows for each of the twelve integrity rules."""
    tables = Tables(spark, data_dir)
    findings = audit_orders_and_lines(
        tables.orders, tables.prior_lines, tables.train_lines, tables.products
    )
    return findings.union(
        audit_catalog(tables.products, tables.aisles, tables.departments)
    )
