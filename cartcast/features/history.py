"""User, product and user-product features computed from order history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    size,
    struct,
    try_divide,
)

from cartcast.features.columns import FEATURE_GROUPS
from cartcast.features.orders import (
    with_timeline_columns,
    build_prior_timeline,
    compute_prior_totals,
    compute_user_spans,
)
from cartcast.features.purchases import (
    compute_purchase_stats,
    summarize_purchases,
    compute_purchase_volumes,
    with_categories,
)
from cartcast.operators.joins import broadcast_if_small, shuffle_join
from cartcast.sources.tables import Tables


def _user_aggregates(
    apply_window: Callable[[Column], Column] = lambda expr: expr,
) -> dict[str, Column]:
    """Return per-user aggregates of catalogued purchase volumes, for a groupBy or a window."""
    reorders = F.sum("reordered_lines")
    lines_after_first_order = F.sum("lines_after_first_order")
    return {
        "user_lines": apply_window(F.sum("lines")),
        "uf_perc_reorder": try_divide(
            apply_window(reorders), apply_window(lines_after_first_order)
        ),
        "uf_num_products": apply_window(count("*")),
        "uf_num_aisles": size(apply_window(collect_set("aisle_id"))).cast("long"),
        "uf_num_departments": size(apply_window(collect_set("department_id"))).cast(
            "long"
        ),
    }


def _with_user_rates(
    totals: DataFrame, spans: DataFrame, how: str = "inner"
) -> DataFrame:
    num_orders = col("uf_num_orders")
    rates = {
        "uf_num_products_per_order": col("user_lines") / num_orders,
        "uf_avg_days_bw_orders": col("uf_days_bw_first_last_order") / num_orders,
    }
    return shuffle_join(totals, spans, "user_id", how).withColumns(rates)


def with_user_features(volumes: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``uf_`` features to catalogued purchase volumes, given the users' order spans.

    Each user has at most one row per catalogue product, which bounds skew in the window.
    """
    aggregates = _user_aggregates(lambda expr: expr.over(Window.partitionBy("user_id")))
    return _with_user_rates(volumes.withColumns(aggregates), spans, "left")


def build_product_features(volumes: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the ``pf_`` features: buyer, line and reorder counts normalized by prior totals."""
    totals = compute_prior_totals(orders)
    totals_subquery = totals.select(struct(*totals.columns)).scalar()
    product_counts = volumes.groupBy("product_id").agg(
        count("*").alias("buyers"),
        F.sum("lines").alias("lines"),
        F.sum("reordered_lines").alias("reorders"),
    )
    return product_counts.withColumn("overall", totals_subquery).select(
        "product_id",
        try_divide("buyers", "overall.num_users_tot").alias("pf_perc_users"),
        try_divide("lines", "overall.num_orders_tot").alias("pf_perc_all_orders"),
        try_divide("reorders", "overall.num_reorder_tot").alias("pf_perc_reorder"),
    )


def build_user_product_features(stats: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the ``upf_`` features that need no held-out order, followed by ``passthrough_cols``.

    ``stats`` holds purchase statistics joined with user spans. A product can only be reordered
    after its first purchase, so reorder rates are computed over the orders and days since then.
    A rate is null if its denominator is zero or null.
    """
    user_order_count = col("uf_num_orders")
    span_days = col("uf_days_bw_first_last_order")
    orders_since_first = user_order_count - col("first_order_number")
    days_since_first = span_days - col("first_order_day")
    cols_to_prefix = (
        "first_order_number",
        "first_order_day",
        "last_order_number",
        "last_order_day",
        "avg_cart_order",
    )
    return stats.select(
        "user_id",
        "product_id",
        (col("num_orders") / user_order_count).alias("upf_perc_all_orders"),
        try_divide("num_reorders", orders_since_first).alias("upf_perc_reorder"),
        try_divide("num_orders", span_days).alias("upf_orders_per_day"),
        try_divide("num_reorders", days_since_first).alias("upf_reorders_per_day"),
        *[col(name).alias(f"upf_{name}") for name in cols_to_prefix],
        *passthrough_cols,
    )


def build_user_histories(
    orders: DataFrame, prior_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize purchases per user and catalogued product, and add the user features.

    The basket lines are scanned once. A single shuffle on ``user_id`` is reused for the user
    features, the join with order spans and a downstream join with held-out orders.
    """
    timeline = with_timeline_columns(orders)
    catalogue = broadcast_if_small(products, products.count())
    summary = with_categories(summarize_purchases(timeline, prior_lines), catalogue)
    features = with_user_features(summary, compute_user_spans(timeline))
    return features.drop("user_lines", "lines_after_first_order")


def build_history_features(
    histories: DataFrame, product_popularity: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build all history features for the ``build_user_histories`` rows with a prior purchase."""
    prior_histories = histories.filter(
        (col("num_orders") > 0) & isnotnull("uf_num_orders")
    )
    passthrough_cols = (
        *FEATURE_GROUPS["user"],
        *FEATURE_GROUPS["category"],
        *passthrough_cols,
    )
    return build_user_product_features(prior_histories, *passthrough_cols).join(
        product_popularity, "product_id"
    )


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase and reorder rates for each user-product pair."""
    tables = Tables(spark, data_dir)
    timeline = build_prior_timeline(tables.orders)
    stats = compute_purchase_stats(timeline, tables.prior_lines)
    return build_user_product_features(
        shuffle_join(stats, compute_user_spans(timeline), "user_id")
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order frequency, basket size, reorder rate and product variety."""
    tables = Tables(spark, data_dir)
    volumes = with_categories(
        compute_purchase_volumes(tables.orders, tables.prior_lines), tables.products
    )
    aggregates = [expr.alias(name) for name, expr in _user_aggregates().items()]
    spans = compute_user_spans(build_prior_timeline(tables.orders))
    features = _with_user_rates(volumes.groupBy("user_id").agg(*aggregates), spans)
    return features.select("user_id", *FEATURE_GROUPS["user"])


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each catalogued product's popularity among users, orders and repeat orders."""
    tables = Tables(spark, data_dir)
    features = build_product_features(
        compute_purchase_volumes(tables.orders, tables.prior_lines), tables.orders
    )
    return with_categories(features, tables.products).select(
        "product_id", *FEATURE_GROUPS["category"], *FEATURE_GROUPS["product"]
    )
