"""Backtest heuristic prediction rules against subsequent baskets."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from cartcast.features.orders import compute_history_lengths
from cartcast.features.purchases import get_distinct_basket_products
from cartcast.features.sequences import build_purchase_timeline, with_purchase_number
from cartcast.functions.arithmetic import sum_or_zero, integer_divide
from cartcast.functions.eval_sets import is_train
from cartcast.insights.buy_again import (
    LIST_LENGTH,
    build_buy_again_lists,
    count_purchases,
)
from cartcast.operators.histograms import with_cumulative_counts
from cartcast.operators.joins import shuffle_join
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize

HABIT_PERCENT = 30
_EVENT_COUNTS = ("orders", "predicted", "bought", "hits")


def compute_ranking_metrics(
    recommendations: DataFrame,
    orders: DataFrame,
    train_lines: DataFrame,
    max_k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG at k against the users' train baskets.

    ``recommendations`` has ``user_id``, ``product_id`` and ``list_rank``. Returns one row per
    ``k``, with unweighted means over the train orders that have both a basket and recommendations.
    """
    eligible_users = recommendations.filter(col("list_rank") == 1)
    eval_orders = shuffle_join(
        orders.filter(is_train()), eligible_users, "user_id", "left_semi"
    )
    purchases = shuffle_join(
        get_distinct_basket_products(train_lines), eval_orders, "order_id"
    )
    order_hits = (
        shuffle_join(purchases, recommendations, ["user_id", "product_id"], "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("basket_size"),
            collect_list("list_rank").alias("hit_ranks"),
        )
    )

    discounts = [1 / math.log2(rank + 1) for rank in range(1, max_k + 1)]
    k = explode(sequence(lit(1), lit(max_k))).alias("k")
    top_k_hit_ranks = F.filter("hit_ranks", lambda rank: rank <= col("k"))
    dcg = aggregate(
        top_k_hit_ranks, lit(0.0), lambda acc, rank: acc + lit(discounts)[rank - 1]
    )
    ideal_dcg = lit(list(accumulate(discounts)))[
        least("k", "basket_size").cast("int") - 1
    ]
    metrics_at_k = order_hits.select("*", k).select(
        "k",
        "basket_size",
        size(top_k_hit_ranks).alias("hits"),
        (dcg / ideal_dcg).alias("ndcg"),
    )
    placeholder_rows = recommendations.sparkSession.range(1, numPartitions=1).select(k)
    return (
        metrics_at_k.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("k")
        .agg(
            count("hits").alias("num_orders"),
            avg(col("hits") / col("k")).alias("mean_precision"),
            avg(col("hits") / col("basket_size")).alias("mean_recall"),
            avg((col("hits") > 0).cast("int")).alias("hit_rate"),
            avg("ndcg").alias("mean_ndcg"),
        )
    )


def backtest(
    orders: DataFrame, prior_lines: DataFrame, min_percent: int = HABIT_PERCENT
) -> DataFrame:
    """Evaluate a purchase-frequency rule at each history length.

    The rule predicts products that appear in at least ``min_percent`` % of the earlier baskets.
    The k-th purchase of a product keeps it predicted over one interval of history lengths. Only
    interval start and end events are emitted, and a cumulative sum recovers the prediction counts,
    so the cost scales with the number of purchases rather than orders times products.
    """
    purchases = with_purchase_number(build_purchase_timeline(orders, prior_lines))
    counts_by_length = (
        _build_purchase_events(purchases, min_percent)
        .union(_build_order_events(orders))
        .filter(col("history_orders") > 0)
        .groupBy("history_orders")
        .agg(
            lit(0).alias("series"),
            *[sum_or_zero(name).alias(name) for name in _EVENT_COUNTS]
        )
    )
    predicted = col("predicted_so_far")
    return (
        with_cumulative_counts(
            counts_by_length, "series", "history_orders", ["orders", "predicted"]
        )
        .filter(col("orders_so_far") > 0)
        .select(
            "history_orders",
            col("orders_so_far").alias("num_orders"),
            predicted.alias("predicted"),
            "bought",
            "hits",
            try_divide(2 * col("hits"), predicted + col("bought")).alias("f1"),
        )
    )


def _build_purchase_events(
    numbered_purchases: DataFrame, min_percent: int
) -> DataFrame:
    """Emit each purchase with a hit flag, plus start and end events for its prediction interval."""
    purchase_no = col("purchase_no")
    position = col("history_position")
    previous_end = integer_divide(100 * (purchase_no - 1), min_percent)
    start = greatest(position, previous_end + 1)
    end = least(
        integer_divide(100 * purchase_no, min_percent), col("last_position") - 1
    )
    events = array(
        _build_event(
            position - 1, bought=1, hits=(position - 1 <= previous_end).cast("int")
        ),
        when(start <= end, _build_event(start, predicted=1)),
        when(start <= end, _build_event(end + 1, predicted=-1)),
    )
    return numbered_purchases.select(inline(events))


def _build_order_events(orders: DataFrame) -> DataFrame:
    """Emit start and end events for each user's history, plus a placeholder for every length."""
    history_lengths = compute_history_lengths(orders)
    num_orders = col("uf_num_orders")
    boundary_events = array(
        _build_event(lit(1).cast("long"), orders=1), _build_event(num_orders, orders=-1)
    )
    all_lengths = orders.sparkSession.range(
        history_lengths.agg(F.max(num_orders)).first()[0] or 0
    )
    placeholder_rows = all_lengths.select(inline(array(_build_event(col("id")))))
    return history_lengths.select(inline(boundary_events)).union(placeholder_rows)


def _build_event(history_orders: Column, **deltas: Column | int) -> Column:
    """Build a struct of deltas to the ``_EVENT_COUNTS`` at one history length."""
    delta_cols = [lit(deltas.get(name, 0)).alias(name) for name in _EVENT_COUNTS]
    return struct(history_orders.alias("history_orders"), *delta_cols)


def buy_again_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the buy-again lists against the next basket, for k from 1 to 10."""
    tables = Tables(spark, data_dir)
    recommendations = build_buy_again_lists(
        count_purchases(tables.orders, tables.prior_lines, tables.products)
    )
    materialized_recommendations = materialize(
        recommendations.select("user_id", "product_id", "list_rank"), "lists"
    )
    return compute_ranking_metrics(
        materialized_recommendations, tables.orders, tables.train_lines
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each prior basket from the preceding ones and report F1 by history length."""
    tables = Tables(spark, data_dir)
    return backtest(tables.orders, tables.prior_lines)
