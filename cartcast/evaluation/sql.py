"""DuckDB reference queries that produce the expected results for the evaluation job tests."""

from itertools import combinations

from cartcast.features.columns import FEATURES, MODEL_TABLE_SCHEMA
from cartcast.features.sql import MODEL_TABLE, PRIOR_ORDERS, TRAIN_ROWS
from cartcast.insights.sql import BUY_AGAIN_LISTS, DISTINCT_PURCHASES
from cartcast.models.sql import BASELINE_ROWS, CUTOFFS

_TRAIN_BASKETS = """
SELECT order_id, list(DISTINCT product_id) AS basket FROM order_products_train GROUP BY order_id
"""

NULL_PROFILE = f"WITH model AS MATERIALIZED ({MODEL_TABLE})" + "UNION ALL".join(f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (eval_set = 'train') AS train_rows,
           train_rows - count({name}) FILTER (eval_set = 'train') AS train_nulls,
           count(*) FILTER (eval_set = 'test') AS test_rows,
           test_rows - count({name}) FILTER (eval_set = 'test') AS test_nulls,
           test_nulls > 0 AND train_nulls = 0 AS null_only_in_test
    FROM model
    """ for name in MODEL_TABLE_SCHEMA.names)

# Compute AUC with the Mann-Whitney rank-sum formula, assigning tied values their mean rank.
FEATURE_AUC = f"WITH train AS MATERIALIZED ({TRAIN_ROWS})" + "UNION ALL".join(f"""
    SELECT '{name}' AS feature,
           count(*) FILTER (reordered = 1) AS positives,
           count(*) FILTER (reordered = 0) AS negatives,
           (sum(reordered * mean_rank) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT reordered,
               (rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS mean_rank
        FROM train
        WHERE {name} IS NOT NULL
    )
    """ for name in FEATURES)

FEATURE_CORRELATIONS = f"WITH train AS MATERIALIZED ({TRAIN_ROWS})" + "UNION ALL".join(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS num_rows,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM train
    WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a, b in combinations(sorted([*FEATURES, "reordered"]), 2)
)

TRAIN_TEST_DRIFT = f"WITH model AS MATERIALIZED ({MODEL_TABLE})" + "UNION ALL".join(f"""
    SELECT '{name}' AS feature, count(in_train) AS train_values, count(in_test) AS test_values,
           mean(in_train) AS train_mean, mean(in_test) AS test_mean, max(abs(gap)) AS ks_distance
    FROM (
        SELECT if(eval_set = 'train', {name}, NULL) AS in_train,
               if(eval_set = 'test', {name}, NULL) AS in_test,
               count(in_train) OVER (ORDER BY {name}) / nullif(count(in_train) OVER (), 0)
               - count(in_test) OVER (ORDER BY {name}) / nullif(count(in_test) OVER (), 0) AS gap
        FROM model
    )
    """ for name in FEATURES)

MEAN_ORDER_F1 = f"""
WITH per_order AS (
    SELECT cutoff, order_id,
           count(*) FILTER (score_bucket >= cutoff) AS predicted,
           count(*) FILTER (score_bucket >= cutoff AND reordered = 1) AS hits
    FROM (SELECT *, unnest(range(1, 99)) AS cutoff FROM ({BASELINE_ROWS}) WHERE eval_set = 'train')
    GROUP BY cutoff, order_id
), scored AS (
    SELECT *, predicted + ifnull(len(basket), 0) AS sizes, if(sizes = 0, 1, 2 * hits / sizes) AS f1
    FROM per_order LEFT JOIN ({_TRAIN_BASKETS}) USING (order_id)
)
SELECT cutoff, count(order_id) AS num_orders, count(*) FILTER (predicted = 0) AS empty_predictions,
       mean(f1) AS mean_f1
FROM ({CUTOFFS}) LEFT JOIN scored USING (cutoff)
GROUP BY cutoff
"""

HELD_OUT_COVERAGE = f"""
SELECT order_id, user_id, eval_set, ifnull(len(offered), 0) AS candidates,
       if(eval_set = 'train', ifnull(len(basket), 0), NULL) AS basket_products,
       if(eval_set = 'train', ifnull(len(list_intersect(basket, offered)), 0), NULL)
           AS covered_products,
       covered_products / nullif(basket_products, 0) AS recall_ceiling
FROM user_orders
LEFT JOIN (SELECT order_id, list(product_id) AS offered FROM ({MODEL_TABLE}) GROUP BY order_id)
    USING (order_id)
LEFT JOIN ({_TRAIN_BASKETS}) USING (order_id)
WHERE eval_set IN ('train', 'test')
"""

RANKING_QUALITY = f"""
WITH judged AS (
    SELECT basket, ranked, unnest(range(1, 11)) AS k
    FROM user_orders
    JOIN ({_TRAIN_BASKETS}) USING (order_id)
    JOIN (SELECT user_id, list(product_id ORDER BY list_rank) AS ranked
          FROM ({BUY_AGAIN_LISTS}) GROUP BY user_id) USING (user_id)
    WHERE eval_set = 'train'
), scored AS (
    SELECT k, len(basket) AS size,
           [r FOR r IN range(1, k + 1) IF list_contains(basket, ranked[r])] AS hit_ranks
    FROM judged
)
SELECT k::INT AS k, count(size) AS num_orders, mean(len(hit_ranks) / k) AS mean_precision,
       mean(len(hit_ranks) / size) AS mean_recall, mean((len(hit_ranks) > 0)::INT) AS hit_rate,
       mean(ifnull(list_sum([1 / log2(r + 1) FOR r IN hit_ranks]), 0)
            / list_sum([1 / log2(r + 1) FOR r IN range(1, k + 1) IF r <= size])) AS mean_ndcg
FROM range(1, 11) AS lengths(k) LEFT JOIN scored USING (k)
GROUP BY k
"""

ROLLING_BACKTEST = f"""
WITH purchases AS ({DISTINCT_PURCHASES}),
later_orders AS (
    SELECT user_id, history_position - 1 AS h FROM ({PRIOR_ORDERS}) WHERE history_position > 1
), per_product AS (
    SELECT h, 10 * count(*) FILTER (history_position <= h) >= 3 * h AS is_predicted,
           bool_or(history_position = h + 1) AS is_bought
    FROM later_orders JOIN purchases USING (user_id)
    GROUP BY user_id, h, product_id
)
SELECT h AS history_orders, num_orders, count(*) FILTER (is_predicted) AS predicted,
       count(*) FILTER (is_bought) AS bought, count(*) FILTER (is_predicted AND is_bought) AS hits,
       2 * hits / nullif(predicted + bought, 0) AS f1
FROM (SELECT h, count(*) AS num_orders FROM later_orders GROUP BY h) LEFT JOIN per_product USING (h)
GROUP BY h, num_orders
"""

RECENCY_CURVE = f"""
SELECT upf_orders_since_last_order AS orders_since, count(*) AS num_rows,
       count(*) FILTER (reordered = 1) AS positives,
       sum(num_rows) OVER recent / sum(num_rows) OVER () AS rows_kept,
       sum(positives) OVER recent / nullif(sum(positives) OVER (), 0) AS positives_kept
FROM ({TRAIN_ROWS})
GROUP BY upf_orders_since_last_order
WINDOW recent AS (ORDER BY upf_orders_since_last_order)
"""
