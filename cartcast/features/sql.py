"""DuckDB reference queries that the tests use to verify the feature jobs."""

from cartcast.features.columns import COUNT_FEATURES, DAY_FEATURES, MODEL_TABLE_SCHEMA

PRIOR_ORDERS = """
SELECT *,
       row_number() OVER history AS history_position,
       sum(ifnull(days_since_prior_order, 0)) OVER history AS days_since_first_order,
       count(*) OVER (PARTITION BY user_id) AS last_position
FROM user_orders
WHERE eval_set = 'prior'
WINDOW history AS (PARTITION BY user_id ORDER BY order_number, order_id)
"""

PRIOR_PURCHASES = (
    f"SELECT * FROM order_products_prior JOIN ({PRIOR_ORDERS}) USING (order_id)"
)

CATALOGUED_PURCHASES = (
    f"SELECT * FROM ({PRIOR_PURCHASES}) JOIN products USING (product_id)"
)

_ALL_CATALOGUED_LINES = """
order_products_prior JOIN user_orders USING (order_id) JOIN products USING (product_id)
"""

USER_ORDER_STATS = f"""
SELECT user_id,
       max(history_position) AS num_orders,
       sum(days_since_prior_order) AS days_bw_first_last_order
FROM ({PRIOR_ORDERS})
GROUP BY user_id
"""

ORDER_TIMELINE = f"""
SELECT order_id, user_id, order_number, days_since_first_order FROM ({PRIOR_ORDERS})
"""

HISTORY_TOTALS = f"""
SELECT count(*) FILTER (history_position = 1) AS num_users_tot,
       count(*) AS num_orders_tot,
       count(*) FILTER (order_number > 1) AS num_reorder_tot,
       (SELECT count(*) FROM order_products_train) AS train_lines,
       (SELECT mean(reordered) FROM order_products_train) AS reorder_share
FROM ({PRIOR_ORDERS})
"""

USER_PRODUCT_STATS = f"""
SELECT user_id,
       product_id,
       count(*) AS num_orders,
       sum(reordered)::BIGINT AS num_reorders,
       min(order_number) AS first_order_number,
       min(days_since_first_order) AS first_order_day,
       max(order_number) AS last_order_number,
       max(days_since_first_order) AS last_order_day,
       mean(add_to_cart_order::DOUBLE) AS avg_cart_order
FROM ({PRIOR_PURCHASES})
GROUP BY user_id, product_id
"""

USER_PRODUCT_FEATURES = f"""
SELECT user_id,
       product_id,
       num_orders / n AS upf_perc_all_orders,
       num_reorders / nullif(n - first_order_number, 0) AS upf_perc_reorder,
       num_orders / nullif(d, 0) AS upf_orders_per_day,
       num_reorders / nullif(d - first_order_day, 0) AS upf_reorders_per_day,
       COLUMNS('^(first|last|avg)_.*') AS 'upf_\\0'
FROM ({USER_PRODUCT_STATS}) JOIN ({USER_ORDER_STATS}) AS spans(user_id, n, d) USING (user_id)
"""

USER_FEATURES = f"""
SELECT user_id,
       n AS uf_num_orders,
       count(*) / n AS uf_num_products_per_order,
       sum(reordered) / nullif(count(*) FILTER (order_number > 1), 0) AS uf_perc_reorder,
       d AS uf_days_bw_first_last_order,
       d / n AS uf_avg_days_bw_orders,
       count(DISTINCT product_id) AS uf_num_products,
       count(DISTINCT aisle_id) AS uf_num_aisles,
       count(DISTINCT department_id) AS uf_num_departments
FROM {_ALL_CATALOGUED_LINES}
JOIN ({USER_ORDER_STATS}) AS spans(user_id, n, d) USING (user_id)
GROUP BY user_id, n, d
"""

PRODUCT_FEATURES = f"""
WITH totals AS ({HISTORY_TOTALS})
SELECT product_id,
       aisle_id,
       department_id,
       count(DISTINCT user_id) / (SELECT nullif(num_users_tot, 0) FROM totals) AS pf_perc_users,
       count(*) / (SELECT nullif(num_orders_tot, 0) FROM totals) AS pf_perc_all_orders,
       sum(reordered) / (SELECT nullif(num_reorder_tot, 0) FROM totals) AS pf_perc_reorder
FROM {_ALL_CATALOGUED_LINES}
GROUP BY product_id, aisle_id, department_id
"""

MODEL_TABLE = f"""
SELECT {", ".join(MODEL_TABLE_SCHEMA.names)}
FROM (
    SELECT *,
           uf_days_bw_first_last_order - upf_last_order_day + days_since_prior_order
               AS upf_days_since_last_order,
           order_number - upf_last_order_number AS upf_orders_since_last_order,
           if(eval_set = 'train', ifnull(in_basket, 0), NULL)::BIGINT AS reordered
    FROM user_orders
    JOIN ({USER_FEATURES}) USING (user_id)
    JOIN ({USER_PRODUCT_FEATURES}) USING (user_id)
    JOIN ({PRODUCT_FEATURES}) USING (product_id)
    LEFT JOIN (SELECT DISTINCT order_id, product_id, 1 AS in_basket FROM order_products_train)
        USING (order_id, product_id)
    WHERE eval_set = 'train' OR eval_set = 'test'
)
"""

TRAIN_ROWS = f"SELECT * FROM ({MODEL_TABLE}) WHERE eval_set = 'train'"

REWOUND_MODEL_TABLE = f"""
WITH relabelled AS (
    SELECT order_id, user_id, order_number, days_since_prior_order,
           if(history_position = last_position, 'train', 'prior') AS eval_set
    FROM ({PRIOR_ORDERS})
), lines AS (
    FROM order_products_prior
)
FROM (
    WITH user_orders AS (FROM relabelled),
         order_products_prior AS (
             FROM lines SEMI JOIN (FROM relabelled WHERE eval_set = 'prior') USING (order_id)),
         order_products_train AS (FROM lines)
    {MODEL_TABLE}
)
"""

_INT_CASTS = [
    f"trunc({name})::INT AS {name}" for name in (*DAY_FEATURES, *COUNT_FEATURES)
]

TRAINING_INPUT = f"""
SELECT * REPLACE ({", ".join(_INT_CASTS)}), reordered::INT AS label FROM ({MODEL_TABLE})
"""
