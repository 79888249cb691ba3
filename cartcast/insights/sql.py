"""DuckDB reference queries that produce the expected results for the report tests."""

from cartcast.features.sql import (
    CATALOGUED_PURCHASES,
    PRIOR_PURCHASES,
    USER_ORDER_STATS,
)

DISTINCT_PURCHASES = f"""
SELECT DISTINCT user_id, product_id, history_position, last_position, days_since_first_order
FROM ({PRIOR_PURCHASES})
"""

_PURCHASE_COUNTS = f"""
SELECT user_id, product_id, product_name, aisle_id,
       count(DISTINCT order_id) AS times_bought, max(order_number) AS last_order_number
FROM ({CATALOGUED_PURCHASES})
GROUP BY ALL
"""

BUY_AGAIN_LISTS = f"""
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY times_bought DESC, last_order_number DESC, product_id
       ))::INT AS list_rank,
       product_id, product_name, times_bought, last_order_number
FROM ({_PURCHASE_COUNTS})
QUALIFY list_rank <= 10
"""

AISLE_FAVOURITES = f"""
SELECT aisle_id,
       (row_number() OVER (
           PARTITION BY aisle_id ORDER BY repeat_buyers DESC, buyers, product_id
       ))::INT AS aisle_rank,
       aisle, product_id, product_name, buyers, repeat_buyers,
       repeat_buyers / buyers AS repeat_share
FROM (
    SELECT aisle_id, product_id, product_name,
           count(*) AS buyers, count(*) FILTER (times_bought >= 2) AS repeat_buyers
    FROM ({_PURCHASE_COUNTS})
    GROUP BY ALL
) LEFT JOIN aisles USING (aisle_id)
WHERE repeat_buyers > 0
QUALIFY aisle_rank <= 5
"""

CATEGORY_ROLLUP = f"""
SELECT CASE WHEN department_id IS NULL THEN 'all'
            WHEN aisle_id IS NULL THEN 'department'
            ELSE 'aisle' END AS grain,
       department_id, aisle_id, department, aisle,
       num_lines, num_orders, num_users, num_products, reorder_rate
FROM (
    SELECT department_id, aisle_id, count(*) AS num_lines, count(DISTINCT order_id) AS num_orders,
           count(DISTINCT user_id) AS num_users, count(DISTINCT product_id) AS num_products,
           mean(reordered) AS reorder_rate
    FROM ({CATALOGUED_PURCHASES})
    GROUP BY ROLLUP (department_id, aisle_id)
)
LEFT JOIN departments USING (department_id)
LEFT JOIN aisles USING (aisle_id)
"""

EXACT_BUYER_REACH = "\nUNION ALL\n".join(
    f"""
    SELECT '{grain}' AS grain, {group_id} AS group_id,
           count(*) AS num_lines, count(DISTINCT user_id) AS buyers
    FROM ({CATALOGUED_PURCHASES})
    GROUP BY group_id
    """
    for grain, group_id in {
        "product": "product_id",
        "aisle": "aisle_id",
        "department": "department_id",
        "all": "0::BIGINT",
    }.items()
)

RATES_BY_FACTOR = "\nUNION ALL\n".join(
    f"""
    SELECT '{factor}' AS factor, floor({factor})::BIGINT AS factor_value, count(*) AS num_lines,
           count(DISTINCT order_id) AS num_orders, mean(reordered) AS reorder_rate
    FROM ({PRIOR_PURCHASES})
    WHERE order_number > 1
    GROUP BY factor_value
    """
    for factor in (
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
        "order_number",
        "add_to_cart_order",
    )
)

REPURCHASE_INTERVALS = f"""
SELECT product_id, count(*) AS num_intervals, count(DISTINCT user_id) AS num_users,
       mean(gap) AS mean_days,
       list_sort(list(gap))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(gap))[(9 * count(*) + 9) // 10] AS p90_days
FROM (
    SELECT *, days_since_first_order - lag(days_since_first_order) OVER (
        PARTITION BY user_id, product_id ORDER BY history_position) AS gap
    FROM ({DISTINCT_PURCHASES})
)
WHERE gap IS NOT NULL
GROUP BY product_id
"""

SURVIVAL_CURVES = f"""
WITH trials AS (
    SELECT department_id, list_sort(list(history_position)) AS bought_at, last_position
    FROM ({DISTINCT_PURCHASES}) JOIN products USING (product_id)
    GROUP BY user_id, product_id, department_id, last_position
), waits AS (
    SELECT department_id, ifnull(bought_at[2], last_position) - bought_at[1] AS orders_waited,
           count(*) AS ended, count(bought_at[2]) AS repurchased
    FROM trials
    GROUP BY ALL
), risks AS (
    SELECT department_id, orders_waited,
           (sum(ended) OVER (PARTITION BY department_id ORDER BY orders_waited DESC))::BIGINT
               AS at_risk,
           repurchased
    FROM waits
    WHERE orders_waited > 0
)
SELECT *, product(1 - repurchased / at_risk) OVER (
    PARTITION BY department_id ORDER BY orders_waited) AS survival
FROM risks
"""

PURCHASE_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(history_position) OVER bought IS DISTINCT FROM history_position - 1 AS starts_run
    FROM ({DISTINCT_PURCHASES})
    WINDOW bought AS (PARTITION BY user_id, product_id ORDER BY history_position)
), measured AS (
    SELECT *, 1 + history_position - max(if(starts_run, history_position, 0)) OVER (
        PARTITION BY user_id, product_id ORDER BY history_position) AS run_so_far
    FROM marked
)
SELECT user_id, product_id, count(*) FILTER (starts_run) AS num_streaks,
       max(run_so_far) AS longest_streak,
       max(if(history_position = last_position, run_so_far, 0)) AS current_streak,
       max(last_position) - max(history_position) AS orders_missed
FROM measured
GROUP BY user_id, product_id
"""

DUE_DATES = f"""
WITH gaps AS (
    SELECT *, days_since_first_order - lag(days_since_first_order) OVER (
        PARTITION BY user_id, product_id ORDER BY history_position) AS gap
    FROM ({DISTINCT_PURCHASES})
), habits AS (
    SELECT user_id, product_id, count(*) AS times_bought, mean(gap) AS usual_days,
           min(days_bw_first_last_order - days_since_first_order) AS idle
    FROM gaps JOIN ({USER_ORDER_STATS}) USING (user_id)
    GROUP BY user_id, product_id
)
SELECT * EXCLUDE (idle), usual_days - idle AS due_in_days,
       if(idle >= 3 * usual_days, 'lapsed', if(due_in_days > 0, 'upcoming', 'overdue')) AS status
FROM habits
WHERE times_bought >= 3 AND usual_days > 0
"""
