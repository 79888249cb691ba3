"""DuckDB reference queries for tests: each stream's expected output after processing all input."""

from cartcast.features.sql import PRIOR_ORDERS, PRIOR_PURCHASES
from cartcast.ingest.sql import CLASSIFIED_LINES

DAILY_LOADS = f"""
SELECT target_table, make_timestamp(epoch_us(exported_at))::DATE AS export_day,
       count(*) FILTER (status = 'skipped') AS skipped_lines,
       count(*) FILTER (status = 'rejected') AS rejected_lines,
       count(*) FILTER (status = 'loaded') AS loaded_rows,
       max(exported_at) AS last_exported_at
FROM ({CLASSIFIED_LINES})
GROUP BY ALL
"""

NUMBERED_TIMELINE = f"""
SELECT order_id, user_id, order_number, history_position, days_since_first_order
FROM ({PRIOR_ORDERS})
"""

PRODUCT_COUNTS = """
SELECT product_id, aisle_id, department_id, count(*) AS num_lines,
       sum(reordered)::BIGINT AS num_reorders, count(DISTINCT user_id) AS num_users
FROM order_products_prior JOIN user_orders USING (order_id) JOIN products USING (product_id)
GROUP BY ALL
"""

USER_PRODUCT_STATE = f"""
SELECT user_id, product_id, count(*) AS num_lines, sum(reordered)::BIGINT AS num_reorders,
       min(order_number) AS first_order_number, max(order_number) AS last_order_number,
       mean(add_to_cart_order) AS avg_cart_order
FROM (SELECT DISTINCT * FROM ({PRIOR_PURCHASES}))
GROUP BY ALL
"""

ASSEMBLED_BASKETS = f"""
SELECT order_id, user_id, order_number, sum(lines)::BIGINT AS num_lines,
       list(product_id ORDER BY first_place, product_id) AS product_ids
FROM (
    SELECT order_id, user_id, order_number, product_id,
           count(*) AS lines, min(add_to_cart_order) AS first_place
    FROM ({PRIOR_PURCHASES})
    GROUP BY ALL
)
GROUP BY ALL
"""
