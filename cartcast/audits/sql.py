"""DuckDB reference queries that the tests use to verify the audit jobs."""

_LINE_RULES = {
    "unknown_order": "count(*) FILTER (order_id NOT IN (SELECT order_id FROM user_orders))",
    "wrong_eval_set": (
        "count(*) FILTER (order_id IN (SELECT order_id FROM user_orders WHERE eval_set <> '{}'))"
    ),
    "unknown_product": "count(*) FILTER (product_id NOT IN (SELECT product_id FROM products))",
    "repeated_product": "count(*) - count(DISTINCT (order_id, product_id))",
}
_RULES = {
    "order_products_prior": {
        rule: expr.format("prior") for rule, expr in _LINE_RULES.items()
    },
    "order_products_train": {
        rule: expr.format("train") for rule, expr in _LINE_RULES.items()
    },
    "user_orders": {
        "bad_eval_set": "count(*) FILTER (eval_set NOT IN ('prior', 'train', 'test'))",
        "no_lines": """count(*) FILTER (
            eval_set = 'prior' AND order_id NOT IN (SELECT order_id FROM order_products_prior)
            OR eval_set = 'train' AND order_id NOT IN (SELECT order_id FROM order_products_train))
        """,
    },
    "products": {
        "unknown_aisle": "count(*) FILTER (aisle_id NOT IN (SELECT aisle_id FROM aisles))",
        "unknown_department": (
            "count(*) FILTER (department_id NOT IN (SELECT department_id FROM departments))"
        ),
    },
}

INTEGRITY_FINDINGS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows,"
    f" {bad_rows} AS bad_rows FROM {table}"
    for table, rules in _RULES.items()
    for rule, bad_rows in rules.items()
)

SEQUENCE_VIOLATIONS = """
WITH held_out AS (FROM user_orders WHERE eval_set IN ('train', 'test')),
past AS (FROM user_orders WHERE eval_set = 'prior'),
faults(user_id, fault) AS (
    SELECT user_id, 'number_gap' FROM user_orders GROUP BY user_id
    HAVING list_sort(list(DISTINCT order_number)) <> range(1, count(DISTINCT order_number) + 1)
    UNION SELECT user_id, 'repeated_number' FROM user_orders
          GROUP BY user_id, order_number HAVING count(*) > 1
    UNION SELECT user_id, 'missing_days' FROM user_orders
          WHERE order_number > 1 AND days_since_prior_order IS NULL
    UNION SELECT user_id, 'no_prior' FROM user_orders ANTI JOIN past USING (user_id)
    UNION SELECT user_id, 'no_held_out' FROM user_orders ANTI JOIN held_out USING (user_id)
    UNION SELECT user_id, 'many_held_out' FROM held_out GROUP BY user_id HAVING count(*) > 1
    UNION SELECT user_id, 'held_out_not_last' FROM held_out JOIN past USING (user_id)
          WHERE held_out.order_number <= past.order_number
)
FROM faults
JOIN (SELECT user_id, count(*) AS num_orders FROM user_orders GROUP BY user_id) USING (user_id)
"""

INVALID_REORDER_FLAGS = """
WITH lines AS (
    FROM (SELECT 'prior' AS line_set, * FROM order_products_prior
          UNION ALL SELECT 'train', * FROM order_products_train)
    JOIN user_orders USING (order_id)
), judged AS (
    SELECT *, EXISTS (
        FROM lines AS earlier
        WHERE earlier.user_id = lines.user_id AND earlier.product_id = lines.product_id
          AND earlier.order_number < lines.order_number
    )::BIGINT AS expected_flag
    FROM lines
)
SELECT line_set, order_id, product_id, user_id, order_number, expected_flag, count(*) AS wrong_lines
FROM judged
WHERE reordered <> expected_flag
GROUP BY ALL
"""
