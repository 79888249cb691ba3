"""DuckDB reference queries that the tests use to verify the ingest jobs."""

from cartcast.features.sql import USER_PRODUCT_STATS

# Layouts use one letter per field: i (integer), d (double) or t (text). Uppercase is non-nullable.
CLASSIFIED_LINES = """
WITH layouts(target_table, layout) AS (
    VALUES ('user_orders', 'IITIiid'), ('order_products_prior', 'IIII'),
           ('order_products_train', 'IIII'), ('products', 'ItII'),
           ('aisles', 'It'), ('departments', 'It')
), records AS (
    SELECT *,
           if(suffix(line_text, chr(13)), line_text[:-2], line_text) AS record,
           regexp_extract_all(record || ',', '("([^"]|"")*"|[^",]*),') AS pieces
    FROM raw_csv_lines JOIN layouts USING (target_table)
), parsed AS (
    SELECT *,
           [nullif(if(p[1] = '"', replace(p[2:-3], '""', '"'), p[:-2]), '') FOR p IN pieces] AS f
    FROM records
), checked AS (
    SELECT *,
           CASE
               WHEN array_to_string(pieces, '') <> record || ',' THEN 'quoting'
               WHEN len(f) <> len(layout) THEN 'field_count'
               WHEN list_contains([
                   CASE WHEN f[i] IS NULL THEN true
                        WHEN lower(layout[i]) = 'i' THEN regexp_full_match(f[i], '-?[0-9]+')
                             AND try_cast(f[i] AS BIGINT) IS NOT NULL
                        WHEN layout[i] = 'd' THEN regexp_full_match(f[i], '-?[0-9]+([.][0-9]+)?')
                   END FOR i IN range(1, len(f) + 1)], false) THEN 'bad_number'
               WHEN list_contains([f[i] IS NULL AND layout[i] IN ('I', 'T')
                                   FOR i IN range(1, len(f) + 1)], true) THEN 'missing_value'
           END AS reason
    FROM parsed
)
SELECT file_name, line_no, target_table, exported_at, line_text, f, reason,
       CASE WHEN line_no = 1 OR ifnull(record, '') = '' THEN 'skipped'
            WHEN reason IS NULL THEN 'loaded'
            ELSE 'rejected' END AS status
FROM checked
"""

_LOADED = f"SELECT * FROM ({CLASSIFIED_LINES}) WHERE status = 'loaded'"

REJECTED_LINES = f"""
SELECT file_name, line_no, target_table, line_text, reason
FROM ({CLASSIFIED_LINES})
WHERE status = 'rejected'
"""

DELIVERED_ORDERS = f"""
SELECT file_name, line_no,
       try(f[1]::BIGINT) AS order_id, try(f[2]::BIGINT) AS user_id, f[3] AS eval_set,
       try(f[4]::BIGINT) AS order_number, try(f[5]::BIGINT) AS order_dow,
       try(f[6]::BIGINT) AS order_hour_of_day, try(f[7]::DOUBLE) AS days_since_prior_order
FROM ({_LOADED})
WHERE target_table = 'user_orders'
"""

DELIVERED_BASKET_LINES = f"""
SELECT file_name, line_no, target_table,
       try(f[1]::BIGINT) AS order_id, try(f[2]::BIGINT) AS product_id,
       try(f[3]::BIGINT) AS add_to_cart_order, try(f[4]::BIGINT) AS reordered
FROM ({_LOADED})
WHERE target_table IN ('order_products_prior', 'order_products_train')
"""

DELIVERED_CATALOG = f"""
SELECT file_name, line_no, target_table, try(f[1]::BIGINT) AS entry_id, f[2] AS entry_name,
       try(f[3]::BIGINT) AS aisle_id, try(f[4]::BIGINT) AS department_id
FROM ({_LOADED})
WHERE target_table IN ('products', 'aisles', 'departments')
"""

_EXPORT_TIMES = "SELECT file_name, line_no, exported_at FROM raw_csv_lines"

MERGED_ORDERS = f"""
WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, exported_at)
    FROM ({DELIVERED_ORDERS}) JOIN ({_EXPORT_TIMES}) USING (file_name, line_no)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY exported_at DESC, file_name DESC, line_no DESC)
), differing AS (
    FROM winners EXCEPT FROM user_orders
)
SELECT *, if(order_id IN (SELECT order_id FROM user_orders), 'updated', 'inserted') AS outcome
FROM differing
UNION ALL
SELECT *, 'unchanged' FROM user_orders ANTI JOIN differing USING (order_id)
"""

PRODUCT_VERSIONS = f"""
WITH states AS (
    SELECT entry_id AS product_id, entry_name AS product_name, aisle_id, department_id,
           exported_at AS valid_from
    FROM ({DELIVERED_CATALOG}) JOIN ({_EXPORT_TIMES}) USING (file_name, line_no)
    WHERE target_table = 'products'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entry_id, exported_at ORDER BY file_name DESC, line_no DESC)
    UNION ALL
    SELECT *, NULL FROM products
), changes AS (
    FROM states
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER in_time
         OR aisle_id IS DISTINCT FROM lag(aisle_id) OVER in_time
         OR department_id IS DISTINCT FROM lag(department_id) OVER in_time
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, product_name, aisle_id,
       department_id, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
"""

REFRESHED_STATS = f"""
WITH old_stats AS ({USER_PRODUCT_STATS}),
merged_orders AS ({MERGED_ORDERS}),
merged_lines AS (
    FROM order_products_prior
    UNION ALL (
        SELECT order_id, product_id, add_to_cart_order, reordered
        FROM ({DELIVERED_BASKET_LINES})
        WHERE target_table = 'order_products_prior'
        EXCEPT FROM order_products_prior
    )
), new_stats AS (
    WITH user_orders AS (FROM merged_orders), order_products_prior AS (FROM merged_lines)
    {USER_PRODUCT_STATS}
)
SELECT new_stats.*, old_stats.num_orders IS NULL AS is_new
FROM new_stats LEFT JOIN old_stats USING (user_id, product_id)
"""
