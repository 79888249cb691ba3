"""DuckDB reference queries that the tests use to verify the affinity jobs."""

from cartcast.features.sql import CATALOGUED_PURCHASES, PRIOR_PURCHASES

_BASKET_ITEMS = "SELECT DISTINCT order_id, product_id FROM order_products_prior"
_BASKET_COUNT = "SELECT count(DISTINCT order_id) FROM order_products_prior"

EXACT_PAIR_COUNTS = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ({_BASKET_ITEMS}))
SELECT a.product_id, b.product_id AS other_product_id, a.baskets, b.baskets AS other_baskets,
       count(*) AS pair_baskets
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
"""

PAIR_RULES = f"""
SELECT product_id, other_product_id, pair_baskets,
       pair_baskets / ({_BASKET_COUNT}) AS support,
       pair_baskets / baskets AS confidence,
       confidence / (other_baskets / ({_BASKET_COUNT})) AS lift
FROM ({EXACT_PAIR_COUNTS})
WHERE pair_baskets >= 5
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE members AS (
    FROM ({_BASKET_ITEMS})
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(5, ({_BASKET_COUNT}) / 1000)
), occurrences(order_id, ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM occurrences JOIN members USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(5, ({_BASKET_COUNT}) / 1000)
)
SELECT array_to_string(ids, ' ') AS products, len(ids)::INT AS set_size, count(*) AS num_baskets,
       count(*) / ({_BASKET_COUNT}) AS support
FROM occurrences
WHERE len(ids) > 1
GROUP BY ids
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT product_id, other_product_id
    FROM ({EXACT_PAIR_COUNTS})
    WHERE pair_baskets >= 3 AND 11 * pair_baskets >= baskets + other_baskets
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT other_product_id, origin
    FROM reached JOIN links USING (product_id)
    WHERE origin < other_product_id
)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, num_links
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id)
JOIN (SELECT product_id, count(*) AS num_links FROM links GROUP BY product_id) USING (product_id)
"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT product_id, other_product_id,
           pair_baskets / sum(pair_baskets) OVER (PARTITION BY product_id) AS passed,
           count(DISTINCT product_id) OVER () AS n
    FROM ({EXACT_PAIR_COUNTS})
    WHERE pair_baskets >= 5
), scores(step, product_id, score) AS (
    SELECT DISTINCT 0, product_id, 1 / n FROM links
    UNION ALL
    SELECT step + 1, other_product_id, 0.15 / n + 0.85 * sum(score * passed)
    FROM scores JOIN links USING (product_id)
    WHERE step < 20
    GROUP BY step, other_product_id, n
)
SELECT product_id, count(*) AS num_links, score
FROM scores JOIN links USING (product_id)
WHERE step = 20
GROUP BY ALL
"""

EXACT_SIMILAR_SHOPPERS = f"""
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, product_id FROM ({PRIOR_PURCHASES}))
    QUALIFY size >= 10
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM owned AS a JOIN owned AS b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
"""

PURCHASED_PRODUCTS = (
    f"SELECT DISTINCT user_id, product_id, aisle_id FROM ({CATALOGUED_PURCHASES})"
)

UNPURCHASED_BEST_SELLERS = f"""
WITH owned AS ({PURCHASED_PRODUCTS}), ranked AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
    FROM owned
    GROUP BY product_id
)
SELECT user_id, product_id
FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM owned GROUP BY user_id)
JOIN ranked USING (place)
ANTI JOIN owned USING (user_id, product_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 10
"""

TRAIN_PURCHASES = """
SELECT DISTINCT user_id, product_id
FROM order_products_train JOIN user_orders USING (order_id)
WHERE eval_set = 'train'
"""
