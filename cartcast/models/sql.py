"""DuckDB reference queries for the model inputs and baseline results, used by the tests."""

from cartcast.features.columns import FEATURES
from cartcast.features.sql import MODEL_TABLE, TRAINING_INPUT, USER_PRODUCT_STATS

_WITH_INPUT = f"""
WITH input AS MATERIALIZED ({TRAINING_INPUT}), train AS (FROM input WHERE eval_set = 'train')
"""
_LOWER_MEDIAN = "ifnull(list_sort(list({0}))[(count({0}) + 1) // 2], 0)::DOUBLE"

FEATURE_MEDIANS = _WITH_INPUT + "UNION ALL".join(f"""
    SELECT '{name}' AS feature, count({name}) AS num_values, count(*) - num_values AS num_nulls,
           {_LOWER_MEDIAN.format(name)} AS median_value
    FROM train
    """ for name in FEATURES)

_FILLED = [
    f"ifnull({name}, (SELECT {_LOWER_MEDIAN.format(name)} FROM train))"
    for name in FEATURES
]

FEATURE_VECTORS = f"""{_WITH_INPUT}
SELECT order_id, product_id, eval_set, label, [{", ".join(_FILLED)}] AS features,
       [slot::INT FOR slot IN range(1, 25) IF given[slot] IS NULL] AS filled_slots
FROM (SELECT *, [{", ".join(FEATURES)}] AS given FROM input)
"""

BASELINE_ROWS = f"""
SELECT order_id, user_id, product_id, eval_set, reordered, num_orders AS lines, uf_num_orders,
       least(100, (1000 * lines // uf_num_orders + 5) // 10)::INT AS score_bucket
FROM ({MODEL_TABLE}) JOIN ({USER_PRODUCT_STATS}) USING (user_id, product_id)
"""

CUTOFFS = "SELECT range::INT AS cutoff FROM range(1, 99)"

BASELINE_BUCKETS = f"""
SELECT score_bucket, count(*) AS num_rows, count(*) FILTER (reordered = 1) AS positives,
       mean(reordered) AS observed_rate
FROM ({BASELINE_ROWS})
WHERE eval_set = 'train'
GROUP BY score_bucket
"""

# Requires a "buckets" table with the columns score_bucket, num_rows and positives.
SWEEP_OF_BUCKETS = f"""
SELECT *,
       f1 IS NOT NULL AND 1 = row_number() OVER (ORDER BY round(f1, 13) DESC NULLS LAST, cutoff)
           AS is_best
FROM (
    SELECT *,
           hits / nullif(selected, 0) AS precision,
           hits / nullif(positives / nullif(reorder_share, 0), 0) AS recall,
           2 * precision * recall / nullif(precision + recall, 0) AS f1
    FROM (
        SELECT cutoff,
               ifnull(sum(num_rows), 0)::BIGINT AS selected,
               ifnull(sum(buckets.positives), 0)::BIGINT AS hits,
               (SELECT ifnull(sum(positives), 0)::BIGINT FROM buckets) AS positives,
               (SELECT mean(reordered) FROM order_products_train) AS reorder_share
        FROM ({CUTOFFS}) LEFT JOIN buckets ON score_bucket >= cutoff
        GROUP BY cutoff
    )
)
"""

BASELINE_SWEEP = f"WITH buckets AS ({BASELINE_BUCKETS}) {SWEEP_OF_BUCKETS}"

BASELINE_BASKETS = f"""
SELECT order_id,
       string_agg(product_id, ' ' ORDER BY product_id) FILTER (
           100 * lines >= uf_num_orders * (SELECT cutoff FROM ({BASELINE_SWEEP}) WHERE is_best)
       ) AS products
FROM ({BASELINE_ROWS})
WHERE eval_set = 'test'
GROUP BY order_id
"""

# The max-min formula for isotonic regression, over all contiguous bucket ranges.
CALIBRATED_BUCKETS = f"""
WITH buckets AS ({BASELINE_BUCKETS}),
spans AS (
    SELECT low.score_bucket AS low, high.score_bucket AS high,
           sum(high.positives) OVER span / sum(high.num_rows) OVER span AS rate
    FROM buckets AS low JOIN buckets AS high ON low.score_bucket <= high.score_bucket
    WINDOW span AS (PARTITION BY low.score_bucket ORDER BY high.score_bucket)
)
SELECT score_bucket, num_rows, positives, max(least_rate) AS calibrated
FROM (
    SELECT score_bucket, num_rows, positives, low, min(rate) AS least_rate
    FROM buckets JOIN spans ON score_bucket BETWEEN low AND high
    GROUP BY ALL
)
GROUP BY ALL
"""

KNOWN_SIZES = """
WITH sized AS (
    SELECT *,
           (SELECT count(DISTINCT product_id) FROM order_products_prior AS line
            WHERE line.order_id = o.order_id) AS prior_size,
           (SELECT count(DISTINCT product_id) FROM order_products_train AS line
            WHERE line.order_id = o.order_id) AS train_size
    FROM user_orders AS o
)
SELECT order_id, user_id, eval_set,
       mean(prior_size) FILTER (eval_set = 'prior') OVER (PARTITION BY user_id) AS mean_prior_size,
       if(eval_set = 'train', train_size, NULL) AS actual_size
FROM sized
QUALIFY eval_set IN ('train', 'test') AND mean_prior_size IS NOT NULL
"""

KNOWN_GAPS = """
SELECT order_id, user_id, mean_prior_days, days_since_prior_order AS actual_days
FROM user_orders
JOIN (SELECT user_id, mean(days_since_prior_order) AS mean_prior_days
      FROM user_orders WHERE eval_set = 'prior' GROUP BY user_id) USING (user_id)
WHERE eval_set = 'test'
"""
