"""Model table schema and feature column definitions."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_LONG, _DOUBLE = LongType(), DoubleType()

# Columns in schema order. Feature prefixes: upf_ = user-product, uf_ = user, pf_ = product.
_MODEL_TABLE_COLUMNS = {
    "user_id": _LONG,
    "product_id": _LONG,
    "aisle_id": _LONG,
    "department_id": _LONG,
    "upf_perc_all_orders": _DOUBLE,
    "upf_perc_reorder": _DOUBLE,
    "upf_orders_per_day": _DOUBLE,
    "upf_reorders_per_day": _DOUBLE,
    "upf_first_order_number": _LONG,
    "upf_first_order_day": _DOUBLE,
    "upf_last_order_number": _LONG,
    "upf_last_order_day": _DOUBLE,
    "upf_avg_cart_order": _DOUBLE,
    "uf_num_orders": _LONG,
    "uf_num_products_per_order": _DOUBLE,
    "uf_perc_reorder": _DOUBLE,
    "uf_days_bw_first_last_order": _DOUBLE,
    "uf_avg_days_bw_orders": _DOUBLE,
    "uf_num_products": _LONG,
    "uf_num_aisles": _LONG,
    "uf_num_departments": _LONG,
    "pf_perc_users": _DOUBLE,
    "pf_perc_all_orders": _DOUBLE,
    "pf_perc_reorder": _DOUBLE,
    "upf_days_since_last_order": _DOUBLE,
    "upf_orders_since_last_order": _LONG,
    "eval_set": StringType(),
    "order_id": _LONG,
    "reordered": _LONG,
}
MODEL_TABLE_SCHEMA = StructType(
    [StructField(*column) for column in _MODEL_TABLE_COLUMNS.items()]
)

# Model features by group, in feature vector order.
FEATURE_GROUPS = {
    "user_product": (
        "upf_perc_all_orders",
        "upf_perc_reorder",
        "upf_orders_per_day",
        "upf_reorders_per_day",
        "upf_first_order_number",
        "upf_first_order_day",
        "upf_last_order_number",
        "upf_last_order_day",
        "upf_avg_cart_order",
        "upf_days_since_last_order",
        "upf_orders_since_last_order",
    ),
    "user": (
        "uf_num_orders",
        "uf_num_products_per_order",
        "uf_perc_reorder",
        "uf_days_bw_first_last_order",
        "uf_avg_days_bw_orders",
        "uf_num_products",
        "uf_num_aisles",
        "uf_num_departments",
    ),
    "product": ("pf_perc_users", "pf_perc_all_orders", "pf_perc_reorder"),
    "category": ("aisle_id", "department_id"),
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)

# Stored as fractional days in the table, but truncated to whole days for model input.
DAY_FEATURES = (
    "upf_first_order_day",
    "upf_last_order_day",
    "upf_days_since_last_order",
    "uf_days_bw_first_last_order",
)

# Counts and order numbers fit in 32-bit integers. IDs do not, so they remain 64-bit.
COUNT_FEATURES = (
    "upf_first_order_number",
    "upf_last_order_number",
    "upf_orders_since_last_order",
    "uf_num_orders",
    "uf_num_products",
    "uf_num_aisles",
    "uf_num_departments",
)
