"""Declared schemas of the input tables. Column order matches the field order of their CSV files."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

ORDERS = "user_orders"
PRIOR_LINES = "order_products_prior"
TRAIN_LINES = "order_products_train"
PRODUCTS = "products"
AISLES = "aisles"
DEPARTMENTS = "departments"
RAW_CSV_LINES = "raw_csv_lines"

_BASKET_LINE_SCHEMA = (
    StructType()
    .add("order_id", LongType(), nullable=False)
    .add("product_id", LongType(), nullable=False)
    .add("add_to_cart_order", LongType(), nullable=False)
    .add("reordered", LongType(), nullable=False)
)

TYPED_TABLES = {
    ORDERS: (
        StructType()
        .add("order_id", LongType(), nullable=False)
        .add("user_id", LongType(), nullable=False)
        .add("eval_set", StringType(), nullable=False)
        .add("order_number", LongType(), nullable=False)
        .add("order_dow", LongType())
        .add("order_hour_of_day", LongType())
        .add("days_since_prior_order", DoubleType())
    ),
    PRIOR_LINES: _BASKET_LINE_SCHEMA,
    TRAIN_LINES: _BASKET_LINE_SCHEMA,
    PRODUCTS: (
        StructType()
        .add("product_id", LongType(), nullable=False)
        .add("product_name", StringType())
        .add("aisle_id", LongType(), nullable=False)
        .add("department_id", LongType(), nullable=False)
    ),
    AISLES: StructType()
    .add("aisle_id", LongType(), nullable=False)
    .add("aisle", StringType()),
    DEPARTMENTS: (
        StructType()
        .add("department_id", LongType(), nullable=False)
        .add("department", StringType())
    ),
}

SCHEMAS = {
    **TYPED_TABLES,
    RAW_CSV_LINES: (
        StructType()
        .add("file_name", StringType(), nullable=False)
        .add("line_no", LongType(), nullable=False)
        .add("target_table", StringType(), nullable=False)
        .add("exported_at", TimestampType(), nullable=False)
        .add("line_text", StringType())
    ),
}
