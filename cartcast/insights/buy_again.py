"""Rankings of the most frequently repurchased products per user and per aisle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from cartcast.features.purchases import (
    get_distinct_basket_products,
    get_prior_purchases,
)
from cartcast.operators.top_k import top_k
from cartcast.sources.tables import Tables

LIST_LENGTH = 10
PRODUCTS_PER_AISLE = 5


def count_purchases(
    orders: DataFrame, prior_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the prior order count and last order number per user and catalogued product."""
    catalogued_lines = prior_lines.join(products, "product_id", "left_semi")
    return (
        get_prior_purchases(orders, get_distinct_basket_products(catalogued_lines))
        .groupBy("user_id", "product_id")
        .agg(
            count("*").alias("times_bought"),
            F.max("order_number").alias("last_order_number"),
        )
    )


def build_buy_again_lists(
    purchase_counts: DataFrame, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top products, ranked by purchase frequency and then recency."""
    sort_keys = [desc("times_bought"), desc("last_order_number"), "product_id"]
    return top_k(purchase_counts, ["user_id"], sort_keys, top_n, "list_rank")


def rank_aisle_favourites(
    purchase_counts: DataFrame, products: DataFrame, top_n: int = PRODUCTS_PER_AISLE
) -> DataFrame:
    """Return each aisle's top products by repeat buyers, breaking ties by higher repeat share."""
    buyer_counts = purchase_counts.groupBy("product_id").agg(
        count("*").alias("buyers"),
        count_if(col("times_bought") > 1).alias("repeat_buyers"),
    )
    repurchased_products = buyer_counts.filter(col("repeat_buyers") > 0).join(
        products, "product_id"
    )
    sort_keys = [desc("repeat_buyers"), "buyers", "product_id"]
    return top_k(repurchased_products, ["aisle_id"], sort_keys, top_n, "aisle_rank")


def buy_again_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's ten most frequently purchased products, with product names."""
    tables = Tables(spark, data_dir)
    top_products = build_buy_again_lists(
        count_purchases(tables.orders, tables.prior_lines, tables.products)
    )
    return top_products.join(tables.products, "product_id").select(
        "user_id",
        "list_rank",
        "product_id",
        "product_name",
        "times_bought",
        "last_order_number",
    )


def top_reordered_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five products with the most repeat buyers in each aisle."""
    tables = Tables(spark, data_dir)
    purchase_counts = count_purchases(
        tables.orders, tables.prior_lines, tables.products
    )
    return (
        rank_aisle_favourites(purchase_counts, tables.products)
        .join(tables.aisles, "aisle_id", "left")
        .select(
            "aisle_id",
            "aisle_rank",
            "aisle",
            "product_id",
            "product_name",
            "buyers",
            "repeat_buyers",
            (col("repeat_buyers") / col("buyers")).alias("repeat_share"),
        )
    )
