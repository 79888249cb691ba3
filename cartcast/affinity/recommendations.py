"""Recommendations of products that a user has never bought.

A first-time purchase is modelled as choosing an aisle, then a product within it:

    score = P(aisle | user) * P(product | aisle)

The first factor is the user's aisle distribution, smoothed towards the global one; the second is
the product's share of the aisle's buyers. The ranking within an aisle is therefore the same for
all users, so a user's exact top k can be found from the top entries of a few popularity rankings.
This avoids scoring each user against the whole catalogue.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from cartcast.features.purchases import get_prior_purchases, with_categories
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.spreading import task_count_for_rows
from cartcast.operators.top_k import top_k
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize

LIST_LENGTH = 10

# Weight of the global prior, in products, when smoothing each user's aisle distribution.
TYPICAL_PRODUCTS = 50

_OVERALL_LIST = "overall"


def rank_products_by_popularity(user_products: DataFrame) -> DataFrame:
    """Rank purchased products by buyer count, both per aisle and overall.

    The windows run on per-product aggregates, so their input is bounded by the catalogue size
    regardless of the number of purchases.
    """
    counts = user_products.groupBy("product_id", "aisle_id").agg(
        count("*").alias("buyers")
    )
    aisle_total = F.sum("buyers").over(Window.partitionBy("aisle_id"))
    list_name = explode(array(col("aisle_id").cast("string"), lit(_OVERALL_LIST)))
    rank_window = Window.partitionBy("list").orderBy(desc("buyers"), "product_id")
    return (
        counts.withColumn("share_of_aisle", col("buyers") / aisle_total)
        .withColumn("share_of_all", col("buyers") / user_products.count())
        .withColumn("list", list_name)
        .withColumn("place", row_number().over(rank_window))
    )


def _get_candidate_ranks(user_products: DataFrame, k: int) -> DataFrame:
    """Return the popularity ranks that could contain each user's top ``k`` new products.

    For aisles the user buys from, the search depth is ``k`` plus the number of products they have
    bought there. The overall ranking covers all other aisles. ``skip`` holds the product ids to
    exclude (aisle ids for the overall ranking); both are bounded by the catalogue size.
    """

    def build_head(
        name: Column, num_purchased: Column, in_aisle: Column, skip: Column
    ) -> Column:
        depth = (num_purchased + k).alias("depth")
        return struct(
            name.alias("list"), depth, in_aisle.alias("in_aisle"), skip.alias("skip")
        )

    aisle = col("aisle_id").cast("string")
    size = count("*")
    # The same tasks later rank the exploded candidates, so size them for the maximum row count.
    num_tasks = task_count_for_rows(
        user_products.sparkSession, 2 * (k + 1) * user_products.count()
    )
    per_user = (
        user_products.repartition(num_tasks, "user_id")
        .groupBy("user_id", "aisle_id")
        .agg(build_head(aisle, size, size, collect_list("product_id")).alias("head"))
        .groupBy("user_id")
        .agg(
            F.sum("head.in_aisle").alias("in_all"),
            collect_list("head").alias("heads"),
            collect_list("aisle_id").alias("aisles"),
        )
    )
    overall = build_head(
        lit(_OVERALL_LIST), col("in_all"), lit(0).cast("long"), col("aisles")
    )
    heads = per_user.select(
        "user_id", "in_all", inline(concat("heads", array(overall)))
    )
    return heads.withColumn(
        "place", explode(sequence(lit(1), col("depth").cast("int")))
    )


def recommend_new_products(
    purchases: DataFrame,
    products: DataFrame,
    k: int = LIST_LENGTH,
    prior_weight: float = TYPICAL_PRODUCTS,
) -> DataFrame:
    """Return each buyer's top ``k`` catalogued products among those only others have bought."""
    user_products = with_categories(
        purchases.select("user_id", "product_id").distinct(), products
    )
    user_products = materialize(
        user_products.select("user_id", "product_id", "aisle_id"), "owned-products"
    )
    rankings = broadcast_if_small(
        rank_products_by_popularity(user_products), 2 * products.count()
    )

    is_overall = col("list") == _OVERALL_LIST
    exclusion_key = when(is_overall, col("aisle_id")).otherwise(col("product_id"))
    weight = col("in_aisle") * col("share_of_aisle") + prior_weight * col(
        "share_of_all"
    )
    score = weight / (col("in_all") + prior_weight)
    scored = (
        _get_candidate_ranks(user_products, k)
        .join(rankings, ["list", "place"])
        .filter(~array_contains("skip", exclusion_key))
        .select("user_id", "product_id", score.alias("score"))
    )
    top_products = top_k(
        scored, ["user_id"], [desc("score"), "product_id"], k, "list_rank"
    )
    return top_products.select("user_id", "list_rank", "product_id", "score")


def first_time_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each user has not bought, which no reorder model can predict."""
    tables = Tables(spark, data_dir)
    purchases = get_prior_purchases(tables.orders, tables.prior_lines)
    return recommend_new_products(purchases, tables.products)
