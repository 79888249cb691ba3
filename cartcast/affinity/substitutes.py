"""Substitute products, found from co-occurrence embeddings.

Substitutes co-occur with the same products but rarely with each other. Each product is described
by its positive pointwise mutual information (PPMI) with the products it shares baskets with.
Factorising that matrix gives vectors similar to word2vec on baskets (Levy and Goldberg, 2014), but
the baskets are counted only once, and the training cost is bounded by the catalogue size.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, explode, lit, log

from cartcast.affinity.pairs import (
    MIN_LINK_BASKETS,
    shared_baskets,
    stored_baskets,
    strong_links,
    with_basket_counts,
)
from cartcast.functions.eval_sets import is_prior
from cartcast.operators.factorising import alternate
from cartcast.operators.graphs import symmetrize_edges
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.neighbours import nearest_in_group
from cartcast.operators.sequences import slice_hot_groups, with_running_totals
from cartcast.operators.spreading import task_count_for_rows
from cartcast.settings import BUFFER_ITEMS, CACHED_FIT_ROWS
from cartcast.sources.literals import empty_df
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize

NUM_SUBSTITUTES = 5
ALS_RANK = 32
ALS_ITERATIONS = 15
ALS_NUM_BLOCKS = 8
# Pseudo-count of baskets that shrinks the ratings of infrequent pairs towards zero.
_PAIR_COUNT_DISCOUNT = 2


def fit_product_vectors(
    pairs: DataFrame,
    total_baskets: int,
    dimensions: int = ALS_RANK,
    iterations: int = ALS_ITERATIONS,
    blocks: int = ALS_NUM_BLOCKS,
) -> DataFrame:
    """Fit an embedding ``vector`` for each product that is in a pair with lift above 1.

    ALS runs ``iterations`` times over ``blocks`` blocks of products. Its random initialisation is
    drawn per block, so the block count is a parameter rather than derived from the session.
    """
    spark = pairs.sparkSession
    lift = col("weight") / col("src_baskets") * total_baskets / col("dst_baskets")
    rating = log(lift) * col("weight") / (col("weight") + _PAIR_COUNT_DISCOUNT)
    ppmi = symmetrize_edges(
        pairs.filter(lift > 1).select("src", "dst", rating.alias("rating"))
    )
    if ppmi.isEmpty():
        return empty_df(spark, "product_id long, vector array<float>")

    id_index = _index_product_ids(
        ppmi.select(col("src").alias("product_id")).distinct()
    )
    product_count = id_index.count()
    rating_count = ppmi.count()
    lookup = broadcast_if_small(id_index, product_count)
    user_lookup = lookup.toDF("src", "user")
    item_lookup = lookup.toDF("dst", "item")
    ratings = ppmi.join(user_lookup, "src").join(item_lookup, "dst")
    ratings = ratings.select("user", "item", col("rating").cast("float"))
    als = ALS(
        rank=dimensions, maxIter=iterations, implicitPrefs=True, regParam=0.1, seed=0
    )
    als.setNumBlocks(blocks)
    is_large = rating_count > CACHED_FIT_ROWS.of(spark)
    if is_large and product_count * dimensions <= BUFFER_ITEMS.of(spark):
        # MLlib's initial factors depend only on the ids, so one dummy rating per id is enough.
        ids = id_index.selectExpr("number AS user", "number AS item", "1F AS rating")
        init_factors = als.setMaxIter(0).fit(ids).userFactors
        num_tasks = task_count_for_rows(spark, rating_count)
        factors = alternate(
            ratings, num_tasks, init_factors, iterations, als.getRegParam()
        )
    else:
        partitioned = ratings.repartition(blocks, "user").sortWithinPartitions(
            "user", "item"
        )
        factors = als.fit(partitioned).userFactors
    return (
        factors.toDF("number", "vector")
        .join(id_index, "number")
        .select("product_id", "vector")
    )


def _index_product_ids(product_ids: DataFrame) -> DataFrame:
    """Map product ids to consecutive integers from 1, because ALS supports only 32-bit ids."""
    materialized = materialize(product_ids.withColumn("series", lit(0)), "product-ids")
    sliced = slice_hot_groups(materialized, "series", ["product_id"])
    indexed = with_running_totals(
        sliced, ["series"], ["product_id"], {"number": lit(1)}
    )
    return materialize(
        indexed.select("product_id", col("number").cast("int")), "numbers"
    )


def find_substitutes(
    baskets: DataFrame, products: DataFrame, k: int = NUM_SUBSTITUTES
) -> DataFrame:
    """Return the ``k`` nearest same-aisle neighbours of each product in the materialized baskets.

    Products frequently bought together are complements and never substitutes for each other.
    A product with no substitute, such as one only bought alone, gets one row with null substitute
    columns.
    """
    pairs = materialize(
        with_basket_counts(shared_baskets(baskets, 1), baskets), "pairs"
    )
    complements = (
        symmetrize_edges(strong_links(pairs.filter(col("weight") >= MIN_LINK_BASKETS)))
        .groupBy(col("src").alias("product_id"))
        .agg(collect_list("dst").alias("companions"))
    )
    embeddings = (
        fit_product_vectors(pairs, baskets.count())
        .join(products, "product_id")
        .join(complements, "product_id", "left")
        .select(
            col("product_id").alias("id"),
            "aisle_id",
            "vector",
            coalesce("companions", array()).alias("excluded"),
        )
    )
    neighbours = nearest_in_group(
        materialize(embeddings, "product-vectors"), "aisle_id", k
    )
    substitutes = neighbours.withColumnsRenamed(
        {"id": "product_id", "rank": "list_rank", "other_id": "substitute_id"}
    )
    names = products.select("product_id", "product_name")
    purchased_ids = baskets.select(explode("items").alias("product_id")).distinct()
    enriched = (
        purchased_ids.join(names, "product_id")
        .join(substitutes, "product_id", "left")
        .join(names.toDF("substitute_id", "substitute_name"), "substitute_id", "left")
    )
    return enriched.select(
        "product_id",
        "product_name",
        "list_rank",
        "substitute_id",
        "substitute_name",
        "similarity",
    )


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List up to five products that could replace each product in a predicted basket."""
    tables = Tables(spark, data_dir)
    catalogued_lines = tables.prior_lines.join(
        tables.products, "product_id", "left_semi"
    )
    baskets = stored_baskets(catalogued_lines, 1, tables.orders.filter(is_prior()))
    return find_substitutes(baskets, tables.products)
