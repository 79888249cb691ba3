"""Shopper similarity by product overlap, and segmentation by department profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from cartcast.concurrency import map_concurrently
from cartcast.features.purchases import get_prior_purchases, with_categories
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.set_similarity import find_similar_sets
from cartcast.sources.literals import empty_df
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize

NUM_SEGMENTS = 8


def find_similar_shoppers(
    purchases: DataFrame, min_products: int = 10, threshold: float = 0.5
) -> DataFrame:
    """Return user pairs whose product sets have a Jaccard similarity of at least ``threshold``.

    Purchases are deduplicated before ``collect_list``, so even the most active user's array
    holds each product only once.
    """
    product_sets = (
        purchases.select("user_id", "product_id")
        .distinct()
        .groupBy(col("user_id").alias("id"))
        .agg(sort_array(collect_list("product_id")).alias("items"))
        .filter(size("items") >= min_products)
    )
    pairs = find_similar_sets(product_sets, threshold)
    return pairs.toDF("user_id", "other_user_id", "shared_products", "similarity")


def build_department_profiles(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each user's ``num_lines`` and ``profile`` (line share per catalogued department)."""
    departments = products.agg(sort_array(collect_set("department_id"))).scalar()
    per_user = (
        with_categories(purchases, products)
        .groupBy("user_id", "department_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("num_lines"),
            map_from_entries(collect_list(struct("department_id", "count"))).alias(
                "lines"
            ),
        )
    )
    shares = transform(
        "departments", lambda key: zeroifnull(col("lines")[key]) / col("num_lines")
    )
    return per_user.withColumn("departments", departments).select(
        "user_id", "num_lines", shares.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, num_runs: int = 4
) -> DataFrame:
    """Cluster the profiles with k-means, keeping the lowest-cost model over ``num_runs`` seeds.

    ``squared_distance`` is measured to the centroid recomputed from the final assignments.
    """
    spark = profiles.sparkSession
    points = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if points.isEmpty():
        return empty_df(
            spark, "user_id long, num_lines long, segment int, squared_distance double"
        )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=2e-3, predictionCol="segment"
        )
        return kmeans.fit(points)

    models = map_concurrently(spark, fit_kmeans, range(num_runs))
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    centroids = assigned.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    diffs = zip_with("profile", "centre", lambda share, mean: share - mean)
    squared_distance = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
    return assigned.join(broadcast_if_small(centroids, num_segments), "segment").select(
        "user_id", "num_lines", "segment", squared_distance.alias("squared_distance")
    )


def similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who share at least half of their products, such as accounts of one household."""
    tables = Tables(spark, data_dir)
    return find_similar_shoppers(get_prior_purchases(tables.orders, tables.prior_lines))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their purchase distribution across departments."""
    tables = Tables(spark, data_dir)
    purchases = get_prior_purchases(tables.orders, tables.prior_lines)
    return cluster_profiles(build_department_profiles(purchases, tables.products))
