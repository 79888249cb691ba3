"""Frequent itemset mining by pattern growth, with no limit on itemset size.

Each itemset starts from its least frequent product and is extended only with products that form a
frequent pair with it. The state is a DataFrame of (``members``, ``rest``, ``baskets``): the
itemset, its remaining candidate extensions, and the number of baskets containing the itemset and
exactly those candidates. Identical rows are merged as in an FP-tree, but the state is distributed
and can spill to disk. MLlib's FP-growth instead builds each product's whole conditional tree in
one task's memory.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from cartcast.affinity.pairs import shared_baskets, stored_baskets, with_basket_counts
from cartcast.functions.id_lists import id_list
from cartcast.sources.tables import Tables
from cartcast.workspace import materialize


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Return the itemsets of two or more products that meet the minimum support.

    An itemset must occur in at least ``min_baskets`` baskets and in at least
    ``1 / support_divisor`` of all baskets.
    """
    total_baskets = lines.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets / support_divisor))
    state = _build_singleton_itemsets(stored_baskets(lines, min_count), min_count)
    levels = []
    while True:
        candidates = materialize(_extend_itemsets(state), "grown-sets")
        counts = candidates.groupBy("members").agg(
            F.sum("baskets").alias("num_baskets"),
            F.sum(when(size("rest") > 0, col("baskets"))).alias("extensible"),
        )
        levels.append(
            materialize(counts.filter(col("num_baskets") >= min_count), "frequent-sets")
        )
        extensible = levels[-1].filter(col("extensible") >= min_count)
        if extensible.isEmpty():
            break
        state = candidates.filter(size("rest") > 0).join(
            extensible, "members", "left_semi"
        )

    return reduce(DataFrame.union, levels).select(
        id_list("members").alias("products"),
        size("members").alias("set_size"),
        "num_baskets",
        (col("num_baskets") / total_baskets).alias("support"),
    )


def _build_singleton_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Build the initial state of single-product itemsets.

    The ``partners`` arrays stay small because they contain only frequent products.
    """
    pairs = with_basket_counts(shared_baskets(baskets, min_count), baskets)
    src_is_rarer = col("src_baskets") <= col("dst_baskets")
    less_frequent = when(src_is_rarer, col("src")).otherwise(col("dst"))
    more_frequent = when(src_is_rarer, col("dst")).otherwise(col("src"))
    partners = pairs.groupBy(less_frequent.alias("item")).agg(
        sort_array(collect_list(more_frequent)).alias("partners")
    )
    return (
        baskets.select(explode("items").alias("item"), "items")
        .join(materialize(partners, "partners"), "item")
        .select(
            array("item").alias("members"),
            array_intersect("partners", "items").alias("rest"),
            lit(1).alias("baskets"),
        )
    )


def _extend_itemsets(state: DataFrame) -> DataFrame:
    """Extend each itemset by each product in ``rest``, keeping only later ones as candidates."""
    return (
        state.select("*", posexplode("rest").alias("place", "item"))
        .groupBy(
            concat("members", array("item")).alias("members"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product sets that occur in at least five baskets and have at least 0.1% support."""
    return find_frequent_itemsets(Tables(spark, data_dir).prior_lines)
