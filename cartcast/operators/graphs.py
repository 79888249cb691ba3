"""Iterative graph algorithms on an edge table with the columns ``src`` and ``dst``.

Neighbourhoods are aggregated rather than collected, so high-degree nodes do not overload a task.
Lineage is truncated by materializing intermediate state in the shared scratch space.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cartcast.operators.joins import broadcast_if_small, group_summary
from cartcast.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass over ``edges``."""
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    attribute_cols = edges.drop("src", "dst").columns
    return edges.select(inline(array(struct("src", "dst"), reverse)), *attribute_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its connected ``component``.

    The graph must be undirected and have no self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in path length.
    """
    links = edges.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    while True:
        links = materialize(_small_star(_large_star(links)), "star-links")
        if _is_star_forest(links):
            break
    members = links.select(explode(array("src", "dst")).alias("node"), col("dst"))
    return members.withColumnRenamed("dst", "component").distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.join(group_summary(edges, ["src"], F.min("dst").alias("least")), "src")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum node in its neighbourhood."""
    ascending_edges = _with_min_neighbour(symmetrize_edges(edges)).filter(
        col("dst") > col("src")
    )
    return ascending_edges.select(
        col("dst").alias("src"), least("src", "least").alias("dst")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to their minimum. Requires ``src > dst``."""
    new_src = when(col("dst") == col("least"), col("src")).otherwise(col("dst"))
    new_edges = _with_min_neighbour(edges).select(
        new_src.alias("src"), col("least").alias("dst")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one edge."""
    neighbourhoods = symmetrize_edges(edges).groupBy("src")
    nodes = neighbourhoods.agg(F.min("dst").alias("least"), count("*").alias("links"))
    return nodes.filter((col("least") < col("src")) & (col("links") > 1)).isEmpty()


def weighted_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its ``degree`` and PageRank ``score`` after ``iterations`` steps.

    ``edges`` must be materialized and list each undirected edge once, with a positive ``weight``.
    Scores use a broadcast join when the node count is small and a shuffle join otherwise.
    """
    directed_edges = symmetrize_edges(edges)
    degree = count("*").alias("degree")
    strength = F.sum("weight").alias("strength")
    nodes = materialize(directed_edges.groupBy("src").agg(degree, strength), "nodes")
    node_count = nodes.count()
    transition_prob = (col("weight") / col("strength")).alias("share")
    transitions = materialize(
        directed_edges.join(nodes, "src").select("src", "dst", transition_prob), "flows"
    )

    uniform_score = 1 / max(node_count, 1)
    scores = nodes.select("src", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        incoming_score = F.sum(col("score") * col("share"))
        scores = (
            transitions.join(broadcast_if_small(scores, node_count), "src")
            .groupBy(col("dst").alias("src"))
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "src").select(col("src").alias("node"), "degree", "score")
