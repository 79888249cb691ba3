"""Label connected components by their minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from cartcast.operators.graphs import connected_components
from cartcast.operators.joins import group_summary, shuffle_join
from cartcast.workspace import materialize


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in the connected component of each ``node``.

    ``is_first`` flags one node per component: the one with that id, with ties broken by the
    lowest ``key``.
    """
    roots = connected_components(edges.filter(col("src") != col("dst")))
    members = shuffle_join(nodes, roots, "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    members = materialize(members, "members")
    first_member = F.min(struct(isnull("least_id"), "least_id", "key")).alias("first")
    labelled = shuffle_join(
        members, group_summary(members, ["component"], first_member), "component"
    )
    is_first = col("first.key") == col("key")
    result_columns = {"component_id": col("first.least_id"), "is_first": is_first}
    return labelled.withColumns(result_columns).drop("component", "first")
