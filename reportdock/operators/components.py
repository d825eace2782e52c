"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The iteration count is logarithmic in the path length and the edge count never
grows. Neighbours are only aggregated to their minimum, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportdock.operators.joins import join_lookup
from reportdock.sources.folders import materialize


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Build (`node`, `other`) edges that connect all nodes with the same value in `value_col`.

    Each node is linked to the minimum node in its group, which takes n edges rather than all pairs.
    """
    members = df.selectExpr(f"{node_col} AS node", value_col).dropna()
    min_nodes = members.groupBy(value_col).agg(F.min("node").alias("other"))
    return join_lookup(members, min_nodes, [value_col], "inner").select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the minimum connected node. These roots have no row."""
    oriented_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    return join_lookup(
        edges, min_neighbours.withColumnRenamed("node", "other"), ["other"]
    ).selectExpr("node", "coalesce(least, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    return (
        join_lookup(edges, min_neighbours, ["node"], "inner")
        .selectExpr("IF(other = least, node, other) AS node", "least AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (id, upper_end)")
    degrees = endpoints.groupBy("id").agg(
        F.expr("count(*) AS edges"), F.expr("max(upper_end) AS leaf")
    )
    return degrees.filter("leaf = 1 AND edges > 1").isEmpty()
