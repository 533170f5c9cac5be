"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm.cluster import Scratch, materialize_to_scratch
from table_parity.operators.joins import join_aggregated


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node id reachable from it. Self-loops are ignored.

    ``edge_list`` has two columns of node ids. Adjacency lists are never collected: the minimum neighbor is
    computed by aggregation, and the joins back to the edges can be split across tasks.
    """
    canonical_edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    with Scratch(edge_list.sparkSession, "stars") as scratch:
        edges = scratch.table(canonical_edges.distinct())
        while not _is_star_forest(edges):
            edges = scratch.table(_large_star(scratch.table(_small_star(edges))))
        roots = edges.selectExpr("low AS node", "low AS component").distinct()
        return materialize_to_scratch(
            edges.selectExpr("high AS node", "low AS component").union(roots),
            "components",
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (a single neighbor, which is smaller) or a root (only larger neighbors)."""
    roles = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, is_leaf, is_centre)"
    )
    return (
        roles.groupBy("node")
        .agg(F.expr("sum(is_leaf) + max(is_centre) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("target"))
    edges_with_target = join_aggregated(edges, min_neighbors, ["high"])
    return edges_with_target.selectExpr(
        "if(low = target, high, low) AS high", "target AS low"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "target")
    return (
        join_aggregated(edges, min_neighbors, ["low"], "left")
        .selectExpr("high", "coalesce(target, low) AS low")
        .distinct()
    )
