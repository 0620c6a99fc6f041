"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The iteration count is logarithmic in the longest path length, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.scale.joins import join_lookup
from playtide.scale.shared import ScratchTables, cut_lineage


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each node in the edge list ``links_df(a, b)`` with the minimum node of its component.

    Returns ``(node, root)`` for every node except the roots themselves.
    """
    oriented_df = links_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    with ScratchTables(links_df.sparkSession) as scratch:
        edges_df = scratch.table(oriented_df.distinct())
        while not _is_star_forest(edges_df):
            edges_df = scratch.table(_small_star(cut_lineage(_large_star(edges_df))))
        return cut_lineage(edges_df.withColumnRenamed("other", "root"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return degrees_df.filter("least < node AND degree > 1").isEmpty()


def _with_min_neighbour(edges_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    min_neighbour_df = neighbours_df.groupBy("node").agg(F.min("other").alias("least"))
    return join_lookup(edges_df, min_neighbour_df, ["node"], "left")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_df = edges_df.selectExpr("other AS node", "node AS other")
    joined_df = _with_min_neighbour(reversed_df, edges_df)
    return joined_df.selectExpr("other AS node", "coalesce(least, node) AS other")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = _with_min_neighbour(edges_df, edges_df)
    return joined_df.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()
