"""Connected components by alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is polylogarithmic even for long chains, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.lookup import lookup_join
from shelfwatch.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label every ``node`` that has an edge with ``component``, the minimum reachable node id."""
    members = compute_root_edges(edges, src_col, dst_col).toDF("node", "component")
    self_labels = edges.select(
        F.explode(F.array(src_col, dst_col)).alias("node")
    ).withColumn("component", F.col("node"))
    return (
        members.unionByName(self_labels)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def compute_root_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Materialize an edge from each non-root node to its component's root (minimum node id).

    ``edges`` is read only once.
    """
    current_edges = materialize(
        edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two lower neighbours, or both a lower and a higher one."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) as (node, leads_down)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("leads_down").alias("down"), F.count("*").alias("all")
    )
    return degrees.filter("down > 0 and `all` > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    return (
        lookup_join(edges, _min_neighbours(edges), ["high"])
        .selectExpr("if(low = lowest, high, low) as high", "lowest as low")
        .distinct()
    )
