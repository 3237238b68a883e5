"""Graph traversal in a logarithmic number of iterations. Each iteration is materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from cartwake.operators.columns import union_by_name
from cartwake.operators.skew import skew_join
from cartwake.session import materialize


def with_connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    `nodes` must be unique, and `edges` must have two columns.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and adjacency lists are never collected.
    """
    links = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(
            _apply_small_star(_apply_large_star(links)).distinct(), "links"
        )
    return nodes.join(links.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _apply_large_star(links: DataFrame) -> DataFrame:
    """Apply the large-star step: replace each edge's low endpoint with that node's minimum neighbour."""
    min_neighbours = _get_min_neighbours(links).toDF("low", "onward")
    return skew_join(links, min_neighbours, ["low"], spread_by=["high"]).selectExpr(
        "high", "coalesce(onward, low) AS low"
    )


def _apply_small_star(links: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        links, _get_min_neighbours(links), ["high"], spread_by=["low"], how="inner"
    )
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each `node` to its terminal `target` and the number of `hops` needed to reach it.

    `links` holds one (node, next node) row per node. Nodes whose path never terminates get a null target and null hops.

    Uses pointer jumping: each iteration doubles the distance covered by every unresolved path. Once an
    iteration resolves no nodes, all remaining nodes are in a cycle or lead into one.
    """
    unresolved = materialize(
        links.toDF("node", "target").selectExpr("*", "1L AS hops", "false AS ended"),
        "jumps",
    )
    resolved: list[DataFrame] = []
    unresolved_count = unresolved.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_jumps = union_by_name(unresolved, *resolved).toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        jumps = skew_join(
            unresolved, next_jumps, ["target"], spread_by=["node"]
        ).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        jumps = materialize(jumps, "jumps")
        resolved.append(jumps.filter("ended"))
        unresolved = jumps.filter("NOT ended")
        unresolved_count, previous_count = unresolved.count(), unresolved_count
    cyclic = unresolved.selectExpr(
        "node", "IF(ended, target, NULL) AS target", "IF(ended, hops, NULL) AS hops"
    )
    return union_by_name(cyclic, *resolved).select("node", "target", "hops")
