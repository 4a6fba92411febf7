"""Distributed connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and long paths halve at each step. A node's neighbours are only accessed through aggregations
and joins, which Spark can split across tasks for high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.workspace import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the (`left`, `right`) edges to the `smallest` node in its component, omitting self-mappings."""
    edges = pairs.selectExpr(
        "greatest(left, right) AS high", "least(left, right) AS low"
    ).filter("high != low")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("high AS node", "low AS smallest")


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
