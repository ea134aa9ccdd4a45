"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. Each component converges to a star centered
on its minimum node, in a number of iterations that grows with the logarithm of its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from hoistway.llm.frames import Materializer, with_group_aggregates


def connected_components(raw_edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the component's minimum node id. That node itself is omitted.

    ``raw_edges`` has two node id columns, in any order and possibly with duplicates. Each iteration is written
    with ``materialize``.
    """
    src, dst = raw_edges.columns
    edges = raw_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "other", F.min("other").alias("smallest")
    )
    return neighbors.filter("other > node").selectExpr(
        "other AS high", "least(node, smallest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of those neighbors."""
    smaller_neighbors = with_group_aggregates(
        edges, ["high"], "low", F.min("low").alias("smallest")
    )
    return smaller_neighbors.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
    )
    return not nodes.filter("smallest < node AND degree > 1").count()
