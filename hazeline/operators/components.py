"""Connected components of a graph given as a table of edges.

This follows the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hazeline.operators.joins import lookup_join
from hazeline.session import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges `(a, b)` to its `root`, the minimum node in its component.

    The output has no rows for the roots themselves.
    """
    oriented_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    checkpoint = IterationCheckpoint()
    current_edges = checkpoint.store(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint.store(_small_star(_large_star(current_edges)))
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _with_min_neighbour(adjacency: DataFrame) -> DataFrame:
    min_neighbours = adjacency.groupBy("node").agg(
        expr("least(node, min(other)) AS lowest")
    )
    return lookup_join(adjacency, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "lowest AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours = _with_min_neighbour(edges.toDF("node", "other"))
    new_edges = smaller_neighbours.selectExpr(
        "explode(array(node, other)) AS node", "lowest AS root"
    )
    return new_edges.filter("node <> root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = _symmetrize_edges(edges).groupBy("node").agg(count("*"), F.min("other"))
    return (
        degrees.toDF("node", "degree", "lowest")
        .filter("lowest < node AND degree > 1")
        .isEmpty()
    )
