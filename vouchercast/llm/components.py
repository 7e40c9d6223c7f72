"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.staging import join_summary, checkpoint_to_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``node``, ``other``) to ``root``, its component's minimum.

    Neighbourhoods are only aggregated to their minimum, so no task collects all edges of a
    high-degree node. The number of iterations is logarithmic in component size rather than
    proportional to its diameter.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = oriented_edges.where("node != other")
    while not _is_star_forest(edges):
        edges = checkpoint_to_table(_small_star(_large_star(edges)), "stars")
    roots = edges.selectExpr("explode(array(node, other)) AS node", "other AS root")
    return roots.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("other AS node", "node AS other"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_node = F.least(F.min("other"), F.col("node")).alias("least")
    return join_summary(edges, edges.groupBy("node").agg(min_node), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    relinked = _with_min_neighbour(edges).selectExpr(
        "explode(array(node, other)) AS node", "least AS other"
    )
    return relinked.where("node != other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    neighbours = neighbours.agg(
        F.min("other").alias("least"), F.max("other").alias("most")
    )
    return not neighbours.where("least < node AND most != least").count()
