"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.llm.staging import Store


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, pointing to a root with no outgoing edges."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, 1 AS leaving), (root AS id, 0 AS leaving)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("leaving").alias("leaving"), F.count("*").alias("links")
    )
    return degrees.where("leaving = 1 AND links > 1").count() == 0


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``input_edges`` is a materialized table of two bigint columns. In each iteration, a node's parent is its minimum
    neighbour with a lower id. The edge to the parent is redirected to the grandparent (pointer jumping), and all other
    edges to the parents of their endpoints. The edge count never grows, and a path of n nodes converges in about
    log2(n) iterations.
    """
    oriented_columns = ["greatest(a, b) AS node", "least(a, b) AS root"]
    edges = input_edges.toDF("a", "b").where("a != b").selectExpr(*oriented_columns)
    while not _is_star_forest(edges):
        # Materializing the parents forces a new shuffle, which lets AQE split a join skewed by a high-degree node.
        parents = store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges = store(
            edges.join(parents, "node")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .selectExpr(
                "IF(root = parent, node, parent) AS a",
                "coalesce(grandparent, root) AS b",
            )
            .where("a != b")
            .selectExpr(*oriented_columns)
            .distinct()
        )
    return edges
