"""Connected components by alternating large-star and small-star steps.

Each step rewires edges towards smaller nodes without increasing the edge count. After a logarithmic
number of steps in practice, every component is a star around its smallest node (Kiveris et al.,
"Connected components in MapReduce and beyond", SoCC 2014). Adjacency lists are never collected:
the minimum neighbour is aggregated and joined back, salting the centres of large stars to avoid skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.frames import materialize
from itemflow.operators.keyed import lookup


def find_star_components(edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, identified by its root (smallest) node.

    ``edges`` has the endpoint columns ``one`` and ``other``. Edges are undirected and may be duplicated.
    """
    directed = edges.filter("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = materialize(directed.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"], ["high"]).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _find_min_neighbours(edges), ["high"], ["low"], "inner")
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
