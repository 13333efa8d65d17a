"""Connected components by randomized contraction.

Each iteration merges every node into the minimum-hash node among itself and its neighbours. This
removes a constant fraction of the nodes regardless of their ids, so the number of iterations is
logarithmic even for a long path graph (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.frames import materialize
from itemflow.operators.keyed import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a representative of its ``component``.

    ``edges`` must have the BIGINT columns ``one`` and ``other``.
    """
    edges = _normalize_edges(edges)
    parent_maps: list[DataFrame] = []
    while not edges.isEmpty():
        parents = materialize(_choose_parents(edges, seed=len(parent_maps)))
        parent_maps.append(parents)
        for endpoint, opposite in (("one", "other"), ("other", "one")):
            joined = lookup(
                edges,
                parents.withColumnRenamed("node", endpoint),
                [endpoint],
                [opposite],
            )
            edges = joined.select(F.col("parent").alias(endpoint), opposite).distinct()
        edges = _normalize_edges(edges)

    labels = edges.toDF("node", "component")
    for parents in reversed(parent_maps):
        labelled = lookup(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"], ["node"]
        )
        component = F.coalesce("component", "parent").alias("component")
        labels = materialize(labelled.select("node", component))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter("one != other")
    return materialize(
        without_self_loops.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        ).distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    src_hash, dst_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("one", "other")
    )
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.when(src_hash < dst_hash, F.col("one"))
        .otherwise(F.col("other"))
        .alias("candidate"),
        F.least(src_hash, dst_hash).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("candidate", "rank").alias("parent"))
