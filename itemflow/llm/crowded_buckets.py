"""Exact similarity search in LSH buckets that still span components after one comparison per member.

Such buckets come from passages shared by many documents, and from loose clusters of near duplicates.
They can be very large, so their pairs are never enumerated:

1. Members with too many unique shingles cannot reach the similarity threshold and are filtered out.
   This takes linear time and empties the buckets caused by shared passages.
2. The remaining members are split into blocks of bounded size. A task compares two blocks with a matrix
   product and returns only edges that connect different components. Blocks from the same component
   are never compared, so a large cluster also takes linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.frames import materialize
from itemflow.llm.texts import from_list_array, offsets_to_segment_ids
from itemflow.operators.keyed import lookup
from itemflow.operators.membership import prefilter_by_keys
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

DOCUMENTS_PER_BLOCK = 256
SHINGLES_PER_DOCUMENT = 2048
COLUMNS_PER_BATCH = 4096


def unsettled(members: DataFrame) -> DataFrame:
    """Return the ``members`` of buckets that span components, with the bucket's minimum component as ``crowd``."""
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("crowd"), F.max("component").alias("last")
    )
    return lookup(
        members,
        buckets.filter("crowd != last").drop("last"),
        ["bucket"],
        ["doc_id"],
        "inner",
    )


def find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Return edges (``one``, ``other``) between components that connect all similar ``members`` of each bucket.

    ``members`` has ``bucket``, ``doc_id`` and ``component``; ``shingle_sets`` has their ``shingles``.
    """
    candidates = materialize(_filter_candidate_sets(shingle_sets, min_percent))
    candidate_members = materialize(
        members.join(candidates.select("doc_id"), "doc_id", "left_semi")
    )
    # A cluster's buckets overlap, so merge them by ``crowd`` to compare their members only once.
    grouped = (
        unsettled(candidate_members).select("crowd", "doc_id", "component").distinct()
    )
    grouped = materialize(grouped.join(candidates, "doc_id"))
    tiles = _assign_tiles(grouped, block_size).join(
        prefilter_by_keys(shingle_sets, grouped, ["doc_id"]), "doc_id"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, min_percent)

    return tiles.groupBy("crowd", "tile").applyInArrow(
        find_tile_edges, "one BIGINT, other BIGINT"
    )


def _filter_candidate_sets(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``doc_id`` and ``size`` for sets that share at least ``min_percent`` of their shingles with others."""
    shingles = shingle_sets.select(
        "doc_id", "variant", F.explode("shingles").alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("variant").alias("variant"),
    )
    unique_counts = (
        frequencies.filter("holders = 1")
        .groupBy("doc_id", "variant")
        .agg(F.count("*").alias("own"))
    )
    sizes = shingle_sets.select(
        "doc_id", "variant", F.size("shingles").cast("long").alias("size")
    )
    shared = F.col("size") - F.coalesce("own", F.lit(0))
    viable = sizes.join(unique_counts, ["doc_id", "variant"], "left").filter(
        100 * shared >= min_percent * F.col("size")
    )
    return viable.groupBy("doc_id").agg(F.sum("size").alias("size"))


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Return one row per member and ``tile``, a pair of blocks to compare within a ``crowd``.

    A component that fills at least one block gets its own ``side``. Smaller ones share a null ``side``.
    """
    block_fraction = (
        F.greatest(F.col("size") / SHINGLES_PER_DOCUMENT, F.lit(1)) / block_size
    )
    components = materialize(
        members.groupBy("crowd", "component")
        .agg(F.sum(block_fraction.cast("decimal(18, 9)")).alias("share"))
        .withColumn("side", F.when(F.col("share") >= 1, F.col("component")))
    )
    block_counts = components.groupBy("crowd", "side").agg(
        F.ceil(F.sum("share")).cast("long").alias("blocks")
    )
    sides_by_group = block_counts.groupBy("crowd").agg(
        F.collect_list(F.struct("side", "blocks")).alias("sides")
    )
    members_with_side = lookup(
        members, components, ["crowd", "component"], ["doc_id"], "inner"
    )
    member_side = F.filter("sides", lambda entry: entry.side.eqNullSafe(F.col("side")))[
        0
    ]
    return (
        lookup(
            members_with_side,
            sides_by_group,
            ["crowd"],
            ["doc_id"],
            "inner",
            keys_like=members,
        )
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), member_side.blocks))
        .select(
            "crowd",
            "doc_id",
            "component",
            F.struct("side", "block").alias("own"),
            "sides",
        )
        .select("*", F.inline("sides"))
        .filter("own.side IS NULL OR NOT own.side <=> side")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "crowd",
            "doc_id",
            "component",
            F.expr("sort_array(array(own, struct(side, block))) AS tile"),
        )
    )


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return a minimal set of edges connecting the components of a tile's similar shingle sets."""
    shingles, offsets = from_list_array(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    intersection_sizes = _compute_intersection_sizes(shingles, offsets)
    adjacency = 100 * intersection_sizes >= min_percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
    components = tile["component"].to_numpy().copy()
    edges = []
    for row, is_neighbor in enumerate(adjacency):
        source = components[row]
        targets = np.unique(components[is_neighbor & (components != source)])
        if len(targets):
            edges += [(source, target) for target in targets]
            components[np.isin(components, targets)] = source
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": sources, "other": targets})


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are exact."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = offsets_to_segment_ids(offsets)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    intersection_sizes = np.zeros((len(offsets) - 1,) * 2, np.int64)
    for start in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(intersection_sizes), columns[in_batch].max() - start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
