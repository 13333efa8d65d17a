"""Near-duplicate detection with MinHash LSH, verifying every match against the full shingle sets.

1. Each text gets a MinHash signature, split into bands. Texts with an identical band share a bucket.
2. Each bucket member is paired only with the bucket's smallest id. Pairs with too few matching
   signature values are dropped, and the rest are verified against their shingle sets.
3. ``stars`` computes the connected components of the resulting edges.
4. ``crowded_buckets`` runs an exact search on buckets that still span multiple components.

No step enumerates all pairs in a bucket, and only texts that need to be compared are shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize, union_by_name
from itemflow.llm.corpus import read_table
from itemflow.llm.crowded_buckets import (
    DOCUMENTS_PER_BLOCK,
    find_remaining_edges,
    unsettled,
)
from itemflow.llm.shingles import compute_minhashes, build_shingle_sets
from itemflow.llm.stars import find_star_components
from itemflow.llm.texts import (
    BATCH_BYTES,
    to_list_array,
    to_struct_array,
    split_by_weight,
    mix64,
    make_text_udf,
)
from itemflow.operators.keyed import lookup
from itemflow.operators.membership import prefilter_by_keys, semi_join, anti_join
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

_SKETCH_SCHEMA = "n_shingles BIGINT, buckets ARRAY<BIGINT>, signature ARRAY<TINYINT>"


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, a pair at exactly 80 percent is missed about 4 times in a million, and one
    at 90 percent less than once in a trillion. Pairs below ``percent`` never match.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 5
    block_documents: int = DOCUMENTS_PER_BLOCK

    @property
    def hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return math.floor(
            self.hashes * threshold
            - 5 * math.sqrt(self.hashes * threshold * (1 - threshold))
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, LSH bucket per band, and signature of one byte per MinHash value."""
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        minhashes = compute_minhashes(shingles, offsets, self.hashes).reshape(
            len(texts), self.bands, -1
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows_per_band):
            buckets = mix64(buckets + minhashes[:, :, row])
        indices = np.arange(len(texts) + 1)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            buckets=to_list_array(indices * self.bands, buckets.ravel().view(np.int64)),
            signature=to_list_array(
                indices * self.hashes, minhashes.ravel().astype(np.int8)
            ),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set."""
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        return to_list_array(offsets, shingles.view(np.int64))

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        is_match = (
            pc.equal(left_texts, right_texts).to_numpy(zero_copy_only=False).copy()
        )
        unequal_indices = np.flatnonzero(~is_match)
        sizes = pc.binary_length(left_texts).to_numpy()[unequal_indices]
        for start, end in split_by_weight(sizes, BATCH_BYTES):
            indices = unequal_indices[start:end]
            sides = (
                side.take(indices).cast(pa.large_string())
                for side in (left_texts, right_texts)
            )
            sets = (build_shingle_sets(side, self.shingle_words) for side in sides)
            for i, left, right in zip(
                indices,
                *(np.split(data, offsets[1:-1]) for data, offsets in sets),
                strict=True,
            ):
                intersection_size = len(np.intersect1d(left, right, assume_unique=True))
                is_match[i] = 100 * intersection_size >= self.percent * (
                    len(left) + len(right) - intersection_size
                )
        return pa.array(is_match)


def find_near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each row's ``n_shingles``, the smallest id in its connected component, and whether it has that id.

    Texts without words, including null and empty ones, match nothing; long texts are not truncated.
    Rows with the same id form one node. Rows with a null id match nothing and are kept. Other
    columns are ignored, and an empty input produces no rows.
    """
    sketches, components = _find_components(docs, minhash)
    labelled = _with_components(sketches.select("doc_id", "n_shingles"), components)
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id count as one document and are kept or dropped together.
    """
    _, components = _find_components(docs, minhash)
    return anti_join(docs, components.selectExpr("node AS doc_id"), ["doc_id"])


def _find_components(docs: DataFrame, minhash: MinHash) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = make_text_udf(minhash.sketch, _SKETCH_SCHEMA)(F.col("text"))
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    members = _find_shared_buckets(sketches)
    candidates = materialize(prefilter_by_keys(texts, members, ["doc_id"]))
    components = find_star_components(
        _verify_pairs(
            _find_candidate_pairs(members, sketches, minhash), candidates, minhash
        )
    )

    # Skip buckets of size two, whose only pair has already been checked.
    labelled = materialize(
        _with_components(
            members.filter("size > 2").select("bucket", "doc_id"), components
        )
    )
    unresolved = materialize(unsettled(labelled).drop("crowd"))
    if not unresolved.isEmpty():
        shingle_sets = _build_shingle_sets(
            semi_join(candidates, unresolved, ["doc_id"]), minhash
        )
        edges = materialize(
            find_remaining_edges(
                unresolved, shingle_sets, minhash.percent, minhash.block_documents
            )
        )
        if not edges.isEmpty():
            components = find_star_components(
                union_by_name(edges, components.toDF("one", "other"))
            )
    return sketches, components


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in each ``bucket`` that has multiple ids, with the bucket's ``size`` and ``first`` id."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    members = valid_sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("size"),
    )
    shared = materialize(buckets.filter("first != last").drop("last"))
    return materialize(
        lookup(
            prefilter_by_keys(members, shared, ["bucket"]),
            shared,
            ["bucket"],
            ["doc_id"],
            "inner",
        )
    )


def _find_candidate_pairs(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair each member with its bucket's ``first`` id, keeping pairs with enough matching signature values."""
    pairs = materialize(
        members.filter("doc_id != first")
        .selectExpr("doc_id AS one", "first AS other")
        .distinct()
    )
    match_count = F.expr(
        "size(array_remove(zip_with(of_one, of_other, (a, b) -> a = b), false))"
    )
    candidates = _join_pair_documents(pairs, sketches, "signature").filter(
        match_count >= minhash.least_agreement
    )
    return materialize(candidates.select("one", "other").distinct())


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    def are_linked(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return minhash.are_linked(left_texts, right_texts)

    is_match = F.arrow_udf(are_linked, "boolean").asNondeterministic()(
        "of_one", "of_other"
    )
    return (
        _join_pair_documents(pairs, texts, "text")
        .filter(is_match)
        .select("one", "other")
    )


def _join_pair_documents(pairs: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from both documents onto each pair. The ``first`` id of a large bucket is a hot key."""

    def get_side(key: str) -> DataFrame:
        return prefilter_by_keys(
            docs.selectExpr(f"doc_id AS {key}", f"{column} AS of_{key}"), pairs, [key]
        )

    return lookup(
        pairs.join(get_side("one"), "one"),
        get_side("other").distinct(),
        ["other"],
        ["one"],
        "inner",
        pairs,
    )


def _build_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``shingles`` of each id, with one row per ``variant`` of its text."""
    shingles = make_text_udf(minhash.shingles, "array<bigint>")(F.col("text")).alias(
        "shingles"
    )
    return materialize(
        texts.distinct().select("doc_id", F.xxhash64("text").alias("variant"), shingles)
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80 percent Jaccard threshold."""
    return find_near_duplicate_components(
        read_table(spark, data_dir), MinHash(shingle_words=4)
    )
