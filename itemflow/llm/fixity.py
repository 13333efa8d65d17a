"""Audit the replicas of a WARC archive with Merkle trees.

Each replica is read once, in place, and hashed into a persisted tree. From the leaves up, its
levels are: records, small offset ranges, large offset ranges, files, groups of files, and the root.
Equal roots prove the archives are equal. Otherwise the audit descends only into branches that differ,
so its cost scales with the amount of corruption rather than the archive size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import create_local_df, materialize
from itemflow.llm.warc import SEGMENT_SCHEMA, scan_archive
from itemflow.operators.keyed import lookup
from itemflow.operators.membership import semi_join
from itemflow.schemas import BINARY, LONG, STRING, record
from itemflow.sources.tables import Table

SMALL_RANGE_BYTES = 2**16
RANGES_PER_LARGE_RANGE = 2**10
FILE_GROUPS = 2**10

NODE_SCHEMA = record(file=STRING, position=LONG, digest=BINARY)
FINDING_SCHEMA = record(
    file=STRING,
    offset=LONG,
    length=LONG,
    record_id=STRING,
    target_uri=STRING,
    finding=STRING,
)

# SQL expressions for the file and position of a node's parent, for each level below the root.
_PARENT_KEY_EXPRS = {
    "records": ("file", f"position DIV {SMALL_RANGE_BYTES}"),
    "small_ranges": ("file", f"position DIV {RANGES_PER_LARGE_RANGE}"),
    "large_ranges": ("file", "0L"),
    "files": ("''", f"crc32(file) % {FILE_GROUPS}"),
    "file_groups": ("''", "0L"),
}
LEVELS = [*_PARENT_KEY_EXPRS, "root"]


class MerkleTree:
    """Merkle tree of a replica snapshot, stored as one table per level under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schemas = dict.fromkeys(LEVELS, NODE_SCHEMA) | {
            "records": record(SEGMENT_SCHEMA, position=LONG)
        }
        self._levels = {
            level: Table(spark, f"{path}/{level}", schema)
            for level, schema in schemas.items()
        }

    def build(self, archive_path: str) -> "MerkleTree":
        """Hash the WARC files under ``archive_path``. An interrupted build resumes where it stopped."""
        self._levels["records"].load(
            scan_archive(self.spark, archive_path).withColumn(
                "position", F.col("offset")
            )
        )
        # A node's digest includes its children's locations, so it also detects changes in order and offset.
        child = F.concat_ws(" ", F.hex("digest"), "position", F.hex("file")).alias(
            "line"
        )
        children = F.sort_array(F.collect_list(F.struct("file", "position", child)))
        digest = F.unhex(F.sha2(F.array_join(children.line, "\n"), 256))
        for child_level, parent_level in zip(LEVELS, LEVELS[1:], strict=False):
            parents = (
                self.level(child_level)
                .groupBy(_parent_key(child_level))
                .agg(digest.alias("digest"))
            )
            self._levels[parent_level].load(parents.select("parent.*", "digest"))
        return self

    def level(self, name: str) -> DataFrame:
        """Return the nodes at level ``name``, one of ``LEVELS``."""
        return self._levels[name].read()

    def root(self) -> str | None:
        """Return the root digest, or None if the replica contains no bytes."""
        if not self._levels["root"].is_written():
            raise FileNotFoundError(
                f"the tree with the root {self._levels['root'].path} has not been built"
            )
        root_row = self.level("root").first()
        return root_row and root_row.digest.hex()


def locate_corruption(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Compare ``replica`` with ``trusted`` and return one ``finding`` per affected record or corrupt byte range.

    * ``altered``: the replica has different bytes at the record's offset.
    * ``moved``: the record is intact but at another offset in its file, e.g. after a deletion or insertion.
    * ``missing``: the record is absent, possibly along with its entire file.
    * ``extra``: the replica has bytes that correspond to no trusted record; the offset is the replica's.

    Identical replicas, including empty ones, produce no rows. Duplicate records are distinguished by offset.
    """
    if trusted.root() == replica.root():
        return create_local_df(trusted.spark, [], FINDING_SCHEMA)
    mismatches = create_local_df(trusted.spark, [("", 0, None)], NODE_SCHEMA)
    for level in reversed(LEVELS[1:-1]):
        expected, found = (
            _children(tree, level, mismatches) for tree in (trusted, replica)
        )
        joined = expected.join(
            found.withColumnRenamed("digest", "found"), ["file", "position"], "full"
        )
        mismatches = materialize(
            joined.filter("NOT digest <=> found").select("file", "position")
        )
    return _classify(
        *(_children(tree, "records", mismatches) for tree in (trusted, replica))
    )


def _parent_key(level: str) -> Column:
    file_expr, position_expr = _PARENT_KEY_EXPRS[level]
    return F.expr(f"struct({file_expr} AS file, {position_expr} AS position)").alias(
        "parent"
    )


def _children(tree: MerkleTree, level: str, parents: DataFrame) -> DataFrame:
    parent_keys = parents.select(F.struct("file", "position").alias("parent"))
    nodes = tree.level(level).select("*", _parent_key(level))
    return semi_join(nodes, parent_keys, ["parent"]).drop("parent")


def _classify(expected: DataFrame, found: DataFrame) -> DataFrame:
    def nest_record(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "file",
            "offset",
            F.struct("digest", "length", "record_id", "target_uri").alias(name),
        )

    def flag_moved(df: DataFrame, side: str, other: str) -> DataFrame:
        """Flag records on ``side`` whose digest appears at a different offset of the same file on ``other``."""
        digests = (
            mismatches.selectExpr(
                "file", f"{other}.digest", f"true AS {side}_elsewhere"
            )
            .dropna()
            .distinct()
        )
        probes = df.withColumn("digest", F.col(f"{side}.digest"))
        probe_keys = mismatches.select("file", f"{side}.digest")
        return lookup(
            probes, digests, ["file", "digest"], ["offset"], keys_like=probe_keys
        ).drop("digest")

    joined = nest_record(expected, "expected").join(
        nest_record(found, "found"), ["file", "offset"], "full"
    )
    mismatches = materialize(joined.filter("NOT expected.digest <=> found.digest"))
    is_unmatched = F.col("found").isNotNull() & F.col("found_elsewhere").isNull()
    finding_type = (
        F.when(F.col("expected_elsewhere"), "moved")
        .when(is_unmatched, "altered")
        .otherwise("missing")
    )
    finding = F.col("expected").withField("finding", finding_type)
    is_extra = is_unmatched & ~finding.finding.eqNullSafe("altered")
    extra_finding = F.when(
        is_extra, F.col("found").withField("finding", F.lit("extra"))
    )
    flagged = flag_moved(
        flag_moved(mismatches, "expected", "found"), "found", "expected"
    )
    return flagged.select(
        "file", "offset", F.inline(F.array_compact(F.array(finding, extra_finding)))
    ).drop("digest")
