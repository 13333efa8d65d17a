"""Exact deduplication of a stream of documents, with state that never expires.

Texts are equal if they are identical after ASCII lowercasing. For each digest, the RocksDB state store
holds the id and locator (file and row) of the first occurrence, but not its text. When a digest is
seen again, the original text is fetched by its locator and compared byte for byte, so a hash
collision never causes a document to be treated as a duplicate.
"""

import hashlib
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.filesystem import FileSystem
from itemflow.frames import collect_small, materialize, union_by_name
from itemflow.llm.corpus import get_table_path, text_or_empty
from itemflow.llm.texts import make_text_udf
from itemflow.operators.keyed import lookup
from itemflow.operators.membership import prefilter_by_keys, anti_join
from itemflow.schemas import BINARY, BOOLEAN, LONG, STRING, record
from itemflow.session import default_settings, register_module_by_value
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId, file_stream_reader
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule, run_batches

register_module_by_value(__name__)

MAX_FILES = 5_000_000

LOCATOR_SCHEMA = record(file=STRING, row=LONG)
OCCURRENCE_SCHEMA = record(
    doc_id=LONG,
    digest=BINARY,
    locator=LOCATOR_SCHEMA,
    original=LOCATOR_SCHEMA,
    collided=BOOLEAN,
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def sha256(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


class StreamingDeduplicator:
    """Deduplicates the Parquet files that arrive at ``source_path``, keeping its state in ``namespace``.

    The files must stay in place because locators reference them. A restart reads only new files, and
    the result does not depend on how the files are batched.
    """

    def __init__(
        self,
        namespace: Namespace,
        source_path: str,
        digest: Callable[[bytes], bytes] = sha256,
    ):
        self.spark = namespace.spark
        self._space = namespace
        self._source = source_path.rstrip("/")
        self._schema = (
            self.spark.read.parquet(source_path).select("doc_id", "text").schema
        )
        self._sightings = namespace.table("sightings", OCCURRENCE_SCHEMA)

        def hash_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    digest(text.lower())
                    for text in texts.cast(pa.large_binary()).to_pylist()
                ],
                pa.binary(),
            )

        self._digest = make_text_udf(hash_texts, "binary")(F.col("text"))

    def run(self, schedule: Schedule = UNTIL_DRAINED) -> None:
        """Ingest new files in micro-batches of bounded size."""
        parent, _, name = self._source.rpartition("/")
        # The braces make the path a glob, which can match a single file; a plain path must be a directory.
        stream = (
            file_stream_reader(self.spark)
            .schema(self._schema)
            .parquet(f"{parent}/{{{name}}}")
        )
        # Each file also gets a state entry, so a batch can identify its input files.
        keys = "inline(array(struct(sum AS digest, NULL AS file), struct(NULL AS digest, locator.file AS file)))"
        # Spark partially aggregates within each task, so a heavily duplicated text is not a hot key.
        state_updates = (
            _select_with_locator(stream)
            .withColumn("sum", self._digest)
            .select(
                F.expr(keys),
                F.struct(F.current_timestamp().alias("at"), "locator", "doc_id").alias(
                    "first"
                ),
            )
            .groupBy("digest", "file")
            .agg(F.min("first").alias("first"), F.count("*").alias("seen"))
        )
        with default_settings(self.spark, ROCKSDB_STATE_CONF):
            run_batches(
                state_updates,
                self._record,
                self._space.checkpoint("digests"),
                schedule,
                "update",
            )

    def groups(self) -> DataFrame:
        """Return each ingested row with its group's ``keep_id`` and ``group_size``, and whether it is ``kept``.

        The row with the largest ``doc_id`` is kept. Null ids sort lowest, and only one row is kept among
        those with equal ids and texts. Null and empty texts form one group; long texts are compared in
        full. ``digest`` and ``locator`` are also returned; other source columns are ignored.
        Empty files produce no rows.
        """
        occurrences = self._sightings.read()
        duplicates = occurrences.filter("locator != original")
        group_members = prefilter_by_keys(
            occurrences, duplicates.select("original"), ["original"]
        )
        group_stats = group_members.groupBy("original").agg(
            F.max(F.struct("doc_id", "locator")).alias("last"),
            F.count("*").alias("group_size"),
        )
        canonical = F.coalesce("last", F.struct("doc_id", "locator"))
        return lookup(occurrences, group_stats, ["original"], ["locator"]).select(
            "doc_id",
            canonical.doc_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical.locator == F.col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _record(self, state_updates: DataFrame, batch: BatchId) -> None:
        """Store the ``original`` of each row in a batch, given the batch's state updates."""
        # Materialize even on a replayed batch, because computing the entries commits the state.
        entries = materialize(state_updates, self.spark)
        if self._sightings.has(batch):
            return
        digests = entries.filter("file IS NULL").select(
            "digest", "seen", "first.doc_id", "first.locator"
        )
        unique = digests.filter("seen = 1").withColumns(
            {"original": F.col("locator"), "collided": F.lit(False)}
        )
        checked = self._check_hits(
            digests.filter("seen > 1"),
            entries.filter("file IS NOT NULL").select("file"),
        )
        self._sightings.append(
            union_by_name(
                unique, checked.filter("NOT collided"), self._regroup(checked)
            ),
            batch,
        )

    def _check_hits(self, matches: DataFrame, new_files: DataFrame) -> DataFrame:
        """Flag hash collisions by comparing each new row that has a repeated digest with its first occurrence."""
        hashed = self._read(new_files).withColumn("digest", self._digest)
        new_rows = materialize(prefilter_by_keys(hashed, matches, ["digest"]))
        prior_matches = matches.join(
            new_files, matches.locator.file == new_files.file, "left_anti"
        )
        texts = union_by_name(
            new_rows.select("locator", "text"), self._fetch(prior_matches)
        )
        originals = matches.join(texts, "locator").selectExpr(
            "digest", "locator AS original", "text AS retained"
        )
        is_equal = (F.col("text") == F.col("retained")) | (
            _normalize_text("text") == _normalize_text("retained")
        )
        joined = lookup(new_rows, originals, ["digest"], ["locator"], "inner")
        return materialize(
            joined.withColumn("collided", ~is_equal).select(*OCCURRENCE_SCHEMA.names)
        )

    def _regroup(self, checked: DataFrame) -> DataFrame:
        """Resolve hash collisions by regrouping the affected rows on their full normalized text."""
        collisions = checked.filter("collided")
        if collisions.isEmpty():
            return collisions
        known = (
            self._sightings.read()
            .filter("collided AND locator = original")
            .join(collisions, "digest", "left_semi")
        )
        rows = union_by_name(
            known.withColumn("is_new", F.lit(False)),
            collisions.withColumn("is_new", F.lit(True)),
        )
        texts = materialize(
            rows.join(self._fetch(rows), "locator").withColumn(
                "text", _normalize_text("text")
            )
        )
        originals = texts.groupBy("text").agg(
            F.min(F.struct("is_new", "locator")).locator.alias("original")
        )
        return lookup(
            texts.filter("is_new").drop("original"), originals, ["text"], ["locator"]
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Return the texts at ``locators``, plus a few false positives, reading only the referenced files."""
        rows = self._read(locators.select("locator.file").distinct())
        return prefilter_by_keys(rows, locators, ["locator"]).select("locator", "text")

    def _read(self, files: DataFrame) -> DataFrame:
        paths = [
            _to_literal_path(file)
            for (file,) in collect_small(files, MAX_FILES, "files")
        ]
        return _select_with_locator(
            self.spark.read.schema(self._schema).parquet(*paths)
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the largest ``doc_id`` in each group of equal texts, preserving all columns.

    ``docs`` is first staged in the shared directory, so the stream can read it and locators can reference it.
    """
    namespace = Namespace.fresh(docs.sparkSession, "duplicates")
    staging_path = namespace.path("documents")
    # Rename the other columns by position to avoid name collisions.
    staged_columns = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    docs.toDF(*staged_columns).write.parquet(staging_path)
    FileSystem(namespace.spark, namespace.location).remove_on_exit(namespace.location)
    deduplicator = StreamingDeduplicator(namespace, staging_path)
    deduplicator.run()
    duplicates = materialize(deduplicator.groups().filter("NOT kept").select("locator"))
    staged_docs = namespace.spark.read.parquet(staging_path).withColumn(
        "locator", _build_locator()
    )
    return (
        anti_join(staged_docs, duplicates, ["locator"])
        .select(*staged_columns)
        .toDF(*docs.columns)
    )


def _select_with_locator(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        _build_locator().alias("locator"),
    )


def _build_locator() -> Column:
    return F.expr("struct(_metadata.file_path AS file, _metadata.row_index AS row)")


def _normalize_text(text_col: str) -> Column:
    return F.translate(text_col, ascii_uppercase, ascii_lowercase)


def _to_literal_path(uri: str) -> str:
    """Decode a file URI reported by a scan and escape glob characters, so Spark reads exactly that file."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents through the deduplicator and report, for each, which row of its group is kept."""
    deduplicator = StreamingDeduplicator(
        Namespace.fresh(spark, "duplicates"), get_table_path(data_dir, "documents")
    )
    deduplicator.run()
    return deduplicator.groups().select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
