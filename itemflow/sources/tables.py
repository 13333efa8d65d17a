"""Parquet tables with atomic commits and idempotent batch writes.

Each write is staged in a hidden directory and committed with a single rename to::

    <table>/version=<n>/commit=<k>/

``append`` adds a commit to the current version and ``replace`` starts a new version. Nothing is
overwritten or deleted, so a previously read DataFrame stays valid. A table supports one writer at
a time and requires a file system with atomic directory renames.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from itemflow.filesystem import FileSystem
from itemflow.frames import create_local_df
from itemflow.operators.records import conform_to_schema
from itemflow.session import get_batch_bytes, default_settings

COMMIT_PATTERN = "version=*/commit=*"


class BatchId(NamedTuple):
    """Idempotency key for a write. Each writer's batch numbers must increase monotonically."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata committed atomically with the data files of a write."""

    number: int = 0
    version: int = 1
    schema: dict | None = None
    last_batches: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def has_changes(self) -> bool:
        """Whether the version has appends after its first commit, whose number is ``version``."""
        return self.number > self.version


class Table:
    """A Parquet table at ``path``. If ``schema`` is omitted, the written data's schema is used."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)
        self._known = CommitMetadata()

    def head(self) -> CommitMetadata:
        """Return the latest commit; its number is 0 if the table has never been written.

        Once a commit is cached, later calls probe for the next one instead of listing them all.
        """
        head = self._known
        while commit_dir := self._later_commit(head):
            head = self._known = CommitMetadata(
                **json.loads(self._files.read_text(f"{commit_dir}/_commit.json"))
            )
        return head

    def is_written(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self.head().number > 0

    def properties(self) -> dict[str, Any]:
        """Return the latest committed value of each table property."""
        return self.head().properties

    def last_batch(self, writer: str) -> int | None:
        """Return the number of the last batch committed by ``writer``, if any."""
        return self.head().last_batches.get(writer)

    def has(self, batch_id: BatchId | None) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        last_committed = self.last_batch(batch_id.writer) if batch_id else None
        return last_committed is not None and last_committed >= batch_id.number

    def folders(self) -> list[str]:
        """Return the commit directories of the current version."""
        return self._folders(self.head())

    def superseded_folders(self) -> list[str]:
        """Return the directories of earlier versions, safe to delete once no job is reading them."""
        current_dir = self._files.qualified(self._version_folder(self.head().version))
        return [
            path
            for path in self._files.matches(f"{self.path}/version=*")
            if path < current_dir
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._read_commits(self.head(), slice(None))

    def stream(self, ordered: bool = False) -> DataFrame:
        """Stream the rows of all existing and future commits. Intended for append-only tables."""
        reader = file_stream_reader(self.spark, ordered).schema(
            self.schema or self.read().schema
        )
        return reader.parquet(f"{self.path}/{COMMIT_PATTERN}")

    def append(
        self, df: DataFrame, batch_id: BatchId | None = None, **properties: Any
    ) -> Self:
        """Append ``df``, unless ``batch_id`` has already been committed."""
        return self._write(df, batch_id, properties, replace=False)

    def replace(
        self, df: DataFrame, batch_id: BatchId | None = None, **properties: Any
    ) -> Self:
        """Replace the table contents with ``df``, unless ``batch_id`` has already been committed."""
        return self._write(df, batch_id, properties, replace=True)

    def clear(self, **properties: Any) -> None:
        """Start a new, empty version."""
        self._commit(self._staging_folder(), self.read().schema, None, properties, True)

    def load(self, df: DataFrame, **properties: Any) -> Self:
        """Initialize the table with ``df``. Does nothing if the table already has a commit."""
        return self if self.is_written() else self.replace(df, **properties)

    def _later_commit(self, last_known: CommitMetadata) -> str | None:
        if not last_known.number:
            return self._files.last_match(f"{self.path}/{COMMIT_PATTERN}")
        next_number = last_known.number + 1
        candidate_dirs = (
            self._commit_folder(version, next_number)
            for version in (last_known.version, next_number)
        )
        return next(filter(self._files.exists, candidate_dirs), None)

    def _read_commits(self, head: CommitMetadata, commit_slice: slice) -> DataFrame:
        if head.number:
            reader = self.spark.read.schema(
                self.schema or StructType.fromJson(head.schema)
            )
            return reader.parquet(*self._folders(head)[commit_slice])
        if self.schema is None:
            raise FileNotFoundError(
                f"{self.path} has neither rows nor a declared schema"
            )
        return create_local_df(self.spark, [], self.schema)

    def _write(
        self, df: DataFrame, batch_id: BatchId | None, properties: dict, replace: bool
    ) -> Self:
        if not self.has(batch_id):
            self._check(df)
            df = conform_to_schema(df, self.schema) if self.schema else df
            staging_dir = self._staging_folder()
            df.write.parquet(staging_dir)
            self._commit(staging_dir, df.schema, batch_id, properties, replace)
        return self

    def _check(self, df: DataFrame) -> None:
        """Validation hook: raise if ``df`` cannot be written. The base class accepts any input."""

    def _commit(
        self,
        staging_dir: str,
        schema: StructType,
        batch_id: BatchId | None,
        properties: dict,
        replace: bool,
    ) -> None:
        head = self.head()
        commit = CommitMetadata(
            number=head.number + 1,
            version=head.number + 1 if replace else head.version,
            schema=schema.jsonValue(),
            last_batches=head.last_batches
            | ({batch_id.writer: batch_id.number} if batch_id else {}),
            properties=head.properties | properties,
        )
        self._files.create_text(
            f"{staging_dir}/_commit.json", json.dumps(asdict(commit))
        )
        self._files.move(
            staging_dir, self._commit_folder(commit.version, commit.number)
        )

    def _staging_folder(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/version={version:010d}"

    def _commit_folder(self, version: int, number: int) -> str:
        return f"{self._version_folder(version)}/commit={number:010d}"

    def _folders(self, head: CommitMetadata) -> list[str]:
        commit_numbers = range(head.version, head.number + 1)
        return [self._commit_folder(head.version, number) for number in commit_numbers]


def file_stream_reader(spark: SparkSession, ordered: bool = False) -> DataStreamReader:
    """Return a stream reader that picks up files of any age in size-limited micro-batches.

    File order is not guaranteed, so an ``ordered`` reader delivers all pending files at once for
    ``streaming.runner.run_ordered_batches`` to split into ordered, size-limited batches.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if ordered
        else reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    )


def split_write(
    df: DataFrame,
    condition: Column,
    matching: Table,
    others: Table,
    batch_id: BatchId | None = None,
    replace: bool = False,
    **properties: Any,
) -> None:
    """Route ``df`` to two Parquet tables by ``condition`` in a single pass, without caching.

    Both tables must be on the same file system. To recover from a failure between the two commits,
    retry with the same ``batch_id``.
    """
    targets = {"matching": matching, "others": others}
    pending = {
        route: table for route, table in targets.items() if not table.has(batch_id)
    }
    if not pending:
        return
    schemas = {route: table.schema or df.schema for route, table in targets.items()}
    for table in pending.values():
        table._check(df)

    def project_column(name: str) -> Column:
        """Cast a column to its declared type, using null for rows whose target table lacks it."""
        routes = [route for route, schema in schemas.items() if name in schema.names]
        value = F.when(F.col("_route").isin(routes), F.col(name))
        return value.cast(schemas[routes[0]][name].dataType).alias(name)

    target_columns = {name for schema in schemas.values() for name in schema.names}
    staging_dir = matching._staging_folder()
    routed = df.withColumn("_route", F.when(condition, "matching").otherwise("others"))
    routed = routed.select(
        "_route",
        *(project_column(name) for name in df.columns if name in target_columns),
    )
    # Concurrent writers keep a file open per route, so Spark does not need to sort by route.
    with default_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
    ):
        routed.write.parquet(staging_dir, partitionBy="_route")
    for route, table in pending.items():
        table._commit(
            f"{staging_dir}/_route={route}",
            schemas[route],
            batch_id,
            properties,
            replace,
        )
    matching._files.remove_folder(staging_dir)
