"""A table with one row per key and upsert semantics."""

from collections.abc import Sequence
from typing import Any, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemflow.frames import coalesce_if_tiny, union_by_name
from itemflow.operators.keyed import last_per_key, lookup
from itemflow.operators.membership import split_by_keys, semi_join, anti_join
from itemflow.operators.records import conform_to_schema
from itemflow.schemas import BOOLEAN, LONG, STRING, record
from itemflow.sources.tables import BatchId, Table, split_write

# Tombstone flag: a row written with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"

# The number of writes between compaction checks, and the number after which compaction is forced.
COMPACTION_INTERVAL = 16
MAX_UNCOMPACTED_WRITES = 1024


class KeyedStore(Protocol):
    """The keyed table interface used by jobs, implemented by ``KeyedTable`` and external tables."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> Any:
        """Upsert the columns present in ``df`` by key."""


class KeyedTable(Table):
    """A merge-on-read table made up of a base snapshot and the changes appended since.

    Write cost is proportional to the data written. Reads shuffle only the changes and the base rows
    they affect; the rest of the base is scanned with predicate pushdown. The table is compacted once
    the changes are as large as the base.

    The current row for a key has the highest ``order`` values, so a late-arriving change cannot
    overwrite a newer one. On a tie, or without ``order``, the last write wins, and within a write the
    row that sorts last. Rows with a null key are quarantined in the ``refused`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, record(schema, **{DELETED_COLUMN: BOOLEAN}))
        self.columns = schema.names
        self.key = list(key)
        self.order = list(order)
        self.refused = Table(spark, f"{path}_refused", record(schema, reason=STRING))

    def read(self) -> DataFrame:
        base_df = self._base_rows()
        if not self.head().has_changes:
            return self._live(base_df)
        changes = self._changes()
        if not self.order:
            return self._live(
                union_by_name(
                    anti_join(base_df, changes, self.key), self._newest(changes)
                )
            )
        matched_df, unmatched_df = split_by_keys(base_df, changes, self.key)
        return self._live(
            union_by_name(
                unmatched_df, self._newest(union_by_name(matched_df, changes))
            )
        )

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys`` on the key columns it contains."""
        return self._live(self._last_writes(keys))

    def find(self, values: DataFrame) -> DataFrame:
        """Return the current rows that match one of the distinct ``values`` on all of its columns."""
        return lookup(
            self.read(), values, values.columns, self.key, "left_semi"
        ).select(*self.columns)

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        unless_behind: Sequence[str] = (),
        **properties: Any,
    ) -> Self:
        """Upsert ``df`` by key. Full rows need no table read unless ``unless_behind`` is set.

        Columns missing from ``df`` keep their stored values. A row that sorts before the stored row
        on the ``unless_behind`` columns is skipped as stale.
        """
        return self.append(self.completed(df, unless_behind), batch, **properties)

    def completed(self, df: DataFrame, unless_behind: Sequence[str] = ()) -> DataFrame:
        """Prepare rows for ``upsert``: fill missing columns from stored values and drop stale rows."""
        self._check(df)
        missing_columns = [name for name in self.columns if name not in df.columns]
        if not missing_columns and not unless_behind:
            return df

        def get_stored_value(name: str) -> Column:
            """Return the stored value of a column. For a deleted key, only ``order`` values are retained."""
            return F.expr(
                f"IF({name in self.order} OR _stored.{DELETED_COLUMN} IS NOT TRUE, _stored.`{name}`, NULL)"
            )

        stored_struct = F.struct(
            DELETED_COLUMN, *missing_columns, *unless_behind
        ).alias("_stored")
        df = df.join(
            self._last_writes(df).select(*self.key, stored_struct), self.key, "left"
        )
        if unless_behind:
            stored_sort_key = F.struct(
                *(get_stored_value(name).alias(name) for name in unless_behind)
            )
            df = df.filter(F.struct(*unless_behind) >= stored_sort_key)
        return df.withColumns(
            {name: get_stored_value(name) for name in missing_columns}
        ).drop("_stored")

    def write_valid(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        replace: bool = False,
        **properties: Any,
    ) -> Self:
        """Write full rows without validation. They must already be valid and unique by key."""
        return self._write(df, batch, properties, replace, valid=True)

    def restore(self, df: DataFrame) -> Self:
        """Like ``load``, but for a keyed table snapshot, which is written without validation."""
        return self if self.is_written() else self.write_valid(df, replace=True)

    def delete(self, keys: DataFrame, batch: BatchId | None = None) -> Self:
        """Delete the given keys by writing tombstones."""
        return self.upsert(
            keys.select(*self.key, F.lit(True).alias(DELETED_COLUMN)), batch
        )

    def compact(self) -> None:
        """Merge all changes into a new base snapshot.

        If ``order`` is set, tombstones are retained so late-arriving changes cannot restore deleted keys.
        """
        if self.head().has_changes:
            df = (
                self._newest(union_by_name(self._base_rows(), self._changes()))
                if self.order
                else self.read()
            )
            self.write_valid(df, replace=True, **self.properties())

    def _fault(self) -> Column:
        """Return the rejection reason for a row, or null if the row is valid."""
        return F.when(
            F.expr(" OR ".join(f"`{name}` IS NULL" for name in self.key)), "key_null"
        )

    def _write(
        self,
        df: DataFrame,
        batch: BatchId | None,
        properties: dict,
        replace: bool,
        valid: bool = False,
    ) -> Self:
        if valid:
            return super()._write(df, batch, properties, replace)
        self._check(df)
        validated_df = conform_to_schema(df, self.schema).withColumn(
            "reason", self._fault()
        )
        is_rejected = F.col("reason").isNotNull()
        tiebreakers = [
            name for name in self.schema.names if name not in self.key + self.order
        ]
        deduped_df = last_per_key(
            validated_df.filter(~is_rejected), self.key, self.order + tiebreakers
        )
        output_df = union_by_name(deduped_df, validated_df.filter(is_rejected))
        split_write(
            output_df, is_rejected, self.refused, self, batch, replace, **properties
        )
        return self

    def _base_rows(self) -> DataFrame:
        return self._read_commits(self.head(), slice(1))

    def _changes(self) -> DataFrame:
        head = self.head()
        reader = self.spark.read.schema(record(self.schema, commit=LONG))
        reader = reader.option("basePath", self._version_folder(head.version))
        return coalesce_if_tiny(reader.parquet(*self._folders(head)[1:]))

    def _last_writes(self, keys: DataFrame) -> DataFrame:
        """Like ``get``, but including tombstones."""
        join_keys = [name for name in self.key if name in keys.columns]
        if not self.head().has_changes:
            return semi_join(self._base_rows(), keys, join_keys)
        return self._newest(
            semi_join(
                union_by_name(self._base_rows(), self._changes()), keys, join_keys
            )
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, [*self.order, "commit"])

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(f"{DELETED_COLUMN} IS NOT TRUE").select(*self.columns)

    def _check(self, df: DataFrame) -> None:
        missing_columns = [name for name in self.key if name not in df.columns]
        if missing_columns:
            raise ValueError(
                f"the rows for {self.path} lack the key columns {missing_columns}"
            )

    def _commit(
        self,
        staging_dir: str,
        schema: StructType,
        batch: BatchId | None,
        properties: dict,
        replace: bool,
    ) -> None:
        super()._commit(staging_dir, schema, batch, properties, replace)
        if self._compaction_is_due():
            self.compact()

    def _compaction_is_due(self) -> bool:
        head = self.head()
        write_count = head.number - head.version
        if write_count == 0 or write_count % COMPACTION_INTERVAL:
            return False
        base_size = self._files.size(self._commit_folder(head.version, head.version))
        total_size = self._files.size(self._version_folder(head.version))
        return total_size >= 2 * base_size or write_count >= MAX_UNCOMPACTED_WRITES
