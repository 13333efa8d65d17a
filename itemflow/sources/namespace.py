"""Namespaces: directories of tables and checkpoints, registered in Spark SQL as databases."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from itemflow.filesystem import FileSystem
from itemflow.operators.membership import filter_position_sql
from itemflow.session import new_scratch_path
from itemflow.sources.keyed_table import DELETED_COLUMN, KeyedTable
from itemflow.sources.tables import BatchId, Table


class Namespace:
    """The tables of a single job or store, located under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = _validate_identifier(name)
        self.location = location.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Namespace":
        """Return a uniquely named namespace in the shared scratch directory, for a one-off run."""
        location = new_scratch_path(spark, prefix)
        return cls(spark, location.rpartition("/")[2], location)

    def create(self) -> None:
        """Create the database if it does not exist."""
        location = _quote_literal(self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}")

    def path(self, name: str) -> str:
        """Return the directory of the table ``name``."""
        return f"{self.location}/{_validate_identifier(name)}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint directory of the stream ``name``."""
        return f"{self.location}/checkpoints/{_validate_identifier(name)}"

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded versions across all tables."""
        paths = FileSystem(self.spark, self.location).matches(f"{self.location}/*")
        return [
            folder
            for path in paths
            for folder in Table(self.spark, path).superseded_folders()
        ]

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return the table ``name``, which is created on first write."""
        return Table(self.spark, self.path(name), schema)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> KeyedTable:
        """Return the keyed table ``name``, which is created on first write."""
        return KeyedTable(self.spark, self.path(name), schema, key, order)


class NamedTable(KeyedTable):
    """A keyed table that can be queried in SQL as ``<namespace>.<name>``.

    The constructor creates, if missing, the database, the table ``<name>_writes`` over the data files,
    and the view ``<name>`` with the ``shown`` columns of the current rows. Existing data is not modified.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
        shown: Sequence[str] | None = None,
    ):
        super().__init__(namespace.spark, namespace.path(name), schema, key, order)
        self.space = namespace
        self.name = name
        self.sql_name = f"{namespace.name}.{name}"
        self._writes = f"{self.sql_name}_writes"
        self._shown = shown or self.columns

        namespace.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._writes} ({self.schema.toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup true) LOCATION {self._current_location()}"
        )
        self._point_at_current_version()
        self._define_view(merging=self.head().has_changes)

    def companion(self, suffix: str, schema: StructType | None = None) -> Table:
        """Return the related table ``<name>_<suffix>``, such as a quarantine table."""
        return self.space.table(f"{self.name}_{suffix}", schema)

    def _commit(
        self,
        staging_dir: str,
        schema: StructType,
        batch: BatchId | None,
        properties: dict,
        replace: bool,
    ) -> None:
        had_changes = self.head().has_changes
        if not replace and not had_changes:
            # Switch the view to merge-on-read before the commit can expose duplicate keys.
            self._define_view(merging=True)
        super()._commit(staging_dir, schema, batch, properties, replace)
        self._point_at_current_version()
        if replace and had_changes:
            self._define_view(merging=False)

    def _point_at_current_version(self) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._writes} SET LOCATION {self._current_location()}"
        )

    def _define_view(self, merging: bool) -> None:
        source = f"({self._merged_rows()})" if merging else self._writes
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name} AS"
            f" SELECT {_format_column_list(self._shown)} FROM {source} WHERE {DELETED_COLUMN} IS NOT TRUE"
        )

    def _merged_rows(self) -> str:
        """Build SQL for the latest row per key. Only rows passing a bitmap filter of changed keys are shuffled."""
        word_index, bit_mask = filter_position_sql([f"`{name}`" for name in self.key])
        order_by = ", ".join([*(f"`{name}` DESC" for name in self.order), "_file DESC"])
        row_number = f"row_number() OVER (PARTITION BY {_format_column_list(self.key)} ORDER BY {order_by})"
        return rf"""
            WITH writes AS (SELECT *, _metadata.file_path AS _file FROM {self._writes}),
            changed AS (
                SELECT {word_index} AS _word, bit_or({bit_mask}) AS _bits FROM writes
                WHERE _file NOT RLIKE r'/version=(\d+)/commit=\1/[^/]+$' GROUP BY _word
            ),
            tested AS (
                SELECT /*+ BROADCAST(changed) */ *, coalesce(_bits, 0) & {bit_mask} != 0 AS _touched
                FROM writes LEFT JOIN changed ON {word_index} = _word
            )
            SELECT *, 1 AS _place FROM tested WHERE NOT _touched
            UNION ALL
            SELECT * FROM (SELECT *, {row_number} AS _place FROM tested WHERE _touched) WHERE _place = 1
        """

    def _current_location(self) -> str:
        version_dir = self._version_folder(self.head().version)
        self._files.make_folder(version_dir)
        return _quote_literal(self._files.qualified(version_dir))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is no name of letters, digits and underscores")
    return name


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
