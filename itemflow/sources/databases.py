"""Connectors for external databases: relational databases over JDBC, and Cassandra."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemflow.filesystem import FileSystem
from itemflow.frames import materialize, scratch_scope
from itemflow.operators.keyed import last_per_key
from itemflow.session import is_local, new_scratch_path
from itemflow.sources.tables import BatchId

JDBC_URL_SETTING = "spark.itemflow.jdbc.url"
JDBC_BATCH_SIZE = 10_000
MAX_APPEND_ATTEMPTS = 3

_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"
_CHANGE_KINDS = ["insert", "update", "delete"]


class RelationalDatabase:
    """A database accessed through a JDBC ``url``, with ``options`` passed to Spark's JDBC source.

    Options include ``user``, ``password`` and ``driver``. ``connections`` limits concurrent tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self._options = {
            "url": url,
            "numPartitions": connections,
            "batchsize": JDBC_BATCH_SIZE,
            "fetchsize": JDBC_BATCH_SIZE,
            **(options or {}),
        }

    @classmethod
    def configured(cls, spark: SparkSession) -> "RelationalDatabase":
        """The database that the session names in ``spark.itemflow.jdbc.url``.

        Without the setting, a local session gets a new embedded Derby database. Only its own JVM
        can see that, so on a cluster the setting is required.
        """
        url = spark.conf.get(JDBC_URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {JDBC_URL_SETTING} to a database that all executors can reach"
            )
        scratch_dir = new_scratch_path(spark, "database")
        FileSystem(spark, scratch_dir).make_folder(scratch_dir)
        derby_home = urlparse(scratch_dir).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_home}/log"
        )
        return cls(spark, f"jdbc:derby:{derby_home}/data;create=true")

    def create(self, table: str, schema: StructType, key: str = "item_id") -> None:
        """Create ``table`` with primary key ``key`` if it does not exist."""
        dialect, jvm = self._dialect(), self.spark._jvm

        def build_column_ddl(name: str) -> str:
            spark_type = self.spark._jsparkSession.parseDataType(
                schema[name].dataType.json()
            )
            sql_type = (
                getattr(jvm, f"{_JDBC_PACKAGE}.JdbcUtils")
                .getJdbcType(spark_type, dialect)
                .databaseTypeDefinition()
            )
            return f"{dialect.quoteIdentifier(name)} {sql_type}{' NOT NULL PRIMARY KEY' if name == key else ''}"

        try:
            self._execute(table, dialect.getTableExistsQuery(table))
        except Py4JJavaError:
            self._execute(
                table,
                f"CREATE TABLE {table} ({', '.join(map(build_column_ddl, schema.names))})",
            )

    def append(self, table: str, df: DataFrame, key: str = "item_id") -> None:
        """Insert one row per ``key`` not yet in ``table``, creating it if needed. Null keys raise an error.

        Existing rows are never updated, so the append is idempotent. Each task is one transaction.
        A task that is retried after committing fails on the primary key constraint, and the append
        is then retried with the rows that are still missing.
        """
        if not df.filter(F.col(key).isNull()).isEmpty():
            raise ValueError(f"rows without {key} cannot be stored in {table}")
        self.create(table, df.schema, key)
        for attempts_left in reversed(range(MAX_APPEND_ATTEMPTS)):
            with scratch_scope(self.spark):
                deduped_df = last_per_key(df, [key], df.columns)
                missing_df = materialize(
                    deduped_df.join(self.scan(table, key).select(key), key, "left_anti")
                )
                try:
                    return missing_df.write.save(
                        format="jdbc", mode="append", dbtable=table, **self._options
                    )
                except Py4JJavaError:
                    if not attempts_left:
                        raise

    def apply_changes(
        self, table: str, changes: DataFrame, key: str = "item_id"
    ) -> None:
        """Atomically apply full-row changes whose ``change_kind`` is 'insert', 'update' or 'delete'.

        Spark writes the changes to a staging table in parallel, then a single transaction applies them.
        """
        quote = self._dialect().quoteIdentifier
        quoted_columns = [
            quote(name) for name in changes.columns if name != "change_kind"
        ]
        staging_table = f"staged_{uuid.uuid4().hex}"
        quoted_key = quote(key)

        def select_staged(kind: str, columns: str = quoted_key) -> str:
            return f"SELECT {columns} FROM {staging_table} WHERE {quote('change_kind')} = {_CHANGE_KINDS.index(kind) + 1}"

        set_clause = ", ".join(
            f"{name} = (SELECT s.{name} FROM {staging_table} s WHERE s.{quoted_key} = {table}.{quoted_key})"
            for name in quoted_columns
            if name != quoted_key
        )
        # Encode change_kind as an integer: some databases cannot compare the type used for Spark strings.
        encoded_df = changes.withColumn(
            "change_kind", F.array_position(F.lit(_CHANGE_KINDS), F.col("change_kind"))
        )
        self.create(staging_table, encoded_df.schema, key)
        try:
            self.append(staging_table, encoded_df, key)
            self._execute(
                table,
                f"DELETE FROM {table} WHERE {quoted_key} IN ({select_staged('delete')})",
                f"UPDATE {table} SET {set_clause} WHERE {quoted_key} IN ({select_staged('update')})",
                f"INSERT INTO {table} ({', '.join(quoted_columns)}) {select_staged('insert', ', '.join(quoted_columns))}",
            )
        finally:
            self._execute(staging_table, f"DROP TABLE {staging_table}")

    def scan(self, table: str, partition_column: str = "item_id") -> DataFrame:
        """Read the full table in parallel, range-partitioned on the integer ``partition_column``.

        The first and last ranges are unbounded and one of them includes nulls, so no rows are missed.
        """
        quoted_column = self._dialect().quoteIdentifier(partition_column)
        bounds_query = f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}"
        low, high = self.query(bounds_query).first()
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": low or 0,
            "upperBound": high or 0,
        }
        return self.spark.read.load(
            format="jdbc", dbtable=table, **partition_options, **self._options
        )

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.load(format="jdbc", query=statement, **self._options)

    def _execute(self, table: str, *statements: str) -> None:
        """Run statements on ``table`` in one transaction."""
        jvm = self.spark._jvm
        options = {"dbtable": table, **self._options}
        scala_options = jvm.PythonUtils.toScalaMap(
            {name: str(value) for name, value in options.items()}
        )
        connection = (
            self._dialect()
            .createConnectionFactory(
                getattr(jvm, f"{_JDBC_PACKAGE}.JDBCOptions")(scala_options)
            )
            .apply(-1)
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _dialect(self):
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url)


class CassandraTable:
    """A Cassandra table, where appends are upserts by primary key.

    Requires the Cassandra connector on the classpath, configured as the Spark catalog ``catalog``.
    """

    def __init__(self, spark: SparkSession, catalog: str, keyspace: str, name: str):
        self.spark = spark
        self.keyspace = f"{catalog}.{keyspace}"
        self.sql_name = f"{self.keyspace}.{name}"

    def create(
        self, schema: StructType, key: Sequence[str], replication_factor: int = 1
    ) -> None:
        """Create the keyspace and the table if they do not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.keyspace}"
            f" WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '{replication_factor}')"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({schema.toDDL()})"
            f" USING cassandra PARTITIONED BY ({', '.join(key)})"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.sql_name)

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert ``df``, one row per key. The write is idempotent, so ``batch`` is not recorded."""
        df.writeTo(self.sql_name).append()
