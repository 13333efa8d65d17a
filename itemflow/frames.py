"""Helpers to materialize and cache DataFrames and move small tables between Python and Spark."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemflow.filesystem import FileSystem
from itemflow.session import default_settings, new_scratch_path

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Adaptive query execution (AQE) coalesces shuffle output up to this size into one partition anyway.
TINY_THRESHOLD_BYTES = 2**20

_materialized_folders: ContextVar[list[str] | None] = ContextVar(
    "materialized_folders", default=None
)


def materialize(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch directory and read the result back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size
    statistics. The output is deleted when the enclosing ``scratch_scope`` exits, or on application
    exit if there is none. Pass ``reader_session`` to read it back with a different session, since
    AQE is disabled in the micro-batch session of a stateful stream.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path)
    scratch_paths = _materialized_folders.get()
    if scratch_paths is None:
        FileSystem(spark, path).remove_on_exit(path)
    else:
        scratch_paths.append(path)
    return coalesce_if_tiny(
        (reader_session or spark).read.schema(rows.schema).parquet(path)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is the file size for file-backed data."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def is_tiny(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough that shuffle overhead would dominate processing."""
    return estimate_size_bytes(rows) <= min(
        TINY_THRESHOLD_BYTES, _get_broadcast_threshold(rows.sparkSession)
    )


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce tiny inputs, such as most live micro-batches, to one partition to avoid shuffles."""
    return rows.coalesce(1) if is_tiny(rows) else rows


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories created by ``materialize`` within the block."""
    scratch_paths: list[str] = []
    token = _materialized_folders.set(scratch_paths)
    try:
        yield
    finally:
        _materialized_folders.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove_folder(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Partitions are recomputed after executor loss."""
    # Without this setting, even a small result is cached with the full shuffle partition count.
    with default_settings(rows.sparkSession, {_COALESCE_CACHED_CONF: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of known size that Spark can scan without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as a rule list, raising ValueError if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return collected


def materialize_local(rows: DataFrame, max_rows: int) -> DataFrame:
    """Collect a small result into a local DataFrame to avoid recomputing it."""
    return create_local_df(
        rows.sparkSession, collect_small(rows, max_rows, "rows"), rows.schema
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
