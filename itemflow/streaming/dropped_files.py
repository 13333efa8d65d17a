"""Streaming ingestion of JSON item files from a landing directory.

The jobs read lines from ``sources.lines.stream_dropped_files`` or from a stream over a table of
such lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize
from itemflow.functions.amounts import is_expensive
from itemflow.operators.keyed import null_distinct_grouping_key, last_per_key
from itemflow.operators.records import decode_lines
from itemflow.schemas import (
    FILE_LINE_SCHEMA,
    ITEM_SCHEMA,
    LINE_ORDER_COLUMNS,
    LONG,
    select_fields,
    record,
)
from itemflow.session import get_shuffle_partitions
from itemflow.sources.exports import JsonExport
from itemflow.sources.inputs import (
    read_input,
    create_initial_serving_table,
    stream_input,
)
from itemflow.sources.keyed_table import KeyedStore
from itemflow.sources.lines import number_lines, stream_dropped_files
from itemflow.sources.namespace import Namespace
from itemflow.sources.row_writer import JsonLinesTarget, RowWriter
from itemflow.sources.stores import ServingTable
from itemflow.sources.tables import BatchId, Table
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule, run_batches, start, wait

NAME_AND_PRICE_SCHEMA = select_fields(ITEM_SCHEMA, "item_name", "price")


def upsert_names_and_prices(
    lines: DataFrame,
    serving: ServingTable,
    checkpoint: str,
    schedule: Schedule = UNTIL_DRAINED,
) -> bool:
    """Upsert the name and price from each item's latest line into the serving table.

    Other columns are left unchanged. The table tracks each row's source line position, so a
    late-arriving file cannot overwrite newer data. Lines without an id are quarantined.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if serving.has(batch_id):
            return
        changes = _get_latest_changes(
            _decode(batch_df),
            serving.companion("keyless_lines", FILE_LINE_SCHEMA),
            batch_id,
        )
        serving.write_valid(
            serving.completed(changes, unless_behind=LINE_ORDER_COLUMNS), batch_id
        )

    return run_batches(lines, process_batch, checkpoint, schedule)


def copy_via_export(
    source: KeyedStore, export_dir: str, target: KeyedStore, namespace: Namespace
) -> Table:
    """Export ``source`` to ``export_dir`` and stream the exported names and prices into ``target``."""
    return reload_export(
        JsonExport(namespace.spark, export_dir).replace(source.read()),
        target,
        namespace,
    )


def reload_export(
    export: JsonExport,
    target: KeyedStore,
    namespace: Namespace,
    schedule: Schedule = UNTIL_DRAINED,
) -> Table:
    """Upsert names and prices from unprocessed export files into a keyed table, one row per id per batch.

    Returns a table of ``lines_read`` per ``item_id`` and batch.
    """
    line_counts = namespace.table(
        "reloaded_lines", record(item_id=LONG, lines_read=LONG)
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        items = materialize(_decode(batch_df))
        changes = _get_latest_changes(
            items, namespace.table("keyless_lines", FILE_LINE_SCHEMA), batch_id
        )
        target.upsert(changes.drop(*LINE_ORDER_COLUMNS), batch_id)
        line_counts.append(
            items.groupBy("item_id").agg(F.count("*").alias("lines_read")), batch_id
        )

    run_batches(
        stream_dropped_files(namespace.spark, export.pattern),
        process_batch,
        namespace.checkpoint("reload"),
        schedule,
    )
    return line_counts


def write_names_and_prices(
    lines: DataFrame,
    writer: RowWriter,
    checkpoint: str,
    connections: int,
    schedule: Schedule = UNTIL_DRAINED,
) -> bool:
    """Send the name and price of each JSON object to ``writer``, using ``connections`` partitions.

    Lines are hash-partitioned by content, so a replayed batch produces identical partitions and the
    writer can skip those it has already written. Do not change ``connections`` across restarts.
    """
    json_objects = decode_lines(lines, *NAME_AND_PRICE_SCHEMA.names).filter("is_object")
    hashed = json_objects.select(
        *NAME_AND_PRICE_SCHEMA.names, F.xxhash64(*lines.columns).alias("line_hash")
    )
    partitioned = hashed.repartition(connections, "line_hash").drop("line_hash")
    return wait(
        start(partitioned.writeStream.foreach(writer), checkpoint, schedule), schedule
    )


def json_files_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table after upserting the names and prices from all input files."""
    serving = create_initial_serving_table(spark, data_dir)
    lines = stream_input(spark, data_dir, "file_lines")
    upsert_names_and_prices(lines, serving, serving.space.checkpoint("file_loader"))
    return serving.items()


def json_files_row_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the names and prices from all input files through a row writer and return its output."""
    namespace = Namespace.fresh(spark, "files")
    target = JsonLinesTarget(
        spark, namespace.path("names_and_prices"), NAME_AND_PRICE_SCHEMA
    )
    lines = stream_input(spark, data_dir, "file_lines")
    checkpoint = namespace.checkpoint("row_writer")
    write_names_and_prices(
        lines, target.writer(), checkpoint, get_shuffle_partitions(spark)
    )
    return target.read()


def export_reload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stale export, load it into a second keyed table, and return its rows with line counts."""
    serving = create_initial_serving_table(spark, data_dir)
    namespace = serving.space
    export_dir = serving.space.path("export")
    JsonExport(spark, export_dir).replace(serving.items())
    serving.upsert(read_input(spark, data_dir, "catalog_items").filter(is_expensive()))
    target = namespace.keyed_table(
        "reloaded",
        select_fields(ITEM_SCHEMA, "item_id", *NAME_AND_PRICE_SCHEMA.names),
        ["item_id"],
    )
    line_counts = copy_via_export(serving, export_dir, target, namespace).read()
    return target.read().join(
        line_counts.groupBy("item_id").agg(F.sum("lines_read").alias("lines_read")),
        "item_id",
    )


def _decode(lines: DataFrame) -> DataFrame:
    """Parse the id, name and price from each line, keeping the raw text only if the id is missing."""
    items = decode_lines(number_lines(lines), "item_id", *NAME_AND_PRICE_SCHEMA.names)
    return items.withColumn(
        "line_text", F.when(F.col("item_id").isNull(), F.col("line_text"))
    )


def _get_latest_changes(
    items: DataFrame, quarantine: Table, batch_id: BatchId
) -> DataFrame:
    """Return the latest line for each id and append lines without an id to ``quarantine``."""
    latest = materialize(
        last_per_key(
            items,
            null_distinct_grouping_key("item_id", LINE_ORDER_COLUMNS),
            LINE_ORDER_COLUMNS,
        )
    )
    quarantine.append(latest.filter("item_id IS NULL"), batch_id)
    return latest.filter("item_id IS NOT NULL").select(
        "item_id", *NAME_AND_PRICE_SCHEMA.names, *LINE_ORDER_COLUMNS
    )
