"""Process text streams from any source with a ``line_text`` column, such as a socket, directory or table."""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import create_local_df
from itemflow.operators.records import parse_numbers, split_lines
from itemflow.sources.inputs import stream_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId, Table
from itemflow.streaming.runner import Schedule, run_batches

EVERY_TWO_SECONDS = Schedule(interval=2.0)
PREVIEW_ROWS = 5


def print_progress(text: str) -> None:
    """Print a progress message to stderr, keeping it separate from the results on stdout."""
    print(text, file=sys.stderr)


def sum_numbers(
    lines: DataFrame,
    namespace: Namespace,
    schedule: Schedule = EVERY_TWO_SECONDS,
    log_progress: Callable[[str], None] = print_progress,
) -> Table:
    """Maintain a running sum of the integers in ``lines``, storing and logging it after each batch."""
    total_df = parse_numbers(lines).agg(F.sum("number").alias("aggr_so_far"))
    sum_table = namespace.table("number_sum", total_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        (row,) = batch_df.collect()
        sum_table.replace(
            create_local_df(namespace.spark, [row], total_df.schema), batch_id
        )
        log_progress(f"batch {batch_id.number}: aggr_so_far = {row['aggr_so_far']}")

    run_batches(
        total_df,
        write_batch,
        namespace.checkpoint("number_sum"),
        schedule,
        output_mode="complete",
    )
    return sum_table.load(create_local_df(namespace.spark, [(None,)], total_df.schema))


def parse_item_lines(
    lines: DataFrame,
    namespace: Namespace,
    schedule: Schedule = EVERY_TWO_SECONDS,
    log_progress: Callable[[str], None] = print_progress,
) -> Table:
    """Store colon-separated lines as typed items, and log the first few rows of each batch."""
    items = split_lines(lines).drop("line_text")
    items_table = namespace.table("parsed_items", items.schema)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        items_table.append(batch_df, batch_id)
        for row in batch_df.take(PREVIEW_ROWS):
            log_progress(f"batch {batch_id.number}: {row.asDict()}")

    run_batches(items, write_batch, namespace.checkpoint("parsed_items"), schedule)
    return items_table


def number_stream_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final sum of the number stream."""
    lines = stream_input(spark, data_dir, "number_lines")
    return sum_numbers(lines, Namespace.fresh(spark, "lines")).read()


def colon_stream_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item parsed from each line of the colon-separated stream."""
    lines = stream_input(spark, data_dir, "colon_lines")
    return parse_item_lines(lines, Namespace.fresh(spark, "lines")).read()
