"""Streaming state persisted across batches: processed offsets and running aggregates.

These jobs must not drop late messages, so a watermark can never evict their state. The state is
therefore stored in tables, which are small or read selectively, instead of the executors' state store.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.frames import cached, union_by_name
from itemflow.schemas import INT, LONG, record
from itemflow.sources.keyed_table import KeyedTable
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId
from itemflow.streaming.runner import UNTIL_DRAINED, BatchHandler, Schedule, run_batches

# Bitmap of processed offsets: each row covers a block of 64 consecutive offsets in a partition.
SEEN_OFFSETS_SCHEMA = record(msg_partition=INT, block=LONG, seen=LONG)
_BLOCK_KEYS = ["msg_partition", "block"]


def run_deduplicated_stream(
    messages: DataFrame,
    handler: BatchHandler,
    namespace: Namespace,
    name: str,
    schedule: Schedule = UNTIL_DRAINED,
) -> bool:
    """Run the stream ``name``, deduplicating messages within and across batches before calling ``handler``.

    Offsets are recorded only after the handler succeeds, so a retried batch gets the same
    messages as on its first attempt.
    """
    offsets_table = namespace.keyed_table(
        f"{name}_seen_offsets", SEEN_OFFSETS_SCHEMA, _BLOCK_KEYS
    )
    bitmap_columns = {
        "block": F.expr("msg_offset >> 6"),
        "bit": F.expr("shiftleft(1L, CAST(msg_offset & 63 AS INT))"),
    }

    def process_new_messages(batch_df: DataFrame, batch_id: BatchId) -> None:
        if offsets_table.has(batch_id):
            return
        with cached(batch_df.distinct()) as distinct_df:
            indexed_df = distinct_df.withColumns(bitmap_columns)
            stored_bitmaps = offsets_table.get(indexed_df)
            new_messages = indexed_df.join(stored_bitmaps, _BLOCK_KEYS, "left").filter(
                "coalesce(seen, 0) & bit = 0"
            )
            handler(new_messages.select(*batch_df.columns), batch_id)
            bitmaps = union_by_name(
                stored_bitmaps,
                indexed_df.select(*_BLOCK_KEYS, F.col("bit").alias("seen")),
            )
            offsets_table.write_valid(
                bitmaps.groupBy(*_BLOCK_KEYS).agg(F.bit_or("seen").alias("seen")),
                batch_id,
            )

    return run_batches(
        messages, process_new_messages, namespace.checkpoint(name), schedule
    )


def merge_partial_aggregates(
    totals: KeyedTable,
    partial_aggregates: DataFrame,
    merge_functions: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge a batch's ``partial_aggregates`` with ``totals`` and return only the affected rows."""
    merged_df = (
        union_by_name(
            totals.read(), partial_aggregates.withColumn("changed", F.lit(True))
        )
        .groupBy(*totals.key)
        .agg(
            *(
                merge_fn(name).alias(name)
                for name, merge_fn in {**merge_functions, "changed": F.max}.items()
            )
        )
    )
    return merged_df.filter("changed").drop("changed")
