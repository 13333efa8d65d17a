"""Per-item message counts: exact for all items, or approximate in fixed space for heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import cached
from itemflow.operators.records import decode_messages
from itemflow.operators.sketches import merge_frequent_items
from itemflow.schemas import LONG, record
from itemflow.session import default_settings
from itemflow.sources.inputs import stream_input
from itemflow.sources.keyed_table import KeyedTable
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule, run_batches

# State holds a count for every item and never expires, so keep it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def count_messages(
    messages: DataFrame, namespace: Namespace, schedule: Schedule = UNTIL_DRAINED
) -> KeyedTable:
    """Maintain each item's message count, including redeliveries, in a keyed table.

    Each batch writes only the counts that changed. They are running totals, so the writes are
    idempotent.
    """
    counts = (
        _item_ids(messages).groupBy("item_id").agg(F.count("*").alias("message_count"))
    )
    counts_table = namespace.keyed_table("message_counts", counts.schema, ["item_id"])

    def upsert_counts(updated_counts: DataFrame, _: BatchId) -> None:
        counts_table.write_valid(updated_counts)

    with default_settings(namespace.spark, ROCKSDB_STATE_SETTINGS):
        run_batches(
            counts,
            upsert_counts,
            namespace.checkpoint("message_counts"),
            schedule,
            output_mode="update",
        )
    return counts_table


class HeavyHitters:
    """Tracks the most frequent items in a stream using a fixed number of ``counters``.

    Estimates never exceed the true count, and undercount by at most ``total_rows / counters``.
    """

    def __init__(self, namespace: Namespace, counters: int = 1000):
        self._space = namespace
        self._counters = counters
        self.summary = namespace.table(
            "hot_item_summary", record(item_id=LONG, count=LONG)
        )

    def watch(self, messages: DataFrame, schedule: Schedule = UNTIL_DRAINED) -> bool:
        """Merge each micro-batch of ``messages`` into the stored summary."""
        checkpoint = self._space.checkpoint("hot_items")
        return run_batches(_item_ids(messages), self._add, checkpoint, schedule)

    def report(self, share: float = 0.01) -> DataFrame:
        """Return all items with at least ``share`` of the rows; may include some just below it."""
        total_rows = self._total_rows()
        min_count = total_rows * (share - 1 / self._counters)
        return (
            self.summary.read()
            .filter(F.col("count") >= min_count)
            .toDF("item_id", "count_estimate")
            .withColumn("total_rows", F.lit(total_rows).cast("long"))
        )

    def _total_rows(self) -> int:
        return self.summary.properties().get("total_rows", 0)

    def _add(self, item_ids: DataFrame, batch_id: BatchId) -> None:
        if self.summary.has(batch_id):
            return
        with cached(item_ids.groupBy("item_id").count()) as counts:
            row_count = counts.agg(F.sum("count")).first()[0] or 0
            merged = merge_frequent_items(self.summary.read(), counts, self._counters)
        self.summary.replace(
            merged, batch_id, total_rows=self._total_rows() + row_count
        )


def message_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of topic messages per item, including redeliveries."""
    messages = stream_input(spark, data_dir, "topic_messages")
    return count_messages(messages, Namespace.fresh(spark, "counts")).read()


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items estimated to account for at least 1% of the topic's messages."""
    heavy_hitters = HeavyHitters(Namespace.fresh(spark, "counts"))
    heavy_hitters.watch(stream_input(spark, data_dir, "topic_messages"))
    return heavy_hitters.report()


def _item_ids(messages: DataFrame) -> DataFrame:
    return (
        decode_messages(messages, "item_id")
        .select("item_id")
        .filter("item_id IS NOT NULL")
    )
