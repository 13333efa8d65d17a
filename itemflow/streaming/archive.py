"""Streams that copy the topic: an archive of expensive items and a pass-through that records metrics."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from itemflow.filesystem import FileSystem
from itemflow.frames import collect_small, create_local_df, materialize, union_by_name
from itemflow.functions.amounts import is_expensive
from itemflow.functions.times import sent_day
from itemflow.operators.records import decode_messages
from itemflow.schemas import (
    BINARY,
    DATE,
    ITEM_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from itemflow.sources.inputs import stream_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId, Table
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule, run_batches

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = record(
    record(sent_day=DATE, sent_at=TIMESTAMP_NTZ, msg_key=STRING),
    ITEM_SCHEMA,
    sending=BINARY,
)
TAP_METRICS_SCHEMA = record(
    rows_seen=LONG, value_bytes=LONG, without_id=LONG, over_500=LONG
)

MAX_DAYS_PER_BATCH = 100_000


class MessageArchive:
    """A deduplicated archive of messages for expensive items, partitioned by day.

    Messages are identified by a SHA-256 digest of their key, timestamp and value, which also catches
    producer retries at a new offset. Each batch is deduplicated against the archive partitions for
    its own days. This avoids unbounded streaming state and makes batch replays idempotent.
    """

    def __init__(self, namespace: Namespace):
        self._space = namespace
        self.path = namespace.path("archive")
        self._files = FileSystem(namespace.spark, self.path)

    def fill(self, messages: DataFrame, schedule: Schedule = UNTIL_DRAINED) -> bool:
        """Archive the stream's messages for expensive items, skipping duplicates."""
        return run_batches(
            messages, self._append, self._space.checkpoint("archive"), schedule
        )

    def read(self, days: set[date] | None = None) -> DataFrame:
        """Return the archived rows for ``days``, or all rows if ``days`` is None."""
        spark = self._space.spark
        partition_dirs = [
            path for day, path in self._days().items() if days is None or day in days
        ]
        if not partition_dirs:
            return create_local_df(spark, [], ARCHIVE_SCHEMA)
        archived = (
            spark.read.schema(ARCHIVE_SCHEMA)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )
        return archived.select(*ARCHIVE_SCHEMA.names)

    def _days(self) -> dict[date, str]:
        partition_dirs = self._files.matches(f"{self.path}/sent_day=*")
        return {
            date.fromisoformat(path.rpartition("=")[2]): path for path in partition_dirs
        }

    def _append(self, messages: DataFrame, _: BatchId) -> None:
        header = F.to_json(F.array("msg_key", F.col("sent_at").cast("string"))).cast(
            "binary"
        )
        digest = F.unhex(F.sha2(F.concat(header, "msg_value"), 256))
        records = (
            decode_messages(
                messages.select("sent_at", "msg_key", "msg_value").distinct()
            )
            .filter(is_expensive())
            .withColumns({"sent_day": sent_day(), "sending": digest})
            .select(*ARCHIVE_SCHEMA.names)
        )
        if self._days():
            records = materialize(records)
            days = collect_small(
                records.select("sent_day").distinct(), MAX_DAYS_PER_BATCH, "days"
            )
            archived_digests = self.read({day for (day,) in days}).select("sending")
            duplicates = archived_digests.join(records, "sending", "left_semi")
            records = records.join(duplicates, "sending", "left_anti").select(
                *ARCHIVE_SCHEMA.names
            )
        self._add_files(records)

    def _add_files(self, records: DataFrame) -> None:
        """Write ``records`` to a staging directory, then move the files into the archive.

        Appending in place would also commit the completed tasks of a previously crashed attempt.
        """
        staging_dir = f"{self.path}_staging/{uuid.uuid4().hex}"
        records.hint("rebalance", "sent_day").write.parquet(
            staging_dir, partitionBy="sent_day"
        )
        for file_path in self._files.matches(f"{staging_dir}/sent_day=*/part-*"):
            _, partition_dir, file_name = file_path.rsplit("/", 2)
            self._files.move(file_path, f"{self.path}/{partition_dir}/{file_name}")
        self._files.remove_folder(staging_dir)


def tap(
    messages: DataFrame,
    target: Table,
    namespace: Namespace,
    schedule: Schedule = UNTIL_DRAINED,
) -> Table:
    """Copy a stream to ``target`` unchanged and return the table of per-batch metrics.

    Metrics are observed during the write, which avoids a second pass over the data.
    """
    metrics_table = namespace.table(
        "tap_figures", record(record(batch_no=LONG), TAP_METRICS_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        observation = Observation()
        observed_df = decode_messages(batch_df, "item_id", "price").observe(
            observation,
            F.count("*").alias("rows_seen"),
            F.coalesce(F.sum(F.length("msg_value")), F.lit(0)).alias("value_bytes"),
            F.count_if(F.col("item_id").isNull()).alias("without_id"),
            F.count_if(is_expensive()).alias("over_500"),
        )
        if target.has(batch_id):
            observed_df.write.save(format="noop", mode="append")
        else:
            target.append(observed_df.select(*batch_df.columns), batch_id)
        metrics = observation.get
        log.info("batch %d: %s", batch_id.number, metrics)
        row = (
            batch_id.number,
            *(metrics.get(name, 0) for name in TAP_METRICS_SCHEMA.names),
        )
        metrics_table.append(
            create_local_df(namespace.spark, [row], metrics_table.schema), batch_id
        )

    run_batches(messages, process_batch, namespace.checkpoint("tap"), schedule)
    return metrics_table


def expensive_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job over the whole topic and return the archived rows."""
    archive = MessageArchive(Namespace.fresh(spark, "archive"))
    archive.fill(stream_input(spark, data_dir, "topic_messages"))
    return archive.read().drop("sending")


def topic_tap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``tap`` metrics summed over the whole topic, plus the number of rows copied."""
    namespace = Namespace.fresh(spark, "tap")
    messages = stream_input(spark, data_dir, "topic_messages")
    target = namespace.table("passed_messages", messages.schema)
    metrics = tap(messages, target, namespace).read().drop("batch_no")
    combined = union_by_name(
        metrics, target.read().agg(F.count("*").alias("rows_passed"))
    )
    return combined.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in combined.columns)
    )
