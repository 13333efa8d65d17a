"""Hourly volume and price statistics by send time, either updated by late messages or finalized."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import collect_small, create_local_df, materialize, union_by_name
from itemflow.functions.amounts import is_expensive, is_finite
from itemflow.functions.times import hour_start, timestamp_literal
from itemflow.operators.keyed import lookup
from itemflow.operators.ordered import KeyedOrder, RunningAggregate
from itemflow.operators.records import decode_messages
from itemflow.schemas import (
    DOUBLE,
    FLOAT,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    TIMESTAMP_NTZ,
    record,
)
from itemflow.sources.inputs import read_input, stream_input
from itemflow.sources.keyed_table import KeyedTable
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId
from itemflow.sources.topic import EARLIEST, MAX_TOPIC_PARTITIONS
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule, run_ordered_batches
from itemflow.streaming.state import merge_partial_aggregates, run_deduplicated_stream

HOURLY_STATS_SCHEMA = record(
    hour_start=TIMESTAMP_NTZ,
    messages=LONG,
    over_500=LONG,
    min_price=FLOAT,
    max_price=FLOAT,
    mean_price=DOUBLE,
)
HOURLY_TOTALS_SCHEMA = record(HOURLY_STATS_SCHEMA, price_sum=DOUBLE, price_count=LONG)
_PARTITION_PROGRESS_SCHEMA = record(
    msg_partition=INT, last_offset=LONG, clock=TIMESTAMP_NTZ
)

# The function used for each column when merging partial aggregates of the same hour.
_MERGE_FUNCTIONS = {
    "messages": F.sum,
    "over_500": F.sum,
    "min_price": F.min,
    "max_price": F.max,
    "price_sum": F.sum,
    "price_count": F.sum,
}


def maintain_hourly_stats(
    messages: DataFrame, namespace: Namespace, schedule: Schedule = UNTIL_DRAINED
) -> KeyedTable:
    """Incrementally update hourly statistics. Late messages update their own hour, with no cutoff."""
    stats_table = namespace.keyed_table(
        "hourly_figures", HOURLY_TOTALS_SCHEMA, ["hour_start"]
    )

    def upsert_batch(prices: DataFrame, batch_id: BatchId) -> None:
        stats_table.write_valid(
            _with_mean(
                merge_partial_aggregates(
                    stats_table, _to_partial_aggregates(prices), _MERGE_FUNCTIONS
                )
            ),
            batch_id,
        )

    prices = decode_messages(messages, "price").select(
        *MESSAGE_ID_COLUMNS, "sent_at", "price"
    )
    run_deduplicated_stream(prices, upsert_batch, namespace, "hourly_figures", schedule)
    return stats_table


class HourlyWindowFinalizer:
    """Emits final statistics once per hourly window and routes late messages to a separate table.

    Each partition tracks an event-time ``clock``: the maximum send time seen so far, in offset order.
    A message is late if that clock was already at least ``grace`` past the end of its window. A window
    is finalized once the clocks of all ``partitions`` reach that point. Neither decision depends on
    batch boundaries, unlike with Spark's watermark, which also silently drops late rows.

    An idle partition therefore keeps all later windows open. With ``max_lag``, a partition stops
    blocking finalization once the latest clock is that far ahead of it at the end of a batch. Any
    messages it then sends for closed windows are late.
    """

    def __init__(
        self,
        namespace: Namespace,
        partitions: Iterable[int],
        grace: timedelta = timedelta(minutes=10),
        max_lag: timedelta = timedelta.max,
    ):
        self._space = namespace
        self._start = [
            (partition_id, EARLIEST, datetime.min.isoformat())
            for partition_id in partitions
        ]
        self._grace = grace
        self._max_lag = max_lag
        self.final_hours = namespace.table("final_hours", HOURLY_STATS_SCHEMA)
        self.open_hours = namespace.table("open_hours", HOURLY_TOTALS_SCHEMA)
        self.late_messages = namespace.table("late_messages", MESSAGE_SCHEMA)

    def run(self, messages: DataFrame, schedule: Schedule = UNTIL_DRAINED) -> bool:
        """Process an ordered stream. Windows still open when it ends carry over to the next run."""
        return run_ordered_batches(
            messages,
            "msg_offset",
            self._add,
            self._space.checkpoint("final_hours"),
            schedule,
        )

    def report(self) -> DataFrame:
        """Return each hour's statistics with an ``is_final`` flag and a ``late_messages`` count."""
        hourly_stats = union_by_name(
            self.final_hours.read().withColumn("is_final", F.lit(True)),
            self.open_hours.read().select(
                *HOURLY_STATS_SCHEMA.names, F.lit(False).alias("is_final")
            ),
        )
        late_by_hour = self.late_messages.read().groupBy(
            hour_start(F.col("sent_at")).alias("hour_start")
        )
        is_final = F.coalesce(
            "is_final",
            self._is_over(F.col("hour_start"), timestamp_literal(self._closed_at())),
        )
        report_df = hourly_stats.join(
            late_by_hour.agg(F.count("*").alias("late_messages")), "hour_start", "full"
        )
        return report_df.withColumn("is_final", is_final).fillna(
            0, ["messages", "over_500", "late_messages"]
        )

    def _add(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.open_hours.has(batch_id):
            return
        serialized_progress = self.open_hours.properties().get("progress", self._start)
        progress = {
            partition_id: (offset, datetime.fromisoformat(clock))
            for partition_id, offset, clock in serialized_progress
        }
        messages = self._mark_late(batch_df, progress)
        self.late_messages.append(messages.filter("is_late"), batch_id)

        batch_progress = messages.groupBy("msg_partition").agg(
            F.max("msg_offset"), F.max(F.greatest("clock", "sent_at"))
        )
        progress |= {
            partition_id: state
            for partition_id, *state in collect_small(
                batch_progress, MAX_TOPIC_PARTITIONS, "partitions"
            )
        }
        clocks = [clock for _, clock in progress.values()] or [datetime.min]
        closed_at = max(
            self._closed_at(),
            max(clocks) - min(max(clocks) - min(clocks), self._max_lag),
        )

        partial_aggregates = union_by_name(
            self.open_hours.read(),
            _to_partial_aggregates(
                decode_messages(messages.filter("NOT is_late"), "price")
            ),
        )
        agg_exprs = (
            merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()
        )
        hourly_stats = materialize(
            _with_mean(partial_aggregates.groupBy("hour_start").agg(*agg_exprs))
        )
        is_final = self._is_over(F.col("hour_start"), timestamp_literal(closed_at))
        self.final_hours.append(hourly_stats.filter(is_final), batch_id)
        serialized_progress = [
            (partition_id, offset, clock.isoformat())
            for partition_id, (offset, clock) in progress.items()
        ]
        self.open_hours.replace(
            hourly_stats.filter(~is_final),
            batch_id,
            progress=serialized_progress,
            closed_at=closed_at.isoformat(),
        )

    def _mark_late(
        self, batch_df: DataFrame, progress: dict[int, tuple[int, datetime]]
    ) -> DataFrame:
        """Return the new messages, deduplicated and flagged with ``is_late``."""
        progress_df = create_local_df(
            self._space.spark,
            [(partition_id, *state) for partition_id, state in progress.items()],
            _PARTITION_PROGRESS_SCHEMA,
        )
        joined_df = lookup(
            batch_df.distinct(),
            progress_df,
            ["msg_partition"],
            ["msg_offset"],
            keys_like=batch_df,
        )
        new_messages = materialize(
            joined_df.filter("last_offset IS NULL OR msg_offset > last_offset")
        )
        running_aggregates = {"earlier": RunningAggregate(F.max, F.col("sent_at"))}
        running_max_df = KeyedOrder(
            new_messages, ["msg_partition"], ["msg_offset"]
        ).running(new_messages, running_aggregates)
        # The clock of a partition not listed in ``partitions`` starts at the current finalization cutoff.
        clock = F.greatest("earlier", "clock", timestamp_literal(self._closed_at()))
        return materialize(
            running_max_df.withColumn(
                "is_late", self._is_over(hour_start(F.col("sent_at")), clock)
            )
        )

    def _closed_at(self) -> datetime:
        return datetime.fromisoformat(
            self.open_hours.properties().get("closed_at", datetime.min.isoformat())
        )

    def _is_over(self, window_start: Column, clock: Column) -> Column:
        return window_start + F.lit(timedelta(hours=1) + self._grace) <= clock


def topic_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for every hour in which messages were sent."""
    messages = stream_input(spark, data_dir, "topic_messages")
    stats_table = maintain_hourly_stats(messages, Namespace.fresh(spark, "hourly"))
    return stats_table.read().select(*HOURLY_STATS_SCHEMA.names)


def hourly_stats_with_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's statistics, finalization status and late message count."""
    partitions = (
        read_input(spark, data_dir, "topic_messages").select("msg_partition").distinct()
    )
    partition_ids = [
        partition_id
        for (partition_id,) in collect_small(
            partitions, MAX_TOPIC_PARTITIONS, "partitions"
        )
    ]
    job = HourlyWindowFinalizer(Namespace.fresh(spark, "hourly"), partition_ids)
    job.run(stream_input(spark, data_dir, "topic_messages", ordered=True))
    return job.report()


def _to_partial_aggregates(prices: DataFrame) -> DataFrame:
    """Convert each message to a single-message partial aggregate for its hour."""
    price = F.when(is_finite(F.col("price")), F.col("price"))
    return prices.select(
        hour_start(F.col("sent_at")).alias("hour_start"),
        F.lit(1).alias("messages"),
        F.when(is_expensive(), 1).otherwise(0).alias("over_500"),
        price.alias("min_price"),
        price.alias("max_price"),
        price.cast("double").alias("price_sum"),
        price.isNotNull().cast("int").alias("price_count"),
    )


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean_price", F.try_divide("price_sum", "price_count"))
