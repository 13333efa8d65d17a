"""Match upsert requests to the messages they should produce.

A stream-stream join would need a watermark, which drops late rows, and would pair every request for
a hot key with each of its messages. Instead, both streams are unioned into one query, and each batch
is matched against events that earlier batches stored for the same time range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import union_by_name
from itemflow.functions.times import micros_between, timestamp_literal
from itemflow.operators.keyed import lookup
from itemflow.operators.ordered import as_of_join
from itemflow.operators.records import decode_messages
from itemflow.operators.writes import filter_by_kind
from itemflow.schemas import FLOAT, LONG, STRING, TIMESTAMP_NTZ, record
from itemflow.sources.inputs import stream_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule, run_batches

# An event is either a request (``seq`` is set) or a message (``seq`` is null).
EVENT_SCHEMA = record(item_name=STRING, price=FLOAT, at=TIMESTAMP_NTZ, seq=LONG)
_JOIN_KEYS = ["item_name", "price"]


class PublishAudit:
    """Tracks the delay from each request to the next message with its name and price, up to ``max_delay``."""

    def __init__(
        self, namespace: Namespace, max_delay: timedelta = timedelta(minutes=10)
    ):
        self._space = namespace
        self._limit = max_delay
        self._events = namespace.table("audited_events", EVENT_SCHEMA)
        # The largest ``spare_micros`` is the shortest delay, so a late message can only improve a match.
        match_schema = record(seq=LONG, spare_micros=LONG)
        self._matches = namespace.keyed_table(
            "matches", match_schema, ["seq"], order=["spare_micros"]
        )

    def run(
        self,
        requests: DataFrame,
        messages: DataFrame,
        schedule: Schedule = UNTIL_DRAINED,
    ) -> bool:
        """Audit a stream of upsert requests against the topic's message stream."""
        request_events = requests.selectExpr(
            "item_name", "float(price) AS price", "received_at AS at", "seq"
        )
        message_events = decode_messages(messages, *_JOIN_KEYS).select(
            *_JOIN_KEYS, F.col("sent_at").alias("at")
        )
        events = union_by_name(
            request_events,
            message_events.filter("item_name IS NOT NULL AND price IS NOT NULL"),
        )
        return run_batches(
            events, self._match, self._space.checkpoint("publish_audit"), schedule
        )

    def delays(self) -> DataFrame:
        """Return the ``published`` flag and ``delay_micros`` for every request processed so far."""
        spare_micros = F.col("spare_micros")
        return self._matches.read().select(
            "seq",
            spare_micros.isNotNull().alias("published"),
            (self._limit_micros() - spare_micros).alias("delay_micros"),
        )

    def _match(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self._matches.has(batch_id):
            return
        events = self._affected_events(
            self._events.append(batch_df, batch_id).folders()
        )
        matched_df = as_of_join(
            events.filter("seq IS NOT NULL"),
            events.filter("seq IS NULL"),
            key=_JOIN_KEYS,
            time="at",
            value=F.col("at"),
            forward=True,
        )
        spare_micros = self._limit_micros() - micros_between(
            F.col("at"), F.col("matched")
        )
        self._matches.write_valid(
            matched_df.withColumn(
                "spare_micros", F.when(spare_micros >= 0, spare_micros)
            ),
            batch_id,
        )

    def _affected_events(self, batch_dirs: list[str]) -> DataFrame:
        """Return the latest batch's events, plus stored events with the same join keys near its time range."""
        reader = self._space.spark.read.schema(EVENT_SCHEMA)
        new_events = reader.parquet(batch_dirs[-1])
        if len(batch_dirs) == 1:
            return new_events
        min_time, max_time = new_events.agg(F.min("at"), F.max("at")).first()
        if min_time is None:
            return new_events
        time_range = timestamp_literal(min_time - self._limit), timestamp_literal(
            max_time + self._limit
        )
        candidate_events = reader.parquet(*batch_dirs[:-1]).filter(
            F.col("at").between(*time_range)
        )
        keys = new_events.select(*_JOIN_KEYS).distinct()
        related_events = lookup(
            candidate_events.select("*", "_metadata.row_index"),
            keys,
            _JOIN_KEYS,
            ["row_index"],
            "left_semi",
        )
        return union_by_name(new_events, related_events.drop("row_index"))

    def _limit_micros(self) -> int:
        return self._limit // timedelta(microseconds=1)


def publish_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publish status and delay of each upsert request."""
    audit = PublishAudit(Namespace.fresh(spark, "audit"))
    upserts = filter_by_kind(stream_input(spark, data_dir, "item_requests"), "upsert")
    audit.run(upserts, stream_input(spark, data_dir, "topic_messages"))
    return audit.delays()
