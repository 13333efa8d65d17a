"""Sessionize edits by item name.

Spark's session windows either drop late rows or re-emit every session with each batch. Instead, each
batch is merged into the stored sessions for its item names and time ranges, and only changes are written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.frames import cached, union_by_name
from itemflow.functions.times import seconds_since_year_one
from itemflow.operators.keyed import lookup
from itemflow.operators.writes import filter_by_kind
from itemflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, record
from itemflow.sources.inputs import stream_input
from itemflow.sources.keyed_table import DELETED_COLUMN, KeyedTable
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId
from itemflow.streaming.runner import UNTIL_DRAINED, Schedule, run_batches

SESSION_SCHEMA = record(
    item_name=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    requests=LONG,
    last_price=DOUBLE,
    last_seq=LONG,
)


def sessionize_edits(
    requests: DataFrame,
    namespace: Namespace,
    gap_minutes: int = 30,
    schedule: Schedule = UNTIL_DRAINED,
) -> KeyedTable:
    """Maintain edit sessions for a request stream. Inactivity longer than ``gap_minutes`` ends a session.

    A late request may extend a session or merge two sessions.
    """
    sessions = namespace.keyed_table(
        "edit_sessions", SESSION_SCHEMA, ["item_name", "started_at"]
    )
    gap = timedelta(minutes=gap_minutes)

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(_build_partial_sessions(batch_df, gap)) as partial_sessions:
            time_bounds = partial_sessions.groupBy("item_name").agg(
                (F.min("started_at") - F.lit(gap)).alias("earliest"),
                (F.max("ended_at") + F.lit(gap)).alias("latest"),
            )
            stored_sessions = lookup(
                sessions.get(partial_sessions.select("item_name")),
                time_bounds,
                ["item_name"],
                ["started_at"],
                keys_like=partial_sessions,
            )
            candidate_sessions = stored_sessions.filter(
                "ended_at >= earliest AND started_at <= latest"
            ).select(*SESSION_SCHEMA.names)
            sessions.write_valid(
                _changes(candidate_sessions, partial_sessions, gap), batch_id
            )

    edits = filter_by_kind(requests, "upsert", "update").dropna(subset="item_name")
    edits = edits.select("item_name", "received_at", "seq", "price")
    run_batches(edits, merge_batch, namespace.checkpoint("edit_sessions"), schedule)
    return sessions


def item_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit sessions for all upsert and update requests."""
    requests = stream_input(spark, data_dir, "item_requests")
    return (
        sessionize_edits(requests, Namespace.fresh(spark, "sessions"))
        .read()
        .drop("last_seq")
    )


def _build_partial_sessions(edits: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate edits by item name and time bucket of length ``gap``.

    Edits in the same group always share a session, so even a hot key reduces to one row per bucket.
    """
    time_bucket = F.floor(
        seconds_since_year_one(F.col("received_at")) / gap.total_seconds()
    )
    partial_sessions = edits.groupBy("item_name", time_bucket).agg(
        F.min("received_at").alias("started_at"),
        F.count("*").alias("requests"),
        F.expr(
            "max(struct(received_at AS ended_at, seq AS last_seq, price AS last_price)) AS last"
        ),
    )
    return partial_sessions.select("item_name", "started_at", "requests", "last.*")


def _changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return upserts for sessions with new edits, and tombstones for stored sessions merged into them."""
    item_window = Window.partitionBy("item_name").orderBy("started_at", "is_new")
    session_expiry = F.max("ended_at").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    session_window = Window.partitionBy("item_name", "session_no")
    session_aggregates = {
        "requests": F.sum("requests").over(session_window),
        "last": F.max(F.struct("ended_at", "last_seq", "last_price")).over(
            session_window
        ),
        "changed": F.max("is_new").over(session_window),
    }
    return (
        union_by_name(
            stored_sessions.withColumn("is_new", F.lit(False)),
            partial_sessions.withColumn("is_new", F.lit(True)),
        )
        .withColumn(
            "opens", F.coalesce(F.col("started_at") > session_expiry, F.lit(True))
        )
        .withColumn("session_no", F.count_if("opens").over(item_window))
        .withColumns(session_aggregates)
        .filter("changed AND (opens OR NOT is_new)")
        .select(
            "item_name",
            "started_at",
            "requests",
            "last.*",
            (~F.col("opens")).alias(DELETED_COLUMN),
        )
    )
