"""Start ``foreachBatch`` streaming queries and shut them down gracefully."""

import json
import math
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from itemflow.filesystem import FileSystem
from itemflow.frames import estimate_size_bytes, materialize, scratch_scope
from itemflow.session import get_batch_bytes
from itemflow.sources.tables import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

# Size of the batch ID range reserved for each backlog that ``run_ordered_batches`` splits.
_BATCH_IDS_PER_BACKLOG = 2**32


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and stop conditions for a streaming query.

    A batch starts every ``interval`` seconds or, if unset, as soon as the previous one finishes. The
    query stops after ``run_seconds``, or when its input is drained unless ``follow`` is set.
    """

    interval: float | None = None
    run_seconds: float | None = None
    follow: bool = False


UNTIL_DRAINED = Schedule()


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    schedule: Schedule = UNTIL_DRAINED,
    output_mode: str = "append",
) -> bool:
    """Call ``handler`` on each batch of ``stream`` and return whether the input was drained."""
    return wait(
        start(batch_writer(stream, handler, output_mode), checkpoint, schedule),
        schedule,
    )


def run_ordered_batches(
    stream: DataFrame,
    order: str,
    handler: BatchHandler,
    checkpoint: str,
    schedule: Schedule = UNTIL_DRAINED,
) -> bool:
    """Like ``run_batches``, but process batches in order of the integer column ``order``.

    ``stream`` delivers its whole backlog, which is split into ranges of bounded size. Each range is a
    separate, already materialized batch. The boundaries are saved with the checkpoint, so a retry
    produces the same batches, and those already committed to a table are skipped.
    """

    def process_backlog(backlog_df: DataFrame, backlog_id: BatchId) -> None:
        backlog_df = materialize(backlog_df)
        boundaries = _get_or_create_batch_boundaries(
            backlog_df, order, f"{checkpoint}/cuts/{backlog_id.number}"
        )
        if boundaries:
            # Sort so that each range filter can skip the files of other ranges.
            backlog_df = materialize(backlog_df.orderBy(order))
        for index, (low, high) in enumerate(
            zip([None, *boundaries], [*boundaries, None], strict=True)
        ):
            batch_df = (
                backlog_df if low is None else backlog_df.filter(F.col(order) > low)
            )
            batch_df = (
                batch_df if high is None else batch_df.filter(F.col(order) <= high)
            )
            with scratch_scope(backlog_df.sparkSession):
                handler(
                    batch_df,
                    BatchId(
                        backlog_id.writer,
                        backlog_id.number * _BATCH_IDS_PER_BACKLOG + index,
                    ),
                )

    return run_batches(stream, process_backlog, checkpoint, schedule)


def batch_writer(
    stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` on each batch. A retried batch gets the same ``BatchId``.

    The batch ID includes the query ID stored in the checkpoint. A query with a new checkpoint restarts
    numbering at 0, and its batches must not be mistaken for ones already committed to a table.
    """

    def on_batch(batch_df: DataFrame, batch_no: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch_df, BatchId(query_id, batch_no))

    return stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)


def start(
    writer: DataStreamWriter, checkpoint: str, schedule: Schedule
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint."""
    if schedule.interval is None and not schedule.follow:
        writer = writer.trigger(availableNow=True)
    else:
        interval_ms = round(1000 * (schedule.interval or 0))
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    return writer.start(checkpointLocation=checkpoint)


def wait(query: StreamingQuery, schedule: Schedule) -> bool:
    """Wait for the query as scheduled, stop it, and return whether it finished before the timeout."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            query.awaitTermination if schedule.follow else query.processAllAvailable
        )
        try:
            future.result(timeout=schedule.run_seconds)
            return True
        except TimeoutError:
            _await_current_batch(query)
            return False
        finally:
            query.stop()


def _get_or_create_batch_boundaries(df: DataFrame, order: str, path: str) -> list[int]:
    fs = FileSystem(df.sparkSession, path)
    if fs.exists(path):
        return json.loads(fs.read_text(path))
    num_batches = math.ceil(estimate_size_bytes(df) / get_batch_bytes(df.sparkSession))
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        sorted(
            set(map(int, df.approxQuantile(order, probabilities, 0.1 / num_batches)))
        )
        if probabilities
        else []
    )
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs.create_text(temp_path, json.dumps(boundaries))
    fs.move(temp_path, path)
    return boundaries


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight batch to finish.

    Interrupting it would be safe, but a batch longer than the run's time limit would never complete.
    """

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_timestamp = get_last_progress_timestamp()
    while query.isActive and get_last_progress_timestamp() == initial_timestamp:
        if query.status["message"].startswith("Waiting"):
            break
        time.sleep(0.02)
    if error := query.exception():
        raise error
