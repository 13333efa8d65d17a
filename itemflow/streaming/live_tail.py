"""A consumer that starts at the topic's latest offsets and reads only newly published messages."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itemflow.operators.serving import filter_expensive_versions
from itemflow.operators.writes import filter_by_kind
from itemflow.session import run_concurrently
from itemflow.sources.inputs import read_input, create_initial_catalog, stream_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.stores import ServingTable
from itemflow.sources.topic import Topic, TopicLog
from itemflow.streaming.consumer import RUN_SECONDS, write_versions
from itemflow.streaming.producer import run_producer
from itemflow.streaming.runner import Schedule, batch_writer, start, wait


def live_tail(
    topic: Topic,
    serving: ServingTable,
    checkpoint: str,
    run_seconds: float | None = RUN_SECONDS,
    meanwhile: Callable[[], object] = lambda: None,
) -> None:
    """Tail the topic for ``run_seconds`` and write expensive items to the serving table.

    ``meanwhile`` runs concurrently with the consumer, once its starting offsets are set. A later run
    with the same checkpoint resumes where this one stopped.
    """
    schedule = Schedule(run_seconds=run_seconds, follow=True)
    writer = batch_writer(
        filter_expensive_versions(topic.tail(checkpoint)),
        partial(write_versions, serving),
    )
    run_concurrently(
        serving.spark,
        partial(wait, start(writer, checkpoint, schedule), schedule),
        meanwhile,
    )


def live_tail_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the topic for 20 seconds while the producer processes upserts, and return the served items."""
    catalog = create_initial_catalog(spark, data_dir)
    serving = ServingTable(Namespace.fresh(spark, "serving"))
    topic = TopicLog(spark, catalog.space.path("topic"))
    topic.continue_after(read_input(spark, data_dir, "topic_messages"))
    upserts = filter_by_kind(
        stream_input(spark, data_dir, "item_requests", ordered=True), "upsert"
    )
    produce = partial(
        run_producer, upserts, catalog, topic, catalog.space.checkpoint("producer")
    )
    live_tail(topic, serving, serving.space.checkpoint("live_tail"), meanwhile=produce)
    return serving.items()
