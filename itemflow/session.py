"""Helpers for the Spark session and the shared scratch directory used by jobs."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each micro-batch runs many small queries. These settings reduce the per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
}

BATCH_BYTES_SETTING = "spark.itemflow.batchBytes"
BATCH_BYTES_PER_TASK = 512 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName("itemflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Waits for all steps, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return how many bytes of backlog a stream reads per micro-batch."""
    return int(
        spark.conf.get(BATCH_BYTES_SETTING, None)
        or BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}_{uuid.uuid4().hex[:16]}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="itemflow-"))
    return sc.getCheckpointDir()
