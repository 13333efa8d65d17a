"""Tests for working data locations and Spark session helpers."""

from unittest.mock import MagicMock

import pytest

from itemflow.session import run_concurrently, default_settings, new_scratch_path
from itemflow.sources.databases import RelationalDatabase


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_storage(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "any")
    with pytest.raises(RuntimeError, match="spark.itemflow.jdbc.url"):
        RelationalDatabase.configured(session)


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.maxConcurrentOutputFileWriters",
    )
    with default_settings(spark, dict.fromkeys(conf_keys, "3")):
        assert [spark.conf.get(key) for key in conf_keys] == ["8", "3"]
    assert [spark.conf.get(key) for key in conf_keys] == ["8", "0"]


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
