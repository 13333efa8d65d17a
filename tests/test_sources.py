"""Tests for topic, file and database sources and the request generator."""

import math
import re
import time

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from itemflow.frames import create_local_df
from itemflow.operators.records import decode_messages, encode_messages
from itemflow.plans.topic_upkeep import catalog_topic_publish
from itemflow.schemas import ITEM_SCHEMA, ITEM_FIELDS, LONG, record
from itemflow.sources.databases import RelationalDatabase
from itemflow.sources.generator import generate_requests
from itemflow.sources.inputs import read_input
from itemflow.sources.lines import read_dropped_files
from tests.support import assert_same_rows, float32, make_item, physical_plan


def versions(spark, prices_by_seq):
    rows = [(*make_item(1, price=price), seq) for seq, price in prices_by_seq.items()]
    return encode_messages(
        create_local_df(spark, rows, record(ITEM_SCHEMA, seq=LONG)), "seq"
    )


def test_published_catalog_round_trips(spark, odd_data):
    published_df = catalog_topic_publish(spark, odd_data)
    catalog_df = read_input(spark, odd_data, "catalog_items")
    expected_df = catalog_df.withColumn("key", F.col("item_id").cast("string"))
    assert_same_rows(
        published_df.select(*ITEM_FIELDS, "msg_key"), expected_df.collect()
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "large.json": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "a b+é%.json": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert_same_rows(
        read_dropped_files(session, f"{tmp_path}/*.json").drop("landed_at"),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_jdbc_scan_is_parallel_and_pushes_down_filters(spark):
    rows = [make_item(n * 2**33, price=float(n)) for n in range(-20, 20)]
    database = RelationalDatabase.configured(spark)
    database.append("stock", create_local_df(spark, rows, ITEM_SCHEMA))
    stock_df = database.scan("stock")
    assert_same_rows(stock_df, rows)
    assert stock_df.select(F.spark_partition_id()).distinct().count() == 8
    assert "GreaterThan(price" in physical_plan(stock_df.filter("price > 5"))


def test_jdbc_append_is_idempotent_and_enforces_primary_key(spark):
    database = RelationalDatabase.configured(spark)
    database.append(
        "stock", create_local_df(spark, [make_item(1), make_item(1)], ITEM_SCHEMA)
    )
    database.append(
        "stock",
        create_local_df(spark, [make_item(1, "other"), make_item(2)], ITEM_SCHEMA),
    )
    with pytest.raises(ValueError, match="without item_id"):
        database.append("stock", create_local_df(spark, [make_item(None)], ITEM_SCHEMA))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        create_local_df(spark, [make_item(2)], ITEM_SCHEMA).write.jdbc(
            database.url, "stock", "append"
        )
    assert_same_rows(database.scan("stock"), [make_item(1), make_item(2)])


def test_different_seeds_generate_different_requests(spark):
    assert (
        generate_requests(spark, 50, seed=1)
        .intersect(generate_requests(spark, 50, seed=2))
        .isEmpty()
    )
