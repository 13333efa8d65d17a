"""Tests for atomic and idempotent writes, keyed tables, and SQL access to the stores."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from itemflow.frames import collect_small, create_local_df, materialize, scratch_scope
from itemflow.plans.serving import backfill, export_table, repair, upsert_batch
from itemflow.schemas import ITEM_SCHEMA, LONG, MESSAGE_SCHEMA, STRING, record
from itemflow.session import default_settings, new_scratch_path
from itemflow.sources.keyed_table import COMPACTION_INTERVAL
from itemflow.sources.lines import read_dropped_files
from itemflow.sources.namespace import Namespace
from itemflow.sources.stores import Catalog, ServingTable
from itemflow.sources.tables import BatchId, split_write
from tests.support import (
    CrashInjector,
    assert_same_rows,
    make_item,
    message,
    physical_plan,
    retry_until_success,
)

VERSIONED_SCHEMA = record(key=LONG, version=LONG, text=STRING)


def count_shuffled_rows(plan):
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_row_count = shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    return node_row_count + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_batches_are_deduplicated_per_writer(spark, space):
    table = space.table("numbers")
    for i, batch_id in enumerate(
        [BatchId("a", 0), BatchId("a", 1), BatchId("a", 0), BatchId("b", 0)]
    ):
        table.append(spark.range(i, i + 1), batch_id)
    assert_same_rows(space.table("numbers").read(), [(0,), (1,), (3,)])


def test_failed_write_leaves_table_unchanged(spark, space):
    table = space.table("numbers").replace(spark.range(2), mark="first")
    failing_df = spark.range(0, 80, 1, 8).select(
        F.expr("if(id < 70, id, raise_error('no'))").alias("id")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, BatchId("a"), mark="second")
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.properties() == {"mark": "first"} and not table.has(BatchId("a"))


def test_snapshot_remains_readable_after_replace(spark, space):
    table = space.table("numbers").replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_same_rows(snapshot_df.union(table.read()), [(0,), (1,), (10,), (11,)])
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "version=0000000001"
    ]


def test_split_write_recovers_after_crash(spark, space):
    matched_table = space.table("small", record(id=LONG))
    unmatched_table = space.table("large")
    df = spark.range(4).withColumn("note", F.lit("n"))
    with CrashInjector():
        _, crash_count = retry_until_success(
            lambda: split_write(
                df, F.col("id") < 3, matched_table, unmatched_table, BatchId("a")
            )
        )
    assert crash_count == 2
    assert_same_rows(matched_table.read(), [(0,), (1,), (2,)])
    assert_same_rows(unmatched_table.read(), [(3, "n")])


@pytest.mark.parametrize("size", ["spark", "no_broadcasts"])
def test_keyed_table_upsert_delete_and_compaction(spark, space, request, size):
    request.getfixturevalue(size)
    table = space.keyed_table("versions", VERSIONED_SCHEMA, ["key"], ["version"])
    table.load(
        create_local_df(
            spark,
            [(1, None, "stored"), (2, None, "stored"), (3, 4, "gone")],
            VERSIONED_SCHEMA,
        )
    )
    table.upsert(
        create_local_df(spark, [(1, 5, None), (4, 5, "new")], VERSIONED_SCHEMA)
    )
    table.upsert(create_local_df(spark, [(1, 4, "late")], VERSIONED_SCHEMA))
    table.upsert(spark.sql("SELECT 4L AS key, 'patched' AS text"))
    table.delete(spark.sql("SELECT 3L AS key"))
    expected = [(1, 5, None), (2, None, "stored"), (4, 5, "patched")]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.get(spark.range(2, 4).toDF("key")), [expected[1]])
    assert_same_rows(
        table.find(spark.sql("VALUES ('stored'), ('gone')").toDF("text")), [expected[1]]
    )

    table.compact()
    assert_same_rows(table.read(), expected)
    assert "Exchange" not in physical_plan(table.read())

    table.upsert(
        create_local_df(spark, [(3, 2, "older than its removal")], VERSIONED_SCHEMA)
    )
    assert_same_rows(table.read(), expected)
    table.upsert(spark.sql("SELECT 3L AS key, 'back' AS text"))
    assert_same_rows(table.read(), [*expected, (3, 4, "back")])


@pytest.mark.parametrize("store", [Catalog, ServingTable])
def test_read_after_small_upsert_avoids_base_shuffle_and_pushes_down_filters(
    spark, space, store
):
    table = store(space).load(
        create_local_df(
            spark, [make_item(n, price=float(n)) for n in range(10_000)], ITEM_SCHEMA
        )
    )
    table.upsert(create_local_df(spark, [make_item(9999, price=1.0)], ITEM_SCHEMA))
    for df in (table.items(), spark.table(table.sql_name)):
        with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            filtered_df = df.filter("price > 9000")
            assert len(filtered_df.collect()) == 998
        assert re.search(r"PushedFilters: \[[^]]*price", physical_plan(filtered_df))
        assert (
            count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan()) < 10
        )


def test_null_and_duplicate_keys_are_never_stored(spark, space):
    serving_table = ServingTable(space)
    batch_df = create_local_df(
        spark,
        [make_item(None), make_item(1, price=700.0), make_item(1, price=600.0)],
        ITEM_SCHEMA,
    )
    assert_same_rows(
        upsert_batch(batch_df, serving_table), [(*make_item(1, price=700.0), "added")]
    )
    assert_same_rows(
        serving_table.refused.read().select("item_id", "reason"), [(None, "key_null")]
    )


def test_catalog_rejects_rows_that_violate_constraints(spark, space):
    rows = [
        make_item(1),
        make_item(1),
        make_item(7, None),
        make_item(8, "x" * 51),
        make_item(9, description="x" * 251),
    ]
    catalog = Catalog(space).replace(create_local_df(spark, rows, ITEM_SCHEMA))
    assert_same_rows(catalog.items(), [make_item(1)])
    expected_rejections = [(7, "name_null"), (8, "name_long"), (9, "description_long")]
    assert_same_rows(
        catalog.refused.read().select("item_id", "reason"), expected_rejections
    )
    assert catalog.highest_id() == 1


def test_keyed_table_compacts_automatically(spark, space):
    table = space.keyed_table("versions", VERSIONED_SCHEMA, ["key"])
    for batch_number in range(COMPACTION_INTERVAL + 1):
        table.upsert(
            create_local_df(spark, [(1, batch_number, "")], VERSIONED_SCHEMA),
            BatchId("a", batch_number),
        )
    assert len(table.folders()) == 1 and table.has(BatchId("a", COMPACTION_INTERVAL))
    assert_same_rows(table.read(), [(1, COMPACTION_INTERVAL, "")])


def test_upsert_rejects_batch_without_key_column(spark, space):
    with pytest.raises(ValueError, match="item_id"):
        ServingTable(space).upsert(
            create_local_df(spark, [make_item(1)], ITEM_SCHEMA).drop("item_id")
        )


def test_sql_returns_current_rows_after_each_write_type(spark, space):
    serving_table = ServingTable(space)

    def assert_current_items(*expected_items):
        assert_same_rows(spark.table(serving_table.sql_name), expected_items)
        assert_same_rows(serving_table.items(), expected_items)

    assert_current_items()
    backfill(
        create_local_df(
            spark, [message(5, 1, 900.0), message(6, 2, 800.0)], MESSAGE_SCHEMA
        ),
        serving_table,
    )
    assert_current_items(make_item(1, price=900.0), make_item(2, price=800.0))
    repair(
        create_local_df(
            spark, [make_item(1), make_item(2, price=100.0), make_item(3)], ITEM_SCHEMA
        ),
        serving_table,
    )
    assert_current_items(make_item(1), make_item(3))
    serving_table.compact()
    assert_current_items(make_item(1), make_item(3))
    assert "Exchange" not in physical_plan(spark.table(serving_table.sql_name))


def test_catalog_tracks_highest_id_across_writes(spark, space):
    catalog = Catalog(
        space, initial=create_local_df(spark, [make_item(3)], ITEM_SCHEMA)
    )
    catalog.upsert(create_local_df(spark, [make_item(9)], ITEM_SCHEMA)).delete(
        spark.sql("SELECT 9L AS item_id")
    ).compact()
    assert_same_rows(catalog.items(), [make_item(3)])
    assert catalog.highest_id() == 9


def test_partial_upsert_preserves_initial_values(spark, space):
    catalog = Catalog(
        space, initial=create_local_df(spark, [make_item(1), make_item(2)], ITEM_SCHEMA)
    )
    catalog.upsert(spark.sql("SELECT 1L AS item_id, 'Mended.' AS description"))
    assert_same_rows(
        catalog.items(), [make_item(1, description="Mended."), make_item(2)]
    )


def test_name_validation_rejects_sql_injection_and_path_traversal(spark, space):
    with pytest.raises(ValueError):
        Namespace(spark, "a; DROP DATABASE b", space.location)
    with pytest.raises(ValueError):
        space.table("../other")


def test_export_overwrites_previous_export(spark, space):
    for rows in ([make_item(1), make_item(2)], [make_item(3)]):
        ServingTable(space).replace(create_local_df(spark, rows, ITEM_SCHEMA))
        export = export_table(space, "items", space.path("export"))
    assert_same_rows(export.read(), [make_item(3)])
    assert read_dropped_files(spark, f"{space.path('export')}/*").count() == 1
    with pytest.raises(FileExistsError, match="other than an export"):
        export_table(space, "items", space.path("items"))


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "any").startswith(checkpoint_dir)
    with scratch_scope(spark):
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert all(
            file.is_relative_to(checkpoint_dir) and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 rules"):
        collect_small(spark.range(3), 2, "rules")
