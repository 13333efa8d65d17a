"""End-to-end CLI tests that run commands in sequence against a single warehouse."""

import json

import pytest

from itemflow.cli import EXIT_CHECK_FAILED, main
from itemflow.frames import create_local_df
from itemflow.schemas import ITEM_SCHEMA, UPSERT_REQUEST_SCHEMA
from itemflow.session import default_settings
from itemflow.sources.databases import JDBC_URL_SETTING, RelationalDatabase
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_item,
    make_item_json,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    yield lambda *args: main(
        ["--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
    )
    for database in ("catalog", "serving"):
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def prices(spark, table):
    return dict(spark.table(table).select("item_id", "price").collect())


def test_pipeline_from_requests_to_serving_table(spark, run, tmp_path, capsys):
    tables = {
        "catalog_items": [make_item(1, "a"), make_item(2, "b")],
        "posted_bodies": [(1, "c", make_item_json(0, "c", 900.0))],
        "item_requests": [(1, START_TIME, "delete", 2, *[None] * 6)],
    }
    write_tables(tmp_path, tables)
    write_tables(
        tmp_path,
        {"upserts": [(1, "a", "a", "", 5.0, 0.0)]},
        {"upserts": UPSERT_REQUEST_SCHEMA},
    )

    assert run("bootstrap", "--catalog-rows", tmp_path / "catalog_items.parquet") == 0
    assert run("publish") == run("backfill") == 0
    assert run("daily", tmp_path / "posted_bodies.parquet", "monday") == 0
    assert run("apply-log", tmp_path / "item_requests.parquet") == 0
    assert run("produce", tmp_path / "upserts.parquet") == run("serve") == 0
    assert prices(spark, "catalog.items") == {1: 5.0, 3: 900.0}
    assert prices(spark, "serving.items") == {1: 600.0, 2: 600.0, 3: 900.0}

    assert run("check", "catalog.items") == EXIT_CHECK_FAILED
    assert run("repair") == run("compact") == run("check", "serving.items") == 0
    assert "catalog/items_outbox/version=0000000001" in capsys.readouterr().out
    statement = (
        "SELECT item_name || '!' AS served FROM serving.items WHERE price > :low"
    )
    run("sql", statement, "--parameters", json.dumps({"low": 500}))
    assert capsys.readouterr().out.count("!") == 1


def test_exported_files_can_be_reingested(spark, run, tmp_path, capsys):
    run("generate", "--per-batch", 40, "--seconds", 0.1)
    run("serve", "--seconds", 0)
    serving_prices = prices(spark, "serving.items")
    assert (
        serving_prices
        == {
            item_id: price
            for item_id, price in prices(spark, "catalog.items").items()
            if price > 500
        }
        != {}
    )

    run("export", tmp_path / "export")
    pattern = f"{capsys.readouterr().out.strip()}/*.json"
    assert (
        run("load-files", pattern)
        == run("load-files", pattern)
        == run("serve-files", pattern)
        == 0
    )
    staged_df = spark.read.parquet(str(tmp_path / "warehouse/catalog/staged_items"))
    assert_same_rows(staged_df.select("item_id", "price"), serving_prices.items())
    assert prices(spark, "serving.items") == serving_prices


def test_pipeline_from_file_load_through_change_feed(spark, run, tmp_path):
    (tmp_path / "items.json").write_text(
        "\n".join(
            [make_item_json(1, "a"), make_item_json(2, "b"), make_item_json(2, "c")]
        )
    )
    changes = [(1, "a", 900.0), (2, "b", 800.0), (3, "a", 5.0)]
    updates = [
        (seq, START_TIME, "update", None, None, name, "", price, 0.0, None)
        for seq, name, price in changes
    ]
    write_tables(tmp_path, {"item_requests": updates, "rule_tolerances": [(2, 0.5)]})

    assert run("load-items", tmp_path / "*.json", "monday") == 0
    assert (
        run("follow-log", tmp_path / "item_requests.parquet")
        == run("serve-changes")
        == run("redrive")
        == 0
    )
    assert run("export", tmp_path / "export") == run("reload", tmp_path / "export") == 0
    assert prices(spark, "catalog.items") == {1: 5.0, 2: 800.0} and prices(
        spark, "serving.items"
    ) == {2: 800.0}
    assert (
        run(
            "check",
            "catalog.items",
            "--tolerances",
            tmp_path / "rule_tolerances.parquet",
        )
        == 0
    )


def test_jdbc_table_validation_import_and_export(spark, run, monkeypatch):
    database = RelationalDatabase.configured(spark)
    database.append(
        "stock",
        create_local_df(spark, [make_item(1), make_item(2, price=5.0)], ITEM_SCHEMA),
    )
    with default_settings(spark, {JDBC_URL_SETTING: database.url}):
        assert run("check", "stock", "--in-database") == EXIT_CHECK_FAILED
        assert run("from-database", "stock") == run("to-database", "stock_copy") == 0
    # Dummy password; the test database does not enforce authentication.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    connection_args = [
        "--url",
        database.url,
        "--user",
        "APP",
        "--password-variable",
        "SHOP_PASSWORD",
    ]
    assert (
        run(
            "to-database",
            "stock_copy",
            *connection_args,
            "--driver",
            "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        )
        == 0
    )
    assert_same_rows(
        database.scan("stock_copy"), [make_item(1), make_item(2, price=5.0)]
    )


def test_sum_lines_reports_directory_total(run, tmp_path, capsys):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a").write_text("40\n2.9\nx")
    run("sum-lines", "--folder", tmp_path / "lines", "--interval", 0.1)
    assert "aggr_so_far = 42" in capsys.readouterr().err


@pytest.mark.parametrize("words", [["serve"], ["query", "unknown", "folder"], []])
def test_invalid_arguments_exit_with_usage_error(words):
    with pytest.raises(SystemExit, match="2"):
        main(words)
