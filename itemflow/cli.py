"""Run the jobs on a warehouse folder. Exits with 3 when a quality check fails."""

import argparse
import json
import logging
import os
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from itemflow import schemas
from itemflow.operators.records import decode_lines, decode_messages
from itemflow.operators.recovery import Recovery
from itemflow.operators.rules import DAILY_SUITE, load_rules, with_tolerances
from itemflow.operators.service_log import Replay
from itemflow.plans import (
    catalog_requests,
    daily_run,
    quality_checks,
    serving,
    topic_upkeep,
)
from itemflow.plans.catalog_loads import load_records, refused_records
from itemflow.plans.file_loads import FileLoader
from itemflow.plans.redrive import DeadLetterRedriver
from itemflow.plans.relational import sync_items
from itemflow.plans.stores import Warehouse, run_sql
from itemflow.queries import discover_queries
from itemflow.session import build_session
from itemflow.sources import lines
from itemflow.sources.databases import (
    JDBC_URL_SETTING,
    CassandraTable,
    RelationalDatabase,
)
from itemflow.sources.exports import JsonExport
from itemflow.sources.keyed_table import KeyedStore
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import file_stream_reader
from itemflow.sources.topic import KafkaTopic
from itemflow.streaming import (
    change_feed,
    consumer,
    dropped_files,
    live_tail,
    producer,
    text_lines,
)
from itemflow.streaming.runner import Schedule

MAX_DISPLAY_ROWS = 50

# Apart from 1 for an error and 2 for wrong usage, so that a scheduler does not retry on bad data.
EXIT_CHECK_FAILED = 3

Arguments = argparse.Namespace


def bootstrap(warehouse: Warehouse, args: Arguments) -> None:
    """Create the stores if absent, and load them if they have never been written."""
    paths = args.catalog_rows, args.serving_rows
    warehouse.load(
        *(path and _read(warehouse.spark, path, schemas.ITEM_SCHEMA) for path in paths)
    )


def generate(warehouse: Warehouse, args: Arguments) -> None:
    """Store and publish random items at a steady pace."""
    catalog = warehouse.catalog
    schedule = Schedule(args.interval, args.seconds, follow=True)
    checkpoint = catalog.space.checkpoint("generator")
    producer.run_generator(
        catalog, warehouse.topic, checkpoint, schedule, args.per_batch, args.seed
    )


def produce(warehouse: Warehouse, args: Arguments) -> None:
    """Store and publish the upsert requests that arrive in a folder."""
    reader = file_stream_reader(warehouse.spark, ordered=True)
    requests = reader.schema(schemas.UPSERT_REQUEST_SCHEMA).parquet(args.requests)
    checkpoint = warehouse.catalog.space.checkpoint("producer")
    producer.run_producer(
        requests, warehouse.catalog, warehouse.topic, checkpoint, _build_schedule(args)
    )


def serve(warehouse: Warehouse, args: Arguments) -> None:
    """Consume the topic into the serving table, from where the last run stopped."""
    table = warehouse.serving
    messages = warehouse.topic.stream()
    checkpoint = table.space.checkpoint("consumer")
    consumer.serve_expensive_items(
        messages, table, checkpoint, args.seconds, args.follow
    )


def forward(warehouse: Warehouse, args: Arguments) -> None:
    """Consume the topic into a Cassandra table, creating it if absent."""
    table = CassandraTable(
        warehouse.spark, args.spark_catalog, args.keyspace, args.table
    )
    table.create(schemas.ITEM_SCHEMA, ["item_id"])
    space = warehouse.serving.space
    quarantine = space.table("unforwarded_messages")
    checkpoint = space.checkpoint("forwarder")
    messages = warehouse.topic.stream(ordered=True)
    consumer.forward_expensive_items(
        messages, table.upsert, quarantine, checkpoint, _build_schedule(args)
    )


def tail(warehouse: Warehouse, args: Arguments) -> None:
    """Serve only the items that are published from now on."""
    checkpoint = warehouse.serving.space.checkpoint("live_tail")
    live_tail.live_tail(warehouse.topic, warehouse.serving, checkpoint, args.seconds)


def backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild the serving table from the whole topic."""
    serving.backfill(warehouse.topic.read(), warehouse.serving)


def publish(warehouse: Warehouse, args: Arguments) -> None:
    """Publish the whole catalog to the topic."""
    topic_upkeep.publish_items(warehouse.catalog.items(), warehouse.topic)


def repair(warehouse: Warehouse, args: Arguments) -> None:
    """Bring the serving table in line with the catalog."""
    serving.repair(warehouse.catalog.items(), warehouse.serving)


def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite both stores as their current rows, and list the folders that are no longer read."""
    for store in (warehouse.catalog, warehouse.serving):
        store.compact()
        for folder in store.space.superseded_folders():
            print(folder)


def apply_log(warehouse: Warehouse, args: Arguments) -> None:
    """Apply the new requests of the service's log to the catalog."""
    requests = _read(warehouse.spark, args.requests, schemas.REQUEST_SCHEMA)
    if args.recover:
        catalog_requests.apply_log(
            warehouse.catalog, requests, Recovery, {"rejected": Recovery.rejected}
        )
    else:
        reports = {"rejected": Replay.rejected, "responses": Replay.responses}
        catalog_requests.apply_log(warehouse.catalog, requests, Replay, reports)


def daily(warehouse: Warehouse, args: Arguments) -> int:
    """Validate, store, publish and serve a load of posted bodies, then check the catalog."""
    bodies = _read(warehouse.spark, args.bodies, schemas.POSTED_BODY_SCHEMA)
    return _report_validation(daily_run.run_daily(warehouse, args.run_id, bodies))


def check(warehouse: Warehouse, args: Arguments) -> int:
    """Run a suite on a table and store the results."""
    stored = args.rules and _read(warehouse.spark, args.rules, schemas.RULE_SCHEMA)
    rules = load_rules(stored) if args.rules else DAILY_SUITE
    suite = [rule for rule in rules if args.suite in (None, rule.suite_name)]
    if not suite:
        raise SystemExit(f"no rules in suite {args.suite!r}")
    if args.tolerances:
        suite = with_tolerances(
            suite,
            _read(warehouse.spark, args.tolerances, schemas.RULE_TOLERANCE_SCHEMA),
        )
    rows = (
        _get_database(warehouse.spark, args).scan(args.table)
        if args.in_database
        else None
    )
    return _report_validation(
        quality_checks.run_checkpoint(
            warehouse.validations, args.table, suite, args.run_at, rows
        )
    )


def serve_files(warehouse: Warehouse, args: Arguments) -> None:
    """Write the names and prices in dropped JSON files to the serving table."""
    dropped = lines.stream_dropped_files(warehouse.spark, args.pattern)
    checkpoint = warehouse.serving.space.checkpoint("file_loader")
    dropped_files.upsert_names_and_prices(
        dropped, warehouse.serving, checkpoint, _build_schedule(args)
    )


def load_files(warehouse: Warehouse, args: Arguments) -> None:
    """Stage the dropped JSON files that are wholly clean, and quarantine the others."""
    loader = FileLoader(warehouse.catalog.space)
    loader.run(lines.read_dropped_files(warehouse.spark, args.pattern))
    _show(loader.ledger.read().groupBy("status").count())


def load_items(warehouse: Warehouse, args: Arguments) -> None:
    """Load the valid records of JSON files into the catalog, and quarantine the others."""
    records = decode_lines(lines.read_dropped_files(warehouse.spark, args.pattern))
    load_records(warehouse.catalog, records, args.load_name)
    _show(
        refused_records(warehouse.catalog).read().groupBy("load_name", "status").count()
    )


def follow_log(warehouse: Warehouse, args: Arguments) -> None:
    """Apply the service's requests that arrive in a folder, and publish every change, deletes too."""
    requests = (
        file_stream_reader(warehouse.spark, ordered=True)
        .schema(schemas.REQUEST_SCHEMA)
        .parquet(args.requests)
    )
    checkpoint = warehouse.catalog.space.checkpoint("change_producer")
    change_feed.publish_changes(
        requests, warehouse.catalog, warehouse.topic, checkpoint, _build_schedule(args)
    )


def serve_changes(warehouse: Warehouse, args: Arguments) -> None:
    """Like serve, but also remove the items that are deleted or no longer expensive."""
    checkpoint = warehouse.serving.space.checkpoint("change_consumer")
    change_feed.serve_changes(
        warehouse.topic.stream(), warehouse.serving, checkpoint, _build_schedule(args)
    )


def redrive(warehouse: Warehouse, args: Arguments) -> None:
    """Publish the whole items in the topic's dead letters to a retry topic."""
    job = DeadLetterRedriver(warehouse.catalog.space)
    checked = topic_upkeep.with_dead_letter_reason(
        decode_messages(warehouse.topic.read())
    )
    job.run(checked.filter("reason IS NOT NULL"))
    _show(job.ledger.read().groupBy("repair").count())


def export(warehouse: Warehouse, args: Arguments) -> None:
    """Export the serving table as JSON files, replacing the folder's earlier export."""
    print(
        JsonExport(warehouse.spark, args.path)
        .replace(_get_keyed_store(warehouse, args).read())
        .path
    )


def reload(warehouse: Warehouse, args: Arguments) -> None:
    """Write the names and prices in an export's files to the serving table."""
    source = JsonExport(warehouse.spark, args.path)
    space = warehouse.serving.space
    dropped_files.reload_export(source, _get_keyed_store(warehouse, args), space)


def to_database(warehouse: Warehouse, args: Arguments) -> None:
    """Make a table of a relational database equal to the catalog."""
    sync_items(
        _get_database(warehouse.spark, args), args.table, warehouse.catalog.items()
    )


def from_database(warehouse: Warehouse, args: Arguments) -> None:
    """Replace the catalog by the valid rows of a table in a relational database."""
    rows = _get_database(warehouse.spark, args).scan(args.table)
    load_records(warehouse.catalog, rows, f"{args.table} {uuid.uuid4()}", replace=True)


def sum_lines(warehouse: Warehouse, args: Arguments) -> None:
    """Keep the sum of the integers on a stream of text lines."""
    text_lines.sum_numbers(
        _read_lines(warehouse.spark, args),
        warehouse.catalog.space,
        _build_schedule(args),
    )


def parse_lines(warehouse: Warehouse, args: Arguments) -> None:
    """Store a stream of colon-separated lines as typed items."""
    source = _read_lines(warehouse.spark, args)
    text_lines.parse_item_lines(source, warehouse.catalog.space, _build_schedule(args))


def sql(warehouse: Warehouse, args: Arguments) -> None:
    """Run a statement over catalog.items and serving.items."""
    rows = run_sql(
        warehouse.spark, args.statement, args.parameters, want_rows=not args.no_rows
    )
    if rows is not None:
        _show(rows)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command != "query" and not args.warehouse:
        parser.error(f"{args.command} needs --warehouse")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("itemflow").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    if args.command == "query":
        _show(discover_queries()[args.name](spark, args.data_dir))
        return 0
    spaces = (
        Namespace(spark, name, f"{args.warehouse}/{name}")
        for name in ("catalog", "serving")
    )
    topic = KafkaTopic(spark, args.kafka, args.topic) if args.kafka else None
    return args.job(Warehouse(*spaces, topic), args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="itemflow", description=__doc__)
    parser.add_argument(
        "--warehouse", help="the folder that holds all tables and checkpoints"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="SETTING=VALUE"
    )
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="use Kafka instead of the stored log"
    )
    parser.add_argument("--topic", default="items", help="the name of the Kafka topic")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(job: Callable, **positional: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.set_defaults(job=job)
        for argument, meaning in positional.items():
            added.add_argument(argument, help=meaning)
        return added

    def scheduled(
        added: argparse.ArgumentParser, **defaults: float | bool | None
    ) -> None:
        options = {
            "interval": {"type": float, "help": "seconds between batches"},
            "seconds": {
                "type": _time_limit,
                "help": "how long to run; 0 sets no limit",
            },
            "follow": {
                "action": "store_true",
                "help": "wait for more input when it is used up",
            },
        }
        for name, default in defaults.items():
            added.add_argument(f"--{name}", default=default, **options[name])

    def connected(added: argparse.ArgumentParser) -> None:
        added.add_argument(
            "--url", help=f"the database's JDBC address; by default {JDBC_URL_SETTING}"
        )
        added.add_argument("--user")
        added.add_argument(
            "--password-variable",
            help="the environment variable that holds the password",
        )
        added.add_argument(
            "--driver", help="the JDBC class, if the address does not imply it"
        )

    loading = command(bootstrap)
    loading.add_argument("--catalog-rows", metavar="PARQUET")
    loading.add_argument("--serving-rows", metavar="PARQUET")

    generating = command(generate)
    generating.add_argument("--per-batch", type=int, default=1)
    generating.add_argument("--seed", type=int, default=0)
    scheduled(generating, interval=producer.GENERATOR_SCHEDULE.interval, seconds=None)

    until_drained = {"interval": None, "seconds": None, "follow": False}
    scheduled(command(produce, requests="a folder of Parquet files"), **until_drained)
    scheduled(command(serve), seconds=consumer.RUN_SECONDS, follow=False)
    forwarding = command(
        forward,
        spark_catalog="the connector's catalog",
        keyspace="a keyspace in it",
        table="a table in that",
    )
    scheduled(forwarding, **until_drained | {"seconds": consumer.RUN_SECONDS})
    scheduled(command(tail), seconds=consumer.RUN_SECONDS)
    scheduled(command(serve_files, pattern="a glob pattern"), **until_drained)
    command(load_files, pattern="a glob pattern")
    command(
        load_items,
        pattern="a glob pattern",
        load_name="a name for the load; a repeat does nothing",
    )
    scheduled(
        command(follow_log, requests="a folder of Parquet files"), **until_drained
    )
    scheduled(command(serve_changes), **until_drained)
    for job in (export, reload):
        command(job, path="the export's folder").add_argument(
            "--cassandra",
            nargs=3,
            metavar=("CATALOG", "KEYSPACE", "TABLE"),
            help="instead of the serving table",
        )
    for job in (to_database, from_database):
        connected(command(job, table="the table's name in the database"))
    for job in (backfill, publish, repair, compact, redrive):
        command(job)

    applying = command(apply_log, requests="the log, as Parquet")
    applying.add_argument(
        "--recover", action="store_true", help="deletes may name new ids"
    )
    command(
        daily,
        bodies="the load, as Parquet",
        run_id="a name for the load, such as its date",
    )

    checking = command(check, table="such as catalog.items")
    checking.add_argument(
        "--in-database",
        action="store_true",
        help="the table is in a relational database",
    )
    connected(checking)
    checking.add_argument(
        "--tolerances",
        metavar="PARQUET",
        help="the share of rows that may break each rule",
    )
    checking.add_argument(
        "--rules", metavar="PARQUET", help="instead of the daily suite"
    )
    checking.add_argument("--suite", help="run only the rules of this suite")
    checking.add_argument(
        "--run-at", type=datetime.fromisoformat, help="the run's time in UTC"
    )

    for job in (sum_lines, parse_lines):
        reading = command(job)
        source = reading.add_mutually_exclusive_group(required=True)
        source.add_argument("--folder")
        source.add_argument("--socket", metavar="HOST:PORT")
        scheduled(
            reading,
            **until_drained | {"interval": text_lines.EVERY_TWO_SECONDS.interval},
        )

    querying = command(sql, statement="SQL with :name markers")
    querying.add_argument(
        "--parameters", type=json.loads, help="a JSON object of their values"
    )
    querying.add_argument(
        "--no-rows", action="store_true", help="do not fetch the result"
    )

    queries = discover_queries()
    ready_made = commands.add_parser(
        "query",
        help="Run a ready-made query on a data folder.",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    ready_made.add_argument("name", choices=queries, metavar="name")
    ready_made.add_argument("data_dir")
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _time_limit(text: str) -> float | None:
    return float(text) or None


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(args.interval, args.seconds, args.follow)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _get_database(spark: SparkSession, args: Arguments) -> RelationalDatabase:
    password = args.password_variable and os.environ[args.password_variable]
    options = {"user": args.user, "password": password, "driver": args.driver}
    given = {name: value for name, value in options.items() if value is not None}
    return RelationalDatabase(
        spark, args.url or spark.conf.get(JDBC_URL_SETTING), given
    )


def _get_keyed_store(warehouse: Warehouse, args: Arguments) -> KeyedStore:
    return (
        CassandraTable(warehouse.spark, *args.cassandra)
        if args.cassandra
        else warehouse.serving
    )


def _read_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.folder:
        return lines.stream_folder_lines(spark, args.folder)
    host, _, port = args.socket.rpartition(":")
    return lines.stream_socket_lines(spark, host, int(port))


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _report_validation(validation: quality_checks.Validation) -> int:
    _show(
        validation.results.select(
            "rule_id", "rule_name", *quality_checks.VERDICT, "passed"
        )
    )
    return 0 if all(validation.suites_passed.values()) else EXIT_CHECK_FAILED
