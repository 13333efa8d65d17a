"""Process request logs against the stored catalog."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import materialize, scratch_scope, union_by_name
from itemflow.operators.lookups import find_by_id, find_by_name
from itemflow.operators.mutations import (
    BulkInsert,
    Delete,
    Insert,
    Mutation,
    Update,
    Upsert,
)
from itemflow.operators.recovery import Recovery
from itemflow.operators.service_log import Replay
from itemflow.operators.serving import compute_net_changes
from itemflow.operators.writes import filter_by_kind
from itemflow.session import run_concurrently
from itemflow.sources.inputs import read_input, create_initial_catalog
from itemflow.sources.keyed_table import DELETED_COLUMN
from itemflow.sources.stores import Catalog, highest_id
from itemflow.sources.tables import BatchId, Table

Effect = TypeVar("Effect", bound=Mutation)


def apply_log(
    catalog: Catalog,
    requests: DataFrame,
    mutation: Callable[[DataFrame, DataFrame, int], Effect] = Replay,
    reports: Mapping[str, Callable[[Effect], DataFrame]] | None = None,
    log_name: str = "service_log",
) -> None:
    """Incrementally apply unprocessed requests from an append-only log to the catalog.

    Each of the ``reports``, such as ``{"rejected": Replay.rejected}``, is appended to the catalog's
    companion table of that name. Every table checkpoints its last processed ``seq``, and the catalog
    is written last. A rerun after a failure at any point therefore neither repeats nor skips a request,
    even if the log has since grown. If the catalog already exists, only changed rows are written.
    """

    def filter_unprocessed(df: DataFrame, table: Table) -> DataFrame:
        checkpoint_seq = table.last_batch(log_name)
        return (
            df if checkpoint_seq is None else df.filter(F.col("seq") > checkpoint_seq)
        )

    last_seq = requests.agg(F.max("seq")).first()[0]
    batch = None if last_seq is None else BatchId(log_name, last_seq)
    if catalog.has(batch):
        return
    with scratch_scope(catalog.spark):
        new_requests = filter_unprocessed(requests, catalog)
        catalog_exists = catalog.is_written()
        current_items = (
            find_referenced_items(catalog, new_requests)
            if catalog_exists
            else catalog.items()
        )
        result = mutation(current_items, new_requests, catalog.highest_id())
        reports_by_table = {
            catalog.companion(name): report for name, report in (reports or {}).items()
        }
        append_tasks = (
            partial(table.append, filter_unprocessed(report(result), table), batch)
            for table, report in reports_by_table.items()
        )
        run_concurrently(catalog.spark, *append_tasks)
        output_rows = result.items()
        if catalog_exists:
            output_rows = compute_net_changes(current_items, output_rows).withColumn(
                DELETED_COLUMN, F.col("change_kind") == "delete"
            )
        catalog.write_valid(
            output_rows, batch, replace=not catalog_exists, highest_id=result.highest_id
        )


def find_referenced_items(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return catalog rows that the requests reference by name or id; no other rows affect the outcome."""
    names = F.concat(
        F.array("path_name", "item_name"), F.coalesce("entries.item_name", F.array())
    )
    name_matches = catalog.find(
        requests.select(F.explode(names).alias("item_name")).distinct()
    )
    return materialize(
        name_matches.union(
            catalog.get(requests.selectExpr("path_id AS item_id"))
        ).distinct()
    )


def write_log_report(
    catalog: Catalog,
    requests: DataFrame,
    mutation: Callable[[DataFrame, DataFrame, int], Effect],
    report: Callable[[Effect], DataFrame],
    table_name: str,
) -> DataFrame:
    """Dry-run a request log without modifying the catalog, then write and return the report."""
    with scratch_scope(catalog.spark):
        result = mutation(catalog.items(), requests, catalog.highest_id())
        return catalog.companion(table_name).replace(report(result)).read()


def roll_up_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count requests, changed rows and errors by day, kind and status, with subtotals and a grand total."""
    request_days = requests.select(
        "seq", F.col("received_at").cast("date").alias("request_day")
    )
    dimensions = ["request_day", "kind", "status"]
    measures = {
        "requests": F.count("*"),
        "rows_changed": F.sum("rows_changed"),
        "errors": F.count_if(F.col("status").isin("rejected", "not_found")),
    }
    pre_aggregated = (
        responses.join(request_days, "seq")
        .groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    # A rollup over empty input has no grand total row, so union in a placeholder.
    total_placeholder = requests.sparkSession.range(1).select(F.lit(0).alias("depth"))
    return (
        union_by_name(
            pre_aggregated.rollup(*dimensions).agg(depth, *sums), total_placeholder
        )
        .groupBy("depth", *dimensions)
        .agg(*sums)
    )


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each catalog lookup by id."""
    items = read_input(spark, data_dir, "catalog_items")
    return find_by_id(_read_requests(spark, data_dir, "get_id"), items)


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each catalog lookup by name."""
    items = read_input(spark, data_dir, "catalog_items")
    return find_by_name(_read_requests(spark, data_dir, "get_name"), items)


def insert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each upsert request's body as a new row and return the catalog."""
    catalog = create_initial_catalog(spark, data_dir)
    apply_log(
        catalog,
        _read_requests(spark, data_dir, "upsert"),
        Insert,
        {"rejected": Insert.rejected},
    )
    return catalog.items()


def update_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update requests and return the catalog."""
    catalog = create_initial_catalog(spark, data_dir)
    apply_log(
        catalog,
        _read_requests(spark, data_dir, "update"),
        Update,
        {"outcomes": Update.outcomes},
    )
    return catalog.items()


def upsert_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the upsert requests and return the catalog."""
    catalog = create_initial_catalog(spark, data_dir)
    apply_log(
        catalog,
        _read_requests(spark, data_dir, "upsert"),
        Upsert,
        {"rejected": Upsert.rejected},
    )
    return catalog.items()


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upsert request's outcome, with the row's state as of that request."""
    catalog = create_initial_catalog(spark, data_dir)
    upserts = _read_requests(spark, data_dir, "upsert")
    return write_log_report(catalog, upserts, Upsert, Upsert.outcomes, "outcomes")


def bulk_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bulk insert requests to the catalog and return each entry's outcome."""
    catalog = create_initial_catalog(spark, data_dir)
    reports = {
        "outcomes": BulkInsert.outcomes,
        "idle_requests": BulkInsert.idle_requests,
    }
    apply_log(catalog, _read_requests(spark, data_dir, "bulk"), BulkInsert, reports)
    return catalog.companion("outcomes").read()


def delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return the catalog."""
    catalog = create_initial_catalog(spark, data_dir)
    apply_log(
        catalog,
        _read_requests(spark, data_dir, "delete"),
        Delete,
        {"outcomes": Delete.outcomes},
    )
    return catalog.items()


def service_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full request log and return the catalog."""
    catalog = create_initial_catalog(spark, data_dir)
    apply_log(
        catalog, _read_requests(spark, data_dir), Replay, {"rejected": Replay.rejected}
    )
    return catalog.items()


def service_log_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's response to every request in the log."""
    catalog = create_initial_catalog(spark, data_dir)
    return write_log_report(
        catalog, _read_requests(spark, data_dir), Replay, Replay.responses, "responses"
    )


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net catalog inserts, updates and deletes produced by the full request log."""
    catalog = create_initial_catalog(spark, data_dir)

    def build_change_feed(replay: Replay) -> DataFrame:
        return compute_net_changes(catalog.items(), replay.items())

    return write_log_report(
        catalog, _read_requests(spark, data_dir), Replay, build_change_feed, "changes"
    )


def catalog_recovery_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the catalog from its snapshot and a log whose deletes may reference newly assigned ids."""
    catalog = create_initial_catalog(spark, data_dir)
    apply_log(catalog, _read_requests(spark, data_dir), Recovery)
    return catalog.items()


def request_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic and errors in the full request log by day, kind and status."""
    requests = _read_requests(spark, data_dir)
    items = read_input(spark, data_dir, "catalog_items")
    return roll_up_outcomes(
        requests, Replay(items, requests, highest_id(items)).outcomes()
    )


def _read_requests(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> DataFrame:
    requests = read_input(spark, data_dir, "item_requests")
    return filter_by_kind(requests, kind) if kind else requests
