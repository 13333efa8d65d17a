"""Tests that set-based log replay matches sequential request processing."""

import random

import pytest

from itemflow.frames import create_local_df
from itemflow.operators.recovery import Recovery
from itemflow.plans.catalog_requests import apply_log, catalog_recovery_from_log
from itemflow.schemas import ITEM_SCHEMA, REQUEST_SCHEMA
from itemflow.sources.inputs import read_input
from itemflow.sources.stores import Catalog
from tests.odd_data import generate_edge_case_requests, generate_edge_case_tables
from tests.sequential_service import SequentialService
from tests.support import START_TIME, assert_same_rows, make_item


def upsert(seq, path_name, name=None, price=700.0, tax=0.25):
    return (
        seq,
        START_TIME,
        "upsert",
        None,
        path_name,
        name or path_name,
        "A lamp.",
        price,
        tax,
        None,
    )


def delete(seq, item_id):
    return (seq, START_TIME, "delete", item_id, *[None] * 6)


def make_edge_case_log(seed, kind=None, count=500):
    catalog = generate_edge_case_tables(seed)["catalog_items"]
    requests = generate_edge_case_requests(random.Random(seed), catalog, count)
    return catalog, [request for request in requests if kind in (None, request[2])]


def run_mutation(spark, mutation, catalog, requests, **options):
    highest_id = max((row[0] for row in catalog), default=0)
    input_dfs = create_local_df(spark, catalog, ITEM_SCHEMA), create_local_df(
        spark, requests, REQUEST_SCHEMA
    )
    return mutation(*input_dfs, highest_id, **options)


def test_deleted_id_is_not_reused_across_runs(spark, space):
    catalog = Catalog(
        space,
        initial=create_local_df(
            spark, [make_item(1, "a"), make_item(8, "b")], ITEM_SCHEMA
        ),
    )
    log = [delete(1, 8), delete(2, 8), upsert(3, "b")]
    apply_log(catalog, create_local_df(spark, log[:2], REQUEST_SCHEMA))
    apply_log(Catalog(space), create_local_df(spark, log, REQUEST_SCHEMA))
    apply_log(Catalog(space), create_local_df(spark, log, REQUEST_SCHEMA))
    assert_same_rows(catalog.items(), [make_item(1, "a"), make_item(9, "b", 700.0)])
    assert catalog.highest_id() == 9


@pytest.mark.parametrize("events_per_slice", [10_000, 40])
def test_recovery_matches_sequential_service(spark, events_per_slice):
    catalog, requests = make_edge_case_log(6, count=700)
    service = SequentialService(catalog, new_ids_are_known=True)
    responses = service.serve_all(requests)

    recovery = run_mutation(
        spark, Recovery, catalog, requests, events_per_slice=events_per_slice
    )
    assert_same_rows(recovery.items(), service.rows.values())
    assert recovery.highest_id == service.highest_id

    rejected = (
        recovery.rejected().filter("kind != 'bulk' OR reasons LIKE 'list%'").collect()
    )
    assert {row.seq for row in rejected} == {
        row[0] for row in responses if row[2] == "rejected"
    }


def test_recovery_handles_long_delete_and_reinsert_chain(spark, no_broadcasts):
    item_ids = range(1, 1001)
    requests = [upsert(2 * n, "a") for n in item_ids] + [
        delete(2 * n + 1, n) for n in item_ids[:-1]
    ]
    recovery = run_mutation(spark, Recovery, [], [delete(0, 1000), *requests])
    assert_same_rows(recovery.items(), [make_item(1000, "a", 700.0)])


@pytest.mark.parametrize("folder", ["sample_data", "empty_data"])
def test_recovery_from_data_dir_matches_sequential_service(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    service = SequentialService(
        read_input(spark, data_dir, "catalog_items").collect(), True
    )
    service.serve_all(read_input(spark, data_dir, "item_requests").collect())
    assert_same_rows(catalog_recovery_from_log(spark, data_dir), service.rows.values())
