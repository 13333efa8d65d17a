"""Tests that each built-in query with a SQL specification matches the DuckDB result."""

from contextlib import nullcontext

import pytest

from itemflow.queries import discover_queries
from tests.support import assert_scalable, physical_plan, side_by_side, written_plans

QUERIES = discover_queries()

# Disable auto-broadcast for the edge-case tables so they also exercise the plans used for large tables.
SETTINGS = {
    "sample_data": {},
    "odd_data": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty_data": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def run_query(query_name):
        session = spark.newSession()
        for key, value in SETTINGS[request.param].items():
            session.conf.set(key, value)
        result_df = QUERIES[query_name](session, data_dir)
        return result_df, result_df.collect()

    # Most queries read back rows they have written, so the main computation is in the write plans.
    plan_capture = written_plans() if request.param == "odd_data" else nullcontext([])
    with plan_capture as plans, side_by_side(request, run_query) as results:
        yield data_dir, results
    for plan in plans:
        assert_scalable(plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    plan = physical_plan(QUERIES["lookup_by_id"](spark, sample_data))
    assert (
        "EqualTo(kind,get_id)], ReadSchema: struct<seq:bigint,kind:string,path_id:bigint>"
        in plan
    )
