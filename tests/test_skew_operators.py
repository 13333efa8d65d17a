"""Tests that skew-aware operators return the same results as standard windows and joins."""

import random
import re
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from itemflow.frames import create_local_df
from itemflow.operators.components import connected_components
from itemflow.operators.keyed import last_per_key, lookup
from itemflow.operators.membership import prefilter_by_keys, semi_join, anti_join
from itemflow.operators.ordered import (
    KeyedOrder,
    RunningAggregate,
    as_of_join,
    nearest,
    number_rows,
)
from itemflow.operators.skew import slice_by
from itemflow.operators.statistics import exact_median
from itemflow.schemas import LONG, TIMESTAMP_NTZ, record
from tests.support import START_TIME, assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key in half the rows, some null keys and heavily skewed positions."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, 0, 0, None, 1, rng.randrange(300)]),
            n**5,
            rng.choice([None, n % 97]),
        )
        for n in range(3000)
    ]
    return create_local_df(spark, rows, record(key=LONG, position=LONG, value=LONG))


def test_slices_are_balanced_for_skewed_values(skewed):
    slice_sizes = (
        skewed.groupBy(slice_by(skewed, "position", slices=10)).count().collect()
    )
    assert len(slice_sizes) == 10 and max(size for _, size in slice_sizes) <= 450


def test_running_aggregates_match_standard_windows(skewed):
    agg_funcs = {"sum": F.sum, "min": F.min, "max": F.max, "nearest": nearest}
    aggs_by_side, expected_cols = {}, []
    for side, order in (("before", F.asc("position")), ("after", F.desc("position"))):
        window = (
            Window.partitionBy("key")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aggs_by_side[side] = {
            f"{name}_{side}": RunningAggregate(f, F.col("value"))
            for name, f in agg_funcs.items()
        }
        expected_cols += [
            agg_func("value").over(window) for agg_func in agg_funcs.values()
        ]
    result_df = KeyedOrder(skewed, ["key"], ["position"]).running(
        skewed, **aggs_by_side
    )
    assert_same_rows(result_df, skewed.select("*", *expected_cols).collect())


def test_rows_are_numbered_without_gaps(skewed, no_broadcasts):
    numbered_df, last_number = number_rows(skewed, ["position"], "number", after=2**40)
    assert last_number == 2**40 + 3000
    assert_same_rows(
        numbered_df.select("position", "number"),
        [(n**5, 2**40 + n + 1) for n in range(3000)],
    )
    assert "SinglePartition" not in physical_plan(numbered_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.range(0, 300, 2).selectExpr("int(id) AS key", "id * 10 AS found")
    joined_df = lookup(skewed, lookup_df, ["key"], ["position"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_with_few_keys_does_not_shuffle_large_table(spark, skewed, how):
    lookup_df = spark.range(0, 4_000_000, 2).selectExpr(
        "id + 0 AS key", "id * 10 AS found"
    )
    joined_df = lookup(skewed, lookup_df, ["key"], ["position"], how)
    scan_prefilter_pattern = (
        r"BroadcastHashJoin .* LeftSemi.*\n(.*(Project|Filter).*\n)*.*Range"
    )
    assert re.search(scan_prefilter_pattern, physical_plan(joined_df))
    assert_same_rows(
        joined_df, skewed.join(lookup_df.filter("key < 300"), "key", how).collect()
    )


@pytest.mark.parametrize("operator", ["lookup", "running"])
def test_hot_key_is_distributed_across_tasks(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(8000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    if operator == "lookup":
        result_df = lookup(
            df, session.range(8000).selectExpr("id AS key", "id AS n"), ["key"], ["id"]
        )
    else:
        result_df = KeyedOrder(df, ["key"], ["id"]).running(
            df, {"n": RunningAggregate(F.sum, F.lit(1))}
        )
    rows_per_task = Counter(
        row.task
        for row in result_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < 2000


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_key_filtering_with_and_without_broadcast(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = session.range(2000).selectExpr("id AS _word", "int(nullif(id, 3)) AS key")
    keys_df = session.range(0, 3000, 3).selectExpr("id % 1500 AS key")
    matching_rows = [(n, n) for n in range(0, 1500, 3) if n != 3]
    assert_same_rows(semi_join(df, keys_df, ["key"]), matching_rows)
    assert_same_rows(
        anti_join(df, keys_df, ["key"]), set(df.collect()) - set(matching_rows)
    )
    assert prefilter_by_keys(df, keys_df, ["key"]).count() < len(matching_rows) + 5


def test_last_per_key_reduces_rows_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(last_per_key(skewed, ["key"], ["position"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, forward):
    rng = random.Random(1)
    probes, facts = (
        [
            (
                rng.choice([0, 0, 1, 2, None]),
                START_TIME + timedelta(hours=rng.randrange(60)),
                n,
            )
            for n in ids
        ]
        for ids in (range(200), range(200))
    )

    def find_nearest_fact(key, probe_ts):
        candidates = [
            (abs(fact_ts - probe_ts), -value)
            for fact_key, fact_ts, value in facts
            if key is not None
            and fact_key == key
            and (fact_ts >= probe_ts if forward else fact_ts <= probe_ts)
        ]
        return -min(candidates)[1] if candidates else None

    joined_df = as_of_join(
        create_local_df(spark, probes, record(key=LONG, at=TIMESTAMP_NTZ, probe=LONG)),
        create_local_df(spark, facts, record(key=LONG, at=TIMESTAMP_NTZ, fact=LONG)),
        ["key"],
        "at",
        F.col("fact"),
        forward,
    )
    assert_same_rows(
        joined_df, [(key, ts, n, find_nearest_fact(key, ts)) for key, ts, n in probes]
    )


def test_exact_median(skewed):
    non_null_df = skewed.dropna()
    groups = non_null_df.groupBy("key").agg(F.collect_list("value")).collect()
    expected_medians = [(key, float(statistics.median(group))) for key, group in groups]
    assert_same_rows(
        exact_median(non_null_df, ["key"], "value", "median"), expected_medians
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(2**40, 2**40 + 5000), 800)
    chain = nodes[:600]
    star = nodes[600:798]
    pair = nodes[798:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        pair,
        pair,
        (5, 5),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, record(one=LONG, other=LONG))
    )
    groups_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_same_rows(groups_df, [(sorted(group),) for group in (chain, star, pair)])
