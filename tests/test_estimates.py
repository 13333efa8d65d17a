"""Tests that approximate aggregations and trained models stay within their stated error bounds."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemflow.frames import create_local_df
from itemflow.operators.tiers import assign_tiers, fit_tiers
from itemflow.plans import estimates, pricing
from itemflow.schemas import FLOAT, ITEM_SCHEMA, MESSAGE_SCHEMA, record
from itemflow.sources.inputs import read_input
from itemflow.sql_specs import load_sql_spec
from itemflow.streaming.counts import HeavyHitters, approx_hot_items
from tests.support import (
    CrashInjector,
    assert_same_rows,
    make_item,
    message,
    run_sql,
    retry_until_success,
)


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_day(data_dir, spec_name, column):
    statement = f"SELECT sent_at::DATE, {column} FROM ({load_sql_spec(spec_name)}) WHERE {column} IS NOT NULL"
    values_by_day = defaultdict(list)
    for day, value in run_sql(data_dir, statement)[1]:
        values_by_day[day].append(value)
    return values_by_day


def squared_error(groups):
    return sum(np.var(group) * len(group) for group in groups)


def test_approx_distinct_items_within_error_bound(spark, data_dir):
    ids_by_day = group_by_day(data_dir, "decoded_deliveries", "item_id")
    rows = estimates.approx_distinct_items(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(day, len(ids)) for day, ids in ids_by_day.items()]
    )
    for row in rows:
        week_ids = {
            item_id
            for day, ids in ids_by_day.items()
            if 0 <= (row.sent_day - day).days < 7
            for item_id in ids
        }
        assert row.items_day == pytest.approx(
            len(set(ids_by_day[row.sent_day])), rel=0.03
        )
        assert row.items_week == pytest.approx(len(week_ids), rel=0.03)


def test_daily_sketches_estimate_distinct_items_over_date_range(spark, sample_data):
    ids_by_day = group_by_day(sample_data, "decoded_deliveries", "item_id")
    days = sorted(ids_by_day)[3:20]
    sketches = estimates.build_daily_sketches(
        read_input(spark, sample_data, "topic_messages")
    )
    exact_count = len({item_id for day in days for item_id in ids_by_day[day]})
    assert estimates.estimate_distinct_items(
        sketches, days[0], days[-1]
    ) == pytest.approx(exact_count, rel=0.03)


def test_approx_price_quantiles_within_rank_error_bound(spark, data_dir):
    prices_by_day = group_by_day(data_dir, "decoded_messages", "price")
    rows = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        itertools.product(prices_by_day, estimates.PERCENTILES),
    )
    for day, percentile, count, estimate in rows:
        ranks = [
            rank
            for rank, price in enumerate(sorted(prices_by_day[day]), start=1)
            if price == estimate
        ]
        assert count == len(prices_by_day[day])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_name_filter_has_no_false_negatives(spark, data_dir):
    stored_names = {
        row.item_name for row in read_input(spark, data_dir, "catalog_items").collect()
    }
    request_counts = Counter(
        row.path_name for row in read_input(spark, data_dir, "item_requests").collect()
    )
    del request_counts[None]
    rows = estimates.approx_name_prefilter(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], request_counts.items())
    assert all(row.maybe_stored for row in rows if row.path_name in stored_names)
    false_positive_flags = [
        row.maybe_stored for row in rows if row.path_name not in stored_names
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 2


@pytest.mark.parametrize("size", [1, 200_000])
def test_name_filter_has_bounded_size_and_false_positive_rate(spark, space, size):
    table = space.table("names")
    estimates.store_name_filter(
        spark.range(size).selectExpr("'old-' || id AS item_name"), table
    )
    stored_bytes = sum(
        path.stat().st_size for path in Path(table.path).rglob("*") if path.is_file()
    )
    assert stored_bytes <= 2 * size + 4000
    new_names_df = spark.range(50_000).selectExpr("'new-' || id AS path_name")
    assert (
        estimates.prefilter_names(new_names_df, table).filter("maybe_stored").count()
        <= 400
    )


def test_approx_hot_items_within_error_bound(spark, data_dir):
    counts = Counter(
        itertools.chain(
            *group_by_day(data_dir, "decoded_deliveries", "item_id").values()
        )
    )
    rows = approx_hot_items(spark, data_dir).collect()
    total = counts.total()
    assert {item_id for item_id, count in counts.items() if count >= total / 100} <= {
        row.item_id for row in rows
    }
    for item_id, estimate, rows_seen in rows:
        assert rows_seen == total and counts[item_id] >= 0.008 * total
        assert 0 <= counts[item_id] - estimate <= total / 1000


def test_heavy_hitters_keep_bounded_state_across_batches_and_crashes(spark, space):
    topic = space.table("messages", MESSAGE_SCHEMA)
    heavy_hitters = HeavyHitters(space, counters=10)
    batches = [
        [1] * 30 + [100 * batch_id + n // 4 for n in range(170)]
        for batch_id in (1, 2, 3)
    ]
    for ids in batches:
        topic.append(
            create_local_df(
                spark, [message(0, item_id, 1.0) for item_id in ids], MESSAGE_SCHEMA
            )
        )
        with CrashInjector():
            retry_until_success(lambda: heavy_hitters.watch(topic.stream()))
        assert heavy_hitters.summary.read().count() <= 10
    ((item_id, estimate, total),) = heavy_hitters.report(share=0.15).collect()
    assert (item_id, total) == (1, 600) and 90 - 60 <= estimate <= 90


@pytest.mark.parametrize(
    "prices",
    [
        [7.0, 7.0, 9.0],
        [1.0, 1.001, 1.002, 1.01, 1.011, 1.5, 9999.0, 10_000.0],
        [1.0] * 200 + [float(2**power) for power in range(13)],
        [float(n) for n in random.Random(0).sample(range(1, 10_001), 18)],
    ],
    ids=[
        "fewer prices than tiers",
        "tight clusters",
        "one frequent price",
        "spread out",
    ],
)
def test_tiers_have_near_optimal_squared_error(spark, prices):
    df = create_local_df(spark, [(price,) for price in prices], record(price=FLOAT))
    tiered_rows = (
        assign_tiers(df, "price", fit_tiers(df, "price", 5)).orderBy("price").collect()
    )
    groups = [
        list(group)
        for _, group in itertools.groupby(tiered_rows, key=lambda row: row.tier)
    ]
    assert [group[0].tier for group in groups] == list(
        range(1, min(5, len(set(prices))) + 1)
    )
    for group in groups:
        assert group[0].tier_center == pytest.approx(
            np.mean([row.price for row in group])
        )

    values = np.array([row.price for row in tiered_rows])
    splits = itertools.combinations(
        np.flatnonzero(np.diff(values)) + 1, len(groups) - 1
    )
    min_error = min(
        squared_error(np.split(values, split_indices)) for split_indices in splits
    )
    assert (
        squared_error([row.price for row in group] for group in groups)
        <= 1.1 * min_error + 1e-12
    )


def test_price_tiers_cover_in_range_items_and_center_on_mean(spark, data_dir):
    items_df = read_input(spark, data_dir, "catalog_items").filter(
        "price BETWEEN 1 AND 10000"
    )
    tiered_df = pricing.price_tiers(spark, data_dir)
    assert_same_rows(
        tiered_df.select("item_id", "price"),
        items_df.select("item_id", "price").collect(),
    )
    for _, center, mean in (
        tiered_df.groupBy("tier", "tier_center").agg(F.avg("price")).collect()
    ):
        assert center == pytest.approx(mean, rel=1e-12)


def test_price_model_outperforms_median_baseline_on_held_out_items(spark, sample_data):
    rows = pricing.price_from_name_model(spark, sample_data).collect()
    assert all(0 < row.predicted_price < math.inf for row in rows)
    in_range_rows = [row for row in rows if 1 <= row.price <= 10_000]
    median = statistics.median(row.price for row in in_range_rows if not row.held_out)
    held_out = [row for row in in_range_rows if row.held_out]
    model_error = sum(
        abs(math.log(row.predicted_price / row.price)) for row in held_out
    )
    assert model_error <= 0.6 * sum(
        abs(math.log(median / row.price)) for row in held_out
    )


@pytest.mark.parametrize(
    ("training", "price"),
    [([], 1.0), ([make_item(1, "", 30.0, None), make_item(2, "🪑", -4.0)], 30.0)],
)
def test_price_model_ignores_held_out_prices_and_handles_small_training_sets(
    spark, space, training, price
):
    items_df = create_local_df(
        spark, [*training, make_item(5, "unseen words", 9000.0)], ITEM_SCHEMA
    )
    assert pricing.PriceModel(space).train(items_df) == pytest.approx(
        math.log(9000 / price)
    )
    predictions = [
        row.predicted_price
        for row in pricing.PriceModel(space).predict(items_df).collect()
    ]
    assert predictions == pytest.approx([price] * (len(training) + 1))


def test_price_model_learns_large_vocabulary(spark, space):
    rows = [
        make_item(n, f"word{n % 3001}", 10.0 if n % 3001 % 2 else 1000.0, None)
        for n in range(30_000)
    ]
    assert pricing.PriceModel(space).train(
        create_local_df(spark, rows, ITEM_SCHEMA)
    ) < 0.2 * math.log(10)
