"""Tests for data quality rules, the validation store and suite drafting helpers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemflow.frames import create_local_df
from itemflow.operators.statistics import TrimmedRange, seeded_sample, trim_outliers
from itemflow.plans.suite_drafting import sampled_suite_estimate, trimmed_range_rules
from itemflow.schemas import (
    AMOUNT_COLUMNS,
    FILE_LINE_SCHEMA,
    FLOAT,
    ITEM_SCHEMA,
    POSTED_BODY_SCHEMA,
    record,
)
from itemflow.sources.inputs import read_input
from itemflow.sources.namespace import Namespace
from tests.support import assert_same_rows


def expected_trimmed_range(column, values):
    inliers = np.array(
        [value for value in values if value is not None and math.isfinite(value)]
    )
    if not inliers.size:
        return TrimmedRange(column)
    iterations = 0
    while iterations < 20 and inliers.min() < inliers.max():
        inlier_mask = np.abs(inliers - inliers.mean()) <= 3 * inliers.std()
        if inlier_mask.all():
            break
        inliers = inliers[inlier_mask]
        iterations = iterations + 1
    return TrimmedRange(column, inliers.min(), inliers.max(), inliers.size, iterations)


def test_sample_depends_on_seed_but_not_row_order(spark):
    def collect_sample(df, seed):
        return set(seeded_sample(df, "id", 20, seed).collect())

    df = spark.range(500)
    assert collect_sample(df, 1) == collect_sample(
        df.repartition(7).sortWithinPartitions(F.desc("id")), 1
    )
    assert len(collect_sample(df, 1) | collect_sample(df, 2)) > 30


@pytest.mark.parametrize(
    "values",
    [
        [None, math.nan, math.inf],
        [0.1] * 7,
        [0.0] * 9 + [10.0],
        [1e30, *(10_000 + n / 512 for n in range(40)), 10_001.0],
        [0.0] * 30 + [10.0**power for power in range(25)],
    ],
    ids=[
        "no values",
        "all equal",
        "on the limit",
        "narrow after a huge one",
        "too many passes",
    ],
)
def test_trim_outliers_matches_numpy_reference(spark, values):
    df = create_local_df(spark, [(value,) for value in values], record(price=FLOAT))
    float32_values = [row.price for row in df.collect()]
    assert trim_outliers(df, ["price"]) == [
        expected_trimmed_range("price", float32_values)
    ]


@pytest.mark.parametrize("folder", ["sample_data", "empty_data"])
def test_trimmed_range_rules_match_numpy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalog, serving = (
        read_input(spark, data_dir, f"{prefix}_items").collect()
        for prefix in ("catalog", "serving")
    )
    expected = []
    for column in AMOUNT_COLUMNS:
        trimmed = expected_trimmed_range(column, [row[column] for row in catalog])
        values = [row[column] for row in serving if row[column] is not None]
        outlier_count = sum(
            not trimmed.min_value <= value <= trimmed.max_value for value in values
        )
        expected.append(
            (
                column,
                trimmed.min_value,
                trimmed.max_value,
                trimmed.kept_count,
                trimmed.rounds,
                outlier_count,
            )
        )
    assert_same_rows(trimmed_range_rules(spark, data_dir), expected)
