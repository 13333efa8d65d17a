"""One-dimensional clustering of a numeric column into tiers, with a verified approximation bound.

Spark aggregates the column into a histogram. Dynamic programming finds the optimal boundaries between
bins, so unlike k-means there is no seed and no risk of a poor local optimum. The within-bin squared
error bounds the approximation error, and bins are split until it is negligible.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.bands import band

INITIAL_BINS = 512
BINS_SPLIT_PER_PASS = 32
PARTS_PER_SPLIT = 16


class Tier(NamedTuple):
    """A contiguous range of values. Tiers are numbered from 1 in ascending order."""

    tier: int
    lowest: float
    highest: float
    tier_center: float


class _Bin(NamedTuple):
    lowest: float
    highest: float
    size: int
    mean: float
    squared_error: float


def fit_tiers(
    df: DataFrame, column: str, num_tiers: int, max_error_ratio: float = 1.1
) -> list[Tier]:
    """Cluster the finite ``column`` into ``num_tiers`` tiers, or one per distinct value if there are fewer.

    The sum of squared errors (SSE) is at most ``max_error_ratio`` times the optimum.
    """
    values = df.select(F.col(column).cast("double").alias("value"))
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return []
    bin_edges = set(np.linspace(min_value, max_value, INITIAL_BINS, endpoint=False))
    while True:
        bins = _build_histogram(values, sorted(bin_edges))
        starts, between_bin_sse = _find_best_split(bins, min(num_tiers, len(bins)))
        within_bin_sse = sum(bin_.squared_error for bin_ in bins)
        sse_lower_bound = (
            max(math.sqrt(between_bin_sse) - math.sqrt(within_bin_sse), 0.0) ** 2
        )
        splittable_bins = [bin_ for bin_ in bins if bin_.lowest < bin_.highest]
        if (
            not splittable_bins
            or between_bin_sse + within_bin_sse <= max_error_ratio * sse_lower_bound
        ):
            spans = enumerate(pairwise([*starts, len(bins)]), start=1)
            return [
                _build_tier(tier_number, bins[start:end])
                for tier_number, (start, end) in spans
            ]
        for bin_ in sorted(splittable_bins, key=lambda bin_: -bin_.squared_error)[
            :BINS_SPLIT_PER_PASS
        ]:
            bin_edges.update(
                np.linspace(bin_.lowest, bin_.highest, PARTS_PER_SPLIT, endpoint=False)
            )


def assign_tiers(df: DataFrame, column: str, tiers: list[Tier]) -> DataFrame:
    """Add ``tier`` and ``tier_center``. A value between two tiers is assigned to the nearest one."""
    boundaries = [
        (lower.highest + upper.lowest) / 2 for lower, upper in pairwise(tiers)
    ]
    value = F.col(column)
    tier_number: Column = F.when(value.isNotNull(), band(value, boundaries) + 1)
    centers = F.lit([tier.tier_center for tier in tiers]).cast("ARRAY<DOUBLE>")
    return df.withColumn("tier", tier_number).withColumn(
        "tier_center", F.try_element_at(centers, "tier")
    )


def _build_histogram(values: DataFrame, bin_edges: list[float]) -> list[_Bin]:
    agg_exprs = (
        "min(value)",
        "max(value)",
        "count(*)",
        "avg(value)",
        "var_pop(value) * count(*)",
    )
    bins = values.groupBy(band(F.col("value"), bin_edges).alias("bin")).agg(
        *map(F.expr, agg_exprs)
    )
    return sorted(_Bin(*row) for row in bins.drop("bin").collect())


def _find_best_split(bins: list[_Bin], num_tiers: int) -> tuple[list[int], float]:
    """Return the index of each tier's first bin and the weighted SSE of bin means around tier means."""
    sizes = np.array([bin_.size for bin_ in bins], dtype=float)
    means = np.array([bin_.mean for bin_ in bins])
    # Entry [k, n] corresponds to the optimal split of the first n bins into k tiers.
    min_sse = np.full((num_tiers + 1, len(bins) + 1), np.inf)
    last_start = np.zeros(min_sse.shape, dtype=int)
    min_sse[0, 0] = 0.0
    for start in range(len(bins)):
        weights = sizes[start:]
        offsets = means[start:] - means[start]
        moment = np.cumsum(weights * offsets)
        segment_sse = np.cumsum(weights * offsets**2) - moment**2 / np.cumsum(weights)
        candidate_sse = min_sse[:-1, start, None] + np.maximum(segment_sse, 0.0)
        is_better = candidate_sse < min_sse[1:, start + 1 :]
        min_sse[1:, start + 1 :][is_better] = candidate_sse[is_better]
        last_start[1:, start + 1 :][is_better] = start

    starts = [len(bins)]
    for tier_number in range(num_tiers, 0, -1):
        starts.insert(0, int(last_start[tier_number, starts[0]]))
    return starts[:-1], float(min_sse[num_tiers, -1])


def _build_tier(tier_number: int, bins: list[_Bin]) -> Tier:
    center = np.average(
        [bin_.mean for bin_ in bins], weights=[bin_.size for bin_ in bins]
    )
    return Tier(tier_number, bins[0].lowest, bins[-1].highest, float(center))
