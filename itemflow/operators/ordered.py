"""Skew-resistant window computations that split hot keys across tasks.

A plain window processes each key, or the whole table if unpartitioned, in a single task. These
operators first range-partition the rows into slices of roughly equal size. Windows run within each
key and slice, and only a one-row partial aggregate per slice is propagated to the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from itemflow.frames import is_tiny, materialize, union_by_name
from itemflow.operators.skew import is_hot_key, slice_by

_BEFORE, _AFTER = -1, 1


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following the current row.

    ``function`` must be able to merge its own partial results, as ``F.sum``, ``F.min``, ``F.max``
    and ``nearest`` can.
    """

    function: Callable[[Column], Column]
    value: Column


# The non-null value closest to the current row.
nearest = partial(F.last, ignorenulls=True)


class KeyedOrder:
    """A window ordering by ``order`` within each ``key``, with the hot keys of ``df`` split into slices.

    The first column of ``order`` must be numeric or temporal.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], order: Sequence[str]):
        self._key = key
        self._order = order
        self._hot = is_hot_key(df, key)
        self._slice = F.when(self._hot, slice_by(df.filter(self._hot), order[0]))

    def running(
        self,
        df: DataFrame,
        before: Mapping[str, RunningAggregate] | None = None,
        after: Mapping[str, RunningAggregate] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the rows with the same key ``before`` or ``after`` each row.

        The current row is excluded, and an empty frame yields null. ``df`` is read twice, so
        materialize it if it is expensive to compute.
        """
        specs_by_side = {
            side: specs for side, specs in ((_BEFORE, before), (_AFTER, after)) if specs
        }
        aggregates = [
            (side, *named_spec)
            for side, specs in specs_by_side.items()
            for named_spec in specs.items()
        ]

        def build_window_columns(
            partition_cols: Sequence[str], order: Sequence[str]
        ) -> dict[str, Column]:
            return {
                name: spec.function(F.col(name)).over(
                    _one_sided_window(partition_cols, order, side)
                )
                for side, name, spec in aggregates
            }

        inputs = {name: spec.value for _, name, spec in aggregates}
        sliced = df.withColumns({**inputs, "_slice": self._slice, "_side": F.lit(0)})
        partial_aggregates = (
            sliced.filter(self._hot)
            .groupBy(*self._key, "_slice")
            .agg(
                *(
                    _summarize_slice(name, spec, self._order, side)
                    for side, name, spec in aggregates
                )
            )
        )
        # Add the aggregate of all preceding or following slices as a boundary row on that side of each slice.
        boundary_rows = partial_aggregates.withColumns(
            build_window_columns(self._key, ["_slice"])
        )
        return (
            union_by_name(
                sliced,
                boundary_rows.withColumn(
                    "_side", F.explode(F.lit(list(specs_by_side)))
                ),
            )
            .withColumns(
                build_window_columns([*self._key, "_slice"], ["_side", *self._order])
            )
            .filter("_side = 0")
            .drop("_slice", "_side")
        )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time: str,
    value: Column,
    forward: bool = False,
) -> DataFrame:
    """Add ``matched`` to each left row: the ``value`` of its key's latest right row at or before its time.

    With ``forward``, use the earliest right row at or after that time. Ties on time resolve to the
    greatest value. Null keys never match. Both sides are unioned into one timeline, so the work is
    linear regardless of how many rows share a key.
    """
    is_joinable = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in (*key, time)))
    deduplicated = (
        right.filter(is_joinable).groupBy(*key, time).agg(F.max(value).alias("matched"))
    )
    tiebreaker = F.lit(_AFTER if forward else _BEFORE)
    timeline = materialize(
        union_by_name(
            left.withColumn("_tie", F.lit(0)),
            deduplicated.withColumn("_tie", tiebreaker),
        )
    )
    running_kwargs = {
        "after" if forward else "before": {
            "matched": RunningAggregate(nearest, F.col("matched"))
        }
    }
    matched = KeyedOrder(timeline, key, [time, "_tie"]).running(
        timeline, **running_kwargs
    )
    return matched.filter("_tie = 0").drop("_tie")


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    after: int = 0,
    slice_id: Column | None = None,
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers in ``order`` from ``after`` + 1; also return the last number.

    The first column of ``order`` must be numeric. Only one count per slice is collected. ``df`` is
    read several times, so materialize it if it is expensive to compute.
    """
    if slice_id is None and is_tiny(df):
        df = df.coalesce(1)
        slice_id = F.spark_partition_id()
    elif slice_id is None:
        slice_id = slice_by(df, order[0])
    sliced = df.withColumn("_slice", slice_id)
    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    slice_ids = range(max(slice_sizes, default=0) + 1)
    *offsets, last_number = accumulate(
        (slice_sizes.get(i, 0) for i in slice_ids), initial=after
    )
    slice_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    row_number = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return (
        sliced.withColumn(output_col, slice_offset + row_number).drop("_slice"),
        last_number,
    )


def _one_sided_window(
    partition_cols: Sequence[str], order: Sequence[str], side: int
) -> WindowSpec:
    """Return a window over the rows strictly preceding or following the current row.

    Following rows use a reversed sort order, because Spark recomputes an unbounded-following frame
    for every row.
    """
    sort_cols = [F.asc(name) if side == _BEFORE else F.desc(name) for name in order]
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _summarize_slice(
    name: str, spec: RunningAggregate, order: Sequence[str], side: int
) -> Column:
    value = F.col(name)
    if spec.function is not nearest:
        return spec.function(value).alias(name)
    boundary_agg = F.max_by if side == _BEFORE else F.min_by
    return boundary_agg(value, F.when(value.isNotNull(), F.struct(*order))).alias(name)
