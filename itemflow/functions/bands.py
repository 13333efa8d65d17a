"""Bucket numeric values by fixed boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, boundaries: Sequence[float]) -> Column:
    """Count the ``boundaries`` below ``value`` using binary search. They must be sorted ascending."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.expr(
        f"array({', '.join(f'{float(boundary)!r}D' for boundary in boundaries)})"
    )
    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(
            F.try_element_at(boundary_array, next_index) < value, next_index
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
