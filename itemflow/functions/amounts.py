"""Column expressions for prices, taxes and totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Items priced above this go to the serving table.
PRICE_THRESHOLD = 500.0


def is_expensive(threshold: float = PRICE_THRESHOLD) -> Column:
    """Return whether ``price`` exceeds the threshold, or null if ``price`` is null."""
    return F.col("price") > float(threshold)


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def fits_float(value: Column) -> Column:
    """Return whether a double is still finite after casting to a 32-bit float."""
    return is_finite(value.cast("float"))


def total() -> Column:
    """Return ``price`` plus ``tax`` as a double. The tax is an amount, not a rate."""
    return F.col("price").cast("double") + F.col("tax").cast("double")
