"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert to the session time zone, which
shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime | date) -> Column:
    """Return a TIMESTAMP_NTZ literal for a naive datetime, or for midnight on a date."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return timestamp_literal(date(1970, 1, 1)) + microsecond * F.unix_micros(timestamp)


def seconds_since_year_one(timestamp: Column) -> Column:
    """Return whole seconds since 0001-01-01, a non-negative value monotonic in ``timestamp``."""
    return (timestamp - timestamp_literal(datetime.min)).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(timestamp))


def format_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as yyyyMMdd-HHmmss."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " -:", "-")


def sent_day() -> Column:
    """Return the date on which a message was sent."""
    return F.col("sent_at").cast("date").alias("sent_day")
