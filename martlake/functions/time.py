"""Time arithmetic on ``timestamp_ntz`` columns (wall-clock, no time zone involved)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def fractional_days(start, end) -> Column:
    """Days from ``start`` to ``end`` as a double."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def whole_seconds_floor(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def whole_days_floor(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def day_of(ts) -> Column:
    return F.to_date(_c(ts))
