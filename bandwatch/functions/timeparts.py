"""UTC calendar parts computed from epoch microseconds.

These never depend on the session time zone, so a job run from a session set to
another zone still buckets by UTC day, hour and minute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# The first and last possible timestamps.
FIRST_MICROS, LAST_MICROS = -(2**63), 2**63 - 1


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(us: Column, unit: int) -> Column:
    """``floor(us / unit)`` for whole numbers, exact at any magnitude, up to the ends of the 64-bit range.

    Dividing as doubles loses the last digits of far-future microsecond counts
    (a year-57000 time has 19 of them); taking the remainder off first leaves an
    exact multiple, whose quotient rounds back to the true whole number.
    """
    rest = us % F.lit(unit)
    return F.round((us - rest) / F.lit(unit)).cast("long") - (rest < 0).cast("long")


def truncate_micros(ts: Column | str, unit_micros: int) -> Column:
    """Cut a timestamp down to a whole multiple of ``unit_micros`` since the epoch.

    The first unit that timestamps reach is cut short: it begins with the first possible timestamp.
    """
    us = F.unix_micros(_c(ts))
    start = F.try_subtract(us, F.pmod(us, F.lit(unit_micros)))
    return F.when(us.isNotNull(), F.timestamp_micros(F.coalesce(start, F.lit(FIRST_MICROS))))


def utc_minute(ts: Column | str) -> Column:
    return truncate_micros(ts, MICROS_PER_MINUTE)


def utc_hour(ts: Column | str) -> Column:
    return truncate_micros(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = floor_div(F.unix_micros(_c(ts)), MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def layout_date(ts: Column | str) -> Column:
    """The UTC date whose folder holds a row. Times that are missing or past the year 9999 share that year's last day.

    Milliseconds sent as seconds spread one real week over thousands of far-future dates; each would be a folder.
    """
    return F.least(utc_date(ts), F.lit("9999-12-31").cast("date"))


def micros_apart(later: Column, earlier: Column) -> Column:
    """``later - earlier`` of two microsecond counts, at most as far apart as 64 bits can tell."""
    end = F.when(later > earlier, F.lit(LAST_MICROS)).when(later < earlier, F.lit(FIRST_MICROS))
    return F.coalesce(F.try_subtract(later, earlier), end)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond unless the two are 292,000 years apart."""
    a, b = F.unix_micros(_c(later)), F.unix_micros(_c(earlier))
    return F.coalesce(F.try_subtract(a, b).cast("double"), a.cast("double") - b.cast("double")) / F.lit(float(MICROS_PER_SECOND))
