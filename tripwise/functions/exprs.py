"""Column expressions shared by the operators.

All time arithmetic works on wall-clock ``timestamp_ntz`` values and gives the
same answer under any session time zone: seconds come from subtracting the two
timestamps and casting the interval, months from truncating the date part, and
weekdays from ``dayofweek``. Everything here stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_seconds(pickup: str | Column = "pickup_time", dropoff: str | Column = "dropoff_time") -> Column:
    """Dropoff minus pickup in seconds, as a double; null when either is null.

    The day-time interval is cast to decimal(18, 6), which holds any span between
    two timestamps exactly and is backed by a long, then to double.
    """
    return (col(dropoff) - col(pickup)).cast("decimal(18,6)").cast("double")


def duration_minutes(secs: Column) -> Column:
    return secs / F.lit(60.0)


def cleaning_speed(distance: Column, secs: Column) -> Column:
    """Miles per hour for cleaning: 0 unless the trip lasted a positive time."""
    return F.when(secs > 0, distance / (secs / F.lit(3600.0))).otherwise(F.lit(0.0))


def trip_speed(distance: Column, secs: Column) -> Column:
    """Miles per hour for speed reports: null unless the trip lasted a positive time."""
    return F.when(secs > 0, distance / (secs / F.lit(3600.0)))


def month_start(ts: str | Column = "pickup_time") -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(col(ts).cast("date"), "MM")


def weekday_sunday0(ts: str | Column = "pickup_time") -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(col(ts)) - F.lit(1)).cast("int")


def ts_literal(value: dt.datetime) -> Column:
    """A wall-clock literal. Built from text: a Python datetime literal would be a zoned
    timestamp and would shift by the session time zone when cast."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def since_year(ts: str | Column, year: int) -> Column:
    """``ts >= year-01-01``: a range test on the raw column, so it reaches the Parquet scan."""
    return col(ts) >= ts_literal(dt.datetime(year, 1, 1))


def in_year_months(ts: str | Column, years, months=None) -> Column:
    """Pickup in one of ``years`` (and, if given, one of ``months``), as OR-ed half-open ranges.

    Ranges on the raw timestamp push down to the scan, unlike ``year(ts) IN (...)``.
    """
    c = col(ts)
    cond = None
    for y in sorted(set(years)):
        spans = [(y, 1, y + 1, 1)] if months is None else [
            (y, m, y + (m == 12), 1 if m == 12 else m + 1) for m in sorted(set(months))
        ]
        for y0, m0, y1, m1 in spans:
            part = (c >= ts_literal(dt.datetime(y0, m0, 1))) & (c < ts_literal(dt.datetime(y1, m1, 1)))
            cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def ghost_rule(speed: Column, minutes: Column, distance: Column, fare: Column,
               max_mph: float = 65.0, min_minutes: float = 1.0, short_fare: float = 20.0) -> Column:
    """True for an implausible trip, under SQL three-valued logic; thresholds are strict."""
    return (
        (speed > F.lit(max_mph))
        | ((minutes < F.lit(min_minutes)) & (fare > F.lit(short_fare)))
        | ((distance == F.lit(0.0)) & (fare > F.lit(0.0)))
    )


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 over no rows (SQL ``count_if``)."""
    return F.count(F.when(cond, F.lit(1)))


def percent_change(before: Column, after: Column) -> Column:
    """100 * (after - before) / before as a double; null when before is 0 or null."""
    return F.when(before != 0, F.lit(100.0) * (after - before) / before)
