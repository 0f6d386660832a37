"""Epoch-millisecond conversions and calendar parts.

Every conversion goes through ``timestamp_ntz`` values built by adding the epoch offset to
``1970-01-01 00:00:00``. The result is the UTC wall-clock time whatever the session time zone,
and all parts below read that wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    """``1970-01-01 00:00:00`` as a ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts: Column | str = "ts") -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz``, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts), epoch())


def epoch_ms_to_second(ts: Column | str = "ts") -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` cut to the second by integer division.

    ``ts - ts % 1000`` is ``(ts div 1000) * 1000``: the remainder truncates toward zero, as
    integer division does, and the arithmetic stays in longs.
    """
    ts = _col(ts)
    return F.timestamp_add("MILLISECOND", ts - ts % 1000, epoch())


def event_date(ts: Column | str = "ts") -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return epoch_ms_to_timestamp(ts).cast("date")


def hour(t: Column) -> Column:
    return F.hour(t)


def day(t: Column) -> Column:
    return F.dayofmonth(t)


def month(t: Column) -> Column:
    return F.month(t)


def year(t: Column) -> Column:
    """The calendar year, even where the ISO week belongs to the neighbouring year."""
    return F.year(t)


def iso_week(t: Column) -> Column:
    """ISO 8601 week number: weeks start on Monday and week 1 holds the year's first Thursday."""
    return F.weekofyear(t)


def weekday_monday0(t: Column) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(t)


def weekday_sunday0(t: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(t) - 1


def calendar_columns(t: Column, weekday: str = "sunday0") -> list[Column]:
    """The time dimension's parts of ``t``: hour, day, week, month, year, weekday."""
    wd = weekday_sunday0(t) if weekday == "sunday0" else weekday_monday0(t)
    return [
        hour(t).alias("hour"),
        day(t).alias("day"),
        iso_week(t).alias("week"),
        month(t).alias("month"),
        year(t).alias("year"),
        wd.alias("weekday"),
    ]
