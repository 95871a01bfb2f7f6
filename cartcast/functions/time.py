"""Time expressions.  Event times carry no zone, so everything stays in TIMESTAMP_NTZ
and no expression depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def day(value: datetime | date) -> Column:
    """A date literal for the calendar day of `value`."""
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def event_day(col: str | Column = "time") -> Column:
    """Calendar day of an event."""
    return F.to_date(col)


def event_hour(col: str | Column = "time") -> Column:
    """Hour of the day (0 to 23) of an event."""
    return F.hour(col)


def hours_between(start: str | Column, end: datetime | Column) -> Column:
    """Whole hours elapsed from `start` to `end`, rounded down (23:59:59 to midnight is 0)."""
    end_col = ts(end) if isinstance(end, datetime) else end
    start_col = F.col(start) if isinstance(start, str) else start
    return F.timestamp_diff("HOUR", start_col, end_col)


def in_window(col: str | Column, start: datetime, end: datetime) -> Column:
    """Half-open window test `start <= col < end` on a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts(start)) & (c < ts(end))
