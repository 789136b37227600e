"""Epoch-millisecond conversions and calendar parts, all in UTC.

Timestamps are built as ``timestamp_ntz`` (zone-less UTC wall clock) by adding
an interval to the epoch, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

SECOND_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH))


def epoch_ms_to_second(ms) -> Column:
    """Epoch plus ``ms div 1000`` seconds: integer division drops the milliseconds."""
    return F.timestamp_add("SECOND", _div1000(ms), F.expr(_EPOCH))


def _div1000(ms) -> Column:
    # integer division truncating toward zero, as SQL `div` does
    c = _col(ms).cast("long")
    return ((c - c % 1000) / 1000).cast("long")


def epoch_ms_to_text(ms) -> Column:
    """Epoch milliseconds to ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    return F.date_format(epoch_ms_to_timestamp(ms), SECOND_TEXT_FORMAT)


def epoch_ms_to_date(ms) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def timestamp_text(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_col(ts), SECOND_TEXT_FORMAT)


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of a timestamp.

    The week is the ISO week while the year is the calendar year, so
    2018-12-31 is week 1 of year 2018, as the time dimension labels it.
    """
    c = _col(ts)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
    }


WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "sunday1")


def weekday_number(ts, convention: str) -> Column:
    """Day of week under one of three conventions.

    ``monday0``: Monday 0 .. Sunday 6. ``sunday0``: Sunday 0 .. Saturday 6.
    ``sunday1``: Sunday 1 .. Saturday 7.
    """
    c = _col(ts)
    if convention == "monday0":
        return F.weekday(c)
    if convention == "sunday0":
        return F.dayofweek(c) - 1
    if convention == "sunday1":
        return F.dayofweek(c)
    raise ValueError(f"unknown weekday convention {convention!r}")
