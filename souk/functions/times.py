"""Date and time parsing and the dashboard's date-range predicate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: yyyy-MM-dd, or yyyy-MM-dd then T or a space then
# HH:mm:ss with an optional fraction of one to six digits, surrounded by
# optional spaces, which a cast ignores as well.
ISO_TIMESTAMP_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\s*$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """Each value parsed alone after trimming white space; other forms and
    impossible times (2024-02-30, 25:00:00) give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_iso_date(c: Column | str) -> Column:
    """yyyy-MM-dd text to a date; anything else (or an impossible day) NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def _day(value) -> str:
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def in_date_range(c: Column | str, start, end, whole_end_day: bool = False) -> Column:
    """``start 00:00:00 <= c <= end 00:00:00`` on a timestamp column.

    By default the end day contributes only its midnight, as a timestamp
    compared with two dates does; ``whole_end_day`` includes all of it.
    Literals are typed, so the range reaches the Parquet scan when ``c`` is
    a stored column.
    """
    c = _col(c)
    lo = F.lit(_day(start)).cast("timestamp_ntz")
    if whole_end_day:
        hi = F.date_add(F.lit(_day(end)).cast("date"), 1).cast("timestamp_ntz")
        return (c >= lo) & (c < hi)
    hi = F.lit(_day(end)).cast("timestamp_ntz")
    return (c >= lo) & (c <= hi)
