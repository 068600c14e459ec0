"""Calendar parts of wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_day_of_week(ts: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7 (``dayofweek`` starts on Sunday)."""
    return F.weekday(ts) + 1


def is_weekend_day(iso_day: Column) -> Column:
    """True for ISO days 6 and 7."""
    return iso_day.isin(6, 7)


def ntz_literal(value) -> Column:
    """A wall-clock (zone-less) timestamp literal, independent of any clock zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_literal(value) -> Column:
    """An instant literal; naive datetimes are read as UTC."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    offset = "+00:00" if value.utcoffset() is None else value.strftime("%z")
    if len(offset) == 5:
        offset = offset[:3] + ":" + offset[3:]
    return F.lit(text + offset).cast("timestamp")
