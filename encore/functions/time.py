"""Time expressions over epoch-millisecond event times.

All results are zone-free (``timestamp_ntz``) so no session time zone can move
them, and every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch plus ``ms`` integer-divided by 1000 seconds (truncated toward zero).

    This is the warehouse's ``start_time``: milliseconds are dropped, and
    ``-1500`` ms gives ``1969-12-31 23:59:59``.
    """
    ms = _col(ms)
    # Exact integer division toward zero: Spark's % keeps the dividend's sign.
    seconds = ((ms - ms % 1000) / 1000).cast("bigint")
    return F.timestamp_add("SECOND", seconds, _epoch())


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch plus ``ms`` milliseconds, milliseconds kept, zone-free."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def hour_of(t: Column | str) -> Column:
    return F.hour(_col(t))


def day_of_month(t: Column | str) -> Column:
    return F.dayofmonth(_col(t))


def iso_week(t: Column | str) -> Column:
    """ISO 8601 week number: weeks start Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(t))


def month_of(t: Column | str) -> Column:
    return F.month(_col(t))


def calendar_year(t: Column | str) -> Column:
    """Calendar year, not the ISO week-based year."""
    return F.year(_col(t))


def weekday_sunday0(t: Column | str) -> Column:
    """Day of week with Sunday = 0 up to Saturday = 6."""
    return F.dayofweek(_col(t)) - 1


def calendar_parts(t: Column | str) -> list[Column]:
    """The six calendar parts of the time dimension, aliased."""
    return [
        hour_of(t).alias("hour"),
        day_of_month(t).alias("day"),
        iso_week(t).alias("week"),
        month_of(t).alias("month"),
        calendar_year(t).alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]


def timestamp_text(t: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zone-free timestamp."""
    return F.date_format(_col(t), "yyyy-MM-dd HH:mm:ss")
