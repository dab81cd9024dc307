"""Scalar column expressions: flags, safe arithmetic, dates and clocks.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Division that gives null for a zero or null denominator, and never infinity."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end, sub-second parts kept; null if either is null.

    Zone-less timestamps are subtracted as wall-clock values (a day-time
    interval), so the result never depends on the session time zone, even
    across a daylight-saving change there.
    """
    seconds = (end - start).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(1000000)).cast("bigint").cast("double") / F.lit(6e7)


def monday_of(d: Column) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    return F.trunc(F.to_date(d), "week")


def month_start(d: Column) -> Column:
    return F.trunc(F.to_date(d), "month")


def iso_week_label(d: Column) -> Column:
    """ISO week-year label such as 2025-W11."""
    return F.format_string(
        "%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d)
    )


def year_month(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def day_start(d: dt.date) -> Column:
    """Midnight of a date as a zone-less timestamp literal (built from text, so no zone applies)."""
    return F.lit(f"{d:%Y-%m-%d} 00:00:00").cast("timestamp_ntz")


def as_date(value) -> dt.date:
    """Accept a date, datetime or 'yyyy-MM-dd' string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period_start(ts: Column, grain: str) -> Column:
    """First day of the daily, weekly (Monday) or monthly period of a timestamp."""
    if grain == "daily":
        return F.to_date(ts)
    if grain == "weekly":
        return monday_of(ts)
    if grain == "monthly":
        return month_start(ts)
    raise ValueError(f"unknown grain {grain!r}; use daily, weekly or monthly")
