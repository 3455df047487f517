"""Time expressions: hour buckets, UTC dates and date windows.

Buckets and dates are computed from epoch seconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def utc_instant(value: str | dt.date | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from ``yyyy-MM-dd[ HH:mm[:ss]]`` text, a date or a datetime.

    Naive datetimes are taken as UTC. Bad text raises ``ValueError`` before any job runs.
    """
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = value.strip().replace("T", " ").rstrip("Z")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(utc_instant(value)).cast("timestamp")


def hour_bucket(ts: Column) -> Column:
    """Event time truncated to the hour, in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(HOUR_SECONDS * 1_000_000)) * HOUR_SECONDS)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_SECONDS * 1_000_000)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(HOUR_SECONDS * 1_000_000.0)


def in_window(hour: Column, start, end, closed: str = "both") -> Column:
    """Hour buckets between 00:00 UTC of ``start`` and 00:00 UTC of ``end``.

    ``closed="both"`` keeps both bounds, so a one-day window spans 25 buckets, up to
    00:59:59 on the end date. ``closed="left"`` excludes the end (24 buckets per day).
    """
    lo, hi = ts_lit(start), ts_lit(end)
    if closed == "both":
        return (hour >= lo) & (hour <= hi)
    if closed == "left":
        return (hour >= lo) & (hour < hi)
    raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")


def previous_day_bounds(run_time) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[yesterday 00:00, today 00:00)`` in UTC for a run time (the T-1 window)."""
    t = utc_instant(run_time)
    today = dt.datetime(t.year, t.month, t.day, tzinfo=UTC)
    return today - dt.timedelta(days=1), today


def start_of_day(value=None) -> dt.datetime:
    """00:00 UTC of the given instant's day (of now if ``None``)."""
    t = utc_instant(value) if value is not None else dt.datetime.now(tz=UTC)
    return dt.datetime(t.year, t.month, t.day, tzinfo=UTC)
