"""Day-first date and version parsing, and calendar keys and labels."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes accepted: two-digit day and month, four-digit year, and for a
# version a 24-hour time to the minute.
DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
MINUTE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"
DATE_FORMAT = "dd/MM/yyyy"
MINUTE_FORMAT = "dd/MM/yyyy HH:mm"


def parse_day_first_date(c: Column) -> Column:
    """``dd/MM/yyyy`` text naming a real day, else NULL. The text is not trimmed."""
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, DATE_FORMAT))


def parse_day_first_minute(c: Column) -> Column:
    """``dd/MM/yyyy HH:mm`` text read as UTC, else NULL, whatever the session time zone."""
    return F.when(
        c.rlike(MINUTE_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(MINUTE_FORMAT + " Z")),
    )


def date_key(c: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_key(c: Column) -> Column:
    """yyyymm as an integer."""
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_name(c: Column) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(c, "MMMM")


def month_year_label(c: Column) -> Column:
    """Short month and year, e.g. Jan 2025."""
    return F.date_format(c, "MMM yyyy")


def day_name(c: Column) -> Column:
    """Full English day name, e.g. Sunday."""
    return F.date_format(c, "EEEE")


def ts_literal(ts: datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    micros = round(ts.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
