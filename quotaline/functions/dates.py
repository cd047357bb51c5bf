"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def days_between(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end`` as bigint; NULL if either is NULL."""
    return F.datediff(end, start).cast("long")


def whole_days_since_midnight(day: Column, ts: Column) -> Column:
    """Whole days, rounded down, from ``day`` at 00:00 UTC to the instant ``ts``."""
    secs = F.unix_seconds(ts) - F.unix_date(day).cast("long") * F.lit(86400)
    return F.floor(secs / F.lit(86400)).cast("long")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def quarter_start(year: Column, quarter: Column) -> Column:
    return F.make_date(year.cast("int"), (quarter.cast("int") - 1) * 3 + 1, F.lit(1))
