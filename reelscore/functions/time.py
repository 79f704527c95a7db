"""Time conversions that never depend on the session time zone.

Event times are held as ``timestamp_ntz`` values carrying UTC wall-clock time,
so calendar years, months and days come out the same in every session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_to_ntz(epoch: Column | str) -> Column:
    """Epoch seconds as UTC wall-clock time without a zone."""
    return F.timestamp_add("SECOND", F.col(epoch) if isinstance(epoch, str) else epoch, epoch_ntz())


def ntz_to_epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC of a ``timestamp_ntz`` value."""
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), F.col(ts) if isinstance(ts, str) else ts)


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a ``timestamp_ntz`` value."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month").cast("timestamp_ntz")


def period_start(ts: Column | str, unit: str) -> Column:
    """First instant of the calendar ``unit`` ('year', 'month', 'week' or 'day')."""
    c = F.col(ts) if isinstance(ts, str) else ts
    unit = unit.lower()
    if unit in ("year", "month", "week"):
        return F.trunc(F.to_date(c), unit).cast("timestamp_ntz")
    if unit == "day":
        return F.to_date(c).cast("timestamp_ntz")
    raise ValueError(f"unsupported period unit: {unit}")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a zoned ``timestamp`` value, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def as_of_date(as_of: str | _dt.datetime | _dt.date) -> _dt.date:
    """The calendar date of an ``as_of`` parameter given as text or a datetime."""
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.datetime.fromisoformat(str(as_of)).date()


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ISO text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
