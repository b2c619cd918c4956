"""Instants, UTC wall clocks and partition month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_wall_clock(value: str | dt.datetime | Column) -> Column:
    """A literal or column as a UTC wall clock (``timestamp_ntz``)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_instant(value: str | dt.datetime | Column) -> Column:
    """A literal or column as an instant (``timestamp``); the session zone is UTC."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def month_label(time: Column) -> Column:
    """``yyyy_MM`` of a UTC wall clock: the bar's monthly partition."""
    return F.date_format(time, "yyyy_MM")


def years_before(value: str, years: int) -> str:
    """The same wall-clock time ``years`` earlier (29 February becomes the 28th)."""
    t = dt.datetime.fromisoformat(str(value))
    try:
        return str(t.replace(year=t.year - years))
    except ValueError:
        return str(t.replace(year=t.year - years, day=28))
