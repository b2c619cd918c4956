"""The 13 bar intervals: labels, stored names, staleness and request sizes.

A user names an interval by its short label (``1min``); the stored tables and
the provider use the long enum name (``CANDLE_INTERVAL_1_MIN``). Each interval
also fixes how old its newest bar may be before the series is reloaded, and how
much time one provider request covers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Interval:
    label: str
    name: str
    threshold_seconds: int   # a series older than this is stale
    chunk_days: int          # time covered by one provider request
    bucket_minutes: int      # fixed bucket length; 0 for day, week, month
    calendar_unit: str       # "", "day", "week" or "month"


_MIN = 60
_HOUR = 3600
_DAY = 86400

# label, stored name, staleness threshold, request chunk, bucket
INTERVALS: tuple[Interval, ...] = (
    Interval("1min", "CANDLE_INTERVAL_1_MIN", _MIN, 1, 1, ""),
    Interval("2min", "CANDLE_INTERVAL_2_MIN", _MIN, 1, 2, ""),
    Interval("3min", "CANDLE_INTERVAL_3_MIN", _MIN, 1, 3, ""),
    Interval("5min", "CANDLE_INTERVAL_5_MIN", _MIN, 1, 5, ""),
    Interval("10min", "CANDLE_INTERVAL_10_MIN", _MIN, 1, 10, ""),
    Interval("15min", "CANDLE_INTERVAL_15_MIN", _MIN, 1, 15, ""),
    Interval("30min", "CANDLE_INTERVAL_30_MIN", _MIN, 1, 30, ""),
    Interval("1hour", "CANDLE_INTERVAL_HOUR", _MIN, 1, 60, ""),
    Interval("2hour", "CANDLE_INTERVAL_2_HOUR", _HOUR, 60, 120, ""),
    Interval("4hour", "CANDLE_INTERVAL_4_HOUR", _HOUR, 60, 240, ""),
    Interval("1day", "CANDLE_INTERVAL_DAY", 24 * _HOUR, 1440, 0, "day"),
    Interval("1week", "CANDLE_INTERVAL_WEEK", 7 * _DAY, 10080, 0, "week"),
    Interval("1month", "CANDLE_INTERVAL_MONTH", 30 * _DAY, 43200, 0, "month"),
)

BY_LABEL = {i.label: i for i in INTERVALS}
BY_NAME = {i.name: i for i in INTERVALS}
MINUTE = BY_LABEL["1min"]
NAMES = tuple(i.name for i in INTERVALS)
LABELS = tuple(i.label for i in INTERVALS)
COARSER = tuple(i for i in INTERVALS if i is not MINUTE)


def resolve(interval: str) -> Interval:
    """Accept a label or a stored name; anything else is an error."""
    if interval in BY_LABEL:
        return BY_LABEL[interval]
    if interval in BY_NAME:
        return BY_NAME[interval]
    raise ValueError(f"unknown interval {interval!r}; expected one of {LABELS}")


INTERVAL_SCHEMA = T.StructType([
    T.StructField("label", T.StringType(), False),
    T.StructField("interval_type", T.StringType(), False),
    T.StructField("threshold_seconds", T.LongType(), False),
    T.StructField("chunk_seconds", T.LongType(), False),
])


def interval_table(spark: SparkSession) -> DataFrame:
    """The 13-row interval table; it never grows, so joins broadcast it."""
    rows = [(i.label, i.name, i.threshold_seconds, i.chunk_days * _DAY) for i in INTERVALS]
    return F.broadcast(spark.createDataFrame(rows, INTERVAL_SCHEMA))


def label_to_name(label: Column) -> Column:
    """Map a label column to the stored name; NULL for an unknown label."""
    pairs = []
    for i in INTERVALS:
        pairs += [F.lit(i.label), F.lit(i.name)]
    return F.try_element_at(F.create_map(*pairs), label)


def bucket_start(interval: Interval, time: Column) -> Column:
    """Start of the UTC-aligned bucket of ``interval`` holding ``time``.

    Fixed buckets start at whole multiples of their length since the epoch;
    days at midnight, weeks on Monday and months on the first day. ``time`` is
    a UTC wall clock (``timestamp_ntz``) and so is the result.
    """
    if interval.calendar_unit:
        unit = interval.calendar_unit
        return F.date_trunc(unit, time).cast("timestamp_ntz")
    length = interval.bucket_minutes * 60
    # whole microseconds since the epoch of the wall clock, floored to the bucket
    micros = F.unix_micros(time.cast("timestamp"))
    step = F.lit(length * 1_000_000)
    floored = micros - F.pmod(micros, step)
    return F.timestamp_micros(floored).cast("timestamp_ntz")
