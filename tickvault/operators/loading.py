"""The incremental bar load, for any set of (figi, interval) load requests.

A request names a series and a time range. The feed rows answering it are
normalized, copies collapse, and per bar key the latest arrival wins. A
series stops at its first bar the store would refuse, as a loader that stops
at its first failed write would: only accepted bars strictly before the
earliest rejected time load, so the next run resumes without a hole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators.incremental import candle_fetch, is_stale, load_ranges, _threshold
from tickvault.operators.normalize import normalize_candles
from tickvault.operators.series import latest_per_key
from tickvault.operators.validate import with_candle_reasons

REQUEST_KEY = ["request_id", "figi", "interval_type"]


def due_requests(series: DataFrame, candles: DataFrame | None, start, as_of,
                 last: DataFrame | None = None) -> DataFrame:
    """Ranges of the series that are stale (no bars, or older than the threshold).

    ``series`` has request_id, figi, interval_type, ipo_date and optionally start.
    """
    ranges = load_ranges(series, candles, start, as_of, last)
    return ranges.where(is_stale(F.col("last_time"), _threshold(F.col("interval_type")), as_of))


def fetched_winners(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the winning normalized bar of each key in its range, with reasons."""
    rows = candle_fetch(feed, requests)
    bars = normalize_candles(rows, once=False)
    winners = latest_per_key(bars, schemas.CANDLE_KEY)
    checked = with_candle_reasons(winners)
    r = requests.select("request_id", "figi", "interval_type", "range_start", "range_end")
    # attach each bar to the request(s) whose range holds it
    return checked.join(r, ["figi", "interval_type"]).where(
        (F.col("time") >= F.col("range_start")) & (F.col("time") < F.col("range_end")))


def cut_at_first_reject(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into loaded bars (before the series' first rejected time) and rejects."""
    # one row per series with a reject; joined back rather than windowed, so a
    # heavily traded series is never gathered into a single task
    first_bad = (checked.where(F.size("reasons") > 0).groupBy(*REQUEST_KEY)
                 .agg(F.min("time").alias("_first_bad")))
    marked = checked.join(first_bad, REQUEST_KEY, "left")
    loaded = marked.where((F.size("reasons") == 0)
                          & (F.col("_first_bad").isNull() | (F.col("time") < F.col("_first_bad"))))
    rejects = marked.where(F.size("reasons") > 0).select(
        "request_id", "seq", "figi", "interval_type", "time", "reasons")
    return loaded.drop("_first_bad"), rejects
