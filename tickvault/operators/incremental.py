"""What is still missing: load ranges, staleness, request chunks and years.

Each loader resumes a series from its newest stored bar. Instead of one
lookup per instrument, the newest bar of every series comes from one grouped
aggregate, joined once to the universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import intervals
from tickvault.functions.times import as_instant, as_wall_clock


def _micros(c: Column) -> Column:
    """Microseconds since the epoch of a UTC wall clock or instant."""
    return F.unix_micros(c.cast("timestamp"))


def with_intervals(universe: DataFrame, names: list[str]) -> DataFrame:
    """One row per universe instrument and interval name (a generator, not a join)."""
    return universe.withColumn("interval_type", F.explode(F.array(*[F.lit(n) for n in names])))


def series_last_time(candles: DataFrame, names: list[str] | DataFrame) -> DataFrame:
    """Newest stored bar time per (figi, interval_type) of the given intervals.

    ``names`` is a list or a DataFrame with an ``interval_type`` column; the
    latter is applied as a broadcast semi join (at most 13 rows), which lets
    a partitioned store skip the other intervals' folders at run time.
    """
    if isinstance(names, DataFrame):
        wanted = F.broadcast(names.select("interval_type").distinct())
        bars = candles.join(wanted, "interval_type", "left_semi")
    else:
        bars = candles.where(F.col("interval_type").isin(names))
    return bars.groupBy("figi", "interval_type").agg(F.max("time").alias("last_time"))


def load_ranges(series: DataFrame, candles: DataFrame | None, start, as_of,
                last: DataFrame | None = None) -> DataFrame:
    """Range of bars still to load per (figi, interval_type) row of ``series``.

    ``series`` carries ``ipo_date`` and optionally its own ``start``. With
    stored bars the range starts at the newest one, so it is re-read;
    without, at the later of the start and the IPO date. It ends at ``as_of``.
    ``last`` may give the newest bar per series precomputed (figi,
    interval_type, last_time); otherwise it is aggregated from ``candles``.
    """
    if last is None:
        last = series_last_time(candles, series)
    own_start = (F.col("start").cast("timestamp_ntz") if "start" in series.columns
                 else as_wall_clock(start))
    first = F.greatest(own_start, F.col("ipo_date").cast("timestamp_ntz"))
    return (series.join(last, ["figi", "interval_type"], "left")
            .withColumn("has_bars", F.col("last_time").isNotNull())
            .withColumn("range_start", F.coalesce(F.col("last_time"), first))
            .withColumn("range_end", as_wall_clock(as_of)))


def candle_load_ranges(universe: DataFrame, candles: DataFrame, interval: str, start,
                       as_of) -> DataFrame:
    name = intervals.resolve(interval).name
    series = with_intervals(universe.select("figi", "ipo_date"), [name])
    return load_ranges(series, candles, start, as_of).select(
        "figi", "interval_type", "has_bars", "range_start", "range_end")


def is_stale(last_time: Column, threshold_seconds: Column, as_of) -> Column:
    """True with no bars, or when the newest bar is strictly older than the threshold."""
    age = _micros(as_wall_clock(as_of)) - _micros(last_time)
    return last_time.isNull() | (age > threshold_seconds.cast("long") * F.lit(1_000_000))


def _threshold(interval_type: Column) -> Column:
    pairs = []
    for i in intervals.INTERVALS:
        pairs += [F.lit(i.name), F.lit(i.threshold_seconds)]
    return F.create_map(*pairs)[interval_type]


def _chunk_seconds(interval_type: Column) -> Column:
    pairs = []
    for i in intervals.INTERVALS:
        pairs += [F.lit(i.name), F.lit(i.chunk_days * 86400)]
    return F.create_map(*pairs)[interval_type]


def stale_series(universe: DataFrame, candles: DataFrame, interval: str, as_of) -> DataFrame:
    name = intervals.resolve(interval).name
    last = series_last_time(candles, [name])
    series = with_intervals(universe.select("figi"), [name])
    return (series.join(last, ["figi", "interval_type"], "left")
            .select("figi", "interval_type", "last_time",
                    is_stale(F.col("last_time"), _threshold(F.col("interval_type")), as_of)
                    .alias("stale")))


def candle_load_chunks(ranges: DataFrame) -> DataFrame:
    """Cut each non-empty range into consecutive request-sized chunks.

    Chunk n covers [start + (n-1)·len, min(start + n·len, end)); the chunks
    tile the range exactly.
    """
    length = _chunk_seconds(F.col("interval_type")).cast("long") * F.lit(1_000_000)
    s, e = _micros(F.col("range_start")), _micros(F.col("range_end"))
    count = ((e - s) + length - F.lit(1)) / length
    rows = (ranges.where(F.col("range_start") < F.col("range_end"))
            .withColumn("_len", length).withColumn("_s", s).withColumn("_e", e)
            .withColumn("chunk_no", F.explode(F.sequence(F.lit(1), F.floor(count).cast("int")))))
    start_us = F.col("_s") + (F.col("chunk_no") - 1).cast("long") * F.col("_len")
    end_us = F.least(F.col("_s") + F.col("chunk_no").cast("long") * F.col("_len"), F.col("_e"))
    return rows.select(
        "figi", "interval_type", F.col("chunk_no").cast("int").alias("chunk_no"),
        F.timestamp_micros(start_us).cast("timestamp_ntz").alias("chunk_start"),
        F.timestamp_micros(end_us).cast("timestamp_ntz").alias("chunk_end"))


def archive_load_years(universe: DataFrame, start, as_of) -> DataFrame:
    """One row per instrument and calendar year from its first year to now."""
    first = F.greatest(F.year(as_wall_clock(start)), F.year(F.col("ipo_date")))
    last = F.year(as_wall_clock(as_of))
    return (universe.withColumn("_first", first).withColumn("_last", last)
            .where(F.col("_first") <= F.col("_last"))
            .select("figi", F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("year"))
            .select("figi", F.col("year").cast("int").alias("year")))


def dividend_load_ranges(universe: DataFrame, dividends: DataFrame, start, as_of) -> DataFrame:
    """From when each share's dividends still need loading.

    The day after the last stored payment (24 hours), else ``start``; shares
    whose range would start after ``as_of`` are skipped.
    """
    last = dividends.groupBy("figi").agg(F.max("payment_date").alias("_last"))
    begin = F.coalesce(F.col("_last") + F.expr("INTERVAL 24 HOURS"), as_instant(start))
    return (universe.select("figi").join(last, "figi", "left")
            .select("figi", begin.alias("range_start"), as_instant(as_of).alias("range_end"))
            .where(F.col("range_start") <= F.col("range_end")))


def candle_fetch(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Feed rows answering some range: same figi and interval, time in [start, end).

    A semi join, so a row matching several ranges appears once. The ranges
    hold one row per series; the join is on (figi, interval_type) with the
    time bounds as a residual condition.
    """
    r = ranges.select(F.col("figi").alias("_f"), F.col("interval_type").alias("_i"),
                      F.col("range_start").alias("_rs"), F.col("range_end").alias("_re"))
    t = F.col("time").cast("timestamp_ntz")
    cond = ((feed["figi"] == r["_f"]) & (feed["interval_type"] == r["_i"])
            & (t >= r["_rs"]) & (t < r["_re"]))
    return feed.join(r, cond, "left_semi")


def dividend_fetch(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Landed dividends of a range's figi paid within [range_start, range_end]."""
    r = ranges.select(F.col("figi").alias("_f"), F.col("range_start").alias("_rs"),
                      F.col("range_end").alias("_re"))
    cond = ((feed["figi"] == r["_f"]) & (feed["payment_date"] >= r["_rs"])
            & (feed["payment_date"] <= r["_re"]))
    return feed.join(r, cond, "left_semi")
