"""Holes in stored one-minute history, and the bars that fill them.

An incremental load resumes behind the last stored bar, so days missed before
it are never asked for again. A day is missed when others traded on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault import schemas


def trading_calendar(days: DataFrame) -> DataFrame:
    """Every date from the first to the last of ``days(figi, day)``.

    ``trading`` says whether any instrument has bars on it and ``number`` counts
    the trading days before it. One row per date, so it stays small.
    """
    span = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where(F.col("a").isNotNull())
    dates = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    traded = days.select("day").distinct().withColumn("trading", F.lit(True))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (dates.join(traded, "day", "left").withColumn("trading", F.coalesce("trading", F.lit(False)))
            .withColumn("number", F.coalesce(F.sum(F.col("trading").cast("bigint")).over(running), F.lit(0))))


def find_holes(days: DataFrame, universe: DataFrame, calendar: DataFrame, start) -> DataFrame:
    """Longest runs of trading days on which an instrument has no bars.

    ``days(figi, day)`` are the dates with bars. An instrument is checked from
    the later of ``start`` and its ``ipo_date`` to its last bar. Returns
    ``figi, hole_start, hole_end, trading_days``. An instrument has one row per
    date here, so its window stays small however often it trades.
    """
    first = F.lit(str(start)).cast("timestamp_ntz").cast("date")
    dated = F.broadcast(calendar.select("day", "number"))
    # a date before the calendar has no trading day before it; one behind it has no bars after it
    begins = (universe.select("figi", F.greatest(first, F.col("ipo_date")).alias("from_day"))
              .join(dated.withColumnRenamed("day", "from_day"), "from_day", "left")
              .select("figi", "from_day", F.coalesce("number", F.lit(0)).alias("from_number")))
    own = days.join(begins, "figi").where(F.col("day") >= F.col("from_day")).join(dated, "day")
    previous = F.lag("number").over(Window.partitionBy("figi").orderBy("number"))
    runs = (own.withColumn("low", F.coalesce(previous + 1, F.col("from_number")))
            .where(F.col("low") < F.col("number"))
            .select("figi", "low", (F.col("number") - 1).alias("high")))
    traded = calendar.where("trading")
    day_of = lambda number, name: F.broadcast(traded.select(F.col("number").alias(number), F.col("day").alias(name)))
    return (runs.join(day_of("low", "hole_start"), "low").join(day_of("high", "hole_end"), "high")
            .select("figi", "hole_start", "hole_end", (F.col("high") - F.col("low") + 1).alias("trading_days")))


def filling_bars(holes: DataFrame, archived: DataFrame, fed: DataFrame) -> DataFrame:
    """The bars that fall into holes, one per time, with the ``hole_start`` they belong to.

    A time found in both sources takes the archive's values. In an archive the
    last member in name order and its last line win, in the feed the last arrival.
    Bars meet holes by instrument and date, which no busy instrument can skew.
    """
    wanted = holes.select("figi", "hole_start", F.explode(F.sequence("hole_start", "hole_end")).alias("day"))
    none = lambda kind: F.lit(None).cast(kind)
    key, values = schemas.CANDLE_KEY, schemas.CANDLE_VALUES
    rows = (archived.select(*key, *values, F.struct(F.lit(1).alias("source"), "member", "line_no", "path",
                                                    none("bigint").alias("seq")).alias("order"))
            .unionByName(fed.select(*key, *values, F.struct(F.lit(0).alias("source"), none("string").alias("member"),
                                                            none("int").alias("line_no"), none("string").alias("path"), "seq").alias("order"))))
    return (rows.withColumn("day", F.col("time").cast("date")).join(wanted, ["figi", "day"])
            .groupBy(*key, "hole_start", "day").agg(F.max_by(F.struct(*values), "order").alias("bar"))
            .select(*key, "bar.*", "hole_start", "day"))
