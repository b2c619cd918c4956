"""A live quote board from the streamed one-minute bars.

The stream keeps one row per instrument and day in ``daily_quotes``: first and
last price, range and volume. A batch recomputes the days that its bars touch
from the stored bars, so late and re-sent bars correct them and a replayed file
changes nothing. The board is read from each instrument's last two days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault import intervals, schemas
from tickvault.functions.times import month_label
from tickvault.operators.resample import minute_bars
from tickvault.plans.store import partition_filter, stored_in
from tickvault.sources.tables import exists, read_table, table_path

QUOTES = "daily_quotes"
PRICE = schemas.PRICE.simpleString()
QUOTES_SCHEMA = (f"figi string, day date, open {PRICE}, high {PRICE}, low {PRICE}, close {PRICE}, "
                 "volume bigint, last_time timestamp_ntz, month string")


def day_quotes(minutes: DataFrame) -> DataFrame:
    """One row per instrument and UTC date. Partial sums keep busy instruments cheap."""
    return (minutes.groupBy("figi", F.col("time").cast("date").alias("day"))
            .agg(F.min_by("open_price", "time").alias("open"), F.max("high_price").alias("high"),
                 F.min("low_price").alias("low"), F.max_by("close_price", "time").alias("close"),
                 F.sum("volume").alias("volume"), F.max("time").alias("last_time"))
            .withColumn("month", month_label(F.col("day"))))


def read_quotes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(QUOTES_SCHEMA).parquet(table_path(store, QUOTES))


def _write(quotes: DataFrame, store: str) -> None:
    (quotes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(table_path(store, QUOTES)))


def update_quotes(spark: SparkSession, store: str, touched: DataFrame | None = None) -> None:
    """Bring ``daily_quotes`` up to the stored bars.

    ``touched`` are the bars a batch brought; only their months are read and
    rewritten, and other days in them keep their rows. Without a table yet, or
    without ``touched``, it is built from all stored bars.
    """
    minutes = minute_bars(read_table(spark, store, "candles"))
    if touched is None or not exists(spark, table_path(store, QUOTES)):
        _write(day_quotes(minutes), store)
        return
    days = (touched.where(F.col("interval_type") == intervals.MINUTE.name)
            .select("figi", F.col("time").cast("date").alias("day")).distinct().checkpoint())
    months = days.select(F.lit(intervals.MINUTE.name).alias("interval_type"), month_label(F.col("day")).alias("month")).distinct()
    bars = stored_in(minutes, months).withColumn("day", F.col("time").cast("date"))
    fresh = day_quotes(bars.join(days, ["figi", "day"], "left_semi"))
    old = read_quotes(spark, store).withColumn("interval_type", F.lit(intervals.MINUTE.name)).where(partition_filter(months))
    kept = old.drop("interval_type").join(days, ["figi", "day"], "left_anti")
    _write(kept.unionByName(fresh).checkpoint(), store)       # reads what it replaces


def quote_board(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each catalog instrument's last day beside the close of the trading day before it."""
    by_day = Window.partitionBy("figi").orderBy(F.desc("day"))
    last = (quotes.withColumn("previous_close", F.lead("close").over(by_day))
            .withColumn("_n", F.row_number().over(by_day)).where("_n = 1"))
    change = F.when(F.col("previous_close") != 0,
                    100 * (F.col("close") - F.col("previous_close")).cast("double") / F.col("previous_close").cast("double"))
    return last.join(catalog.select("figi", "ticker"), "figi").select(
        "figi", "ticker", "last_time", F.col("close").alias("last_price"), F.col("open").alias("day_open"),
        F.col("high").alias("day_high"), F.col("low").alias("day_low"), F.col("volume").alias("day_volume"),
        "previous_close", change.alias("change_percent"))
