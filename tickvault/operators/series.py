"""Per-series aggregates over stored bars and dividends.

Each is one grouped aggregate: Spark combines partial results inside every
task before the shuffle, so a heavily traded instrument costs one partial row
per task, not one shuffled row per bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.times import as_wall_clock


def last_candle_time(candles: DataFrame) -> DataFrame:
    """Newest stored bar time per (figi, interval_type): where a series resumes."""
    return candles.groupBy("figi", "interval_type").agg(F.max("time").alias("last_time"))


def earliest_candle_time(candles: DataFrame) -> DataFrame:
    return candles.groupBy("figi", "interval_type").agg(F.min("time").alias("first_time"))


def last_dividend_date(dividends: DataFrame) -> DataFrame:
    return dividends.groupBy("figi").agg(F.max("payment_date").alias("last_payment_date"))


def duplicate_dividends(dividends: DataFrame) -> DataFrame:
    """Dividend keys stored more than once, with the id a clean-up keeps.

    Tables that loaders have written have one row per key and no ids.
    """
    if "id" not in dividends.columns:
        dividends = dividends.withColumn("id", F.lit(None).cast("bigint"))
    return (dividends.groupBy("figi", "payment_date")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"))
            .where(F.col("copies") > 1))


def dedup_dividends(dividends: DataFrame) -> DataFrame:
    """Keep the row with the lowest id for each (figi, payment_date).

    ``min_by`` over a struct is an aggregate, so repeated keys collapse in a
    partial aggregate before the shuffle; keys are fine-grained (a payment
    date each), so no key is hot. Tables that loaders have written have no ids
    and one row per key already.
    """
    if "id" not in dividends.columns:
        return dividends
    rest = [c for c in schemas.LEGACY_DIVIDEND_COLUMNS if c not in ("figi", "payment_date")]
    kept = (dividends.groupBy("figi", "payment_date")
            .agg(F.min_by(F.struct(*rest), F.col("id")).alias("_row")))
    return kept.select(*[
        F.col(c) if c in ("figi", "payment_date") else F.col(f"_row.{c}").alias(c)
        for c in schemas.LEGACY_DIVIDEND_COLUMNS
    ])


def _volume_since(candles: DataFrame, as_of, days: int, interval_type: str | None) -> DataFrame:
    """Summed volume per figi of bars with time >= as_of - days."""
    since = as_wall_clock(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    cond = (F.col("time") >= since) & (F.col("month") >= F.date_format(since, "yyyy_MM"))
    if interval_type is not None:
        cond = cond & (F.col("interval_type") == interval_type)
    return (candles.where(cond).groupBy("figi")
            .agg(F.sum("volume").cast("bigint").alias("total_volume")))


def top_volume(candles: DataFrame, as_of, days: int = 30, k: int = 20,
               interval_type: str | None = None) -> DataFrame:
    """The k instruments with the largest summed volume since ``as_of - days``.

    Without an interval filter a trade counts once per stored interval (each
    stored interval holds its own copy of the volume). The sort keeps only k rows per task (take-ordered),
    never a full sort of all instruments.
    """
    return (_volume_since(candles, as_of, days, interval_type)
            .orderBy(F.desc("total_volume"), F.asc("figi")).limit(k))


def top_volume_report(candles: DataFrame, instruments: DataFrame, as_of, days: int = 30,
                      k: int = 20, interval_type: str | None = None) -> DataFrame:
    """Top volume with the catalog's ticker, name and type (NULL when unknown).

    Bars are aggregated once to one row per instrument; that per-instrument
    table is joined to the catalog before the take-ordered top k, so the bar
    table is scanned once and no side is broadcast without a measured size.
    """
    totals = _volume_since(candles, as_of, days, interval_type)
    cat = instruments.select("figi", "ticker", "name", "instrument_type")
    return (totals.join(cat, "figi", "left")
            .select("figi", "ticker", "name", "instrument_type", "total_volume")
            .orderBy(F.desc("total_volume"), F.asc("figi")).limit(k))


def refresh_last_loaded(instruments: DataFrame, candles: DataFrame,
                        interval_type: str = "CANDLE_INTERVAL_1_MIN") -> DataFrame:
    """Stamp ``last_loaded_time`` with the newest stored bar of one interval.

    It may move backwards; instruments without bars keep their old value.
    """
    latest = (candles.where(F.col("interval_type") == interval_type)
              .groupBy("figi").agg(F.max("time").alias("_latest")))
    joined = instruments.join(latest, "figi", "left")
    return joined.select(*[
        F.coalesce(F.col("_latest"), F.col("last_loaded_time")).alias(c)
        if c == "last_loaded_time" else F.col(c)
        for c in schemas.CATALOG_COLUMNS
    ])


def foreign_key_orphans(candles: DataFrame, dividends: DataFrame, instruments: DataFrame,
                        sources: DataFrame) -> DataFrame:
    """Rows that point at a missing instrument or data source.

    Bars and dividends are counted per figi before the anti join, so the
    join sees one row per (table, figi) however many bars a figi holds.
    """
    known = instruments.select("figi").distinct()
    bar_counts = candles.groupBy("figi").agg(F.count(F.lit(1)).alias("rows"))
    div_counts = dividends.groupBy("figi").agg(F.count(F.lit(1)).alias("rows"))
    bars = (bar_counts.join(known, "figi", "left_anti")
            .select(F.lit("candles").alias("table_name"), "figi", "rows",
                    F.lit(None).cast("int").alias("missing_source_id")))
    divs = (div_counts.join(known, "figi", "left_anti")
            .select(F.lit("dividends").alias("table_name"), "figi", "rows",
                    F.lit(None).cast("int").alias("missing_source_id")))
    ids = F.broadcast(sources.select(F.col("id").alias("data_source_id")).distinct())
    insts = (instruments.where(F.col("data_source_id").isNotNull())
             .join(ids, "data_source_id", "left_anti")
             .select(F.lit("instruments").alias("table_name"), "figi",
                     F.lit(1).cast("bigint").alias("rows"),
                     F.col("data_source_id").alias("missing_source_id")))
    return bars.unionByName(divs).unionByName(insts)


def latest_per_key(rows: DataFrame, key: list[str], order: str = "seq") -> DataFrame:
    """Of rows sharing ``key``, keep the one with the greatest ``order``.

    Copies share their ``order`` value and are identical, so any of them may
    stand for the group.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
