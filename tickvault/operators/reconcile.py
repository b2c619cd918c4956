"""Loaded coarser bars against those derived from minute bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import intervals
from tickvault.operators.resample import BARS_A_TASK, resample_candles

PRICES = ("open_price", "high_price", "low_price", "close_price")
SERIES_KEY = ["figi", "interval_type", "time"]


def both_sides(candles: DataFrame) -> DataFrame:
    """Loaded and derived bars side by side, in structs that are null where a side has none.

    A task sorts the bars it compares, so there are more tasks when more bars are stored.
    """
    values = [*PRICES, "volume"]
    coarser = candles.where(F.col("interval_type").isin([i.name for i in intervals.COARSER]))
    loaded = coarser.select(*SERIES_KEY, F.struct(*values).alias("loaded"))
    derived = resample_candles(candles).select(*SERIES_KEY, F.struct(*values).alias("derived"))
    tasks = candles.count() // (4 * BARS_A_TASK) + 1
    return loaded.repartition(tasks, *SERIES_KEY).join(derived.repartition(tasks, *SERIES_KEY), SERIES_KEY, "full_outer")


def _same(names) -> Column:
    same = F.lit(True)
    for name in names:
        same = same & (F.col(f"loaded.{name}") == F.col(f"derived.{name}"))
    return same


def _matched() -> Column:
    return F.col("loaded").isNotNull() & F.col("derived").isNotNull()


def differing_bars(sides: DataFrame) -> DataFrame:
    """Bars that both sides have with different values."""
    return sides.where(_matched() & ~_same([*PRICES, "volume"]))


def series_agreement(sides: DataFrame) -> DataFrame:
    """Per instrument and interval: bars on either side, on both, and how far they agree."""
    gap = F.abs(F.col("loaded.close_price") - F.col("derived.close_price"))
    return sides.groupBy("figi", "interval_type").agg(
        F.count("loaded").alias("loaded_bars"), F.count("derived").alias("derived_bars"),
        F.count_if(_matched()).alias("matched"), F.count_if(_matched() & _same(PRICES)).alias("same_prices"),
        F.count_if(_matched() & _same(["volume"])).alias("same_volume"),
        F.max(gap).cast("decimal(21,9)").alias("largest_close_gap"))
