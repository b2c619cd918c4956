"""Constraint checks of the stored tables, as rejects with every reason.

A failing row never stops the others: checks return the failing rows with
the list of reasons, and callers keep the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import intervals, schemas

CANDLE_FIGI_LIMIT = 50


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def instrument_reasons() -> Column:
    """Catalog constraints of a normalized instrument row, nulls before lengths."""
    checks = [(F.col(c).isNull(), f"null_{c}") for c in schemas.CATALOG_REQUIRED]
    checks += [(F.char_length(F.col(c)) > n, f"long_{c}") for c, n in schemas.CATALOG_LENGTHS.items()]
    return _reasons(checks)


def with_instrument_reasons(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reasons", instrument_reasons())


def validate_instruments(rows: DataFrame) -> DataFrame:
    """Rows that break a catalog constraint: seq, figi and every reason."""
    return (with_instrument_reasons(rows).where(F.size("reasons") > 0)
            .select("seq", "figi", "reasons"))


def candle_reasons() -> Column:
    """Stored-bar constraints of a normalized bar."""
    known = F.coalesce(F.col("interval_type").isin(list(intervals.NAMES)), F.lit(False))
    return _reasons([
        (F.col("figi").isNull(), "null_figi"),
        (F.char_length(F.col("figi")) > CANDLE_FIGI_LIMIT, "long_figi"),
        (~known, "bad_interval"),
        (F.col("open_price").isNull(), "bad_open"),
        (F.col("high_price").isNull(), "bad_high"),
        (F.col("low_price").isNull(), "bad_low"),
        (F.col("close_price").isNull(), "bad_close"),
        (F.col("volume").isNull(), "null_volume"),
    ])


def with_candle_reasons(bars: DataFrame) -> DataFrame:
    return bars.withColumn("reasons", candle_reasons())


def validate_candles(bars: DataFrame) -> DataFrame:
    """Normalized bars the store would refuse, with every reason."""
    return (with_candle_reasons(bars).where(F.size("reasons") > 0)
            .select("seq", "figi", "interval_type", "time", "reasons"))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0)
