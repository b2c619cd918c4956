"""Selecting, enabling and listing catalog instruments.

Loaders work on the *universe*: normally trading instruments, usually only
the ones a user enabled. Users enable instruments with recipes that each set
``enabled = true`` where a predicate holds; a recipe never disables a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.labels import NORMAL_TRADING

UNIVERSE_COLUMNS = [
    "figi", "ticker", "name", "instrument_type", "data_source_id",
    "last_loaded_time", "ipo_date",
]


def normally_trading() -> Column:
    return F.col("trading_status") == NORMAL_TRADING


def select_universe(instruments: DataFrame, enabled_only: bool = True,
                    instrument_type: str | None = None) -> DataFrame:
    """Normally trading instruments a loader works on, by type, ticker, figi."""
    cond = normally_trading()
    if enabled_only:
        cond = cond & F.col("enabled")
    if instrument_type is not None:
        cond = cond & (F.col("instrument_type") == instrument_type)
    return (instruments.where(cond).select(*UNIVERSE_COLUMNS)
            .orderBy("instrument_type", "ticker", "figi"))


def dividend_universe(instruments: DataFrame) -> DataFrame:
    """Enabled, normally trading shares: the instruments that pay dividends."""
    return (select_universe(instruments, True, "share")
            .orderBy("ticker", "figi"))


# --- enable recipes --------------------------------------------------------

def enable_where(instruments: DataFrame, predicate: Column,
                 require_normal_trading: bool = True) -> DataFrame:
    """Set ``enabled`` to true where ``predicate`` holds; leave all else alone.

    A NULL predicate leaves the row unchanged, so applying a recipe twice
    equals applying it once.
    """
    if require_normal_trading:
        predicate = predicate & normally_trading()
    enabled = F.when(predicate, F.lit(True)).otherwise(F.col("enabled"))
    return instruments.select(*[
        enabled.alias(c) if c == "enabled" else F.col(c) for c in schemas.CATALOG_COLUMNS
    ])


def by_type_currency(instrument_type: str = "share", currency: str = "rub") -> Column:
    return (F.col("instrument_type") == instrument_type) & (
        F.lower(F.col("currency")) == currency.lower())


def by_tickers(tickers: Iterable[str]) -> Column:
    return F.col("ticker").isin(list(tickers))


def by_figis(figis: Iterable[str]) -> Column:
    return F.col("figi").isin(list(figis))


def etfs() -> Column:
    return F.col("instrument_type") == "etf"


def bonds_named(fragment: str = "ОФЗ") -> Column:
    return (F.col("instrument_type") == "bond") & F.col("name").contains(fragment)


def by_currency(currency: str = "usd") -> Column:
    return F.lower(F.col("currency")) == currency.lower()


def ticker_between(low: str = "A", high: str = "M") -> Column:
    # string comparison in Spark is binary (code point) order
    return (F.col("ticker") >= F.lit(low)) & (F.col("ticker") <= F.lit(high))


def by_isins(isins: Iterable[str]) -> Column:
    return F.col("isin").isin(list(isins))


def shortable() -> Column:
    return F.col("short_enabled_flag") == F.lit(True)


def listed_since(since: str | dt.date = "2020-01-01") -> Column:
    return F.col("ipo_date") >= F.lit(str(since)).cast("date")


def enable_figis_of(instruments: DataFrame, chosen: DataFrame) -> DataFrame:
    """Enable every catalog row whose figi appears in ``chosen.figi``.

    ``chosen`` is a bounded list (such as a top-k), joined as a marker column
    so the catalog is scanned once; trading status does not matter.
    """
    marks = chosen.select("figi").distinct().withColumn("_chosen", F.lit(True))
    joined = instruments.join(marks, "figi", "left")
    return enable_where(joined, F.col("_chosen"), require_normal_trading=False)


# --- listings and counts ---------------------------------------------------

def list_enabled(instruments: DataFrame) -> DataFrame:
    return (instruments.where(F.col("enabled") & normally_trading())
            .select("ticker", "name", "instrument_type", "currency", "enabled")
            .orderBy("instrument_type", "ticker"))


def list_shortable(instruments: DataFrame) -> DataFrame:
    return (instruments.where(shortable() & normally_trading())
            .select("ticker", "name", "instrument_type", "sector",
                    "short_enabled_flag", "enabled")
            .orderBy("instrument_type", "ticker"))


def search_isin(instruments: DataFrame, fragment: str = "XC00") -> DataFrame:
    return (instruments.where(normally_trading() & F.col("isin").contains(fragment))
            .select("ticker", "name", "isin", "instrument_type", "sector", "enabled"))


def list_disabled(instruments: DataFrame, k: int = 100) -> DataFrame:
    return (instruments.where(~F.col("enabled") & normally_trading())
            .select("figi", "ticker", "name", "instrument_type", "currency", "enabled")
            .orderBy("instrument_type", "ticker", "figi").limit(k))


def top_issue_size(instruments: DataFrame, k: int = 20) -> DataFrame:
    return (instruments.where(normally_trading() & F.col("issue_size").isNotNull())
            .select("figi", "ticker", "name", "issue_size", "instrument_type", "enabled")
            .orderBy(F.desc("issue_size"), F.asc("figi")).limit(k))


def _count_true(c: str) -> Column:
    return F.count_if(F.col(c) == F.lit(True))


def stats_by_type(instruments: DataFrame) -> DataFrame:
    return (instruments.where(normally_trading()).groupBy("instrument_type")
            .agg(F.count(F.lit(1)).alias("total"), _count_true("enabled").alias("enabled_count")))


def stats_by_type_currency(instruments: DataFrame) -> DataFrame:
    return (instruments.where(normally_trading()).groupBy("instrument_type", "currency")
            .agg(F.count(F.lit(1)).alias("total"),
                 _count_true("enabled").alias("enabled_count"),
                 F.count_if(F.col("enabled") == F.lit(False)).alias("disabled_count"))
            .orderBy("instrument_type", "currency"))


def stats_by_sector(instruments: DataFrame) -> DataFrame:
    return (instruments.where(normally_trading() & F.col("sector").isNotNull())
            .groupBy("sector")
            .agg(F.count(F.lit(1)).alias("total_instruments"),
                 _count_true("enabled").alias("enabled_instruments"),
                 F.avg(F.col("issue_size").cast("double")).alias("avg_issue_size"))
            .orderBy(F.desc("total_instruments"), F.asc("sector")))


def instrument_view(instruments: DataFrame, sources: DataFrame) -> DataFrame:
    """The catalog with its data source's name in place of the id.

    ``data_sources`` is a handful of rows that never grows, so it is
    broadcast; one name per id keeps every catalog row exactly once.
    """
    names = sources.groupBy("id").agg(F.min("name").alias("data_source_name"))
    cols = [c for c in schemas.CATALOG_COLUMNS
            if c not in ("min_price_increment", "trading_status", "data_source_id", "enabled")]
    return (instruments.join(F.broadcast(names), instruments["data_source_id"] == names["id"], "left")
            .select(*[instruments[c] for c in cols], instruments["enabled"], names["data_source_name"]))
