"""Enable recipes over a data folder: each returns the whole updated catalog.

The list-valued recipes (tickers, figis, ISINs) change nothing unless the
caller names some; ``for_first_disabled`` names the next ones in line. ``save_catalog`` stores what a recipe returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import catalog, series
from tickvault.plans.store import replace_table
from tickvault.session import SNAPSHOT_AS_OF, prepare
from tickvault.sources.tables import read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "instruments")


def save_catalog(instruments: DataFrame, store: str) -> DataFrame:
    """Write a changed catalog to the store, where the next sync finds it; returns it re-read."""
    return replace_table(instruments, store, "instruments")


def enable_by_type_currency(spark: SparkSession, data_dir: str, instrument_type: str = "share",
                            currency: str = "rub") -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir),
                                catalog.by_type_currency(instrument_type, currency))


def enable_by_tickers(spark: SparkSession, data_dir: str, tickers=()) -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.by_tickers(tickers))


def enable_by_figis(spark: SparkSession, data_dir: str, figis=()) -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.by_figis(figis))


def enable_etfs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.etfs())


def enable_by_name(spark: SparkSession, data_dir: str, fragment: str = "ОФЗ") -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.bonds_named(fragment))


def enable_by_currency(spark: SparkSession, data_dir: str, currency: str = "usd") -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.by_currency(currency))


def enable_by_ticker_range(spark: SparkSession, data_dir: str, low: str = "A",
                           high: str = "M") -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.ticker_between(low, high))


def enable_by_isins(spark: SparkSession, data_dir: str, isins=()) -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.by_isins(isins))


def for_first_disabled(recipe: Callable[..., DataFrame], column: str, n: int = 20) -> Callable[[SparkSession, str], DataFrame]:
    """A list-valued recipe for the first ``n`` values of ``column`` among disabled instruments in normal trading."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        waiting = _catalog(spark, data_dir).filter("NOT enabled AND trading_status = 'normal_trading'")
        values = waiting.select(column).dropna().distinct().orderBy(column).limit(n).collect()
        return recipe(spark, data_dir, [v[0] for v in values])
    return run


def enable_shortable(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.shortable())


def enable_by_ipo_date(spark: SparkSession, data_dir: str, since: str = "2020-01-01") -> DataFrame:
    return catalog.enable_where(_catalog(spark, data_dir), catalog.listed_since(since))


def enable_top_volume(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF, days: int = 30,
                      k: int = 20, interval_type: str | None = None) -> DataFrame:
    """Enable the k most traded instruments of the last ``days`` days."""
    candles = read_table(prepare(spark), data_dir, "candles")
    top = series.top_volume(candles, as_of, days, k, interval_type)
    return catalog.enable_figis_of(_catalog(spark, data_dir), top)


# --- reference SQL (DuckDB dialect): the catalog after each recipe ------------

def _enable_sql(predicate: str) -> str:
    cols = ("figi, ticker, name, instrument_type, currency, lot_size, min_price_increment, "
            "trading_status, isin, short_enabled_flag, ipo_date, issue_size, sector, "
            "real_exchange, first_1min_candle_date, first_1day_candle_date, data_source_id, "
            "created_at, updated_at, last_loaded_time")
    return (f"SELECT {cols}, CASE WHEN ({predicate}) THEN TRUE ELSE enabled END AS enabled "
            f"FROM instruments")


_NORMAL = "trading_status = 'normal_trading'"


def _first_disabled_sql(column: str) -> str:
    return _enable_sql(f"{column} IN (SELECT DISTINCT {column} FROM instruments WHERE NOT enabled AND {_NORMAL} "
                       f"AND {column} IS NOT NULL ORDER BY {column} LIMIT 20) AND {_NORMAL}")


ENABLE_BY_TYPE_CURRENCY_SQL = _enable_sql(
    f"instrument_type = 'share' AND lower(currency) = 'rub' AND {_NORMAL}")
ENABLE_BY_TICKERS_SQL = _first_disabled_sql("ticker")
ENABLE_BY_FIGIS_SQL = _first_disabled_sql("figi")
ENABLE_ETFS_SQL = _enable_sql(f"instrument_type = 'etf' AND {_NORMAL}")
ENABLE_BY_NAME_SQL = _enable_sql(f"instrument_type = 'bond' AND contains(name, 'ОФЗ') AND {_NORMAL}")
ENABLE_BY_CURRENCY_SQL = _enable_sql(f"lower(currency) = 'usd' AND {_NORMAL}")
ENABLE_BY_TICKER_RANGE_SQL = _enable_sql(f"ticker >= 'A' AND ticker <= 'M' AND {_NORMAL}")
ENABLE_BY_ISINS_SQL = _first_disabled_sql("isin")
ENABLE_SHORTABLE_SQL = _enable_sql(f"short_enabled_flag AND {_NORMAL}")
ENABLE_BY_IPO_DATE_SQL = _enable_sql(f"ipo_date >= DATE '2020-01-01' AND {_NORMAL}")
ENABLE_TOP_VOLUME_SQL = _enable_sql(
    "figi IN (SELECT figi FROM candles "
    "WHERE time >= TIMESTAMP '2026-01-15 00:00:00' - INTERVAL 30 DAY "
    "GROUP BY figi ORDER BY SUM(volume) DESC, figi LIMIT 20)")
