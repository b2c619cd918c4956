"""Catalog listings, counts and per-series reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import catalog, series
from tickvault.session import SNAPSHOT_AS_OF, prepare
from tickvault.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


def top_volume(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF, days: int = 30,
               k: int = 20, interval_type: str | None = None) -> DataFrame:
    """Instruments with the largest traded volume over the last ``days`` days."""
    return series.top_volume(_read(spark, data_dir, "candles"), as_of, days, k, interval_type)


def top_volume_report(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF,
                      days: int = 30, k: int = 20,
                      interval_type: str | None = None) -> DataFrame:
    """Top volume with ticker, name and type from the catalog."""
    return series.top_volume_report(_read(spark, data_dir, "candles"),
                                    _read(spark, data_dir, "instruments"),
                                    as_of, days, k, interval_type)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Make the stored tables and ``instrument_view`` available to ``spark.sql``."""
    for name in ("instruments", "candles", "dividends", "data_sources"):
        read_table(prepare(spark), data_dir, name).createOrReplaceTempView(name)
    instrument_view(spark, data_dir).createOrReplaceTempView("instrument_view")


# The past year's monthly bars of every enabled instrument, with the dividend dates in each month
MONTHLY_CHART_SQL = """
SELECT v.figi, v.ticker, v.name, v.data_source_name, c.time, c.close_price, c.volume,
  COALESCE(p.payments, 0) AS payments
FROM instrument_view v
JOIN candles c ON c.figi = v.figi
LEFT JOIN (SELECT figi, CAST(date_trunc('month', payment_date) AS DATE) AS month, COUNT(DISTINCT payment_date) AS payments
           FROM dividends GROUP BY 1, 2) p
  ON p.figi = c.figi AND p.month = CAST(date_trunc('month', c.time) AS DATE)
WHERE v.enabled AND c.interval_type = 'CANDLE_INTERVAL_MONTH'
  AND c.time >= TIMESTAMP '2025-02-01 00:00:00' AND c.time < TIMESTAMP '2026-02-01 00:00:00'
"""


def sql_report(spark: SparkSession, data_dir: str, statement: str = MONTHLY_CHART_SQL) -> DataFrame:
    """The answer to a SELECT over the stored tables and ``instrument_view``.

    The names stay usable for further statements in the session.
    """
    register_views(spark, data_dir)
    return spark.sql(statement)


def instrument_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with its data source's name."""
    return catalog.instrument_view(_read(spark, data_dir, "instruments"),
                                   _read(spark, data_dir, "data_sources"))


def last_candle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.last_candle_time(_read(spark, data_dir, "candles"))


def earliest_candle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.earliest_candle_time(_read(spark, data_dir, "candles"))


def last_dividend_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.last_dividend_date(_read(spark, data_dir, "dividends"))


def duplicate_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.duplicate_dividends(_read(spark, data_dir, "dividends"))


def stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.stats_by_type(_read(spark, data_dir, "instruments"))


def stats_by_type_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.stats_by_type_currency(_read(spark, data_dir, "instruments"))


def stats_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.stats_by_sector(_read(spark, data_dir, "instruments"))


def list_enabled(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_enabled(_read(spark, data_dir, "instruments"))


def list_shortable(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_shortable(_read(spark, data_dir, "instruments"))


def search_isin(spark: SparkSession, data_dir: str, fragment: str = "XC00") -> DataFrame:
    return catalog.search_isin(_read(spark, data_dir, "instruments"), fragment)


def list_disabled(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return catalog.list_disabled(_read(spark, data_dir, "instruments"), k)


def top_issue_size(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return catalog.top_issue_size(_read(spark, data_dir, "instruments"), k)


def select_universe(spark: SparkSession, data_dir: str, enabled_only: bool = True,
                    instrument_type: str | None = None) -> DataFrame:
    return catalog.select_universe(_read(spark, data_dir, "instruments"),
                                   enabled_only, instrument_type)


def dividend_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.dividend_universe(_read(spark, data_dir, "instruments"))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.foreign_key_orphans(
        _read(spark, data_dir, "candles"), _read(spark, data_dir, "dividends"),
        _read(spark, data_dir, "instruments"), _read(spark, data_dir, "data_sources"))


def refresh_last_loaded(spark: SparkSession, data_dir: str,
                        interval_type: str = "CANDLE_INTERVAL_1_MIN") -> DataFrame:
    """The catalog with ``last_loaded_time`` refreshed from stored bars."""
    return series.refresh_last_loaded(_read(spark, data_dir, "instruments"),
                                      _read(spark, data_dir, "candles"), interval_type)


# --- reference SQL (DuckDB dialect) over the tables as views ------------------

TOP_VOLUME_SQL = """
SELECT figi, CAST(SUM(volume) AS BIGINT) AS total_volume
FROM candles
WHERE time >= TIMESTAMP '2026-01-15 00:00:00' - INTERVAL 30 DAY
GROUP BY figi
ORDER BY total_volume DESC, figi
LIMIT 20
"""

TOP_VOLUME_REPORT_SQL = """
WITH top AS (
  SELECT figi, CAST(SUM(volume) AS BIGINT) AS total_volume
  FROM candles
  WHERE time >= TIMESTAMP '2026-01-15 00:00:00' - INTERVAL 30 DAY
  GROUP BY figi ORDER BY total_volume DESC, figi LIMIT 20)
SELECT t.figi, i.ticker, i.name, i.instrument_type, t.total_volume
FROM top t LEFT JOIN instruments i ON i.figi = t.figi
ORDER BY t.total_volume DESC, t.figi
"""

INSTRUMENT_VIEW_SQL = """
SELECT i.figi, i.ticker, i.name, i.instrument_type, i.currency, i.lot_size, i.isin,
       i.short_enabled_flag, i.ipo_date, i.issue_size, i.sector, i.real_exchange,
       i.first_1min_candle_date, i.first_1day_candle_date, i.created_at, i.updated_at,
       i.last_loaded_time, i.enabled, s.name AS data_source_name
FROM instruments i LEFT JOIN data_sources s ON s.id = i.data_source_id
"""

SQL_REPORT_SQL = f"WITH instrument_view AS ({INSTRUMENT_VIEW_SQL}) {MONTHLY_CHART_SQL}"

LAST_CANDLE_TIME_SQL = """
SELECT figi, interval_type, MAX(time) AS last_time FROM candles GROUP BY figi, interval_type
"""

EARLIEST_CANDLE_TIME_SQL = """
SELECT figi, interval_type, MIN(time) AS first_time FROM candles GROUP BY figi, interval_type
"""

LAST_DIVIDEND_DATE_SQL = """
SELECT figi, MAX(payment_date) AS last_payment_date FROM dividends GROUP BY figi
"""

DUPLICATE_DIVIDENDS_SQL = """
SELECT figi, payment_date, COUNT(*) AS copies, MIN(id) AS min_id
FROM dividends GROUP BY figi, payment_date HAVING COUNT(*) > 1
"""

STATS_BY_TYPE_SQL = """
SELECT instrument_type, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE enabled) AS enabled_count
FROM instruments WHERE trading_status = 'normal_trading' GROUP BY instrument_type
"""

STATS_BY_TYPE_CURRENCY_SQL = """
SELECT instrument_type, currency, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE enabled) AS enabled_count,
       COUNT(*) FILTER (WHERE NOT enabled) AS disabled_count
FROM instruments WHERE trading_status = 'normal_trading'
GROUP BY instrument_type, currency ORDER BY instrument_type, currency
"""

STATS_BY_SECTOR_SQL = """
SELECT sector, COUNT(*) AS total_instruments,
       COUNT(*) FILTER (WHERE enabled) AS enabled_instruments,
       AVG(CAST(issue_size AS DOUBLE)) AS avg_issue_size
FROM instruments WHERE trading_status = 'normal_trading' AND sector IS NOT NULL
GROUP BY sector ORDER BY total_instruments DESC, sector
"""

LIST_ENABLED_SQL = """
SELECT ticker, name, instrument_type, currency, enabled FROM instruments
WHERE enabled AND trading_status = 'normal_trading' ORDER BY instrument_type, ticker
"""

LIST_SHORTABLE_SQL = """
SELECT ticker, name, instrument_type, sector, short_enabled_flag, enabled FROM instruments
WHERE short_enabled_flag AND trading_status = 'normal_trading' ORDER BY instrument_type, ticker
"""

SEARCH_ISIN_SQL = """
SELECT ticker, name, isin, instrument_type, sector, enabled FROM instruments
WHERE trading_status = 'normal_trading' AND contains(isin, 'XC00')
"""

LIST_DISABLED_SQL = """
SELECT figi, ticker, name, instrument_type, currency, enabled FROM instruments
WHERE NOT enabled AND trading_status = 'normal_trading'
ORDER BY instrument_type, ticker, figi LIMIT 100
"""

TOP_ISSUE_SIZE_SQL = """
SELECT figi, ticker, name, issue_size, instrument_type, enabled FROM instruments
WHERE trading_status = 'normal_trading' AND issue_size IS NOT NULL
ORDER BY issue_size DESC, figi LIMIT 20
"""

SELECT_UNIVERSE_SQL = """
SELECT figi, ticker, name, instrument_type, data_source_id, last_loaded_time, ipo_date
FROM instruments WHERE trading_status = 'normal_trading' AND enabled
ORDER BY instrument_type, ticker, figi
"""

DIVIDEND_UNIVERSE_SQL = """
SELECT figi, ticker, name, instrument_type, data_source_id, last_loaded_time, ipo_date
FROM instruments
WHERE trading_status = 'normal_trading' AND enabled AND instrument_type = 'share'
ORDER BY ticker, figi
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'candles' AS table_name, figi, COUNT(*) AS rows, CAST(NULL AS INTEGER) AS missing_source_id
FROM candles WHERE figi NOT IN (SELECT figi FROM instruments) GROUP BY figi
UNION ALL
SELECT 'dividends', figi, COUNT(*), CAST(NULL AS INTEGER)
FROM dividends WHERE figi NOT IN (SELECT figi FROM instruments) GROUP BY figi
UNION ALL
SELECT 'instruments', figi, 1, data_source_id FROM instruments
WHERE data_source_id IS NOT NULL AND data_source_id NOT IN (SELECT id FROM data_sources)
"""

REFRESH_LAST_LOADED_SQL = """
WITH latest AS (
  SELECT figi, MAX(time) AS t FROM candles
  WHERE interval_type = 'CANDLE_INTERVAL_1_MIN' GROUP BY figi)
SELECT i.figi, i.ticker, i.name, i.instrument_type, i.currency, i.lot_size,
       i.min_price_increment, i.trading_status, i.isin, i.short_enabled_flag, i.ipo_date,
       i.issue_size, i.sector, i.real_exchange, i.first_1min_candle_date,
       i.first_1day_candle_date, i.data_source_id, i.created_at, i.updated_at,
       COALESCE(l.t, i.last_loaded_time) AS last_loaded_time, i.enabled
FROM instruments i LEFT JOIN latest l ON l.figi = i.figi
"""


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve coarser intervals derived from stored one-minute bars."""
    from tickvault.operators.resample import resample_candles as resample
    return resample(_read(spark, data_dir, "candles"))


def _resample_sql() -> str:
    from tickvault import intervals
    parts = []
    for i in intervals.COARSER:
        if i.calendar_unit:
            bucket = f"date_trunc('{i.calendar_unit}', time)"
        else:
            us = i.bucket_minutes * 60_000_000
            bucket = f"make_timestamp((epoch_us(time) // {us}) * {us})"
        parts.append(f"""
SELECT figi, '{i.name}' AS interval_type, {bucket} AS time, arg_min(open_price, time) AS open_price,
  MAX(high_price) AS high_price, MIN(low_price) AS low_price,
  arg_max(close_price, time) AS close_price, CAST(SUM(volume) AS BIGINT) AS volume
FROM candles WHERE interval_type = 'CANDLE_INTERVAL_1_MIN' GROUP BY figi, {bucket}""")
    return " UNION ALL ".join(parts)


RESAMPLE_CANDLES_SQL = _resample_sql()
