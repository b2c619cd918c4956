"""The first load: a store that starts empty and is filled from the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.plans import enable, loads, sync
from tickvault.plans.store import create_store
from tickvault.session import SNAPSHOT_AS_OF, prepare
from tickvault.sources.tables import read_table


def first_load(spark: SparkSession, data_dir: str, store: str | None = None, instrument_type: str = "share",
               currency: str = "rub", interval: str = "1min", start=None, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Build the catalog, enable instruments of one type and currency, and load their bars and dividends.

    Reads only the landed feeds of ``data_dir``. Each step works on what the ones
    before it stored, so running the job again on the same store and feeds
    changes no bar, dividend or enabled flag. Returns what each enabled
    instrument now has.
    """
    store = create_store(prepare(spark), store)
    loads.sync_instruments(spark, data_dir, store, as_of, enable_new=False)
    enable.save_catalog(enable.enable_by_type_currency(spark, store, instrument_type, currency), store)
    sync.sync_candles(spark, data_dir, store, interval, start, as_of)
    sync.sync_dividends(spark, data_dir, store, start, as_of)
    bars = read_table(spark, store, "candles").groupBy("figi").agg(
        F.count("*").alias("bars"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    dividends = read_table(spark, store, "dividends").groupBy("figi").agg(F.count("*").alias("dividends"))
    return (read_table(spark, store, "instruments").where("enabled").select("figi", "ticker", "name")
            .join(bars, "figi", "left").join(dividends, "figi", "left")
            .select("figi", "ticker", "name", F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
                    "first_time", "last_time", F.coalesce("dividends", F.lit(0)).cast("bigint").alias("dividends")))


def _first_load_sql() -> str:
    """Reference SQL (DuckDB dialect): the loads' own statements, starting from tables without rows."""
    catalog = loads.SYNC_INSTRUMENTS_SQL.replace("COALESCE(b.api_trade_available_flag, false)", "false")
    enabled = enable.ENABLE_BY_TYPE_CURRENCY_SQL
    return f"""
WITH data_sources AS (SELECT 1 AS id, 'broker_api' AS name),
candles AS (SELECT * FROM main.candles LIMIT 0), dividends AS (SELECT * FROM main.dividends LIMIT 0),
instruments AS (SELECT * FROM (
  WITH instruments AS (SELECT * FROM (WITH instruments AS (SELECT * FROM main.instruments LIMIT 0) {catalog}))
  {enabled})),
bars AS ({sync.SYNC_CANDLES_SQL}), paid AS ({sync.SYNC_DIVIDENDS_SQL})
SELECT i.figi, i.ticker, i.name, COALESCE(b.bars, 0) AS bars, b.first_time, b.last_time, COALESCE(d.dividends, 0) AS dividends
FROM instruments i
LEFT JOIN (SELECT figi, COUNT(*) AS bars, MIN(time) AS first_time, MAX(time) AS last_time FROM bars GROUP BY figi) b ON b.figi = i.figi
LEFT JOIN (SELECT figi, COUNT(*) AS dividends FROM paid GROUP BY figi) d ON d.figi = i.figi
WHERE i.enabled
"""


FIRST_LOAD_SQL = _first_load_sql()
