"""Loaders: bring landed feeds into a store, resuming where it left off.

Each loader reads the landed feeds from ``data_dir`` and the stored tables
from ``store`` (copied once from ``data_dir`` when the store lacks them),
writes the new tables back into ``store`` and returns the main one. Rejected
rows and load counts are written next to them as reports, so one bad record
never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.times import years_before
from tickvault.operators import catalog as cat_ops
from tickvault.operators import incremental, merge, normalize, series, validate
from tickvault.plans.store import (
    merge_candles, open_store, replace_table, write_report,
)
from tickvault.session import SNAPSHOT_AS_OF, prepare
from tickvault.sources.tables import read_table

SOURCE_NAME = "broker_api"


def default_start(start, as_of) -> str:
    """The default start of a load: five years before ``as_of``."""
    return str(start) if start is not None else years_before(as_of, 5)


def enabled_universe(catalog: DataFrame) -> DataFrame:
    return catalog.where(cat_ops.normally_trading() & F.col("enabled"))


def stored_dividends(dividends: DataFrame) -> DataFrame:
    """Stored dividends keyed by (figi, payment_date).

    The legacy form carries a surrogate ``id`` and may repeat a key; it is
    cleaned (lowest id kept) and the id dropped.
    """
    if "id" in dividends.columns:
        dividends = series.dedup_dividends(dividends)
    return dividends.select(*schemas.DIVIDEND_COLUMNS)


# --- ranges and fetches (read only) --------------------------------------------

def candle_load_ranges(spark: SparkSession, data_dir: str, interval: str = "1min",
                       start=None, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Per enabled instrument, the range of bars of one interval still to load."""
    prepare(spark)
    return incremental.candle_load_ranges(
        enabled_universe(read_table(spark, data_dir, "instruments")),
        read_table(spark, data_dir, "candles"), interval, default_start(start, as_of), as_of)


def stale_series(spark: SparkSession, data_dir: str, interval: str = "1hour",
                 as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Per enabled instrument, whether its series of one interval is due."""
    prepare(spark)
    return incremental.stale_series(
        enabled_universe(read_table(spark, data_dir, "instruments")),
        read_table(spark, data_dir, "candles"), interval, as_of)


def candle_load_chunks(spark: SparkSession, data_dir: str, interval: str = "1min",
                       start=None, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Load ranges cut into request-sized chunks."""
    return incremental.candle_load_chunks(
        candle_load_ranges(spark, data_dir, interval, start, as_of))


def archive_load_years(spark: SparkSession, data_dir: str, start=None,
                       as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Per enabled instrument, the calendar years whose archives to request."""
    prepare(spark)
    return incremental.archive_load_years(
        enabled_universe(read_table(spark, data_dir, "instruments")), default_start(start, as_of), as_of)


def dividend_load_ranges(spark: SparkSession, data_dir: str, start=None,
                         as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Per enabled share, from when dividends still need loading."""
    prepare(spark)
    universe = enabled_universe(read_table(spark, data_dir, "instruments")).where(
        F.col("instrument_type") == "share")
    return incremental.dividend_load_ranges(
        universe, read_table(spark, data_dir, "dividends"), default_start(start, as_of), as_of)


def candle_fetch(spark: SparkSession, data_dir: str, interval: str = "1min",
                 as_of=SNAPSHOT_AS_OF, start=None) -> DataFrame:
    """Feed bars answering each load range of one interval."""
    ranges = candle_load_ranges(spark, data_dir, interval, start, as_of)
    return incremental.candle_fetch(read_table(spark, data_dir, "candle_feed"), ranges)


def dividend_fetch(spark: SparkSession, data_dir: str, start=None,
                   as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Landed dividends answering each share's dividend load range."""
    ranges = dividend_load_ranges(spark, data_dir, start, as_of)
    return incremental.dividend_fetch(read_table(spark, data_dir, "dividend_feed"), ranges)


def candle_range_scan(spark: SparkSession, data_dir: str,
                      interval_type: str = "CANDLE_INTERVAL_1_MIN",
                      start="2025-11-01 00:00:00", end="2025-12-01 00:00:00",
                      figi: str | None = None) -> DataFrame:
    """Stored bars of one interval with start <= time < end, optionally one figi."""
    from tickvault.sources.tables import candle_range
    prepare(spark)
    return candle_range(read_table(spark, data_dir, "candles"), interval_type, start, end, figi)


def dividend_range_scan(spark: SparkSession, data_dir: str, start="2024-01-01 00:00:00",
                        end="2025-01-01 00:00:00", figi: str | None = None) -> DataFrame:
    """Stored dividends paid in [start, end), optionally of one figi."""
    from tickvault.sources.tables import dividend_range
    prepare(spark)
    return dividend_range(read_table(spark, data_dir, "dividends"), start, end, figi)


# --- merges ------------------------------------------------------------------

def _accepted_feed_batch(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Winning accepted bars of a whole feed, and the rejected rows."""
    checked = validate.with_candle_reasons(normalize.normalize_candles(feed, once=False))
    batch = merge.candle_batch(validate.accepted(checked))
    return batch, validate.rejected(checked).dropDuplicates(["seq"])


def upsert_candles(spark: SparkSession, data_dir: str, store: str | None = None,
                   as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Merge every accepted feed bar into the stored bars; returns the new table."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("candles",))
    batch, rejects = _accepted_feed_batch(read_table(spark, data_dir, "candle_feed"))
    write_report(rejects, store, "candle_rejects")
    table, _ = merge_candles(spark, store, batch, as_of)
    return table


def write_monthly_partitions(spark: SparkSession, data_dir: str, store: str | None = None,
                             as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Merge the feed into the store and size every (interval, month) partition."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("candles",))
    batch, _ = _accepted_feed_batch(read_table(spark, data_dir, "candle_feed"))
    table, touched = merge_candles(spark, store, batch, as_of)
    counts = table.groupBy("interval_type", "month").agg(F.count(F.lit(1)).alias("bars"))
    marks = touched.withColumn("touched", F.lit(True))
    # one row per partition; materialized so later writes to the store cannot
    # invalidate the files it was computed from
    return (counts.join(F.broadcast(marks), ["interval_type", "month"], "left")
            .select("interval_type", "month", "bars",
                    F.coalesce(F.col("touched"), F.lit(False)).alias("touched"))
            .checkpoint())


def _with_source_id(batch: DataFrame, sources: DataFrame) -> DataFrame:
    sid = F.broadcast(merge.source_id(sources, SOURCE_NAME).withColumn("_k", F.lit(1)))
    return batch.withColumn("_k", F.lit(1)).join(sid, "_k", "left").drop("_k")


def upsert_instruments(spark: SparkSession, data_dir: str, store: str | None = None,
                       as_of=SNAPSHOT_AS_OF, enable_new: bool = True) -> DataFrame:
    """Merge every valid landed instrument (any status) into the catalog."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("instruments", "data_sources"))
    sources = replace_table(merge.register_data_source(
        read_table(spark, store, "data_sources"), SOURCE_NAME, as_of=as_of), store, "data_sources")
    rows = validate.with_instrument_reasons(
        normalize.union_instruments(read_table(spark, data_dir, "instrument_feed")))
    batch = _with_source_id(validate.accepted(rows), sources)
    new = merge.upsert_instruments(read_table(spark, store, "instruments"), batch, as_of, enable_new)
    return replace_table(new, store, "instruments")


def upsert_dividends(spark: SparkSession, data_dir: str, store: str | None = None,
                     as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Merge every storable landed dividend into the (deduplicated) dividends."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("dividends",))
    rows = normalize.normalize_dividends(read_table(spark, data_dir, "dividend_feed"))
    batch = merge.dividend_batch(rows.where(F.col("reason").isNull()))
    stored = stored_dividends(read_table(spark, store, "dividends"))
    return replace_table(merge.upsert_dividends(stored, batch, as_of), store, "dividends")


def register_data_source(spark: SparkSession, data_dir: str, name: str = SOURCE_NAME,
                         description: str | None = None, base_url: str | None = None,
                         as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The source table with ``name`` present (added with the next id if absent)."""
    prepare(spark)
    return merge.register_data_source(read_table(spark, data_dir, "data_sources"),
                                      name, description, base_url, as_of)


def dedup_dividends(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the stored dividends with one row (the lowest id) per key."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("dividends",))
    table = read_table(spark, store, "dividends")
    return replace_table(series.dedup_dividends(table), store, "dividends")


# --- catalog sync --------------------------------------------------------------

def refreshed_catalog(catalog: DataFrame, sources: DataFrame, feed: DataFrame, as_of,
                      enable_new: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The catalog as a sync from ``feed`` leaves it.

    Returns (catalog, sources, rejects). Only normally trading records are
    candidates; per figi the latest kind (share, bond, etf), then the latest
    arrival, wins; a winner that breaks a constraint is reported and its
    stored row kept.
    """
    sources = merge.register_data_source(sources, SOURCE_NAME, as_of=as_of)
    trading = normalize.filter_normal_trading(feed)
    winners = normalize.union_instruments(trading)
    checked = validate.with_instrument_reasons(winners)
    batch = _with_source_id(validate.accepted(checked), sources)
    new = merge.upsert_instruments(catalog, batch, as_of, enable_new)
    # records without a figi have no key to win by, so each is reported
    nameless = normalize.normalized_instruments(trading).where(F.col("figi").isNull()).dropDuplicates(["seq"])
    rejects = (validate.rejected(checked).select("seq", "figi", "reasons")
               .unionByName(validate.rejected(validate.with_instrument_reasons(nameless)).select("seq", "figi", "reasons")))
    return new, sources, rejects


def sync_instruments(spark: SparkSession, data_dir: str, store: str | None = None,
                     as_of=SNAPSHOT_AS_OF, enable_new: bool = True) -> DataFrame:
    """Refresh the catalog from the landed share, bond and ETF lists."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("instruments", "data_sources"))
    # the source is registered and written first; the catalog then reads it back
    sources = replace_table(merge.register_data_source(
        read_table(spark, store, "data_sources"), SOURCE_NAME, as_of=as_of), store, "data_sources")
    new, _, rejects = refreshed_catalog(
        read_table(spark, store, "instruments"), sources,
        read_table(spark, data_dir, "instrument_feed"), as_of, enable_new)
    write_report(rejects, store, "instrument_rejects")
    table = replace_table(new, store, "instruments")
    # instruments per type after the refresh, as the loader reports them
    write_report(table.groupBy("instrument_type").agg(F.count(F.lit(1)).alias("instruments")),
                 store, "instrument_load_summary")
    return table


def resolve_instruments(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Resolve requested figis against the catalog, then the refreshed catalog."""
    prepare(spark)
    catalog = read_table(spark, data_dir, "instruments")
    refreshed, _, _ = refreshed_catalog(
        catalog, read_table(spark, data_dir, "data_sources"),
        read_table(spark, data_dir, "instrument_feed"), as_of)
    requests = read_table(spark, data_dir, "load_requests").select("request_id", "figi")
    old = catalog.select("figi", F.col("trading_status").alias("_s1"),
                         F.col("instrument_type").alias("_t1"))
    new = refreshed.select("figi", F.col("trading_status").alias("_s2"),
                           F.col("instrument_type").alias("_t2"))
    j = requests.join(old, "figi", "left").join(new, "figi", "left")
    found_old = F.col("_t1").isNotNull()
    status = F.coalesce(F.when(found_old, F.col("_s1")), F.col("_s2"))
    itype = F.when(found_old, F.col("_t1")).otherwise(F.col("_t2"))
    known = found_old | F.col("_t2").isNotNull()
    return j.select(
        "request_id", "figi",
        F.when(~known, F.lit("unknown"))
        .when(status == "normal_trading", F.lit("found"))
        .otherwise(F.lit("not_trading")).alias("status"),
        itype.alias("instrument_type"))


# --- reference SQL (DuckDB dialect) for the default parameters ------------------
# as_of 2026-01-15 00:00:00 and start five years earlier, 2021-01-15 00:00:00.

_AS_OF = "TIMESTAMP '2026-01-15 00:00:00'"
_START = "TIMESTAMP '2021-01-15 00:00:00'"
_UNIVERSE = "SELECT * FROM instruments WHERE trading_status = 'normal_trading' AND enabled"


def _ranges_sql(name: str) -> str:
    return f"""
SELECT u.figi, '{name}' AS interval_type, l.t IS NOT NULL AS has_bars,
  COALESCE(l.t, CASE WHEN u.ipo_date IS NULL OR {_START} >= CAST(u.ipo_date AS TIMESTAMP)
                     THEN {_START} ELSE CAST(u.ipo_date AS TIMESTAMP) END) AS range_start,
  {_AS_OF} AS range_end
FROM ({_UNIVERSE}) u
LEFT JOIN (SELECT figi, MAX(time) AS t FROM candles WHERE interval_type = '{name}' GROUP BY figi) l
  ON l.figi = u.figi
"""


CANDLE_LOAD_RANGES_SQL = _ranges_sql("CANDLE_INTERVAL_1_MIN")

STALE_SERIES_SQL = f"""
SELECT u.figi, 'CANDLE_INTERVAL_HOUR' AS interval_type, l.t AS last_time,
  l.t IS NULL OR ({_AS_OF} - l.t) > INTERVAL 60 SECOND AS stale
FROM ({_UNIVERSE}) u
LEFT JOIN (SELECT figi, MAX(time) AS t FROM candles WHERE interval_type = 'CANDLE_INTERVAL_HOUR'
           GROUP BY figi) l ON l.figi = u.figi
"""

CANDLE_LOAD_CHUNKS_SQL = f"""
WITH r AS (SELECT *, epoch_us(range_start) AS s, epoch_us(range_end) AS e
           FROM ({CANDLE_LOAD_RANGES_SQL}) WHERE range_start < range_end),
g AS (SELECT figi, interval_type, s, e,
        unnest(generate_series(1, CAST(ceil((e - s) / 86400000000.0) AS BIGINT))) AS n FROM r)
SELECT figi, interval_type, CAST(n AS INTEGER) AS chunk_no,
  make_timestamp(s + (n - 1) * 86400000000) AS chunk_start,
  make_timestamp(least(s + n * 86400000000, e)) AS chunk_end
FROM g
"""

ARCHIVE_LOAD_YEARS_SQL = f"""
SELECT figi, CAST(y AS INTEGER) AS year FROM (
  SELECT figi, unnest(generate_series(fy, 2026)) AS y FROM (
    SELECT figi, CASE WHEN ipo_date IS NULL OR year(ipo_date) < 2021 THEN 2021
                      ELSE year(ipo_date) END AS fy
    FROM ({_UNIVERSE})) WHERE fy <= 2026)
"""

DIVIDEND_LOAD_RANGES_SQL = f"""
SELECT * FROM (
  SELECT u.figi,
    COALESCE(l.t + INTERVAL 24 HOUR, TIMESTAMPTZ '2021-01-15 00:00:00+00') AS range_start,
    TIMESTAMPTZ '2026-01-15 00:00:00+00' AS range_end
  FROM ({_UNIVERSE} AND instrument_type = 'share') u
  LEFT JOIN (SELECT figi, MAX(payment_date) AS t FROM dividends GROUP BY figi) l ON l.figi = u.figi)
WHERE range_start <= range_end
"""

CANDLE_FETCH_SQL = f"""
SELECT f.* FROM candle_feed f
WHERE EXISTS (SELECT 1 FROM ({CANDLE_LOAD_RANGES_SQL}) r
              WHERE r.figi = f.figi AND r.interval_type = f.interval_type
                AND CAST(f.time AS TIMESTAMP) >= r.range_start
                AND CAST(f.time AS TIMESTAMP) < r.range_end)
"""

DIVIDEND_FETCH_SQL = f"""
SELECT f.* FROM dividend_feed f
WHERE EXISTS (SELECT 1 FROM ({DIVIDEND_LOAD_RANGES_SQL}) r
              WHERE r.figi = f.figi AND f.payment_date >= r.range_start
                AND f.payment_date <= r.range_end)
"""

CANDLE_RANGE_SCAN_SQL = """
SELECT * FROM candles WHERE interval_type = 'CANDLE_INTERVAL_1_MIN'
  AND time >= TIMESTAMP '2025-11-01 00:00:00' AND time < TIMESTAMP '2025-12-01 00:00:00'
"""

DIVIDEND_RANGE_SCAN_SQL = """
SELECT * FROM dividends WHERE payment_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND payment_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""


def _candle_merge_sql(batch: str) -> str:
    """The stored bars after merging ``batch`` (key and values, one row per key)."""
    return f"""
SELECT COALESCE(b.figi, c.figi) AS figi, COALESCE(b.time, c.time) AS time,
  CASE WHEN b.figi IS NOT NULL THEN b.open_price ELSE c.open_price END AS open_price,
  CASE WHEN b.figi IS NOT NULL THEN b.high_price ELSE c.high_price END AS high_price,
  CASE WHEN b.figi IS NOT NULL THEN b.low_price ELSE c.low_price END AS low_price,
  CASE WHEN b.figi IS NOT NULL THEN b.close_price ELSE c.close_price END AS close_price,
  CASE WHEN b.figi IS NOT NULL THEN b.volume ELSE c.volume END AS volume,
  COALESCE(b.interval_type, c.interval_type) AS interval_type,
  CASE WHEN c.figi IS NOT NULL THEN c.created_at ELSE {_AS_OF} END AS created_at,
  strftime(COALESCE(b.time, c.time), '%Y_%m') AS month
FROM candles c FULL OUTER JOIN ({batch}) b
  ON c.figi = b.figi AND c.time = b.time AND c.interval_type = b.interval_type
"""


def _feed_batch_sql() -> str:
    from tickvault.plans.feeds import NORMALIZE_CANDLES_SQL, VALIDATE_CANDLES_SQL
    return f"""
SELECT figi, time, open_price, high_price, low_price, close_price, volume, interval_type FROM (
  SELECT *, row_number() OVER (PARTITION BY figi, time, interval_type ORDER BY seq DESC) AS rn
  FROM ({NORMALIZE_CANDLES_SQL}) n
  WHERE seq NOT IN (SELECT seq FROM ({VALIDATE_CANDLES_SQL})))
WHERE rn = 1
"""


UPSERT_CANDLES_SQL = _candle_merge_sql(_feed_batch_sql())

WRITE_MONTHLY_PARTITIONS_SQL = f"""
SELECT m.interval_type, m.month, COUNT(*) AS bars,
  bool_or(t.interval_type IS NOT NULL) AS touched
FROM ({UPSERT_CANDLES_SQL}) m
LEFT JOIN (SELECT DISTINCT interval_type, strftime(time, '%Y_%m') AS month
           FROM ({_feed_batch_sql()})) t
  ON t.interval_type = m.interval_type AND t.month = m.month
GROUP BY m.interval_type, m.month
"""

REGISTER_DATA_SOURCE_SQL = f"""
SELECT * FROM data_sources
UNION ALL
SELECT CAST(COALESCE(MAX(id), 0) + 1 AS INTEGER), 'broker_api', NULL, NULL, {_AS_OF}, {_AS_OF}
FROM data_sources HAVING NOT bool_or(name = 'broker_api') OR COUNT(*) = 0
"""

DEDUP_DIVIDENDS_SQL = """
SELECT id, figi, payment_date, declared_date, amount, currency, yield_percent, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY figi, payment_date ORDER BY id) AS rn FROM dividends)
WHERE rn = 1
"""

_STORED_DIVIDENDS = f"""SELECT figi, payment_date, declared_date, amount, currency, yield_percent,
  created_at FROM ({DEDUP_DIVIDENDS_SQL})"""


def _dividend_merge_sql(batch: str) -> str:
    return f"""
SELECT COALESCE(b.figi, s.figi) AS figi, COALESCE(b.payment_date, s.payment_date) AS payment_date,
  CASE WHEN b.figi IS NOT NULL THEN b.declared_date ELSE s.declared_date END AS declared_date,
  CASE WHEN b.figi IS NOT NULL THEN b.amount ELSE s.amount END AS amount,
  CASE WHEN b.figi IS NOT NULL THEN b.currency ELSE s.currency END AS currency,
  CASE WHEN b.figi IS NOT NULL THEN b.yield_percent ELSE s.yield_percent END AS yield_percent,
  CASE WHEN s.figi IS NOT NULL THEN s.created_at ELSE TIMESTAMPTZ '2026-01-15 00:00:00+00' END
    AS created_at
FROM ({_STORED_DIVIDENDS}) s FULL OUTER JOIN ({batch}) b
  ON s.figi = b.figi AND s.payment_date = b.payment_date
"""


def _dividend_batch_sql(rows: str) -> str:
    return f"""
SELECT figi, payment_date, declared_date, amount, currency, yield_percent FROM (
  SELECT *, row_number() OVER (PARTITION BY figi, payment_date ORDER BY seq DESC) AS rn
  FROM ({rows}) WHERE reason IS NULL)
WHERE rn = 1
"""


def _upsert_dividends_sql() -> str:
    from tickvault.plans.feeds import NORMALIZE_DIVIDENDS_SQL
    return _dividend_merge_sql(_dividend_batch_sql(NORMALIZE_DIVIDENDS_SQL))


UPSERT_DIVIDENDS_SQL = _upsert_dividends_sql()


def _catalog_merge_sql(batch: str) -> str:
    """The catalog after merging ``batch`` (normalized winners with data_source_id)."""
    desc = ["ticker", "name", "instrument_type", "currency", "lot_size", "min_price_increment",
            "trading_status", "isin", "short_enabled_flag", "ipo_date", "issue_size", "sector",
            "real_exchange", "first_1min_candle_date", "first_1day_candle_date", "data_source_id"]
    cols = ",\n  ".join(f"CASE WHEN b.figi IS NOT NULL THEN b.{c} ELSE i.{c} END AS {c}"
                        for c in desc)
    return f"""
SELECT COALESCE(b.figi, i.figi) AS figi,
  {cols},
  CASE WHEN i.figi IS NOT NULL THEN i.created_at ELSE {_AS_OF} END AS created_at,
  CASE WHEN b.figi IS NOT NULL THEN {_AS_OF} ELSE i.updated_at END AS updated_at,
  CASE WHEN i.figi IS NOT NULL THEN i.last_loaded_time END AS last_loaded_time,
  CASE WHEN i.figi IS NOT NULL THEN i.enabled ELSE COALESCE(b.api_trade_available_flag, false) END
    AS enabled
FROM instruments i FULL OUTER JOIN ({batch}) b ON i.figi = b.figi
"""


def _valid_winners_sql(winners: str) -> str:
    from tickvault.plans.feeds import VALIDATE_INSTRUMENTS_SQL
    bad = VALIDATE_INSTRUMENTS_SQL.replace("SELECT seq, figi, reasons FROM (", "SELECT seq FROM (", 1)
    return f"""
SELECT w.*, (SELECT MIN(id) FROM data_sources WHERE name = 'broker_api') AS data_source_id
FROM ({winners}) w WHERE w.seq NOT IN ({bad})
"""


def _upsert_instruments_sql() -> str:
    from tickvault.plans.feeds import UNION_INSTRUMENTS_SQL
    return _catalog_merge_sql(_valid_winners_sql(UNION_INSTRUMENTS_SQL))


def _sync_winners_sql() -> str:
    from tickvault.plans.feeds import UNION_INSTRUMENTS_SQL
    return UNION_INSTRUMENTS_SQL.replace(
        "FROM instrument_feed WHERE kind",
        "FROM instrument_feed WHERE trading_status = 'SECURITY_TRADING_STATUS_NORMAL_TRADING' AND kind")


UPSERT_INSTRUMENTS_SQL = _upsert_instruments_sql()
SYNC_INSTRUMENTS_SQL = _catalog_merge_sql(_valid_winners_sql(_sync_winners_sql()))

RESOLVE_INSTRUMENTS_SQL = f"""
SELECT r.request_id, r.figi,
  CASE WHEN i.figi IS NULL AND n.figi IS NULL THEN 'unknown'
       WHEN COALESCE(i.trading_status, n.trading_status) = 'normal_trading' THEN 'found'
       ELSE 'not_trading' END AS status,
  COALESCE(i.instrument_type, n.instrument_type) AS instrument_type
FROM load_requests r
LEFT JOIN instruments i ON i.figi = r.figi
LEFT JOIN ({SYNC_INSTRUMENTS_SQL}) n ON n.figi = r.figi
"""
