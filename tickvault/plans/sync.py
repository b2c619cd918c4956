"""Incremental bar and dividend loads into a store.

``sync_candles`` is the scheduled per-interval loader, ``sync_all_intervals``
runs the thirteen of them as one job, and ``sync_selected`` serves explicit
load orders. All three build a table of load requests and share one plan:
fetch the feed rows in range, keep the latest arrival per bar, stop each
series at its first refused bar, and merge into the touched months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import intervals, schemas
from tickvault.functions.times import as_wall_clock, years_before
from tickvault.intervals import label_to_name
from tickvault.operators import incremental, loading, merge, normalize
from tickvault.plans.loads import default_start, enabled_universe, stored_dividends
from tickvault.plans.store import (
    merge_candles, open_store, replace_table, series_last_times, write_report,
)
from tickvault.session import SNAPSHOT_AS_OF, prepare
from tickvault.sources.tables import read_table


def _stamp_last_loaded(catalog: DataFrame, newest: DataFrame, processed: DataFrame) -> DataFrame:
    """Set ``last_loaded_time`` of processed instruments to their newest bar.

    ``processed`` holds (figi, interval_type, _order); when an instrument was
    processed at several intervals, the last one in ``_order`` stamps it, as
    loaders run one after another would. Intervals without bars do not count.
    """
    newest = newest.withColumnRenamed("last_time", "_t")
    stamped = (processed.join(newest, ["figi", "interval_type"], "left")
               .groupBy("figi").agg(F.max_by("_t", F.when(F.col("_t").isNotNull(), F.col("_order"))).alias("_t")))
    joined = catalog.join(stamped, "figi", "left")
    return joined.select(*[
        F.coalesce(F.col("_t"), F.col("last_loaded_time")).alias(c) if c == "last_loaded_time"
        else F.col(c) for c in schemas.CATALOG_COLUMNS])


def _load(spark: SparkSession, store: str, feed: DataFrame, series: DataFrame, start, as_of,
          first_nonempty: bool = False) -> DataFrame:
    """Run the load requests in ``series`` and write bars, catalog and reports."""
    last = series_last_times(spark, store, series).checkpoint()
    due = loading.due_requests(series, None, start, as_of, last)
    # the fetched slice feeds both the rejects report and the merge: build it once
    checked = loading.fetched_winners(feed, due).checkpoint()
    loaded, rejects = loading.cut_at_first_reject(checked)
    if first_nonempty:
        # requests of one series run in order: once one loads a bar, later ones
        # only re-read what it stored, so the first non-empty request decides
        counts = loaded.groupBy(*loading.REQUEST_KEY).agg(F.count(F.lit(1)).alias("_n"))
        chosen = (counts.groupBy("figi", "interval_type").agg(F.min("request_id").alias("request_id")))
        loaded = loaded.join(chosen, loading.REQUEST_KEY, "left_semi")
    batch = loaded.select(*schemas.CANDLE_KEY, *schemas.CANDLE_VALUES).checkpoint()
    write_report(rejects, store, "candle_rejects")
    # bars loaded by this run per series, per instrument and overall
    write_report(batch.rollup("figi", "interval_type").agg(F.count(F.lit(1)).alias("bars")),
                 store, "candle_load_summary")
    table, _ = merge_candles(spark, store, batch, as_of, staged=True)
    catalog = read_table(spark, store, "instruments")
    processed = series.select("figi", "interval_type", F.col("_order"))
    newest = series_last_times(spark, store, series)
    replace_table(_stamp_last_loaded(catalog, newest, processed), store, "instruments")
    return table


def _interval_series(universe: DataFrame, names: list[str]) -> DataFrame:
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    return (incremental.with_intervals(universe.select("figi", "ipo_date"), names)
            .withColumn("request_id", F.lit(0).cast("long"))
            .withColumn("_order", order[F.col("interval_type")].cast("long")))


def sync_candles(spark: SparkSession, data_dir: str, store: str | None = None,
                 interval: str = "1min", start=None, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Load new feed bars of one interval for enabled, normally trading instruments."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("instruments", "candles"))
    name = intervals.resolve(interval).name
    universe = enabled_universe(read_table(spark, store, "instruments"))
    return _load(spark, store, read_table(spark, data_dir, "candle_feed"),
                 _interval_series(universe, [name]), default_start(start, as_of), as_of)


def sync_all_intervals(spark: SparkSession, data_dir: str, store: str | None = None,
                       start=None, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The thirteen per-interval loads as one job; each reads only its own series."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("instruments", "candles"))
    universe = enabled_universe(read_table(spark, store, "instruments"))
    return _load(spark, store, read_table(spark, data_dir, "candle_feed"),
                 _interval_series(universe, list(intervals.NAMES)), default_start(start, as_of), as_of)


def checked_requests(requests: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Explicit load orders with their series, start and a refusal reason.

    The figi must name a catalog instrument exactly and be normally trading
    (``enabled`` is ignored); the interval must be a known label; an empty or
    unparsable start date means five years before ``as_of``, and a start after
    ``as_of`` refuses the order.
    """
    default_start = years_before(as_of, 5)
    text = F.col("start_date")
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                    F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    start = F.coalesce(parsed.cast("timestamp_ntz"), as_wall_clock(default_start))
    cat = catalog.select("figi", "trading_status", "ipo_date")
    j = requests.join(cat, "figi", "left")
    name = label_to_name(F.col("interval"))
    reason = (F.when(F.col("trading_status").isNull(), F.lit("unknown_figi"))
              .when(F.col("trading_status") != "normal_trading", F.lit("not_trading"))
              .when(name.isNull(), F.lit("bad_interval"))
              .when(start > as_wall_clock(as_of), F.lit("future_start")))
    return j.select("request_id", "figi", "interval", name.alias("interval_type"),
                    start.alias("start"), "ipo_date", reason.alias("reason"))


def sync_selected(spark: SparkSession, data_dir: str, store: str | None = None,
                  as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Serve explicit load orders (instrument, interval, start date) in order."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("instruments", "candles"))
    reqs = checked_requests(read_table(spark, data_dir, "load_requests"),
                            read_table(spark, store, "instruments"), as_of).checkpoint()
    write_report(reqs.where(F.col("reason").isNotNull())
                 .select("request_id", "figi", "interval", "reason"), store, "request_rejects")
    series = (reqs.where(F.col("reason").isNull())
              .select("request_id", "figi", "interval_type", "start", "ipo_date",
                      F.col("request_id").alias("_order")))
    return _load(spark, store, read_table(spark, data_dir, "candle_feed"), series, None, as_of,
                 first_nonempty=True)


def sync_dividends(spark: SparkSession, data_dir: str, store: str | None = None,
                   start=None, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Load new dividends of enabled shares into the (deduplicated) dividends."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("instruments", "dividends"))
    stored = stored_dividends(read_table(spark, store, "dividends"))
    universe = enabled_universe(read_table(spark, store, "instruments")).where(
        F.col("instrument_type") == "share")
    ranges = incremental.dividend_load_ranges(universe, stored, default_start(start, as_of), as_of)
    feed = read_table(spark, data_dir, "dividend_feed")
    rows = normalize.normalize_dividends(incremental.dividend_fetch(feed, ranges))
    undated = normalize.normalize_dividends(
        feed.where(F.col("payment_date").isNull()).join(universe.select("figi"), "figi", "left_semi"))
    rejects = rows.unionByName(undated).where(F.col("reason").isNotNull())
    batch = merge.dividend_batch(rows.where(F.col("reason").isNull()))
    write_report(rejects, store, "dividend_rejects")
    write_report(batch.groupBy("figi").agg(F.count(F.lit(1)).alias("dividends")),
                 store, "dividend_load_summary")
    return replace_table(merge.upsert_dividends(stored, batch, as_of), store, "dividends")


# --- reference SQL (DuckDB dialect) for the default parameters ------------------

def _sync_sql(series: str, per_request: bool = False) -> str:
    """Stored bars after loading the ranges of ``series``.

    ``series`` yields request_id, figi, interval_type, threshold (seconds),
    start and ipo_date. With ``per_request`` the first request of a series
    (by request_id) that loads any bar decides that series.
    """
    from tickvault.plans.feeds import NORMALIZE_CANDLES_SQL
    from tickvault.plans.loads import _AS_OF, _candle_merge_sql
    names = ", ".join(f"'{n}'" for n in intervals.NAMES)
    normalized = NORMALIZE_CANDLES_SQL.replace(
        "FROM (SELECT DISTINCT * FROM candle_feed)", "FROM f").replace(
        "SELECT seq,", "SELECT request_id, seq,", 1)
    chosen = """, c AS (SELECT figi, interval_type, MIN(request_id) AS request_id
        FROM b GROUP BY figi, interval_type)""" if per_request else ""
    final = ("SELECT b.* FROM b JOIN c USING (figi, interval_type, request_id)"
             if per_request else "SELECT * FROM b")
    return _candle_merge_sql(f"""
WITH s AS ({series}),
l AS (SELECT figi, interval_type, MAX(time) AS t FROM candles GROUP BY figi, interval_type),
r AS (SELECT s.request_id, s.figi, s.interval_type,
        COALESCE(l.t, CASE WHEN s.ipo_date IS NULL OR s.start >= CAST(s.ipo_date AS TIMESTAMP)
                           THEN s.start ELSE CAST(s.ipo_date AS TIMESTAMP) END) AS rs
      FROM s LEFT JOIN l ON l.figi = s.figi AND l.interval_type = s.interval_type
      WHERE l.t IS NULL OR ({_AS_OF} - l.t) > to_seconds(s.threshold)),
f AS (SELECT DISTINCT r.request_id, d.* FROM candle_feed d JOIN r
      ON d.figi = r.figi AND d.interval_type = r.interval_type
      AND CAST(d.time AS TIMESTAMP) >= r.rs AND CAST(d.time AS TIMESTAMP) < {_AS_OF}),
n AS ({normalized}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY request_id, figi, time, interval_type ORDER BY seq DESC) AS rn FROM n)
      WHERE rn = 1),
v AS (SELECT *, (figi IS NULL OR length(figi) > 50 OR interval_type NOT IN ({names})
        OR open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
        OR volume IS NULL) AS bad FROM w),
cut AS (SELECT request_id, figi, interval_type, MIN(time) AS bt FROM v WHERE bad
        GROUP BY request_id, figi, interval_type),
b AS (SELECT v.* FROM v LEFT JOIN cut USING (request_id, figi, interval_type)
      WHERE NOT v.bad AND (cut.bt IS NULL OR v.time < cut.bt)){chosen}
SELECT figi, time, open_price, high_price, low_price, close_price, volume, interval_type
FROM ({final}) AS chosen_bars
""")


def _interval_values() -> str:
    return ", ".join(f"('{i.name}', {i.threshold_seconds})" for i in intervals.INTERVALS)


_SQL_UNIVERSE = ("SELECT 0 AS request_id, u.figi, v.name AS interval_type, v.threshold, "
                 "TIMESTAMP '2021-01-15 00:00:00' AS start, u.ipo_date "
                 "FROM instruments u JOIN (VALUES {values}) v(name, threshold) ON TRUE "
                 "WHERE u.trading_status = 'normal_trading' AND u.enabled{only}")

SYNC_CANDLES_SQL = _sync_sql(_SQL_UNIVERSE.format(
    values=_interval_values(), only=" AND v.name = 'CANDLE_INTERVAL_1_MIN'"))

SYNC_ALL_INTERVALS_SQL = _sync_sql(_SQL_UNIVERSE.format(values=_interval_values(), only=""))


def _selected_series_sql() -> str:
    labels = " ".join(f"WHEN '{i.label}' THEN '{i.name}'" for i in intervals.INTERVALS)
    return f"""
SELECT * FROM (
  SELECT r.request_id, r.figi, CASE r.interval {labels} END AS interval_type, v.threshold,
    COALESCE(CASE WHEN regexp_full_match(r.start_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN CAST(try_strptime(r.start_date, '%Y-%m-%d') AS TIMESTAMP) END,
             TIMESTAMP '2021-01-15 00:00:00') AS start,
    i.ipo_date, i.trading_status
  FROM load_requests r
  LEFT JOIN instruments i ON i.figi = r.figi
  LEFT JOIN (VALUES {_interval_values()}) v(name, threshold)
    ON v.name = CASE r.interval {labels} END)
WHERE trading_status = 'normal_trading' AND interval_type IS NOT NULL
  AND start <= TIMESTAMP '2026-01-15 00:00:00'
"""


SYNC_SELECTED_SQL = _sync_sql(_selected_series_sql(), per_request=True)


def _sync_dividends_sql() -> str:
    from tickvault.plans.feeds import NORMALIZE_DIVIDENDS_SQL
    from tickvault.plans.loads import _STORED_DIVIDENDS, _dividend_batch_sql, _dividend_merge_sql
    rows = NORMALIZE_DIVIDENDS_SQL.replace("FROM (SELECT DISTINCT * FROM dividend_feed)", f"""
FROM (SELECT DISTINCT d.* FROM dividend_feed d JOIN (
  SELECT u.figi, COALESCE(MAX(s.payment_date) + INTERVAL 24 HOUR,
                          TIMESTAMPTZ '2021-01-15 00:00:00+00') AS rs
  FROM instruments u LEFT JOIN ({_STORED_DIVIDENDS}) s ON s.figi = u.figi
  WHERE u.trading_status = 'normal_trading' AND u.enabled AND u.instrument_type = 'share'
  GROUP BY u.figi) r
  ON d.figi = r.figi AND d.payment_date >= r.rs
     AND d.payment_date <= TIMESTAMPTZ '2026-01-15 00:00:00+00')""")
    return _dividend_merge_sql(_dividend_batch_sql(rows))


SYNC_DIVIDENDS_SQL = _sync_dividends_sql()
