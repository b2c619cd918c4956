"""Repairs of stored bars that incremental loads never revisit: missing days and missing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import intervals, schemas
from tickvault.operators import archives as arch
from tickvault.operators import catalog, gaps, merge, normalize, validate
from tickvault.operators.resample import minute_bars
from tickvault.plans.archives import archive_problems, opened
from tickvault.plans.feeds import NORMALIZE_CANDLES_SQL, VALIDATE_CANDLES_SQL
from tickvault.plans.loads import UPSERT_CANDLES_SQL, default_start
from tickvault.plans.store import merge_candles, open_store, write_report
from tickvault.session import SNAPSHOT_AS_OF, checkpoint_root, prepare
from tickvault.sources.archives import member_lines, member_status, with_path_keys
from tickvault.sources.tables import read_table


def repair_gaps(spark: SparkSession, data_dir: str, store: str | None = None, start=None,
                as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Find the holes in the minute bars of enabled instruments and fill them.

    Archives come first, then the provider feed. Only archives of instruments
    with holes are opened. Returns one row per hole with how much of it was
    filled, none included; stored bars never change.
    """
    prepare(spark)
    checkpoint_root(spark)
    store = open_store(spark, data_dir, store, ("instruments", "candles"))
    days = (minute_bars(read_table(spark, store, "candles"))
            .select("figi", F.col("time").cast("date").alias("day")).distinct().checkpoint())
    calendar = gaps.trading_calendar(days).checkpoint()
    universe = catalog.select_universe(read_table(spark, store, "instruments"))
    holes = gaps.find_holes(days, universe, calendar, default_start(start, as_of)).checkpoint()

    affected = holes.select("figi").distinct()
    files = with_path_keys(read_table(spark, data_dir, "archive_files")).join(affected, "figi", "left_semi")
    members = opened(files)
    write_report(archive_problems(files.select("figi", "year", "path"), member_status(members)), store, "archive_problems")
    feed = read_table(spark, data_dir, "candle_feed").where(F.col("interval_type") == intervals.MINUTE.name)
    fed = validate.accepted(validate.with_candle_reasons(
        normalize.normalize_candles(feed.join(affected, "figi", "left_semi"), once=False)))
    bars = gaps.filling_bars(holes, arch.archive_bars(member_lines(members)), fed).checkpoint()
    merge_candles(spark, store, bars.select(*schemas.CANDLE_KEY, *schemas.CANDLE_VALUES), as_of, staged=True)

    traded = F.broadcast(calendar.where("trading").select("day", "trading"))
    gained = (bars.join(traded, "day", "left").groupBy("figi", "hole_start")
              .agg(F.count_distinct(F.when(F.col("trading"), F.col("day"))).alias("days_filled"),
                   F.count("*").alias("bars_filled")))
    return (holes.join(gained, ["figi", "hole_start"], "left")
            .select("figi", "hole_start", "hole_end", "trading_days",
                    F.coalesce("days_filled", F.lit(0)).cast("bigint").alias("days_filled"),
                    F.coalesce("bars_filled", F.lit(0)).cast("bigint").alias("bars_filled")))


PRICES = schemas.CANDLE_VALUES[:4]


def _lacks_price():
    return F.lit(0).isin([F.col(p) for p in PRICES])


def mend_prices(spark: SparkSession, data_dir: str, store: str | None = None, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Merge the feed into the store, and mend bars in which a price is missing.

    Loaders store a missing or unreadable price as 0. Such a bar takes its prices
    and volume from its archive, else from another arrival in the feed, else from
    the bar stored before. Returns one row per damaged bar with the source used,
    or ``none``; all others are merged as ever.
    """
    prepare(spark)
    checkpoint_root(spark)
    store = open_store(spark, data_dir, store, ("candles",))
    key, values = schemas.CANDLE_KEY, schemas.CANDLE_VALUES
    stored = read_table(spark, store, "candles").select(*key, *values)
    valid = validate.accepted(validate.with_candle_reasons(
        normalize.normalize_candles(read_table(spark, data_dir, "candle_feed"), once=False))).checkpoint()
    batch = merge.candle_batch(valid).checkpoint()
    # a stored bar counts as it is after the merge, so only if the feed does not replace it
    damaged = (batch.where(_lacks_price())
               .unionByName(stored.where(_lacks_price()).join(batch, key, "left_anti"))).checkpoint()

    wanted = damaged.where(F.col("interval_type") == intervals.MINUTE.name).select("figi").distinct()
    files = with_path_keys(read_table(spark, data_dir, "archive_files")).join(wanted, "figi", "left_semi")
    members = opened(files)
    write_report(archive_problems(files.select("figi", "year", "path"), member_status(members)), store, "archive_problems")
    archived = arch.archive_bars(member_lines(members)).where("NOT price_coerced")
    order = lambda rank, member="", path="", number=0: F.struct(
        F.lit(rank).alias("rank"), *(F.col(c) if c else F.lit("").alias(n) for c, n in ((member, "member"), (path, "path"))),
        (F.col(number) if number else F.lit(0)).cast("bigint").alias("number"))
    offers = (archived.select(*key, *values, F.lit("archive").alias("source"), order(3, "member", "path", "line_no").alias("order"))
              .unionByName(valid.select(*key, *values, F.lit("feed").alias("source"), order(2, number="seq").alias("order")))
              .unionByName(stored.select(*key, *values, F.lit("stored").alias("source"), order(1).alias("order"))))
    best = (offers.where(~_lacks_price()).join(damaged.select(*key), key, "left_semi")
            .groupBy(*key).agg(F.max_by(F.struct("source", *values), "order").alias("best")))
    mended = (damaged.join(best, key, "left")
              .select(*key, F.coalesce("best.source", F.lit("none")).alias("source"),
                      *[F.when(F.col("best").isNotNull(), F.col(f"best.{c}")).otherwise(F.col(c)).alias(c) for c in values])).checkpoint()
    changed = batch.join(mended, key, "left_anti").unionByName(mended.select(*key, *values)).checkpoint()
    merge_candles(spark, store, changed, as_of, staged=True)
    return mended.select("figi", "time", "interval_type", "source", *values)


# Reference SQL (DuckDB dialect) for the default parameters. Archives cannot be opened
# in SQL, so it reads their accepted lines from a table named archive_bars.
REPAIR_GAPS_SQL = f"""
WITH minutes AS (SELECT DISTINCT figi, CAST(time AS DATE) AS day FROM candles
                 WHERE interval_type = 'CANDLE_INTERVAL_1_MIN'),
calendar AS (SELECT DISTINCT day FROM minutes),
checked AS (
  SELECT u.figi, c.day, row_number() OVER (PARTITION BY u.figi ORDER BY c.day) AS n
  FROM (SELECT i.figi, greatest(DATE '2021-01-15', COALESCE(i.ipo_date, DATE '2021-01-15')) AS a, MAX(m.day) AS b
        FROM instruments i JOIN minutes m ON m.figi = i.figi
        WHERE i.trading_status = 'normal_trading' AND i.enabled GROUP BY i.figi, i.ipo_date) u
  JOIN calendar c ON c.day BETWEEN u.a AND u.b),
missing AS (
  SELECT k.*, n - row_number() OVER (PARTITION BY k.figi ORDER BY k.day) AS run
  FROM checked k LEFT JOIN minutes m ON m.figi = k.figi AND m.day = k.day WHERE m.figi IS NULL),
holes AS (SELECT figi, MIN(day) AS hole_start, MAX(day) AS hole_end, COUNT(*) AS trading_days
          FROM missing GROUP BY figi, run),
found AS (SELECT figi, time FROM archive_bars UNION SELECT figi, time FROM ({NORMALIZE_CANDLES_SQL})
          WHERE interval_type = 'CANDLE_INTERVAL_1_MIN' AND open_price IS NOT NULL AND high_price IS NOT NULL
            AND low_price IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL)
SELECT h.figi, h.hole_start, h.hole_end, h.trading_days,
  COUNT(DISTINCT c.day) AS days_filled, COUNT(f.time) AS bars_filled
FROM holes h
LEFT JOIN found f ON f.figi = h.figi AND CAST(f.time AS DATE) BETWEEN h.hole_start AND h.hole_end
LEFT JOIN calendar c ON c.day = CAST(f.time AS DATE)
GROUP BY ALL
"""

_WHOLE = "NOT list_contains([open_price, high_price, low_price, close_price], 0)"
MEND_PRICES_SQL = f"""
WITH upserted AS (SELECT * FROM ({UPSERT_CANDLES_SQL})),
offers AS (
  SELECT 3 AS rank, 'archive' AS source, figi, time, interval_type, open_price, high_price, low_price, close_price, volume,
    row_number() OVER (ORDER BY member, path, line_no) AS n FROM archive_bars WHERE NOT price_coerced
  UNION ALL
  SELECT 2, 'feed', figi, time, interval_type, open_price, high_price, low_price, close_price, volume, seq
  FROM ({NORMALIZE_CANDLES_SQL}) WHERE seq NOT IN (SELECT seq FROM ({VALIDATE_CANDLES_SQL}))
  UNION ALL
  SELECT 1, 'stored', figi, time, interval_type, open_price, high_price, low_price, close_price, volume, 0 FROM candles),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY figi, time, interval_type ORDER BY rank DESC, n DESC) AS r
                        FROM offers WHERE {_WHOLE}) WHERE r = 1)
SELECT u.figi, u.time, u.interval_type, COALESCE(b.source, 'none') AS source,
  CASE WHEN b.rank IS NULL THEN u.open_price ELSE b.open_price END AS open_price,
  CASE WHEN b.rank IS NULL THEN u.high_price ELSE b.high_price END AS high_price,
  CASE WHEN b.rank IS NULL THEN u.low_price ELSE b.low_price END AS low_price,
  CASE WHEN b.rank IS NULL THEN u.close_price ELSE b.close_price END AS close_price,
  CASE WHEN b.rank IS NULL THEN u.volume ELSE b.volume END AS volume
FROM (SELECT * FROM upserted WHERE NOT ({_WHOLE})) u
LEFT JOIN best b ON b.figi = u.figi AND b.time = u.time AND b.interval_type = u.interval_type
"""
