"""Store maintenance: partition sizes, retention and catalog cascades.

Deleting or renaming an instrument reaches its bars and dividends, as
cascading foreign keys would in a relational store. Bars are rewritten only in the
partitions that hold affected rows; a whole-table rewrite happens only when a
partition would be left empty (retention, or deleting the last instrument of
a month), since plain Parquet has no partition drop of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import intervals, schemas
from tickvault.functions.times import as_wall_clock, month_label
from tickvault.operators.resample import resample_candles
from tickvault.plans.store import (
    open_store, partition_sizes, replace_table, rewrite_candles, stored_in,
    touched_partitions, write_candles, write_report,
)
from tickvault.session import SNAPSHOT_AS_OF, checkpoint_root, prepare
from tickvault.sources.tables import exists, read_table, table_path

STORED = ("instruments", "candles", "dividends")


def partition_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rows and bytes of every monthly partition of the stored bars, largest first."""
    prepare(spark)
    store = open_store(spark, data_dir, store, ("candles",), copy_bars=True)
    return partition_sizes(read_table(spark, store, "candles"))


def retention_split(spark: SparkSession, data_dir: str, store: str | None = None,
                    keep_from: str = "2025_01") -> DataFrame:
    """Move bars of months before ``keep_from`` to the archive table.

    Returns every bar that was stored with ``expired`` set for the moved ones.
    Month labels ``yyyy_MM`` sort in calendar order as strings.
    """
    prepare(spark)
    checkpoint_root(spark)
    store = open_store(spark, data_dir, store, ("candles",), copy_bars=True)
    bars = read_table(spark, store, "candles")
    flagged = bars.withColumn("expired", F.col("month") < F.lit(keep_from)).checkpoint()
    expired = flagged.where("expired").drop("expired")
    if exists(spark, table_path(store, "candles_archive")):
        # bars archived earlier stay; a month loaded again adds to them
        archived = (spark.read.schema(schemas.CANDLES).parquet(table_path(store, "candles_archive"))
                    .select(*schemas.CANDLE_COLUMNS))
        earlier = stored_in(archived, touched_partitions(expired))
        expired = (earlier.join(expired, schemas.CANDLE_KEY, "left_anti").select(*schemas.CANDLE_COLUMNS)
                   .unionByName(expired.select(*schemas.CANDLE_COLUMNS)).checkpoint())
    (expired.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*schemas.CANDLE_PARTITIONS).parquet(table_path(store, "candles_archive")))
    rewrite_candles(flagged.where(~F.col("expired")).drop("expired"), store)
    return flagged


def thin_history(spark: SparkSession, data_dir: str, store: str | None = None, keep_from: str = "2025_01",
                 as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Replace minute bars of months before ``keep_from`` by daily bars; returns the new bars.

    A day that already has a stored daily bar keeps it. Every instrument keeps a
    bar on each date on which it had one, and a second run changes nothing.
    """
    prepare(spark)
    store = open_store(spark, data_dir, store, ("candles",), copy_bars=True)
    bars = read_table(spark, store, "candles")
    day = intervals.resolve("1day")
    old = (F.col("interval_type") == intervals.MINUTE.name) & (F.col("month") < keep_from)
    dated = lambda df: df.withColumn("_day", F.col("time").cast("date"))
    stored_days = dated(bars.where(F.col("interval_type") == day.name)).select("figi", "_day").distinct()
    daily = dated(resample_candles(bars.where(old), (day,))).join(stored_days, ["figi", "_day"], "left_anti")
    daily = (daily.withColumn("created_at", as_wall_clock(as_of)).withColumn("month", month_label(F.col("time")))
             .select(*schemas.CANDLE_COLUMNS))
    return rewrite_candles(bars.where(~old).unionByName(daily), store)


def _delete_bars(spark: SparkSession, store: str, figis: DataFrame) -> None:
    """Remove the bars of ``figis``, rewriting only the partitions holding them."""
    bars = read_table(spark, store, "candles")
    hit = bars.join(figis, "figi", "left_semi")
    touched = touched_partitions(hit).checkpoint()
    part = stored_in(bars, touched)
    kept = part.join(figis, "figi", "left_anti").checkpoint()
    emptied = touched.join(kept.select(*schemas.CANDLE_PARTITIONS).distinct(),
                           schemas.CANDLE_PARTITIONS, "left_anti")
    if emptied.limit(1).count() > 0:
        rewrite_candles(bars.join(figis, "figi", "left_anti"), store)
    else:
        write_candles(kept, store, partitions=touched)


def cascade_delete(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Delete instruments named by delete requests, with their bars and dividends."""
    prepare(spark)
    checkpoint_root(spark)
    store = open_store(spark, data_dir, store, STORED, copy_bars=True)
    figis = (read_table(spark, data_dir, "catalog_changes").where(F.col("action") == "delete")
             .select("figi").distinct().checkpoint())
    catalog = read_table(spark, store, "instruments")
    bars = read_table(spark, store, "candles")
    divs = read_table(spark, store, "dividends")
    counts = (figis
              .join(catalog.select("figi", F.lit(True).alias("in_catalog")), "figi", "left")
              .join(bars.groupBy("figi").agg(F.count(F.lit(1)).alias("bars_deleted")), "figi", "left")
              .join(divs.groupBy("figi").agg(F.count(F.lit(1)).alias("dividends_deleted")),
                    "figi", "left")
              .select("figi", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                      F.coalesce("bars_deleted", F.lit(0)).cast("bigint").alias("bars_deleted"),
                      F.coalesce("dividends_deleted", F.lit(0)).cast("bigint")
                      .alias("dividends_deleted"))
              .checkpoint())
    replace_table(catalog.join(figis, "figi", "left_anti"), store, "instruments")
    replace_table(divs.join(figis, "figi", "left_anti"), store, "dividends")
    _delete_bars(spark, store, figis)
    write_report(counts, store, "deleted_instruments")
    return counts


def check_rekeys(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rekey requests with applied and reason, checked against the catalog as it is."""
    rekeys = changes.where(F.col("action") == "rekey")
    known = catalog.select("figi", F.lit(True).alias("_known"))
    taken = catalog.select(F.col("figi").alias("new_figi"), F.lit(True).alias("_taken"))
    shared = (rekeys.where(F.col("new_figi").isNotNull()).groupBy("new_figi")
              .agg((F.count(F.lit(1)) > 1).alias("_shared")))
    j = (rekeys.join(known, "figi", "left").join(taken, "new_figi", "left")
         .join(shared, "new_figi", "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_figi"))
              .when(F.col("new_figi").isNull(), F.lit("no_new_figi"))
              .when(F.coalesce("_taken", F.lit(False)) | F.coalesce("_shared", F.lit(False)),
                    F.lit("collision")))
    return j.select("change_id", "figi", "new_figi", reason.isNull().alias("applied"),
                    reason.alias("reason"))


def _rekeyed(df: DataFrame, moves: DataFrame) -> DataFrame:
    cols = df.columns
    return (df.join(moves, "figi", "left")
            .withColumn("figi", F.coalesce(F.col("_to"), F.col("figi"))).select(*cols))


def cascade_rekey(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Give instruments new figis in the catalog, bars and dividends; refuse collisions."""
    prepare(spark)
    checkpoint_root(spark)
    store = open_store(spark, data_dir, store, STORED, copy_bars=True)
    catalog = read_table(spark, store, "instruments")
    bars = read_table(spark, store, "candles")
    divs = read_table(spark, store, "dividends")
    checked = check_rekeys(read_table(spark, data_dir, "catalog_changes"), catalog)
    moves = (checked.where("applied").select("figi", F.col("new_figi").alias("_to"))
             .dropDuplicates(["figi"]).checkpoint())
    bar_n = bars.join(moves, "figi", "left_semi").groupBy("figi").agg(F.count(F.lit(1)).alias("_b"))
    div_n = divs.join(moves, "figi", "left_semi").groupBy("figi").agg(F.count(F.lit(1)).alias("_d"))
    result = (checked.join(bar_n, "figi", "left").join(div_n, "figi", "left")
              .select("change_id", "figi", "new_figi", "applied", "reason",
                      F.when(F.col("applied"), F.coalesce("_b", F.lit(0))).otherwise(0)
                      .cast("bigint").alias("bars_moved"),
                      F.when(F.col("applied"), F.coalesce("_d", F.lit(0))).otherwise(0)
                      .cast("bigint").alias("dividends_moved"))
              .checkpoint())
    replace_table(_rekeyed(catalog, moves), store, "instruments")
    replace_table(_rekeyed(divs, moves), store, "dividends")
    # a new figi stays in the same (interval, month) partitions, so only the
    # partitions holding moved bars are rewritten
    touched = touched_partitions(bars.join(moves, "figi", "left_semi")).checkpoint()
    write_candles(_rekeyed(stored_in(bars, touched), moves).checkpoint(), store, partitions=touched)
    write_report(result, store, "rekeyed_instruments")
    return result


# --- reference SQL (DuckDB dialect) ------------------------------------------------

RETENTION_SPLIT_SQL = """
SELECT *, month < '2025_01' AS expired FROM candles
"""

CASCADE_DELETE_SQL = """
SELECT d.figi, EXISTS (SELECT 1 FROM instruments i WHERE i.figi = d.figi) AS in_catalog,
  (SELECT COUNT(*) FROM candles c WHERE c.figi = d.figi) AS bars_deleted,
  (SELECT COUNT(*) FROM dividends v WHERE v.figi = d.figi) AS dividends_deleted
FROM (SELECT DISTINCT figi FROM catalog_changes WHERE action = 'delete') d
"""

CASCADE_REKEY_SQL = """
WITH r AS (SELECT * FROM catalog_changes WHERE action = 'rekey'),
j AS (SELECT r.change_id, r.figi, r.new_figi,
        CASE WHEN r.figi NOT IN (SELECT figi FROM instruments) THEN 'unknown_figi'
             WHEN r.new_figi IS NULL THEN 'no_new_figi'
             WHEN r.new_figi IN (SELECT figi FROM instruments)
               OR (SELECT COUNT(*) FROM r r2 WHERE r2.new_figi = r.new_figi) > 1 THEN 'collision'
        END AS reason
      FROM r)
SELECT change_id, figi, new_figi, reason IS NULL AS applied, reason,
  CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM candles c WHERE c.figi = j.figi) ELSE 0 END
    AS bars_moved,
  CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM dividends v WHERE v.figi = j.figi) ELSE 0 END
    AS dividends_moved
FROM j
"""

THIN_HISTORY_SQL = """
WITH old AS (SELECT * FROM candles WHERE interval_type = 'CANDLE_INTERVAL_1_MIN' AND month < '2025_01')
SELECT figi, time, open_price, high_price, low_price, close_price, volume, interval_type, created_at, month
FROM candles WHERE NOT (interval_type = 'CANDLE_INTERVAL_1_MIN' AND month < '2025_01')
UNION ALL
SELECT figi, date_trunc('day', time) AS day, arg_min(open_price, time), MAX(high_price), MIN(low_price),
  arg_max(close_price, time), CAST(SUM(volume) AS BIGINT), 'CANDLE_INTERVAL_DAY', TIMESTAMP '2026-01-15 00:00:00',
  strftime(date_trunc('day', time), '%Y_%m')
FROM old WHERE NOT EXISTS (SELECT 1 FROM candles d WHERE d.figi = old.figi AND d.interval_type = 'CANDLE_INTERVAL_DAY'
                           AND CAST(d.time AS DATE) = CAST(old.time AS DATE))
GROUP BY figi, date_trunc('day', time)
"""
