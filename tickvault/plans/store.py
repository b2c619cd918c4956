"""A store: a folder of stored tables, written back by the loaders.

A store has the layout of a data folder (``{table}.parquet`` per table), so
any job can read a store as its data folder. Bars are partitioned by
``interval_type`` and ``month``; a merge reads only the months its batch
touches (a literal partition filter, pruned when the plan is made) and
overwrites only those (dynamic partition overwrite), so history is never
rewritten.
Small tables (catalog, dividends, sources) are replaced whole: a new version is
written beside the old one, which stays readable if the write fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.session import checkpoint_root, new_work_dir
from tickvault.sources.tables import base_path, exists, find_table, read_table, table_path, versions


def open_store(spark: SparkSession, data_dir: str, store: str | None,
               tables: tuple[str, ...], copy_bars: bool = False) -> str:
    """Return a store folder holding ``tables``; missing ones are copied once from ``data_dir``.

    If none is given, a new store is started under the checkpoint folder. It
    leaves the bars where they are and writes only the months that a job
    changes; all others are read in place. ``copy_bars`` says that the job needs
    files of its own, as when it removes months.
    """
    in_place = store is None and not copy_bars
    store = store or new_work_dir(spark, "store")
    for name in tables:
        if find_table(spark, store, name) or not find_table(spark, data_dir, name):
            continue
        if name != "candles":
            read_table(spark, data_dir, name).write.parquet(table_path(store, name))
        elif in_place:
            spark.createDataFrame([(data_dir,)], "folder string").coalesce(1).write.text(base_path(store))
        elif not exists(spark, base_path(store)):
            write_candles(read_table(spark, data_dir, name), store, whole=True)
    return store


STORED_TABLES = {"data_sources": schemas.DATA_SOURCES, "instruments": schemas.CATALOG,
                 "candles": schemas.CANDLES, "dividends": schemas.DIVIDENDS}


def create_store(spark: SparkSession, store: str | None = None) -> str:
    """Return a store with every stored table; those it lacks start without rows."""
    store = store or new_work_dir(spark, "store")
    for name, schema in STORED_TABLES.items():
        if not find_table(spark, store, name):
            empty = spark.createDataFrame([], schema)
            if name == "candles":
                write_candles(empty, store, whole=True)
            else:
                empty.write.parquet(table_path(store, name))
    return store


def _laid_out(bars: DataFrame) -> DataFrame:
    """Range-partition bars on (interval, month, figi, time) before writing.

    Range partitioning splits a heavily traded instrument's month across
    several tasks, keeps each output file sorted by (figi, time) so row-group
    statistics skip data on reads, and avoids one file per task per month.
    """
    return (bars.select(*schemas.CANDLE_COLUMNS)
            .repartitionByRange("interval_type", "month", "figi", "time")
            .sortWithinPartitions("interval_type", "month", "figi", "time"))


SERIES_TABLE = "candle_series"
SERIES_SCHEMA = ("interval_type string, month string, figi string, first_time timestamp_ntz, "
                 "last_time timestamp_ntz, bars bigint")


def write_candles(bars: DataFrame, store: str, whole: bool = False,
                  partitions: DataFrame | None = None) -> None:
    """Write bars partitioned by interval and month.

    With ``whole`` the table is replaced; otherwise only the partitions that
    ``bars`` holds are replaced and every other partition keeps its files.
    ``partitions`` names those (interval_type, month) pairs when the caller
    knows them. When the store keeps a series summary, every write refreshes
    the summary of the partitions written, so it always matches the bars.
    """
    mode = "static" if whole else "dynamic"
    (_laid_out(bars).write.mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .partitionBy(*schemas.CANDLE_PARTITIONS)
     .parquet(table_path(store, "candles")))
    spark = bars.sparkSession
    if not exists(spark, table_path(store, SERIES_TABLE)):
        return
    if not whole and partitions is None:
        partitions = touched_partitions(bars)
    _refresh_series(spark, store, None if whole else partitions)


def _refresh_series(spark: SparkSession, store: str, partitions: DataFrame | None) -> None:
    """Rebuild the series summary of the given partitions (all when None).

    The summary holds one row per (interval, month, figi) with the first and
    last bar time and the bar count: thousands of times smaller than the bars,
    it answers "where does each series resume" without scanning history.
    """
    bars = read_table(spark, store, "candles")
    if partitions is not None:
        bars = stored_in(bars, partitions)
    summary = (bars.groupBy("interval_type", "month", "figi")
               .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                    F.count(F.lit(1)).alias("bars")))
    # one row per instrument and partition: small enough for one task each
    (summary.repartition(*schemas.CANDLE_PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if partitions is None else "dynamic")
     .partitionBy(*schemas.CANDLE_PARTITIONS).parquet(table_path(store, SERIES_TABLE)))


def ensure_series_summary(spark: SparkSession, store: str) -> None:
    """Build the store's series summary from its bars if it has none yet.

    Built once, it is kept current by every later write of bars.
    """
    if not exists(spark, table_path(store, SERIES_TABLE)) and (
            exists(spark, table_path(store, "candles")) or exists(spark, base_path(store))):
        _refresh_series(spark, store, None)


def series_last_times(spark: SparkSession, store: str, wanted: DataFrame) -> DataFrame:
    """Newest stored bar time per (figi, interval_type) of the wanted intervals.

    Read from the series summary (one row per series and month, built on
    first use), never from a scan of all stored bars. ``wanted`` has
    ``interval_type``.
    """
    from tickvault.operators.incremental import series_last_time
    ensure_series_summary(spark, store)
    path = table_path(store, SERIES_TABLE)
    if not exists(spark, path):
        return series_last_time(read_table(spark, store, "candles"), wanted)
    summary = spark.read.schema(SERIES_SCHEMA).parquet(path).join(
        F.broadcast(wanted.select("interval_type").distinct()), "interval_type", "left_semi")
    return summary.groupBy("figi", "interval_type").agg(F.max("last_time").alias("last_time"))


def touched_partitions(batch: DataFrame) -> DataFrame:
    """(interval_type, month) pairs a batch of bars writes to: a few rows per
    interval and month, whatever the batch size."""
    return (batch.select("interval_type", F.date_format("time", "yyyy_MM").alias("month"))
            .distinct())


def partition_filter(touched: DataFrame) -> Column:
    """A literal filter on the partition columns naming the touched partitions.

    The list holds at most one entry per interval (13) and calendar month in
    the batch, so collecting it is bounded metadata, like a partition
    listing. Stated as literals, it prunes partitions when the plan is made,
    so untouched months are never listed or read.
    """
    keys = sorted(f"{r[0]}/{r[1]}" for r in
                  touched.select(*schemas.CANDLE_PARTITIONS).distinct().collect())
    if not keys:
        return F.lit(False)
    return F.concat_ws("/", F.col("interval_type"), F.col("month")).isin(keys)


def stored_in(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored rows of the touched (interval_type, month) partitions only."""
    return stored.where(partition_filter(touched))


def merge_candles(spark: SparkSession, store: str, batch: DataFrame,
                  as_of, staged: bool = False) -> tuple[DataFrame, DataFrame]:
    """Upsert winning bars into the store's bars.

    Returns the whole new table and the (interval_type, month) partitions the
    batch touched. An empty batch writes nothing. ``staged`` says the caller
    already materialized ``batch``.
    """
    from tickvault.operators.merge import upsert_candles
    checkpoint_root(spark)
    if not staged:
        batch = batch.checkpoint()      # the batch is used twice; cut its lineage once
    touched = touched_partitions(batch).checkpoint()
    stored = read_table(spark, store, "candles")
    merged = upsert_candles(stored_in(stored, touched), batch, as_of)
    write_candles(merged, store, partitions=touched)
    return read_table(spark, store, "candles"), touched


def write_report(df: DataFrame, store: str, name: str) -> DataFrame:
    """Write a run report (rejects, counts) next to the tables it describes."""
    df.write.mode("overwrite").parquet(table_path(store, name))
    return read_table(df.sparkSession, store, name)


def replace_table(df: DataFrame, store: str, name: str) -> DataFrame:
    """Replace an unpartitioned stored table with ``df`` and return it re-read.

    The rows go to a new folder that readers take once it is complete. So ``df``
    may read the table it replaces, and a failed write changes nothing. Two
    writers cannot take the same number; the later one fails.
    """
    spark = df.sparkSession
    number = max((n for n, _, _ in versions(spark, store, name)), default=0) + 1
    df.write.parquet(f"{store.rstrip('/')}/{name}.versions/{number:08d}")
    return read_table(spark, store, name)


def rewrite_candles(bars: DataFrame, store: str) -> DataFrame:
    """Replace the store's bars with ``bars`` as a whole new table.

    Used when partitions must disappear (retention, deletes that empty a
    month): Spark's static overwrite removes the old partitions, and the new
    rows are checkpointed first because they are read from the table being
    replaced.
    """
    spark = bars.sparkSession
    checkpoint_root(spark)
    staged = bars.checkpoint()
    write_candles(staged, store, whole=True)
    return read_table(spark, store, "candles")


def partition_sizes(bars: DataFrame) -> DataFrame:
    """Rows and data-file bytes of every (interval_type, month) partition.

    Bytes come from the hidden ``_metadata`` column, counted once per file.
    """
    per_file = (bars.select("interval_type", "month", F.col("_metadata.file_path").alias("_f"),
                            F.col("_metadata.file_size").alias("_size"))
                .groupBy("interval_type", "month", "_f")
                .agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size")))
    return (per_file.groupBy("interval_type", "month")
            .agg(F.sum("_rows").cast("bigint").alias("bars"), F.sum("_size").cast("bigint").alias("bytes"))
            .orderBy(F.desc("bytes"), F.asc("interval_type"), F.asc("month")))
