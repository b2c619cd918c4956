"""Stored tables and landed feeds as DataFrames.

A data folder holds one Parquet dataset per table, named ``{table}.parquet``
(a single file or a folder of part files, possibly partitioned). A missing
stored table reads as an empty one with its schema, so jobs run on a fresh
store. A missing feed is an error, as a mistyped folder would load nothing.

A small table is replaced by writing a new version beside it, in
``{table}.versions``; readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault import schemas
from tickvault.functions.times import as_wall_clock

KNOWN_SCHEMAS = {
    "instruments": schemas.CATALOG,
    "candles": schemas.CANDLES,
    "dividends": schemas.LEGACY_DIVIDENDS,
    "data_sources": schemas.DATA_SOURCES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _opened(spark: SparkSession, path: str):
    """A path's file system and the path as that file system names it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _opened(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _opened(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def versions(spark: SparkSession, data_dir: str, name: str) -> list[tuple[int, str, bool]]:
    """Versions written to replace a table, newest first: number, path, and whether it is complete."""
    fs, folder = _opened(spark, f"{data_dir.rstrip('/')}/{name}.versions")
    if not fs.exists(folder):
        return []
    names = sorted((str(f.getPath().getName()) for f in fs.listStatus(folder)), reverse=True)
    paths = [(n, f"{data_dir.rstrip('/')}/{name}.versions/{n}") for n in names if n.isdigit()]
    return [(int(n), path, exists(spark, f"{path}/_SUCCESS")) for n, path in paths]


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Where the current rows of a table lie: its newest complete version, or the table itself."""
    for _, path, complete in versions(spark, data_dir, name):
        if complete:
            return path
    path = table_path(data_dir, name)
    return path if exists(spark, path) else None


def base_path(store: str) -> str:
    """Names the folder from which a store reads the bars of months it has not written."""
    return f"{store.rstrip('/')}/candles.base"


def _read_candles(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    # a store keeps bars partitioned by interval and month; stating the
    # schema fixes the partition columns' types and the column order
    read = lambda: spark.read.schema(schemas.CANDLES).parquet(path).select(*schemas.CANDLE_COLUMNS)
    if not exists(spark, base_path(data_dir)):
        return read()
    rest = read_table(spark, spark.read.text(base_path(data_dir)).first()[0], "candles")
    fs, pattern = _opened(spark, f"{path}/interval_type=*/month=*")
    own = sorted(f"{p.getParent().getName().split('=')[1]}/{p.getName().split('=')[1]}"
                 for p in (f.getPath() for f in fs.globStatus(pattern) or []))
    if not own:
        return rest
    return rest.where(~F.concat_ws("/", "interval_type", "month").isin(own)).unionByName(read())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current rows of a table; a missing known table is empty."""
    path = find_table(spark, data_dir, name)
    if name == "candles" and (path or exists(spark, base_path(data_dir))):
        return _read_candles(spark, data_dir, path or table_path(data_dir, name))
    if path is None and name in KNOWN_SCHEMAS:
        return spark.createDataFrame([], KNOWN_SCHEMAS[name])
    return spark.read.parquet(path or table_path(data_dir, name))


def candle_range(candles: DataFrame, interval_type: str, start, end,
                 figi: str | None = None) -> DataFrame:
    """Stored bars of one interval with ``start <= time < end``.

    The time bounds are also stated on the ``month`` partition column so a
    partitioned store prunes whole months before reading any file.
    """
    lo, hi = as_wall_clock(start), as_wall_clock(end)
    cond = (
        (F.col("interval_type") == interval_type)
        & (F.col("time") >= lo) & (F.col("time") < hi)
        & (F.col("month") >= F.date_format(lo, "yyyy_MM"))
        & (F.col("month") <= F.date_format(hi, "yyyy_MM"))
    )
    if figi is not None:
        cond = cond & (F.col("figi") == figi)
    return candles.where(cond)


def dividend_range(dividends: DataFrame, start, end, figi: str | None = None) -> DataFrame:
    """Stored dividends with ``start <= payment_date < end``, all repeats kept."""
    cond = (F.col("payment_date") >= F.lit(str(start)).cast("timestamp")) & (
        F.col("payment_date") < F.lit(str(end)).cast("timestamp"))
    if figi is not None:
        cond = cond & (F.col("figi") == figi)
    return dividends.where(cond)


def instrument_list(feed: DataFrame, kind: str = "share") -> DataFrame:
    """The landed instrument list of one kind with that kind's columns.

    Only ``share``, ``bond`` and ``etf`` lists exist; any other kind is an
    error, as the provider offers no such list.
    """
    if kind not in schemas.INSTRUMENT_KINDS:
        raise ValueError(f"unknown instrument kind {kind!r}; expected share, bond or etf")
    cols = schemas.INSTRUMENT_FEED_COMMON + schemas.INSTRUMENT_FEED_KIND_COLUMNS[kind]
    return feed.where(F.col("kind") == kind).select(*cols)
