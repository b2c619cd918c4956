"""The stored tables in a relational database, through Spark's JDBC source.

The four stored tables can also live in a relational database. These
helpers move them between such a database and a Parquet store. Bars are read
with one JDBC predicate per calendar month, so each month is its own task
and the database serves month-sized range scans on its (figi, time) index;
writes go in batches through ``df.write.jdbc``. The caller supplies the URL
and connection properties (driver class, user, password) of a database the
cluster can reach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas

TABLE_COLUMNS = {
    "instruments": schemas.CATALOG_COLUMNS,
    "candles": [c for c in schemas.CANDLE_COLUMNS if c != "month"],
    "dividends": schemas.DIVIDEND_COLUMNS,
    "data_sources": [f.name for f in schemas.DATA_SOURCES.fields],
}


def month_predicates(first: dt.date, last: dt.date, column: str = "time") -> list[str]:
    """One ``column >= start AND column < next`` predicate per month, first to last."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(f"{column} >= TIMESTAMP '{y:04d}-{m:02d}-01 00:00:00' AND "
                   f"{column} < TIMESTAMP '{ny:04d}-{nm:02d}-01 00:00:00'")
        y, m = ny, nm
    return out


def read_candles(spark: SparkSession, url: str, properties: dict, first: dt.date,
                 last: dt.date, table: str = "candles") -> DataFrame:
    """Bars of the months from ``first`` to ``last``, one task per month."""
    df = spark.read.jdbc(url, table, predicates=month_predicates(first, last),
                         properties=properties)
    return (df.select(*TABLE_COLUMNS["candles"])
            .withColumn("time", F.col("time").cast("timestamp_ntz"))
            .withColumn("month", F.date_format("time", "yyyy_MM"))
            .select(*schemas.CANDLE_COLUMNS))


def read_table(spark: SparkSession, url: str, properties: dict, name: str) -> DataFrame:
    """A small table (catalog, dividends, sources) in one read."""
    return spark.read.jdbc(url, name, properties=properties).select(*TABLE_COLUMNS[name])


def write_table(df: DataFrame, url: str, properties: dict, name: str, mode: str = "append",
                batch_size: int = 10000) -> None:
    """Write a table's rows in JDBC batches; ``month`` is not a database column."""
    (df.select(*TABLE_COLUMNS[name]).write.option("batchsize", batch_size)
     .jdbc(url, name, mode=mode, properties=properties))
