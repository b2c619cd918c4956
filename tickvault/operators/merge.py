"""Keyed merges (upserts) of batches into stored tables.

Parquet tables cannot be updated in place, so a merge is a function from the
old table and a batch to the new table; the plans write the result back and
rewrite only the partitions the batch touches. Within a batch the latest
arrival of a key wins (highest ``seq``), as sequential upserts would leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault import schemas
from tickvault.functions.times import as_instant, as_wall_clock, month_label
from tickvault.operators.series import latest_per_key


def _keyed_merge(stored: DataFrame, batch: DataFrame, key: list[str],
                 replaced: list[str], build) -> DataFrame:
    """Full outer join of stored rows and batch rows on ``key``.

    ``build(s, b, in_stored, in_batch)`` returns the output columns. Both
    sides are unique on ``key``; the join shuffles each side once on it.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in stored.columns], F.lit(True).alias("_s"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns], F.lit(True).alias("_b"))
    cond = [s[f"s_{k}"] == b[f"b_{k}"] for k in key]
    joined = s.join(b, cond, "full_outer")
    in_stored = F.coalesce(F.col("_s"), F.lit(False))
    in_batch = F.coalesce(F.col("_b"), F.lit(False))
    keys = [F.when(in_batch, F.col(f"b_{k}")).otherwise(F.col(f"s_{k}")).alias(k) for k in key]
    return joined.select(*keys, *build(in_stored, in_batch))


def candle_batch(bars: DataFrame) -> DataFrame:
    """Winning bar per key: the highest ``seq`` among accepted bars."""
    return latest_per_key(bars, schemas.CANDLE_KEY).select(*schemas.CANDLE_KEY, *schemas.CANDLE_VALUES)


def upsert_candles(stored: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Merge winning bars into stored bars on (figi, time, interval_type).

    A batch key replaces the four prices and volume; ``created_at`` stays as
    stored, or is ``as_of`` for a new key.
    """
    def build(in_stored: Column, in_batch: Column) -> list[Column]:
        vals = [F.when(in_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
                for c in schemas.CANDLE_VALUES]
        created = F.when(in_stored, F.col("s_created_at")).otherwise(as_wall_clock(as_of))
        return vals + [created.alias("created_at")]

    merged = _keyed_merge(stored.select(*schemas.CANDLE_KEY, *schemas.CANDLE_VALUES, "created_at"),
                          batch, schemas.CANDLE_KEY, schemas.CANDLE_VALUES, build)
    return merged.select(*[
        month_label(F.col("time")).alias("month") if c == "month" else F.col(c)
        for c in schemas.CANDLE_COLUMNS
    ])


def upsert_instruments(stored: DataFrame, batch: DataFrame, as_of, enable_new: bool = True) -> DataFrame:
    """Merge normalized instruments into the catalog on figi.

    Descriptive columns take the batch values, a NULL overwriting a value;
    ``enabled``, ``created_at`` and ``last_loaded_time`` belong to the user
    and the loaders and are kept. New instruments start enabled when the
    provider marks them tradable and ``enable_new`` is set.
    """
    now = as_wall_clock(as_of)
    flag = F.coalesce(F.col("b_api_trade_available_flag"), F.lit(False))
    new_enabled = flag if enable_new else F.lit(False)

    def build(in_stored: Column, in_batch: Column) -> list[Column]:
        out = [F.when(in_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
               for c in schemas.CATALOG_DESCRIPTIVE]
        out.append(F.when(in_stored, F.col("s_created_at")).otherwise(now).alias("created_at"))
        out.append(F.when(in_batch, now).otherwise(F.col("s_updated_at")).alias("updated_at"))
        out.append(F.when(in_stored, F.col("s_last_loaded_time"))
                   .otherwise(F.lit(None).cast(T.TimestampNTZType())).alias("last_loaded_time"))
        out.append(F.when(in_stored, F.col("s_enabled")).otherwise(new_enabled).alias("enabled"))
        return out

    cols = ["figi"] + schemas.CATALOG_DESCRIPTIVE + ["api_trade_available_flag"]
    merged = _keyed_merge(stored.select(*schemas.CATALOG_COLUMNS), batch.select(*cols),
                          ["figi"], schemas.CATALOG_DESCRIPTIVE, build)
    return merged.select(*schemas.CATALOG_COLUMNS)


def dividend_batch(rows: DataFrame) -> DataFrame:
    """Winning dividend per (figi, payment_date): the highest ``seq``."""
    return latest_per_key(rows, schemas.DIVIDEND_KEY).select(*schemas.DIVIDEND_KEY, *schemas.DIVIDEND_VALUES)


def upsert_dividends(stored: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Merge dividends on (figi, payment_date), keeping ``created_at``.

    ``stored`` must already hold one row per key (see ``dedup_dividends``).
    """
    def build(in_stored: Column, in_batch: Column) -> list[Column]:
        vals = [F.when(in_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
                for c in schemas.DIVIDEND_VALUES]
        created = F.when(in_stored, F.col("s_created_at")).otherwise(as_instant(as_of))
        return vals + [created.alias("created_at")]

    merged = _keyed_merge(stored.select(*schemas.DIVIDEND_COLUMNS), batch,
                          schemas.DIVIDEND_KEY, schemas.DIVIDEND_VALUES, build)
    return merged.select(*schemas.DIVIDEND_COLUMNS)


def register_data_source(sources: DataFrame, name: str = "broker_api",
                         description: str | None = None, base_url: str | None = None,
                         as_of=None) -> DataFrame:
    """Return the source table with ``name`` present, adding it with the next id.

    The source table is a handful of rows; its one-row maximum is joined to
    the candidate on a constant key.
    """
    spark = sources.sparkSession
    cand = spark.createDataFrame(
        [(name, description, base_url)],
        "name string, description string, base_url string")
    missing = cand.join(sources.select("name"), "name", "left_anti").withColumn("_k", F.lit(1))
    next_id = sources.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("int").alias("id")) \
        .withColumn("_k", F.lit(1))
    now = as_wall_clock(as_of) if as_of is not None else F.localtimestamp()
    added = (missing.join(F.broadcast(next_id), "_k")
             .select("id", "name", "description", "base_url",
                     now.alias("created_at"), now.alias("updated_at")))
    return sources.select(*[f.name for f in schemas.DATA_SOURCES.fields]).unionByName(added)


def source_id(sources: DataFrame, name: str = "broker_api") -> DataFrame:
    """One row holding the id of the named source."""
    return sources.where(F.col("name") == name).agg(F.min("id").alias("data_source_id"))


def conform_legacy_schema(legacy: DataFrame) -> DataFrame:
    """Upgrade an old twelve-column catalog to the current 21 columns."""
    from tickvault.functions.labels import conform_status
    present = set(legacy.columns)
    nulls = {
        "isin": T.StringType(), "ipo_date": T.DateType(), "issue_size": T.LongType(),
        "sector": T.StringType(), "real_exchange": T.StringType(),
        "first_1min_candle_date": T.TimestampNTZType(),
        "first_1day_candle_date": T.TimestampNTZType(), "data_source_id": T.IntegerType(),
    }
    out = []
    for f in schemas.CATALOG.fields:
        c = f.name
        if c == "trading_status":
            out.append(conform_status(F.col(c)).alias(c))
        elif c == "enabled":
            src = F.col(c) if c in present else F.lit(None)
            out.append(F.coalesce(src.cast("boolean"), F.lit(False)).alias(c))
        elif c == "short_enabled_flag":
            out.append(F.lit(False).alias(c))
        elif c in nulls:
            out.append(F.lit(None).cast(nulls[c]).alias(c))
        elif c == "last_loaded_time" and c not in present:
            out.append(F.lit(None).cast(T.TimestampNTZType()).alias(c))
        else:
            out.append(F.col(c).cast(f.dataType).alias(c))
    return legacy.select(*out)
