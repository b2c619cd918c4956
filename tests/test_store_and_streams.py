"""Store writes touch only what they must; streams survive restarts and replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tickvault import schemas
from tickvault.plans import enable, loads, maintenance, reports
from tickvault.plans.store import merge_candles, open_store, replace_table, write_candles
from tickvault.session import local_path
from tickvault.sources.tables import read_table


AS_OF = "2026-01-15 00:00:00"


def _files(folder: str) -> dict[str, float]:
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def test_merge_rewrites_only_touched_months(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    store = f"{scratch}/store"
    open_store(spark, data_dir, store, ("candles",))
    before = _files(f"{store}/candles.parquet")
    table = loads.write_monthly_partitions(spark, data_dir, store)
    after = _files(f"{store}/candles.parquet")
    untouched = {(r.interval_type, r.month) for r in table.where(~F.col("touched")).collect()}
    assert untouched
    for part in untouched:
        folder = f"{store}/candles.parquet/interval_type={part[0]}/month={part[1]}"
        old = {p: t for p, t in before.items() if p.startswith(folder + "/")}
        new = {p: t for p, t in after.items() if p.startswith(folder + "/")}
        assert old == new and old
    total = table.agg(F.sum("bars")).collect()[0][0]
    again = loads.upsert_candles(spark, data_dir, store)
    assert again.count() == total


def test_retention_leaves_no_expired_partition(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    store = f"{scratch}/store"
    flagged = maintenance.retention_split(spark, data_dir, store, keep_from="2025_06")
    n_expired = flagged.where("expired").count()
    months = {d.split("=")[1] for _, dirs, _ in os.walk(f"{store}/candles.parquet")
              for d in dirs if d.startswith("month=")}
    assert months and min(months) >= "2025_06"
    archived = spark.read.parquet(f"{store}/candles_archive.parquet")
    assert archived.count() == n_expired


def test_partition_bytes_match_files_on_disk(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    store = f"{scratch}/store"
    stats = maintenance.partition_stats(spark, data_dir, store).collect()
    on_disk = sum(os.path.getsize(p) for p in _files(f"{store}/candles.parquet"))
    assert sum(s.bytes for s in stats) == on_disk
    assert [s.bytes for s in stats] == sorted((s.bytes for s in stats), reverse=True)


def _landing(spark, data_dir: str, folder: str, pieces: int) -> None:
    """Cut the landed feed into files by arrival order, as a feed would land."""
    feed = pq.read_table(os.path.join(data_dir, "candle_feed.parquet")).sort_by("seq")
    os.makedirs(folder, exist_ok=True)
    step = -(-feed.num_rows // pieces)
    for i in range(pieces):
        pq.write_table(feed.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _bars(df):
    return sorted(tuple(str(r[c]) for c in schemas.CANDLE_KEY + schemas.CANDLE_VALUES)
                  for r in df.collect())


def test_series_summary_matches_bars_after_every_kind_of_write(spark, scratch):
    from tickvault.plans import sync
    data_dir = os.path.join(data_root(), "sf0.001")
    store = f"{scratch}/store"
    sync.sync_candles(spark, data_dir, store)
    maintenance.cascade_delete(spark, data_dir, store)
    maintenance.cascade_rekey(spark, data_dir, store)
    loads.upsert_candles(spark, data_dir, store)
    bars = spark.read.parquet(f"{store}/candles.parquet")
    want = sorted(map(tuple, bars.groupBy("interval_type", "month", "figi").agg(
        F.min("time"), F.max("time"), F.count(F.lit(1))).collect()))
    got = sorted(map(tuple, spark.read.parquet(f"{store}/candle_series.parquet").select(
        "interval_type", "month", "figi", "first_time", "last_time", "bars").collect()))
    assert got == want


def _bars(df):
    return sorted(map(tuple, df.select(*schemas.CANDLE_KEY, *schemas.CANDLE_VALUES).collect()))


def test_archiving_a_month_again_keeps_its_earlier_bars(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    store = open_store(spark, source, f"{scratch}/store", ("candles",))
    old = read_table(spark, store, "candles").where("month < '2025_01'").checkpoint()
    maintenance.retention_split(spark, source, store)
    write_candles(old.orderBy("figi", "time").limit(1).checkpoint(), store)
    maintenance.retention_split(spark, source, store)
    assert old.count() == spark.read.parquet(f"{store}/candles_archive.parquet").count() > 1


def test_enable_then_query_a_view(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    store = open_store(spark, source, f"{scratch}/store", ("instruments", "candles", "dividends", "data_sources"))
    row = read_table(spark, store, "instruments").where("NOT enabled AND trading_status = 'normal_trading'").first()
    enable.save_catalog(enable.enable_by_tickers(spark, store, [row.ticker]), store)
    reports.register_views(spark, store)
    assert spark.sql(f"SELECT enabled FROM instruments WHERE figi = '{row.figi}'").first().enabled
    assert spark.sql("SELECT count(*) AS n FROM instrument_view").first().n


def test_record_without_figi_is_reported(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    feed = spark.read.parquet(f"{source}/instrument_feed.parquet")
    one = loads.normalize.filter_normal_trading(feed).where("kind = 'share'").limit(1)
    _, _, rejects = loads.refreshed_catalog(
        spark.read.parquet(f"{source}/instruments.parquet"), spark.read.parquet(f"{source}/data_sources.parquet"),
        one.withColumn("figi", F.lit(None).cast("string")), AS_OF)
    assert [r.figi for r in rejects.collect()] == [None]


def test_failed_replacement_leaves_the_old_table(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    store = open_store(spark, source, f"{scratch}/store", ("instruments",))
    old = read_table(spark, store, "instruments")
    changed = old.withColumn("ticker", F.lit("X"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(changed.withColumn("name", F.when(F.col("figi") == old.agg(F.max("figi")).first()[0], F.raise_error(F.lit("stopped")))
                                         .otherwise(F.col("name"))), store, "instruments")
    assert sorted(read_table(spark, store, "instruments").collect(), key=str) == sorted(old.collect(), key=str)
    replace_table(changed, store, "instruments")
    assert {r.ticker for r in read_table(spark, store, "instruments").collect()} == {"X"} != {r.ticker for r in old.collect()}


def test_a_new_store_writes_only_changed_months(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    store = open_store(spark, source, None, ("candles",))
    bars = read_table(spark, store, "candles")
    before = bars.checkpoint()
    assert _bars(bars) == _bars(read_table(spark, source, "candles"))
    one = bars.orderBy("time", "figi").limit(1).withColumn("volume", F.lit(-7).cast("bigint")).checkpoint()
    table, _ = merge_candles(spark, store, one.select(*schemas.CANDLE_KEY, *schemas.CANDLE_VALUES), AS_OF)
    months = [os.path.relpath(root, f"{local_path(store)}/candles.parquet") for root, _, files in os.walk(f"{local_path(store)}/candles.parquet")
              if "month=" in root]
    row = one.first()
    assert months == [f"interval_type={row.interval_type}/month={row.month}"]
    assert table.count() == before.count() and before.exceptAll(table).count() == 1 == table.where("volume = -7").count()
