"""Hand-built rows for the rules that the sample tables exercise rarely."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault import intervals, schemas
from tickvault.functions.money import money_to_decimal, rounded_yield
from tickvault.operators import catalog, incremental, merge, normalize, series
from tickvault.operators.reconcile import both_sides


def test_money_is_exact_and_signed(spark):
    rows = [(272, 270000000), (0, 1), (-1, -500000000), None, (100000000000, 0),
            (1, -5), (0, 1000000000), (99999999999, 999999999)]
    df = spark.createDataFrame([(r,) for r in rows], T.StructType([T.StructField("m", schemas.QUOTATION)]))
    got = [r[0] for r in df.select(money_to_decimal(F.col("m"))).collect()]
    assert got == [Decimal("272.27"), Decimal("0.000000001"), Decimal("-1.5"), Decimal(0),
                   None, None, None, Decimal("99999999999.999999999")]


def test_yield_rounds_half_away_from_zero(spark):
    rows = [(7, 125000000), (-7, -125000000), (1000, 0), None]
    df = spark.createDataFrame([(r,) for r in rows], T.StructType([T.StructField("m", schemas.QUOTATION)]))
    got = [r[0] for r in df.select(rounded_yield(F.col("m"))).collect()]
    assert got == [Decimal("7.13"), Decimal("-7.13"), None, None]


def _lines(spark, texts):
    # archive lines and the instrument id are made up for the test
    rows = [("landing/archives/FGXTEST00001_2024.zip", "u_20240115.csv", i + 1, t, "FGXTEST00001")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, member string, line_no int, line string, figi string")


def test_month_boundary_and_week_start(spark):
    bars = spark.createDataFrame([
        ("F1", dt.datetime(2024, 1, 31, 23, 59, 59)), ("F1", dt.datetime(2024, 2, 1, 0, 0, 0)),
        ("F1", dt.datetime(2024, 1, 7, 12, 0)), ("F1", dt.datetime(2024, 1, 8, 12, 0))],
        "figi string, time timestamp_ntz")
    months = [r[0] for r in bars.select(F.date_format("time", "yyyy_MM")).collect()]
    assert months[:2] == ["2024_01", "2024_02"]
    week = intervals.BY_LABEL["1week"]
    starts = [r[0] for r in bars.select(intervals.bucket_start(week, F.col("time"))).collect()]
    assert starts[2] == dt.datetime(2024, 1, 1) and starts[3] == dt.datetime(2024, 1, 8)


def test_chunks_tile_their_ranges(spark):
    ranges = spark.createDataFrame([
        ("A", "CANDLE_INTERVAL_1_MIN", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3, 12)),
        ("B", "CANDLE_INTERVAL_1_MIN", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)),
        ("C", "CANDLE_INTERVAL_1_MIN", dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3))],
        "figi string, interval_type string, range_start timestamp_ntz, range_end timestamp_ntz")
    chunks = incremental.candle_load_chunks(ranges).collect()
    by = {}
    for c in chunks:
        by.setdefault(c.figi, []).append(c)
    assert len(by["A"]) == 3 and len(by["B"]) == 2 and "C" not in by
    a = sorted(by["A"], key=lambda c: c.chunk_no)
    assert a[-1].chunk_end == dt.datetime(2024, 1, 3, 12)
    assert all(x.chunk_end == y.chunk_start for x, y in zip(a, a[1:]))


def test_staleness_is_strict(spark):
    as_of = "2024-01-30 12:00:00"
    df = spark.createDataFrame([(dt.datetime(2024, 1, 30, 11, 59, 0),),
                                (dt.datetime(2024, 1, 30, 11, 58, 59),), (None,)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(incremental.is_stale(F.col("t"), F.lit(60), as_of)).collect()]
    assert got == [False, True, True]


def test_ipo_after_current_year_gives_no_years(spark):
    u = spark.createDataFrame([("A", dt.date(2027, 3, 1)), ("B", dt.date(2024, 6, 1)), ("C", None)],
                              "figi string, ipo_date date")
    years = incremental.archive_load_years(u, "2021-01-15 00:00:00", "2026-01-15 00:00:00").collect()
    got = sorted((r.figi, r.year) for r in years)
    assert got == [("B", 2024), ("B", 2025), ("B", 2026)] + [("C", y) for y in range(2021, 2027)]


def _catalog(spark, rows):
    # catalog rows made up for the test
    base = {c: None for c in schemas.CATALOG_COLUMNS}
    out = []
    for r in rows:
        row = dict(base)
        row.update({"name": "n", "instrument_type": "share", "currency": "rub", "lot_size": 1,
                    "min_price_increment": Decimal("0.01"), "trading_status": "normal_trading",
                    "short_enabled_flag": False, "created_at": dt.datetime(2020, 1, 1),
                    "updated_at": dt.datetime(2020, 1, 1), "enabled": False})
        row.update(r)
        out.append(tuple(row[c] for c in schemas.CATALOG_COLUMNS))
    return spark.createDataFrame(out, schemas.CATALOG)


def test_ticker_range_is_binary_and_inclusive(spark):
    cat = _catalog(spark, [{"figi": f"F{i}", "ticker": t}
                           for i, t in enumerate(["A", "LKOH", "M", "MGNT", "abc"])])
    out = catalog.enable_where(cat, catalog.ticker_between("A", "M"))
    got = {r.ticker: r.enabled for r in out.collect()}
    assert got == {"A": True, "LKOH": True, "M": True, "MGNT": False, "abc": False}
    again = catalog.enable_where(out, catalog.ticker_between("A", "M"))
    assert sorted(again.collect()) == sorted(out.collect())


def test_refresh_keeps_disabled_and_user_columns(spark):
    stored = _catalog(spark, [{"figi": "F1", "ticker": "OLD", "enabled": False,
                               "last_loaded_time": dt.datetime(2025, 1, 1)}])
    batch = stored.select("figi", *schemas.CATALOG_DESCRIPTIVE).withColumn("ticker", F.lit("NEW")) \
        .withColumn("sector", F.lit(None).cast("string")) \
        .withColumn("api_trade_available_flag", F.lit(True))
    new_row = batch.withColumn("figi", F.lit("F2"))
    out = {r.figi: r for r in merge.upsert_instruments(stored, batch.unionByName(new_row),
                                                        "2026-01-15 00:00:00").collect()}
    assert out["F1"].ticker == "NEW" and out["F1"].enabled is False
    assert out["F1"].last_loaded_time == dt.datetime(2025, 1, 1)
    assert out["F1"].created_at == dt.datetime(2020, 1, 1)
    assert out["F1"].updated_at == dt.datetime(2026, 1, 15)
    assert out["F2"].enabled is True and out["F2"].created_at == dt.datetime(2026, 1, 15)


def test_lowest_id_survives_dedup(spark):
    when = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(7, "F1", when, None, Decimal("1.0"), "rub", None, when),
            (3, "F1", when, None, Decimal("2.0"), "rub", None, when)]
    df = spark.createDataFrame(rows, schemas.LEGACY_DIVIDENDS)
    assert [r.id for r in series.dedup_dividends(df).collect()] == [3]


def test_candle_batch_latest_seq_wins_and_merge_is_idempotent(spark):
    t = dt.datetime(2024, 1, 15, 7, 0)
    bars = spark.createDataFrame([
        (1, "F1", "CANDLE_INTERVAL_1_MIN", t, Decimal(1), Decimal(1), Decimal(1), Decimal(1), 10),
        (5, "F1", "CANDLE_INTERVAL_1_MIN", t, Decimal(2), Decimal(2), Decimal(2), Decimal(2), 20),
        (5, "F1", "CANDLE_INTERVAL_1_MIN", t, Decimal(2), Decimal(2), Decimal(2), Decimal(2), 20),
        (2, "F1", "CANDLE_INTERVAL_HOUR", t, Decimal(3), Decimal(3), Decimal(3), Decimal(3), 30)],
        "seq long, figi string, interval_type string, time timestamp_ntz, open_price decimal(20,9),"
        " high_price decimal(20,9), low_price decimal(20,9), close_price decimal(20,9), volume long")
    batch = merge.candle_batch(bars)
    empty = spark.createDataFrame([], schemas.CANDLES)
    once = merge.upsert_candles(empty, batch, "2026-01-15 00:00:00")
    twice = merge.upsert_candles(once, batch, "2026-01-16 00:00:00")
    got = sorted((r.interval_type, r.volume, r.created_at) for r in twice.collect())
    assert got == [("CANDLE_INTERVAL_1_MIN", 20, dt.datetime(2026, 1, 15)),
                   ("CANDLE_INTERVAL_HOUR", 30, dt.datetime(2026, 1, 15))]
    assert merge.upsert_candles(once, batch.limit(0), "2026-01-16").count() == once.count()


def test_union_prefers_later_kind_then_later_seq(spark, scratch):
    import os
    from conftest import data_root
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.001", "instrument_feed.parquet"))
    one = feed.where(F.col("kind") == "share").limit(1)
    rows = (one.withColumn("seq", F.lit(100))
            .unionByName(one.withColumn("seq", F.lit(50)).withColumn("kind", F.lit("bond")))
            .unionByName(one.withColumn("seq", F.lit(200))))
    out = normalize.union_instruments(rows).collect()
    assert [(r.instrument_type, r.seq) for r in out] == [("bond", 50)]


def _many_minute_bars(spark, count):
    price = F.lit(1).cast("decimal(20,9)")
    return spark.range(count).select(
        F.concat(F.lit("F"), F.col("id") % 50).alias("figi"),
        F.timestamp_seconds(1704067200 + F.floor(F.col("id") / 50) * 60).cast("timestamp_ntz").alias("time"),
        *[price.alias(f"{p}_price") for p in ("open", "high", "low", "close")],
        F.lit(1).cast("bigint").alias("volume"), F.lit(intervals.MINUTE.name).alias("interval_type"))


def test_a_task_compares_a_bounded_number_of_bars(spark):
    sides = both_sides(_many_minute_bars(spark, 400_000))
    tasks = sides.groupBy(F.spark_partition_id()).count().collect()
    assert max(t["count"] for t in tasks) <= 110_000
