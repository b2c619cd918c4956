"""Properties: merges are idempotent and order-free; chunks tile their ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickvault import schemas
from tickvault.operators import incremental, merge
from tickvault.sources.jdbc import month_predicates

KEYS = st.tuples(st.sampled_from(["F1", "F2"]), st.integers(0, 5),
                 st.sampled_from(["CANDLE_INTERVAL_1_MIN", "CANDLE_INTERVAL_HOUR"]))
ROWS = st.lists(st.tuples(KEYS, st.integers(1, 1000)), min_size=0, max_size=25,
                unique_by=lambda r: r[1])


def _bars(spark, rows):
    # bars made up for the test, with prices equal to their arrival number
    base = dt.datetime(2024, 1, 31, 23, 57)
    data = [(seq, figi, iv, base + dt.timedelta(minutes=m), Decimal(seq), Decimal(seq),
             Decimal(seq), Decimal(seq), seq) for (figi, m, iv), seq in rows]
    return spark.createDataFrame(
        data, "seq long, figi string, interval_type string, time timestamp_ntz, "
              "open_price decimal(20,9), high_price decimal(20,9), low_price decimal(20,9), "
              "close_price decimal(20,9), volume long")


def _table(df):
    return sorted((r.figi, r.time, r.interval_type, r.volume, r.month) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, cut=st.integers(0, 25))
def test_upsert_in_pieces_equals_one_batch_and_is_idempotent(spark, rows, cut):
    ordered = sorted(rows, key=lambda r: r[1])
    empty = spark.createDataFrame([], schemas.CANDLES)
    whole = merge.upsert_candles(empty, merge.candle_batch(_bars(spark, ordered)), "2026-01-15")
    first = merge.upsert_candles(empty, merge.candle_batch(_bars(spark, ordered[:cut])), "2026-01-15")
    both = merge.upsert_candles(first, merge.candle_batch(_bars(spark, ordered[cut:])), "2026-01-15")
    again = merge.upsert_candles(both, merge.candle_batch(_bars(spark, ordered)), "2026-01-15")
    assert _table(whole) == _table(both) == _table(again)
    expected = {}
    for key, seq in ordered:
        expected[key] = seq
    assert sorted(r.volume for r in whole.collect()) == sorted(expected.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(minutes=st.integers(0, 60 * 24 * 5), label=st.sampled_from(["1min", "2hour", "1day"]))
def test_chunks_tile_any_range(spark, minutes, label):
    from tickvault import intervals
    iv = intervals.resolve(label)
    start = dt.datetime(2024, 1, 1, 7, 13)
    end = start + dt.timedelta(minutes=minutes)
    ranges = spark.createDataFrame([("F", iv.name, start, end)],
                                   "figi string, interval_type string, range_start timestamp_ntz, "
                                   "range_end timestamp_ntz")
    chunks = sorted(incremental.candle_load_chunks(ranges).collect(), key=lambda c: c.chunk_no)
    if minutes == 0:
        assert chunks == []
        return
    length = dt.timedelta(days=iv.chunk_days)
    assert chunks[0].chunk_start == start and chunks[-1].chunk_end == end
    assert all(a.chunk_end == b.chunk_start for a, b in zip(chunks, chunks[1:]))
    assert all(c.chunk_end - c.chunk_start <= length for c in chunks)
    assert [c.chunk_no for c in chunks] == list(range(1, len(chunks) + 1))


def test_month_predicates_cover_each_month_once():
    preds = month_predicates(dt.date(2024, 11, 5), dt.date(2025, 2, 1))
    assert len(preds) == 4
    assert preds[1] == ("time >= TIMESTAMP '2024-12-01 00:00:00' AND "
                        "time < TIMESTAMP '2025-01-01 00:00:00'")
