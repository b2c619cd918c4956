"""Versions, total return, gap repair, first load and reports against SQL and hand-built cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from conftest import data_root
from tickvault.operators import gaps, history, returns
from tickvault.plans import reports, setup
from tickvault.sources.tables import read_table

PRICES = ["open_price", "high_price", "low_price", "close_price"]


def test_dividends_are_reinvested_at_the_next_bar(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    bars = spark.createDataFrame([("a", day(2), Decimal(10)), ("a", day(3), Decimal(20)), ("a", day(7), Decimal(5)), ("b", day(1), Decimal(1))],
                                 "figi string, time timestamp_ntz, close_price decimal(20,9)")
    paid = spark.createDataFrame([("a", day(2), Decimal(99)), ("a", day(3), Decimal(2)), ("a", day(4), Decimal(1)), ("a", day(5), Decimal(4)),
                                  ("a", day(8), Decimal(7)), ("c", day(1), Decimal(1))], "figi string, paid_at timestamp_ntz, amount decimal(20,10)")
    rows = returns.total_return(bars, paid).orderBy("figi", "time").collect()
    assert [(r.figi, float(r.paid)) for r in rows] == [("a", 0), ("a", 2), ("a", 5), ("b", 0)]
    assert [r.units for r in rows] == pytest.approx([1, 1.1, 2.2, 1]) and [r.value for r in rows] == pytest.approx([1, 2.2, 1.1, 1])


def test_past_states_are_recovered(spark):
    at = lambda m: dt.datetime(2025, 1, 2, 0, m)
    rows = [(seq, "a", "I", at(0), *[Decimal(p)] * 4, 1, at(m)) for seq, p, m in ((1, 5, 1), (2, 5, 2), (3, 6, 3), (4, 5, 4), (4, 5, 4))]
    bars = spark.createDataFrame(rows, "seq long, figi string, interval_type string, time timestamp_ntz, open_price decimal(20,9), "
                                 "high_price decimal(20,9), low_price decimal(20,9), close_price decimal(20,9), volume long, received_at timestamp")
    versions = history.bar_versions(bars).orderBy("version")
    assert [(r.version, r.seq, r.valid_to and r.valid_to.minute) for r in versions.collect()] == [(1, 1, 3), (2, 3, 4), (3, 4, None)]
    known = {m: [float(r.close_price) for r in history.bars_known_at(versions, f"2025-01-02 00:0{m}:00").collect()] for m in (0, 2, 3, 9)}
    assert known == {0: [], 2: [5], 3: [6], 9: [5]}


def test_holes_are_runs_of_days_on_which_others_traded(spark):
    day = lambda d: dt.date(2025, 1, d)
    held = {"a": (2, 3, 6, 7, 8, 9), "b": (2, 9), "c": (6, 8), "d": (3,)}
    days = spark.createDataFrame([(f, day(d)) for f, ds in held.items() for d in ds], "figi string, day date")
    universe = spark.createDataFrame([("a", None), ("b", None), ("c", day(4)), ("d", day(9)), ("e", None)], "figi string, ipo_date date")
    calendar = gaps.trading_calendar(days)
    found = gaps.find_holes(days, universe, calendar, "2021-01-01 00:00:00").collect()
    # the 4th and 5th are no trading days
    assert sorted(map(tuple, found)) == [("b", day(3), day(8), 4), ("c", day(7), day(7), 1)]
    later = gaps.find_holes(days, universe, calendar, "2025-01-07 00:00:00").collect()
    assert sorted(map(tuple, later)) == [("b", day(7), day(8), 2), ("c", day(7), day(7), 1)]


def test_a_second_first_load_changes_nothing(spark, scratch):
    data_dir, store = os.path.join(data_root(), "sf0.001"), f"{scratch}/store"
    state = lambda: [sorted(map(str, read_table(spark, store, t).select(*cols).collect())) for t, cols in (
        ("instruments", ["figi", "enabled"]), ("candles", ["*"]), ("dividends", ["*"]))]
    rows = setup.first_load(spark, data_dir, store).collect()
    once = state()
    assert sum(r.bars for r in rows) == len(once[1]) > 0 and sum(r.dividends for r in rows) == len(once[2]) > 0
    assert sorted(setup.first_load(spark, data_dir, store).collect()) == sorted(rows) and state() == once
    assert reports.sql_report(spark, store, "SELECT count(*) AS n FROM candles").first().n == len(once[1])
    assert reports.duplicate_dividends(spark, store).count() == 0
