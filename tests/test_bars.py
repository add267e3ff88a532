"""Minute bars and repaired closes on small made-up ticks, with results worked out by hand."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tickgrid.operators import bars, heatmap, prefs
from tickgrid.operators.ticks import tick_files, with_counted_flag
from tickgrid.plans import jobs
from tickgrid.plans.store import TableStore

TICKS = "source_file string, line_no bigint, time_text string, price double, volume double, side string, landed_at timestamp"
FEED = "rec_no bigint, stock_id string, trade_date string, prev_close string"


def path(stock: str, day: str) -> str:
    return f"/data/ticks/2024/01/{day[-2:]}/{day}/{stock}.csv"


def made_up(spark):
    first, second, third = (path("600000", d) for d in ("2024-01-02", "2024-01-03", "2024-01-04"))
    rows = [
        (first, 1, "09:30:10", 10.0, 100.0, "B", None),
        (first, 2, "09:30:50", 12.0, 200.0, None, None),  # no side: still a trade
        (first, 3, "09:30:50", 11.0, 100.0, "S", None),  # same second: the later line closes
        (first, 3, "09:30:50", 11.0, 100.0, "S", None),  # landed twice
        (first, 4, "09:30:20", 9.0, 100.0, "S", None),
        (first, 5, "09:33:00", 13.0, 100.0, "B", None),
        (first, 6, "12:10:00", 99.0, 100.0, "B", None),  # outside the session
        (first, 7, "09:34:00", float("nan"), 100.0, "B", None),
        (second, 1, "10:00:00", 14.0, 100.0, "B", None),
        (third, 1, "10:00:00", 15.0, None, "B", None),  # no usable trade
        (path("000001", "2024-01-04"), 1, "10:00:00", 5.0, 100.0, "B", None),
        (path("000002", "2024-01-02"), 1, "10:00:00", 7.0, 100.0, "B", None),
        (path("000002", "2024-01-04"), 1, "10:00:00", 8.0, 100.0, "B", None),  # did not trade the day before
    ]
    feed = [(1, "600000", "2024-01-02", "9.5"), (2, "600000", "2024-01-03", "0"), (3, "600000", "2024-01-04", "15.5"), (4, "000002", "2024-01-02", "7")]
    return spark.createDataFrame(rows, TICKS), spark.createDataFrame(feed, FEED)


def test_bars_fill_every_slot(spark):
    ticks, feed = made_up(spark)
    built = heatmap.built_files(heatmap.file_map(ticks, prefs.clean_prev_closes(feed)))
    got = {(r["stock_id"], str(r["trade_date"]), r["slot"]): tuple(r)[3:] for r in bars.minute_bars(ticks, built).collect()}
    assert len(got) == 3 * 239
    day = lambda slot: got["600000", "2024-01-02", slot]
    assert day(0) == (9.5, 9.5, 9.5, 9.5, 0, 0, 0)
    assert day(1) == (10.0, 12.0, 9.0, 11.0, 500.0, 1000 + 2400 + 1100 + 900, 4)
    assert day(2) == day(3) == (11.0, 11.0, 11.0, 11.0, 0, 0, 0)
    assert day(4) == (13.0, 13.0, 13.0, 13.0, 100.0, 1300.0, 1)
    assert day(5) == day(238) == (13.0, 13.0, 13.0, 13.0, 0, 0, 0)
    assert got["600000", "2024-01-04", 238] == (15.5, 15.5, 15.5, 15.5, 0, 0, 0)


def test_closes_are_repaired_from_the_day_before_only(spark):
    ticks, feed = made_up(spark)
    repaired = bars.repaired_closes(ticks, with_counted_flag(tick_files(ticks)), prefs.clean_prev_closes(feed))
    got = {(r["stock_id"], r["trade_date"].day): tuple(r)[2:] for r in repaired.collect()}
    assert got == {
        ("600000", 2): (9.5, None, 13.0, 9.5, "feed"),
        ("600000", 3): (0.0, 13.0, 14.0, 13.0, "trades"),
        ("600000", 4): (15.5, 14.0, None, 15.5, "feed"),
        ("000001", 4): (None, None, 5.0, None, "none"),
        ("000002", 2): (7.0, None, 7.0, 7.0, "feed"),
        ("000002", 4): (None, None, 8.0, None, "none"),
    }
    assert tuple(bars.close_check(repaired).first()) == (6, 1, 2, 2, 0)


def test_repaired_closes_serve_the_next_build(spark):
    ticks, feed = made_up(spark)
    root = tempfile.mkdtemp(prefix="tickgrid-job-")
    jobs.repair_closes(spark, ticks, feed, root)
    store = TableStore(spark, root)
    jobs.build_files(spark, store, ticks)
    built = {(r["stock_id"], r["trade_date"].day): r["pref"] for r in store.read("metadata").collect()}
    assert built == {("600000", 2): 9.5, ("600000", 3): 13.0, ("600000", 4): 15.5, ("000002", 2): 7.0}


def test_stored_bars_replace_only_what_is_rebuilt(spark):
    ticks, feed = made_up(spark)
    root = tempfile.mkdtemp(prefix="tickgrid-job-")
    jobs.store_minute_bars(spark, ticks, prefs.clean_prev_closes(feed), root)
    later = ticks.where(F.col("source_file") == path("600000", "2024-01-02")).withColumn("price", F.col("price") + 1)
    got = jobs.store_minute_bars(spark, later, prefs.clean_prev_closes(feed), root)
    ends = {(r["stock_id"], r["trade_date"].day): r["close"] for r in got.where("slot = 238").collect()}
    assert ends == {("600000", 2): pytest.approx(14.0), ("600000", 4): 15.5, ("000002", 2): 7.0}
