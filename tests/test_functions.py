"""Literal cases for the column functions: clock, slots, path keys, boards and bins."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tickgrid.functions import (
    board_type,
    date_from_path,
    minute_of_day,
    normalize_stock_id,
    parse_feed_date,
    pixel_value,
    price_bin_linear,
    price_bin_tanh,
    price_limit,
    session_slot,
    side_channel,
    stock_id_from_path,
    time_to_seconds,
    volume_bin,
)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_every_second_of_a_day_has_its_slot(spark):
    lengths = spark.range(86400).groupBy(session_slot("id").alias("slot")).agg(F.count("*").alias("n"), F.min("id").alias("first"), F.max("id").alias("last"))
    slots = {r["slot"]: r for r in lengths.collect()}
    outside = slots.pop(-1)
    assert sorted(slots) == list(range(239)) and all(r["n"] == 60 and r["last"] - r["first"] == 59 for r in slots.values())
    assert outside["n"] == 86400 - 239 * 60 and [slots[k]["first"] for k in range(239)] == sorted(r["first"] for r in slots.values())


def test_clock_parsing_and_minutes(spark):
    texts = ["9:30:01", "09:25:59", "09:29:60", "2024-01-02 09:30:01.500", "09:30", "093001", "25:00:00"]
    assert _one_col(spark, texts, time_to_seconds) == [34201, 33959, 34200, 34201, -1, -1, 90000]
    assert _one_col(spark, texts, lambda c: session_slot(time_to_seconds(c))) == [1, 0, 1, 1, -1, -1, -1]
    assert _one_col(spark, texts, minute_of_day) == [570, 565, 569, None, 570, None, 1500]
    # Odd texts: null, empty, not a time, a tab-padded time.
    assert _one_col(spark, [None, "", "n/a", "\t09:30:00 "], time_to_seconds) == [-1, -1, -1, 34200]


def test_side_channels(spark):
    sides = ["B", " b", "S\t", "s ", "BUY", "X", "", None, "N", "　B"]
    assert _one_col(spark, sides, side_channel) == [0, 0, 1, 1, None, None, None, None, None, 0]


def test_path_keys(spark):
    d = datetime.date
    cases = {
        "/data/ticks/2024/03/05/2024-03-05/600123.csv": ("600123", d(2024, 3, 5), 1),
        "/data/ticks/2024/04/17/20240417/1234.CSV": ("001234", d(2024, 4, 17), 2),
        "/data/ticks/2024年/5月/8日/300456.txt": ("300456", d(2024, 5, 8), 3),
        "/data/ticks/202406/3/77.csv": ("000077", d(2024, 6, 3), 4),
        "/data/ticks/redelivery/2024-02-06/688321.csv": ("688321", d(2024, 2, 6), 1),
        "/data/ticks/misc/600000_2024-01-02.csv": ("600000_2024-01-02", None, None),
        "/data/ticks/2024/02/30/2024-02-30/600000.csv": ("600000", None, None),
    }
    df = spark.createDataFrame([(p,) for p in cases], "p string")
    rows = df.select("p", stock_id_from_path("p").alias("s"), date_from_path("p").alias("k")).collect()
    assert {r["p"]: (r["s"], r["k"]["trade_date"], r["k"]["date_rule"]) for r in rows} == cases


def test_boards_and_limits(spark):
    # Every prefix of a board, and codes that only look alike.
    boards = {"688": "star", "300": "gem", "301": "gem", "302": "main_board", "689": "main_board", "600": "main_board", "002": "main_board",
              "430": "unknown", "920": "unknown", "900": "unknown"}
    codes = [prefix + f"{n:03d}" for prefix in boards for n in (7, 444)]
    assert _one_col(spark, codes, board_type) == [boards[c[:3]] for c in codes]
    limits = _one_col(spark, ["main_board", "gem", "star", "unknown"], price_limit)
    assert limits == pytest.approx([math.log(1.1), math.log(1.2), math.log(1.2), math.log(1.1)])


def test_stock_id_and_feed_dates(spark):
    assert _one_col(spark, ["1", "1234567", "AB1", " 1234 ", "600000.SH"], normalize_stock_id) == [
        "000001", "1234567", "AB1", "001234", "600000.SH"
    ]
    d = datetime.date
    got = _one_col(spark, ["2024-01-02", "20240102", "2024/01/02", "01/02/2024", "", "2024-13-01", "x", "2024.01.02", "2024-1-2"], parse_feed_date)
    assert got == [d(2024, 1, 2)] * 4 + [None] * 5


def _bins(spark, prices, r_max, mode):
    df = spark.createDataFrame([(float(p),) for p in prices], "price double")
    df = df.withColumn("pref", F.lit(10.0)).withColumn("r", F.lit(r_max))
    expr = price_bin_tanh("price", "pref", "r", 32, 0.02) if mode == "tanh" else price_bin_linear("price", "pref", "r", 32)
    return [r[0] for r in df.select(expr).collect()]


def test_price_bins(spark):
    r11, r12 = math.log(1.1), math.log(1.2)
    assert _bins(spark, [10, 12, 10 / 1.2], r12, "tanh") == [15, 31, 0]
    prices = [9.5, 9.9, 10, 10.1, 10.5, 10.99, 11]
    assert _bins(spark, prices, r11, "tanh") == [0, 8, 15, 22, 30, 30, 31]
    assert _bins(spark, prices, r11, "linear") == [6, 13, 14, 16, 22, 30, 31]
    assert _bins(spark, [5, 20], r11, "linear") == [0, 31]


def test_volume_bins_and_pixels(spark):
    vols = [0.0, 1.0, 100.0, 1000.0, 10000.0, 49999.0, 50000.0, 60000.0]
    assert _one_col(spark, vols, lambda c: volume_bin(c, 32, 50000), "double") == [0, 1, 13, 19, 26, 30, 31, 31]
    px = _one_col(spark, [1, 2, 10, 127, 128, 500], lambda c: pixel_value(c, True, 128), "long")
    assert px == pytest.approx([0.142628, 0.226061, 0.493413, 0.998399, 1.0, 1.0], abs=1e-6)
