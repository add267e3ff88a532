"""Forecasts learned from made-up cells: weights, the frames they give and what they may look at."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT
from tickgrid.operators import forecast

CELLS = "stock_id string, trade_date string, slot int, channel int, y int, x int, pixel double"


def made_up(spark, rows):
    return spark.createDataFrame(rows, CELLS).withColumn("trade_date", F.col("trade_date").cast("date"))


def known_by_hand(pixels: dict[int, float]) -> dict[int, tuple[float, float, float]]:
    """Pixel now, mean so far and next pixel of one position, from its dense series."""
    dense = np.zeros(DEFAULT.t_slots)
    dense[list(pixels)] = list(pixels.values())
    return {t: (dense[t], dense[: t + 1].mean(), dense[t + 1]) for t in range(min(pixels), DEFAULT.t_slots - 1)}


def test_weights_and_forecasts_equal_a_dense_fit(spark):
    days = {"2024-01-02": {0: 0.5, 1: 0.25, 9: 0.5, 237: 0.1}, "2024-01-03": {4: 1.0, 5: 1.0, 238: 0.3}, "2024-01-04": {238: 0.7}}
    known = forecast.known_positions(made_up(spark, [("600000", d, s, 0, 1, 1, p) for d, series in days.items() for s, p in series.items()]))
    got = {(str(r["trade_date"]), r["slot"]): (r["now"], r["mean"], r["following"]) for r in known.collect()}
    expected = {(d, t): v for d in list(days)[:2] for t, v in known_by_hand(days[d]).items()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)
    table = np.array(list(expected.values()))
    weights = forecast.learn_weights(known)
    assert tuple(weights.first()) == pytest.approx(tuple(np.linalg.lstsq(table[:, :2], table[:, 2])[0]))


def test_later_frames_never_change_a_forecast(spark):
    rows = [("600000", "2024-01-02", s, 0, 1, 1, 0.5) for s in (3, 8, 20)]
    weights = spark.createDataFrame([(0.5, 0.5)], "of_now double, of_mean double")
    whole, cut = ({r["slot"]: r["pixel"] for r in forecast.forecast_frames(forecast.known_positions(made_up(spark, some)), weights).collect()}
                  for some in (rows, rows[:2]))
    assert whole[3] == pytest.approx(0.5 * 0.5 + 0.5 * 0.5 / 4)
    assert {t: p for t, p in whole.items() if t < 20} == {t: p for t, p in cut.items() if t < 20}


def test_first_dates_are_for_learning(spark):
    built = spark.sql("SELECT date_add(DATE'2024-01-01', CAST(id % 10 AS INT)) AS trade_date FROM range(30)")
    got = {r["trade_date"].day: r["learning"] for r in forecast.learning_dates(built).collect()}
    assert got == {d: d <= 8 for d in range(1, 11)}
    one = forecast.learning_dates(built.limit(1)).first()
    assert not one["learning"]


def test_losses_equal_those_of_dense_frames(spark):
    series = {0: 0.5, 1: 0.25, 9: 0.5, 237: 0.1, 238: 0.2}
    cells = made_up(spark, [("600000", "2024-01-02", s, 0, 1, 1, p) for s, p in series.items()] + [("600000", "2024-01-02", 7, 1, 2, 2, 0.5)])
    weights = spark.createDataFrame([(0.5, 0.5)], "of_now double, of_mean double")
    got = forecast.forecast_losses(forecast.position_runs(cells), cells.select("stock_id", "trade_date").distinct(), weights).first()
    dense = np.zeros((2, DEFAULT.t_slots))
    dense[0, list(series)], dense[1, 7] = list(series.values()), 0.5
    now, after = dense[:, :-1], dense[:, 1:]
    mean = dense.cumsum(axis=1)[:, :-1] / np.arange(1, DEFAULT.t_slots)
    loss = lambda d: 0.5 * (d**2).sum() / (238 * 2048)
    assert tuple(got) == pytest.approx((1, loss(after - 0.5 * now - 0.5 * mean), loss(after - now), loss(after)))
