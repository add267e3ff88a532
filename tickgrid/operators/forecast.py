"""Forecasts of the next minute's frame, learned from earlier trading days.

A position's next pixel is forecast as a weighted sum of its pixel now and its mean
pixel so far that day.  The weights are a least-squares fit over all learning days.
Both the fit and the forecasts work on stored cells: a position without trades so far
is forecast as 0, so dense frames aren't needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.operators.frames import smooth_l1
from tickgrid.operators.ticks import STOCK_DAY

POSITION = [*STOCK_DAY, "channel", "y", "x"]


def learning_dates(built: DataFrame, share: float = 0.8) -> DataFrame:
    """``trade_date, learning``: whether a date of ``built`` is among the first ``share`` of them."""
    # One row per calendar day of trading, whatever the number of stocks.
    dates = built.select("trade_date").distinct()
    rank, n = F.row_number().over(Window.orderBy("trade_date")), F.count("*").over(Window.partitionBy(F.lit(0)))
    return dates.select("trade_date", (rank <= F.floor(n * F.lit(share).cast("decimal(10,6)"))).alias("learning"))


def position_runs(cells: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """One row per cell: its pixel, the sum so far that day, and the next cell of its position (or the end of the day)."""
    day = Window.partitionBy(*POSITION).orderBy("slot")
    return cells.select(
        *POSITION, F.col("slot").alias("from"), "pixel",
        F.sum("pixel").over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lead("slot", 1, config.t_slots).over(day).alias("next"), F.lead("pixel", 1, 0.0).over(day).alias("next_pixel"))


def known_in_runs(runs: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """The slots of :func:`position_runs`, as :func:`known_positions` describes them; other columns stay."""
    slots = runs.where(F.col("from") < config.t_slots - 1).withColumn(
        "slot", F.explode(F.sequence("from", F.least(F.col("next") - 1, F.lit(config.t_slots - 2)))))
    return slots.withColumns({
        "now": F.when(F.col("slot") == F.col("from"), F.col("pixel")).otherwise(0.0), "mean": F.col("total") / (F.col("slot") + 1),
        "following": F.when(F.col("slot") + 1 == F.col("next"), F.col("next_pixel")).otherwise(0.0)}).drop("from", "pixel", "total", "next", "next_pixel")


def known_positions(cells: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """What is known in each slot of every position that has traded so far that day.

    Columns: the position, slot, now (pixel in the slot), mean (over slots 0 to slot) and
    following (pixel in the next slot, to learn from).  Slots run to the last but one.
    """
    return known_in_runs(position_runs(cells, config), config)


def learn_weights(known: DataFrame) -> DataFrame:
    """One row ``of_now, of_mean``: the weights with the least squared error; no row without anything to learn from."""
    product = lambda a, b: F.sum(F.col(a) * F.col(b))
    sums = known.agg(
        product("now", "now").alias("nn"), product("now", "mean").alias("nm"), product("mean", "mean").alias("mm"),
        product("now", "following").alias("nf"), product("mean", "following").alias("mf")).where("mm > 0")
    size = F.col("nn") * F.col("mm") - F.col("nm") * F.col("nm")
    # Where both always go together, the mean alone carries the forecast.
    usable = size > 1e-9 * F.col("nn") * F.col("mm")
    return sums.select(
        F.when(usable, (F.col("nf") * F.col("mm") - F.col("mf") * F.col("nm")) / size).otherwise(0.0).alias("of_now"),
        F.when(usable, (F.col("mf") * F.col("nn") - F.col("nf") * F.col("nm")) / size).otherwise(F.col("mf") / F.col("mm")).alias("of_mean"))


def forecast_pixel() -> F.Column:
    return F.least(F.col("of_now") * F.col("now") + F.col("of_mean") * F.col("mean"), F.lit(1.0))


def forecast_frames(known: DataFrame, weights: DataFrame) -> DataFrame:
    """Positions forecast above 0 in the frame after ``slot``; reads nothing later than ``slot``."""
    # The weights are a single row.
    return known.crossJoin(F.broadcast(weights)).select(*STOCK_DAY, "slot", "channel", "y", "x", forecast_pixel().alias("pixel")).where("pixel > 0")


def forecast_losses(runs: DataFrame, built: DataFrame, weights: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """One row: stock-days and the mean element loss of the forecasts, of an unchanged frame and of an empty one.

    ``runs`` are those of :func:`position_runs`.  Each slot of a run knows its forecast and what followed, so
    nothing is joined.  The first cell of a position has no forecast: it counts against 0.
    """
    elements = F.col("stock_days") * ((config.t_slots - 1) * config.frame_size)
    known = known_in_runs(runs, config).crossJoin(F.broadcast(weights))
    given = F.coalesce(F.greatest(forecast_pixel(), F.lit(0.0)), F.lit(0.0))
    sums = known.agg(F.sum(smooth_l1(F.col("following") - given)).alias("m"), F.sum(smooth_l1(F.col("following") - F.col("now"))).alias("p"))
    later = F.when(F.col("from") > 0, smooth_l1("pixel"))
    cells = runs.agg(F.sum(later).alias("e"), F.sum(F.when(F.col("total") == F.col("pixel"), later)).alias("first"))
    first = F.coalesce("first", F.lit(0.0))
    return built.agg(F.count("*").alias("stock_days")).crossJoin(sums).crossJoin(cells).select(
        "stock_days", ((F.coalesce("m", F.lit(0.0)) + first) / elements).alias("forecast_loss"),
        ((F.coalesce("p", F.lit(0.0)) + first) / elements).alias("unchanged_loss"), (F.col("e") / elements).alias("empty_loss"))
