"""Stored heatmaps that went out of date: cells as known right after the close against cells as known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.functions import board_type, date_from_path, parse_feed_date, price_limit, stock_id_from_path, volume_bin
from tickgrid.operators.heatmap import price_bin
from tickgrid.operators.prefs import clean_prev_closes
from tickgrid.operators.ticks import COUNTED, STOCK_DAY, with_tick_facts
from tickgrid.session import shared_dir

STATES = ("then", "now")


def close_of_day(date: Column | str, clock: str) -> Column:
    """``date`` at ``clock`` (HH:MM), without a zone."""
    hours, minutes = map(int, clock.split(":"))
    return F.col(date).cast("timestamp_ntz") + F.expr(f"INTERVAL {hours * 60 + minutes} MINUTE")


def _files(trade_ticks: DataFrame, clock: str) -> DataFrame:
    """Dated files and whether each counts for its stock-day, then and now."""
    shared_dir(trade_ticks.sparkSession)
    landed = trade_ticks.groupBy("source_file").agg(F.min("landed_at").cast("timestamp_ntz").alias("landed")).checkpoint()
    files = landed.select("source_file", "landed", stock_id_from_path("source_file").alias("stock_id"), date_from_path("source_file")["trade_date"].alias("trade_date"))
    files = files.where(F.col("trade_date").isNotNull()).withColumn("known", F.col("landed") < close_of_day("trade_date", clock))
    day = Window.partitionBy(*STOCK_DAY)
    greatest = F.max(F.when(F.col("known"), F.col("source_file"))).over(day)
    return files.select("source_file", *STOCK_DAY, F.coalesce(F.col("source_file") == greatest, F.lit(False)).alias("counts_then"),
                        (F.col("source_file") == F.max("source_file").over(day)).alias("counts_now"))


def find_stale_heatmaps(trade_ticks: DataFrame, prev_closes: DataFrame, config: HeatmapConfig = DEFAULT, clock: str = "15:30") -> DataFrame:
    """Stock-days whose cells or close differ between ``clock`` on their trading day and now.

    Ticks count from their first landing and closes from when they were loaded.  Every tick is
    read once and counted in the cell that each of the two states puts it in; only cells
    whose counts differ are left after that.  Columns: stock_id, trade_date, pref_then, pref_now
    (closes above 0, else null), trades_then, trades_now, changed_cells.
    """
    early = prev_closes.withColumn("_day", parse_feed_date("trade_date")).where(F.col("loaded_at").cast("timestamp_ntz") < close_of_day("_day", clock)).drop("_day")
    files = _files(trade_ticks, clock).checkpoint()
    days = files.select(*STOCK_DAY).distinct()
    for state, feed in zip(STATES, (early, prev_closes)):
        good = clean_prev_closes(feed).where("pref > 0").select(*STOCK_DAY, F.col("pref").alias(f"pref_{state}"))
        days = days.join(good, STOCK_DAY, "left")
    days = days.checkpoint()

    built = files.join(days, STOCK_DAY).where("(counts_then and pref_then is not null) or (counts_now and pref_now is not null)")
    built = built.withColumn("r_max", price_limit(board_type("stock_id"), config.r_max))
    ticks = with_tick_facts(trade_ticks).where(F.col("tick_class") == COUNTED).join(built, "source_file")
    seen = {"then": F.col("landed_at").cast("timestamp_ntz") < close_of_day("trade_date", clock), "now": F.lit(True)}
    states = F.filter(F.array(*(F.struct(F.lit(s).alias("state"), F.when(F.col(f"counts_{s}") & seen[s], F.col(f"pref_{s}")).alias("pref")) for s in STATES)),
                      lambda s: s["pref"].isNotNull())
    placed = ticks.select(*STOCK_DAY, "line_no", "slot", "channel", "price", "r_max", volume_bin("volume", config.height, config.v_cap).alias("y"), F.inline(states))
    cell = [*STOCK_DAY, "slot", "channel", "y", "x"]
    counts = (placed.withColumn("x", price_bin(config)).groupBy(*cell, "state").agg(F.count_distinct("line_no").alias("n"))
              .groupBy(*cell).agg(*(F.coalesce(F.sum(F.when(F.col("state") == s, F.col("n"))), F.lit(0)).alias(s) for s in STATES)))
    trades = counts.groupBy(*STOCK_DAY).agg(F.sum("then").alias("trades_then"), F.sum("now").alias("trades_now"),
                                            F.count_if(F.col("then") != F.col("now")).alias("changed_cells"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    out = days.join(trades, STOCK_DAY, "left").select(*STOCK_DAY, "pref_then", "pref_now", *map(zero, ("trades_then", "trades_now", "changed_cells")))
    return out.where((F.col("changed_cells") > 0) | ~F.col("pref_then").eqNullSafe(F.col("pref_now")))
