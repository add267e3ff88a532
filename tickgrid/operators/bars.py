"""Minute bars of traded prices, and previous closes checked against the trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.operators.ticks import COUNTED, STOCK_DAY, UNKNOWN_SIDE, with_tick_facts

PRICES = ["open", "high", "low", "close"]
TOTALS = ["volume", "turnover", "trades"]


def session_trades(trade_ticks: DataFrame) -> DataFrame:
    """Ticks within the session with a usable price and volume, whatever their side: auction trades have none."""
    return with_tick_facts(trade_ticks).where(F.col("tick_class").isin(UNKNOWN_SIDE, COUNTED))


def minute_bars(trade_ticks: DataFrame, built: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """One bar for every session slot of every stock-day in ``built`` (source_file, stock_id, trade_date, pref).

    Open and close are the first and last trade by time, then line.  A slot without
    trades repeats the close before it, at the start of the day the previous day's.
    Exact copies of a line count once.  Lines are dealt out by stock-day and line
    number, so a busy stock spreads over all tasks; only bars meet by stock-day.
    """
    lines = session_trades(trade_ticks).join(built.select("source_file", *STOCK_DAY), "source_file")
    lines = lines.groupBy(*STOCK_DAY, "line_no").agg(*(F.any_value(c).alias(c) for c in ("slot", "sec", "price", "volume")))
    order = F.struct("sec", "line_no")
    traded = lines.groupBy(*STOCK_DAY, "slot").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
        F.count("*").alias("trades"),
    )
    before = built.select(
        *STOCK_DAY, F.lit(-1).alias("slot"), *(F.col("pref").alias(c) for c in PRICES),
        F.lit(0.0).alias("volume"), F.lit(0.0).alias("turnover"), F.lit(0).cast("long").alias("trades"))
    # Every bar also stands for the empty slots up to the next one.
    following = F.lead("slot", 1, config.t_slots).over(Window.partitionBy(*STOCK_DAY).orderBy("slot"))
    filled = traded.unionByName(before).withColumn("next", following).withColumn("at", F.explode(F.sequence("slot", F.col("next") - 1)))
    own = F.col("at") == F.col("slot")
    return filled.where("at >= 0").select(
        *STOCK_DAY, F.col("at").alias("slot"),
        *(F.when(own, F.col(c)).otherwise(F.col("close")).alias(c) for c in PRICES),
        *(F.when(own, F.col(c)).otherwise(0).alias(c) for c in TOTALS))


def closing_prices(trade_ticks: DataFrame, files: DataFrame) -> DataFrame:
    """Per stock-day of the counted ``files``, the price of its last session trade; null if it has none."""
    last = session_trades(trade_ticks).groupBy("source_file").agg(F.max_by("price", F.struct("sec", "line_no")).alias("own_close"))
    return files.where("counted").join(last, "source_file", "left").select(*STOCK_DAY, "own_close")


def repaired_closes(trade_ticks: DataFrame, files: DataFrame, prefs: DataFrame) -> DataFrame:
    """The previous close of every traded stock-day, from the feed or else from the trades of the trading day before.

    ``recorded`` is the feed's value and wins if above zero.  ``traded_close`` is the
    stock's last price on the trading day before, on which any stock traded; older days
    are never used.  ``source`` says where ``pref`` comes from: feed, trades or none.
    """
    closing = closing_prices(trade_ticks, files)
    # One row per calendar day of trading, whatever the number of stocks.
    dates = files.where("counted").select("trade_date").distinct()
    dates = dates.withColumn("day_before", F.lag("trade_date").over(Window.orderBy("trade_date")))
    earlier = closing.select("stock_id", F.col("trade_date").alias("day_before"), F.col("own_close").alias("traded_close"))
    joined = (closing.join(dates, "trade_date").join(earlier, ["stock_id", "day_before"], "left")
              .join(prefs.select(*STOCK_DAY, F.col("pref").alias("recorded")), STOCK_DAY, "left"))
    given = F.col("recorded") > 0
    source = F.when(given, "feed").when(F.col("traded_close").isNotNull(), "trades").otherwise("none")
    return joined.select(*STOCK_DAY, "recorded", "traded_close", "own_close",
                         F.when(given, F.col("recorded")).otherwise(F.col("traded_close")).alias("pref"), source.alias("source"))


def close_check(repaired: DataFrame) -> DataFrame:
    """One row: filled gaps, recorded closes unlike the traded ones, and those of them that hold the same day's close."""
    differs = F.col("recorded") != F.col("traded_close")
    return repaired.agg(
        F.count("*").alias("stock_days"),
        F.count_if(F.col("source") == "trades").alias("filled"),
        F.count_if(F.col("source") == "none").alias("missing"),
        F.count_if(differs).alias("differing"),
        F.count_if(differs & (F.col("recorded") == F.col("own_close"))).alias("same_day_close"),
    )
