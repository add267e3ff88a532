"""Tick facts, exact-copy removal and the per-file key map.

Every per-row property (seconds, slot, minute, side channel, value checks) is a
pure function of the row, so copies of a line share it.  Filters on these
properties are therefore applied *before* the copy-removal shuffle, and the
shuffle carries only narrow fixed-width columns.  Copy removal is keyed on
``(source_file, line_no)``: a hot file still spreads over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.functions import (
    date_from_path,
    good_price,
    good_volume,
    minute_of_day,
    session_slot,
    side_channel,
    stock_id_from_path,
    time_to_seconds,
)

LINE_KEY = ["source_file", "line_no"]
STOCK_DAY = ["stock_id", "trade_date"]

# Tick classes, in the order a tick is judged: outside the session (an
# unreadable time included), bad price or volume, unknown side, counted.
OUT_OF_SESSION = 1
BAD_VALUE = 2
UNKNOWN_SIDE = 3
COUNTED = 4


def with_tick_facts(trade_ticks: DataFrame) -> DataFrame:
    """Add ``sec``, ``slot``, ``minute``, ``channel`` and ``tick_class`` to landed rows."""
    sec = time_to_seconds("time_text")
    df = trade_ticks.withColumn("sec", sec).withColumn("slot", session_slot("sec"))
    df = df.withColumn("minute", minute_of_day("time_text")).withColumn("channel", side_channel("side"))
    good = good_price("price") & good_volume("volume")
    tick_class = (
        F.when(F.col("slot") < 0, F.lit(OUT_OF_SESSION))
        .when(~good, F.lit(BAD_VALUE))
        .when(F.col("channel").isNull(), F.lit(UNKNOWN_SIDE))
        .otherwise(F.lit(COUNTED))
    )
    return df.withColumn("tick_class", tick_class)


def distinct_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``(source_file, line_no)``; ``landed_at`` is the first landing.

    Rows equal in ``(source_file, line_no)`` are exact copies, so any value of
    the other columns is the value.  Keep ``columns`` narrow: they travel
    through the shuffle.
    """
    aggs = [F.any_value(c).alias(c) for c in columns if c not in LINE_KEY and c != "landed_at"]
    if "landed_at" in columns:
        aggs.append(F.min("landed_at").alias("landed_at"))
    if not aggs:
        return df.select(*LINE_KEY).distinct()
    return df.groupBy(*LINE_KEY).agg(*aggs)


def tick_files(trade_ticks: DataFrame, materialize: bool = True) -> DataFrame:
    """Distinct source files with their path keys: ``stock_id``, ``trade_date``, ``date_rule``.

    The file list is small (one row per file) and is materialised with a
    reliable checkpoint.  Without that barrier the optimizer pushes inferred
    predicates on the path keys (``trade_date IS NOT NULL``, join keys) below
    the distinct into the tick scan, where the path regexes would run once
    per tick instead of once per file.
    """
    files = trade_ticks.select("source_file").distinct()
    keys = files.select(
        "source_file",
        stock_id_from_path("source_file").alias("stock_id"),
        date_from_path("source_file").alias("k"),
    ).select("source_file", "stock_id", "k.trade_date", "k.date_rule")
    if not materialize:
        return keys
    from tickgrid.session import shared_dir

    shared_dir(trade_ticks.sparkSession)
    return keys.checkpoint()


def with_counted_flag(files: DataFrame) -> DataFrame:
    """Mark the file that counts for its stock-day: the greatest dated ``source_file``.

    Runs on the file list (one row per file), never on ticks.
    """
    w = Window.partitionBy(*STOCK_DAY)
    counted = F.col("trade_date").isNotNull() & (F.col("source_file") == F.max("source_file").over(w))
    return files.withColumn("counted", counted)


def counted_ticks_of_files(ticks: DataFrame, files: DataFrame) -> DataFrame:
    """Ticks of counted files only, with their stock-day keys attached.

    The file map has one row per file; AQE broadcasts it when its measured size
    is under the broadcast threshold and otherwise plans a shuffle join with
    skewed partitions split.
    """
    keep = files.where("counted").select("source_file", *STOCK_DAY)
    return ticks.join(keep, "source_file")
