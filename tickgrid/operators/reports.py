"""Screening and data-quality reports over ticks, files, cells and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.functions import board_type, minute_label, minute_of_day, price_limit, session_slot, time_to_seconds
from tickgrid.operators.ticks import (
    BAD_VALUE,
    COUNTED,
    LINE_KEY,
    STOCK_DAY,
    UNKNOWN_SIDE,
    distinct_lines,
    with_tick_facts,
)


def path_keys(files: DataFrame) -> DataFrame:
    """One row per distinct source file: stock id, trade date and the date rule used."""
    return files.select("source_file", "stock_id", "trade_date", "date_rule")


def stock_boards(files: DataFrame) -> DataFrame:
    """One row per distinct stock id of the tick files: board and daily limit ``r_max``."""
    stocks = files.select("stock_id").distinct()
    b = board_type("stock_id")
    return stocks.select("stock_id", b.alias("board"), price_limit(b).alias("r_max"))


def session_time_map(trade_ticks: DataFrame) -> DataFrame:
    """One row per distinct non-null time text: seconds, slot, minute of day and its label."""
    texts = trade_ticks.where(F.col("time_text").isNotNull()).select("time_text").distinct()
    sec = time_to_seconds("time_text")
    minute = minute_of_day("time_text")
    out = texts.select("time_text", sec.alias("sec"), minute.alias("minute"))
    return out.select("time_text", "sec", session_slot("sec").alias("slot"), "minute", minute_label("minute").alias("label"))


def counted_lines(bins: DataFrame) -> DataFrame:
    """Counted ticks once per line, keyed by stock-day and ``line_no`` (one file per stock-day).

    The copy-removal shuffle is keyed on the line, so a hot stock-day spreads
    over all partitions; carried columns are fixed width.
    """
    cols = [c for c in ("slot", "channel", "sec", "price", "volume", "pref", "r_max", "y", "x") if c in bins.columns]
    aggs = [F.any_value(c).alias(c) for c in cols]
    if "landed_at" in bins.columns:
        aggs.append(F.min("landed_at").alias("landed_at"))
    return bins.groupBy(*STOCK_DAY, "line_no").agg(*aggs)


def daily_buy_sell_imbalance(lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per built stock-day: buy and sell counts and volumes, with count and volume imbalance."""
    buy = F.col("channel") == 0
    sell = F.col("channel") == 1
    agg = lines.groupBy(*STOCK_DAY).agg(
        F.count_if(buy).alias("buys"),
        F.count_if(sell).alias("sells"),
        F.sum(F.when(buy, F.col("volume"))).alias("buy_volume"),
        F.sum(F.when(sell, F.col("volume"))).alias("sell_volume"),
    )
    out = metadata.select(*STOCK_DAY).join(agg, STOCK_DAY, "left")
    b, s = F.coalesce("buys", F.lit(0)), F.coalesce("sells", F.lit(0))
    bv, sv = F.coalesce("buy_volume", F.lit(0.0)), F.coalesce("sell_volume", F.lit(0.0))
    return out.select(
        *STOCK_DAY,
        b.cast("long").alias("buys"),
        s.cast("long").alias("sells"),
        bv.alias("buy_volume"),
        sv.alias("sell_volume"),
        F.when(b + s > 0, (b - s) / (b + s)).alias("imbalance"),
        F.when(bv + sv > 0, (bv - sv) / (bv + sv)).alias("volume_imbalance"),
    )


def limit_edge_ticks(lines: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Per stock-day with counted ticks: ticks beyond the daily limit either way and at the volume cap."""
    ret = F.log(F.col("price") / F.col("pref"))
    return lines.groupBy(*STOCK_DAY).agg(
        F.count(F.lit(1)).alias("counted_ticks"),
        F.count_if(ret > F.col("r_max")).alias("above_limit"),
        F.count_if(ret < -F.col("r_max")).alias("below_limit"),
        F.count_if(F.col("volume") >= float(config.v_cap)).alias("at_volume_cap"),
    )


def slot_activity_profile(spark: SparkSession, lines: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Counted trades, volume and active stock-days per slot and channel: exactly 478 rows."""
    agg = lines.groupBy("slot", "channel").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        F.count_distinct(*STOCK_DAY).alias("stock_days"),
    )
    grid = spark.range(config.t_slots).select(F.col("id").cast("int").alias("slot")).crossJoin(
        spark.range(2).select(F.col("id").cast("int").alias("channel"))
    )
    return grid.join(agg, ["slot", "channel"], "left").select(
        "slot",
        "channel",
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
        F.coalesce("stock_days", F.lit(0)).cast("long").alias("stock_days"),
    )


def busiest_cells_top_k(cells: DataFrame, k: int = 10) -> DataFrame:
    """Per stock-day the ``k`` cells with most trades; ties by slot, channel, y, x ascending.

    The window groups one stock-day, at most ``239*2*H*W`` cells.
    """
    w = Window.partitionBy(*STOCK_DAY).orderBy(F.desc("n"), "slot", "channel", "y", "x")
    ranked = cells.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= int(k)).select(*STOCK_DAY, "rank", "slot", "channel", "y", "x", "n")


def active_slots_per_day(cells: DataFrame, metadata: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Per built stock-day: slots with any cell, empty slots, first and last active slot."""
    agg = cells.groupBy(*STOCK_DAY).agg(
        F.count_distinct("slot").alias("active"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    )
    out = metadata.select(*STOCK_DAY).join(agg, STOCK_DAY, "left")
    active = F.coalesce("active", F.lit(0)).cast("int")
    return out.select(
        *STOCK_DAY,
        active.alias("active_slots"),
        (F.lit(config.t_slots) - active).cast("int").alias("empty_slots"),
        F.col("first_slot").cast("int"),
        F.col("last_slot").cast("int"),
    )


def stock_day_summary(
    metadata: DataFrame, quality: DataFrame, imbalance: DataFrame, active: DataFrame, cells: DataFrame
) -> DataFrame:
    """One screening row per built stock-day."""
    peak = cells.groupBy(*STOCK_DAY).agg(F.max("n").alias("peak"))
    out = (
        metadata.select(*STOCK_DAY, "pref", "board_type", "out_of_session_count")
        .join(quality.select(*STOCK_DAY, "total_ticks", "counted_ticks"), STOCK_DAY, "left")
        .join(imbalance.select(*STOCK_DAY, "imbalance"), STOCK_DAY, "left")
        .join(active.select(*STOCK_DAY, "active_slots"), STOCK_DAY, "left")
        .join(peak, STOCK_DAY, "left")
    )
    share = F.when(F.col("total_ticks") > 0, F.col("out_of_session_count") / F.col("total_ticks"))
    return out.select(
        *STOCK_DAY,
        "pref",
        "board_type",
        F.coalesce("total_ticks", F.lit(0)).cast("long").alias("total_ticks"),
        F.coalesce("counted_ticks", F.lit(0)).cast("long").alias("counted_ticks"),
        "imbalance",
        share.alias("out_of_session_share"),
        F.coalesce("active_slots", F.lit(0)).cast("int").alias("active_slots"),
        F.coalesce("peak", F.lit(0)).cast("long").alias("peak_cell_n"),
    )


def status_by_date(status: DataFrame) -> DataFrame:
    """Per trade date: files built, skipped for a missing close, rejected for a bad close."""
    dated = status.where(F.col("trade_date").isNotNull())
    st = F.col("status")
    return dated.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(st == "ok").alias("ok"),
        F.count_if(F.col("reason") == "pref_missing").alias("pref_missing"),
        F.count_if(F.col("reason") == "pref_invalid").alias("pref_invalid"),
        F.coalesce(F.sum(F.when(st != "ok", F.col("total_ticks"))), F.lit(0)).cast("long").alias("ticks_not_built"),
    )


def board_daily_activity(metadata: DataFrame, quality: DataFrame) -> DataFrame:
    """Per board and trade date: built stock-days and their tick counters."""
    joined = metadata.select(*STOCK_DAY, "board_type").join(quality, STOCK_DAY, "left")
    return joined.groupBy("board_type", "trade_date").agg(
        F.count(F.lit(1)).alias("stock_days"),
        F.coalesce(F.sum("total_ticks"), F.lit(0)).cast("long").alias("total_ticks"),
        F.coalesce(F.sum("counted_ticks"), F.lit(0)).cast("long").alias("counted_ticks"),
        F.coalesce(F.sum("out_of_session_count"), F.lit(0)).cast("long").alias("out_of_session"),
        F.coalesce(F.sum("unknown_type_count"), F.lit(0)).cast("long").alias("unknown_side"),
    )


def volume_bin_profile(cells: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per board and volume bin: counted buys, sells and trades, and the stock-days that reach the bin.

    Cells are first summed per stock-day and bin (at most one row per bin per stock-day), so the
    board join and the final grouping move partial sums rather than cells.
    """
    per_day = cells.groupBy(*STOCK_DAY, F.col("y").alias("volume_bin")).agg(
        F.sum(F.when(F.col("channel") == 0, F.col("n")).otherwise(F.lit(0))).alias("buys"),
        F.sum(F.when(F.col("channel") == 1, F.col("n")).otherwise(F.lit(0))).alias("sells"),
    )
    boards = metadata.select(*STOCK_DAY, "board_type")
    return per_day.join(boards, STOCK_DAY).groupBy("board_type", "volume_bin").agg(
        F.sum("buys").cast("long").alias("buys"),
        F.sum("sells").cast("long").alias("sells"),
        (F.sum("buys") + F.sum("sells")).cast("long").alias("trades"),
        F.count(F.lit(1)).alias("stock_days"),
    )


def duplicate_stock_days(trade_ticks: DataFrame, files: DataFrame) -> DataFrame:
    """Stock-days delivered in two or more files: the kept (greatest) file and row counts."""
    dated = files.where(F.col("trade_date").isNotNull()).select("source_file", *STOCK_DAY)
    per_file = trade_ticks.groupBy("source_file").agg(F.count_distinct("line_no").alias("n"))
    f = dated.join(per_file, "source_file")
    agg = f.groupBy(*STOCK_DAY).agg(
        F.count(F.lit(1)).alias("files"),
        F.max(F.struct("source_file", "n")).alias("kept"),
        F.sum("n").alias("all_rows"),
    )
    return agg.where(F.col("files") >= 2).select(
        *STOCK_DAY,
        "files",
        F.col("kept.source_file").alias("kept_file"),
        F.col("kept.n").cast("long").alias("kept_rows"),
        (F.col("all_rows") - F.col("kept.n")).cast("long").alias("dropped_rows"),
    )


def unknown_side_values(trade_ticks: DataFrame, files: DataFrame) -> DataFrame:
    """Raw side values of in-session ticks with good values but a side other than B or S."""
    facts = with_tick_facts(trade_ticks).where(F.col("tick_class") == UNKNOWN_SIDE)
    counted = files.where("counted").select("source_file")
    facts = facts.join(counted, "source_file", "left_semi").select(*LINE_KEY, "side")
    return distinct_lines(facts, ["side"]).groupBy("side").agg(F.count(F.lit(1)).alias("rows"))


def data_quality_report(trade_ticks: DataFrame, files: DataFrame) -> DataFrame:
    """Per trade date over all dated files: rows, re-landed copies, tick classes and late landings.

    A tick landed late when its first landing is more than an hour after its
    trade time (trade date plus parsed seconds).
    """
    facts = with_tick_facts(trade_ticks)
    cls = F.when(F.col("sec") < 0, F.lit(0)).otherwise(F.col("tick_class"))
    per_line = facts.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(cls).alias("cls"),
        F.any_value("sec").alias("sec"),
        F.min("landed_at").alias("landed_at"),
    )
    dated = files.where(F.col("trade_date").isNotNull()).select("source_file", "trade_date")
    lines = per_line.join(dated, "source_file")
    trade_ts = F.col("trade_date").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("sec") + 3600)
    late = (F.col("sec") >= 0) & (F.col("landed_at").cast("timestamp_ntz") > trade_ts)
    c = F.col("cls")
    return lines.groupBy("trade_date").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("relanded_copies"),
        F.count_if(c == 0).alias("invalid_time"),
        F.count_if(c == 1).alias("out_of_session"),
        F.count_if(c == BAD_VALUE).alias("bad_value"),
        F.count_if(c == UNKNOWN_SIDE).alias("unknown_side"),
        F.count_if(c == COUNTED).alias("counted"),
        F.count_if(late).alias("late_landed"),
    )


def price_bin_profile(cells_by_mode: dict[str, DataFrame], built: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Counted trades per board, price scale and price bin: board, binning_mode, x, trades, share.

    Every board with a counted trade has all bins of every scale, empty ones included.
    """
    boards = built.select(*STOCK_DAY, F.col("board_type").alias("board"))
    per_day = None
    for mode, cells in cells_by_mode.items():
        sums = cells.groupBy(*STOCK_DAY, "x").agg(F.sum("n").alias("trades")).withColumn("binning_mode", F.lit(mode))
        per_day = sums if per_day is None else per_day.unionByName(sums)
    sums = per_day.join(boards, STOCK_DAY).groupBy("board", "binning_mode", "x").agg(F.sum("trades").alias("trades"))
    totals = sums.groupBy("board", "binning_mode").agg(F.sum("trades").alias("total"))
    bins = totals.withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(config.width - 1))))
    trades = F.coalesce("trades", F.lit(0)).cast("long")
    return bins.join(sums, ["board", "binning_mode", "x"], "left").select(
        "board", "binning_mode", F.col("x").cast("int"), trades.alias("trades"), (trades / F.col("total")).alias("share"))


def pixel_value_histogram(cells: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Cells per channel and pixel value: channel, capped_n, pixel, cells, trades, share, share_up_to.

    Counts are capped like pixels are, so there are at most ``count_cap`` values a channel.
    """
    capped = F.least(F.col("n"), F.lit(config.count_cap)).cast("int").alias("capped_n")
    bars = cells.groupBy("channel", capped).agg(F.max("pixel").alias("pixel"), F.count("*").alias("cells"), F.sum("n").alias("trades"))
    channel = Window.partitionBy("channel")
    total, up_to = F.sum("cells").over(channel), F.sum("cells").over(channel.orderBy("capped_n"))
    return bars.select("channel", "capped_n", "pixel", "cells", "trades", (F.col("cells") / total).alias("share"), (up_to / total).alias("share_up_to"))


def pref_coverage_by_date(files: DataFrame, prefs: DataFrame) -> DataFrame:
    """Traded stocks with a previous close per trading day.

    Columns: trade_date, stocks, with_close, not_positive (closes of 0 or below), coverage,
    missing_boards (boards of the stocks without a close, those with most first).
    """
    traded = files.where(F.col("trade_date").isNotNull()).select(*STOCK_DAY).distinct()
    closes = traded.join(prefs.select(*STOCK_DAY, "pref"), STOCK_DAY, "left").withColumn("board", board_type("stock_id"))
    boards = closes.groupBy("trade_date", "board").agg(
        F.count("*").alias("n"), F.count("pref").alias("held"), F.count_if(F.col("pref") <= 0).alias("bad"))
    missing = F.when(F.col("n") > F.col("held"), F.struct((F.col("held") - F.col("n")).alias("less"), "board"))
    out = boards.groupBy("trade_date").agg(F.sum("n").alias("stocks"), F.sum("held").alias("with_close"), F.sum("bad").alias("not_positive"),
                                           F.array_sort(F.collect_list(missing))["board"].alias("missing_boards"))
    return out.select("trade_date", "stocks", "with_close", "not_positive", (F.col("with_close") / F.col("stocks")).alias("coverage"), "missing_boards")
