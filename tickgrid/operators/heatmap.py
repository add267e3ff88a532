"""Heatmap cells, tick counters, metadata and per-file status.

Plan of the cell count: scan -> per-row facts -> keep counted ticks -> join
the one-row-per-file map (stock-day, pref, limit) -> bins -> count distinct
lines per cell.  Copies are removed by the distinct count itself, keyed on
``(cell, line_no)``, so a single hot file or stock-day still spreads over all
shuffle partitions, and map-side partial aggregation runs before every
exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.functions import (
    board_type,
    pixel_value,
    price_bin_linear,
    price_bin_tanh,
    price_limit,
    volume_bin,
)
from tickgrid.operators.prefs import first_positive_prices, resolve_prefs
from tickgrid.operators.ticks import (
    BAD_VALUE,
    COUNTED,
    OUT_OF_SESSION,
    STOCK_DAY,
    UNKNOWN_SIDE,
    tick_files,
    with_counted_flag,
    with_tick_facts,
)

CELL_KEY = [*STOCK_DAY, "slot", "channel", "y", "x"]


def file_map(trade_ticks: DataFrame, prefs: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """One row per tick file: path keys, counted flag, resolved pref, board and ``r_max``.

    Undated files are kept with a null date so status reporting can see them.
    """
    first = first_positive_prices(trade_ticks) if config.allow_fallback_pref else None
    return map_files(with_counted_flag(tick_files(trade_ticks)), prefs, config, first)


def map_files(files: DataFrame, prefs: DataFrame, config: HeatmapConfig = DEFAULT, first: DataFrame | None = None) -> DataFrame:
    """``files`` (source_file, stock_id, trade_date, counted) with resolved pref, board and ``r_max``."""
    resolved = resolve_prefs(files, prefs, first, config.allow_fallback_pref)
    undated = (
        files.where(F.col("trade_date").isNull())
        .withColumn("pref", F.lit(None).cast("double"))
        .withColumn("used_fallback", F.lit(False))
    )
    out = resolved.unionByName(undated)
    out = out.withColumn("board_type", board_type("stock_id"))
    return out.withColumn("r_max", price_limit("board_type", config.r_max))


def built_files(fmap: DataFrame) -> DataFrame:
    """Counted files whose stock-day has a pref above zero: the heatmaps that get built."""
    return fmap.where(F.col("counted") & (F.col("pref") > 0))


def price_bin(config: HeatmapConfig) -> F.Column:
    if config.binning_mode == "linear":
        return price_bin_linear("price", "pref", "r_max", config.width)
    return price_bin_tanh("price", "pref", "r_max", config.width, config.s)


def counted_tick_bins(trade_ticks: DataFrame, fmap: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Counted ticks of built stock-days, copies still present, with ``y`` and ``x`` bins.

    Columns: stock_id, trade_date, source_file, line_no, landed_at, sec, slot,
    channel, price, volume, pref, r_max, y, x.
    """
    facts = with_tick_facts(trade_ticks).where(F.col("tick_class") == COUNTED)
    built = built_files(fmap).select("source_file", *STOCK_DAY, "pref", "r_max")
    joined = facts.join(built, "source_file")
    return joined.select(
        *STOCK_DAY,
        "source_file",
        "line_no",
        "landed_at",
        "sec",
        "slot",
        "channel",
        "price",
        "volume",
        "pref",
        "r_max",
        volume_bin("volume", config.height, config.v_cap).alias("y"),
        price_bin(config).alias("x"),
    )


def cells_from_bins(bins: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Count distinct lines per cell and scale to pixels; one row per cell with n > 0."""
    counts = bins.groupBy(*CELL_KEY).agg(F.count_distinct("line_no").alias("n"))
    return counts.select(*CELL_KEY, "n", pixel_value("n", config.pixel_scale, config.count_cap).alias("pixel"))


def heatmap_cells(trade_ticks: DataFrame, prefs: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Cells of every built stock-day: ``stock_id, trade_date, slot, channel, y, x, n, pixel``.

    With ``config.allow_fallback_pref`` a ``used_fallback`` column is added.
    """
    config.validate()
    fmap = file_map(trade_ticks, prefs, config)
    cells = cells_from_bins(counted_tick_bins(trade_ticks, fmap, config), config)
    if config.allow_fallback_pref:
        flags = built_files(fmap).select(*STOCK_DAY, "used_fallback")
        cells = cells.join(flags, STOCK_DAY)
    return cells


def file_counters(trade_ticks: DataFrame) -> DataFrame:
    """Per source file, distinct lines by class.

    Columns: source_file, total_ticks, out_of_session_count (unreadable times
    included), invalid_time, bad_value_count, unknown_type_count,
    counted_ticks.  The per-class distinct count is one aggregation keyed on
    ``(source_file, class, line_no)``; the pivot to columns runs on at most
    five rows per file.
    """
    facts = with_tick_facts(trade_ticks)
    cls = F.when(F.col("sec") < 0, F.lit(0)).otherwise(F.col("tick_class")).alias("cls")
    per_class = facts.groupBy("source_file", cls).agg(F.count_distinct("line_no").alias("n"))

    def total_of(*classes: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("cls").isin(*classes), F.col("n"))), F.lit(0)).cast("long")

    return per_class.groupBy("source_file").agg(
        total_of(0, OUT_OF_SESSION, BAD_VALUE, UNKNOWN_SIDE, COUNTED).alias("total_ticks"),
        total_of(0, OUT_OF_SESSION).alias("out_of_session_count"),
        total_of(0).alias("invalid_time"),
        total_of(BAD_VALUE).alias("bad_value_count"),
        total_of(UNKNOWN_SIDE).alias("unknown_type_count"),
        total_of(COUNTED).alias("counted_ticks"),
    )


QUALITY_COLUMNS = ["total_ticks", "out_of_session_count", "bad_value_count", "unknown_type_count", "counted_ticks"]


def tick_quality_counts(trade_ticks: DataFrame, fmap: DataFrame | None = None) -> DataFrame:
    """Per stock-day counters of its counted file, whether or not a pref exists.

    ``total = out_of_session + bad_value + unknown + counted`` holds per row.
    """
    files = fmap if fmap is not None else with_counted_flag(tick_files(trade_ticks))
    counted = files.where("counted").select("source_file", *STOCK_DAY)
    return counted.join(file_counters(trade_ticks), "source_file").select(*STOCK_DAY, *QUALITY_COLUMNS)


STATUS_COLUMNS = [
    "source_file",
    "stock_id",
    "trade_date",
    "status",
    "reason",
    "total_ticks",
    "out_of_session_count",
    "unknown_type_count",
    "used_fallback_pref",
]


def file_status(fmap: DataFrame, counters: DataFrame) -> DataFrame:
    """One ``ok`` / ``skipped`` / ``error`` row per file; the first matching rule wins.

    No date: ``error``/``parse_error`` with 0 ticks.  No pref: ``skipped``/
    ``pref_missing``.  Pref at or below zero: ``error``/``pref_invalid``.
    Otherwise ``ok``.  Each file is judged on its own.
    """
    df = fmap.join(counters, "source_file", "left")
    no_date = F.col("trade_date").isNull()
    no_pref = F.col("pref").isNull()
    bad_pref = F.col("pref") <= 0
    status = F.when(no_date, "error").when(no_pref, "skipped").when(bad_pref, "error").otherwise("ok")
    reason = (
        F.when(no_date, "parse_error")
        .when(no_pref, "pref_missing")
        .when(bad_pref, "pref_invalid")
        .otherwise(F.lit(None).cast("string"))
    )
    ok = F.col("status") == "ok"

    def zero_unless_ok(c: str) -> F.Column:
        return F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c)

    df = df.withColumn("status", status).withColumn("reason", reason)
    return df.select(
        "source_file",
        "stock_id",
        "trade_date",
        "status",
        "reason",
        F.when(no_date, F.lit(0)).otherwise(F.coalesce("total_ticks", F.lit(0))).cast("long").alias("total_ticks"),
        zero_unless_ok("out_of_session_count"),
        zero_unless_ok("unknown_type_count"),
        (ok & F.col("used_fallback")).alias("used_fallback_pref"),
    )


METADATA_COLUMNS = [
    "stock_id",
    "trade_date",
    "pref",
    "pixel_scale",
    "count_cap",
    "r_max",
    "s",
    "binning_mode",
    "v_cap",
    "t_slots",
    "channels",
    "height",
    "width",
    "unknown_type_count",
    "out_of_session_count",
    "total_ticks",
    "used_fallback_pref",
    "board_type",
]


def heatmap_metadata(fmap: DataFrame, counters: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """One row per built stock-day: keys, pref, effective parameters, counters and board."""
    built = built_files(fmap).join(counters, "source_file", "left")
    return built.select(
        *STOCK_DAY,
        "pref",
        F.lit(config.pixel_scale).alias("pixel_scale"),
        F.lit(config.count_cap).cast("int").alias("count_cap"),
        F.col("r_max").cast("double").alias("r_max"),
        F.lit(float(config.s)).alias("s"),
        F.lit(config.binning_mode).alias("binning_mode"),
        F.lit(float(config.v_cap)).alias("v_cap"),
        F.lit(config.t_slots).cast("int").alias("t_slots"),
        F.lit(config.channels).cast("int").alias("channels"),
        F.lit(config.height).cast("int").alias("height"),
        F.lit(config.width).cast("int").alias("width"),
        F.coalesce("unknown_type_count", F.lit(0)).cast("long").alias("unknown_type_count"),
        F.coalesce("out_of_session_count", F.lit(0)).cast("long").alias("out_of_session_count"),
        F.coalesce("total_ticks", F.lit(0)).cast("long").alias("total_ticks"),
        F.col("used_fallback").alias("used_fallback_pref"),
        "board_type",
    )


def run_summary(status: DataFrame) -> DataFrame:
    """Exactly one row of run totals, zeros when ``status`` is empty."""
    ok = F.col("status") == "ok"
    return status.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(ok).alias("processed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "error").alias("failed"),
        F.coalesce(F.sum(F.when(ok, F.col("unknown_type_count"))), F.lit(0)).cast("long").alias("unknown_type_total"),
        F.coalesce(F.sum(F.when(ok, F.col("out_of_session_count"))), F.lit(0)).cast("long").alias("out_of_session_total"),
    )
