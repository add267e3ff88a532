"""Out-of-session audit: ticks whose clock time parses but lies outside the session.

Needs no previous closes and no dates from paths; every file is audited.
Filters run before copy removal (copies share every per-row property), so
only the filtered rows reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.functions import gap_label, minute_label
from tickgrid.functions.clock import GAP_LABELS, OTHER_GAP
from tickgrid.operators.ticks import LINE_KEY, distinct_lines, with_tick_facts

MINUTES_PER_DAY = 1440


def _oos(facts: DataFrame) -> F.Column:
    return (F.col("sec") >= 0) & (F.col("slot") < 0)


def out_of_session_ticks(trade_ticks: DataFrame) -> DataFrame:
    """Every distinct line whose time parses and has no slot: source_file, line_no, time_text, sec."""
    facts = with_tick_facts(trade_ticks)
    oos = facts.where(_oos(facts)).select(*LINE_KEY, "time_text", "sec")
    return distinct_lines(oos, ["time_text", "sec"]).select(*LINE_KEY, "time_text", "sec")


def _class_counts(trade_ticks: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct lines per ``keys`` split into total, out of session and unreadable time."""
    facts = with_tick_facts(trade_ticks)
    cls = F.when(F.col("sec") < 0, F.lit(0)).when(F.col("slot") < 0, F.lit(1)).otherwise(F.lit(2)).alias("cls")
    per = facts.groupBy(*keys, cls).agg(F.count_distinct("line_no").alias("n"))
    return per


def out_of_session_totals(trade_ticks: DataFrame) -> DataFrame:
    """One row: ``total_ticks``, ``out_of_session`` (parsed, no slot) and ``invalid_time``."""
    per = _class_counts(trade_ticks, ["source_file"])
    return per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_ticks"),
        F.coalesce(F.sum(F.when(F.col("cls") == 1, F.col("n"))), F.lit(0)).cast("long").alias("out_of_session"),
        F.coalesce(F.sum(F.when(F.col("cls") == 0, F.col("n"))), F.lit(0)).cast("long").alias("invalid_time"),
    )


def out_of_session_first_files(trade_ticks: DataFrame, max_files: int = 100) -> DataFrame:
    """Totals over the first ``max_files`` files in byte order (0 means all), plus ``files``."""
    files = trade_ticks.select("source_file").distinct()
    if max_files and max_files > 0:
        # A bounded top-n: each task keeps at most max_files names.
        files = files.orderBy("source_file").limit(int(max_files))
    chosen = trade_ticks.join(files, "source_file", "left_semi")
    totals = out_of_session_totals(chosen)
    return files.agg(F.count(F.lit(1)).alias("files")).crossJoin(totals)


def out_of_session_minutes(spark: SparkSession, trade_ticks: DataFrame) -> DataFrame:
    """Exactly 1,440 rows: out-of-session lines per minute of the day, zeros included."""
    facts = with_tick_facts(trade_ticks)
    oos = facts.where(_oos(facts) & (F.col("sec") < 86400))
    counts = oos.groupBy(F.floor(F.col("sec") / 60).cast("int").alias("minute")).agg(
        F.count_distinct(*LINE_KEY).alias("count")
    )
    minutes = spark.range(MINUTES_PER_DAY).select(F.col("id").cast("int").alias("minute"))
    return minutes.join(counts, "minute", "left").select(
        "minute", minute_label("minute").alias("label"), F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def out_of_session_top_minutes(minutes: DataFrame, k: int = 10) -> DataFrame:
    """The ``max(k, 1)`` busiest minutes with ``count > 0``; ties go to the later minute.

    ``minutes`` has at most 1,440 rows, so the global ordering is bounded.
    """
    k = max(int(k), 1)
    top = minutes.where(F.col("count") > 0).orderBy(F.desc("count"), F.desc("minute")).limit(k)
    w = Window.orderBy(F.desc("count"), F.desc("minute"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "minute", "label", "count")


def out_of_session_buckets(spark: SparkSession, trade_ticks: DataFrame) -> DataFrame:
    """Out-of-session lines per named gap with shares; the five named gaps always appear.

    ``other`` (14:57-14:58) appears only when non-zero; no rows at all when
    nothing is out of session.
    """
    facts = with_tick_facts(trade_ticks)
    oos = facts.where(_oos(facts))
    counts = oos.groupBy(gap_label("sec").alias("bucket")).agg(F.count_distinct(*LINE_KEY).alias("ticks"))
    labels = spark.createDataFrame([(b, i) for i, b in enumerate((*GAP_LABELS, OTHER_GAP))], "bucket string, ord int")
    rows = labels.join(counts, "bucket", "left").select(
        "bucket", "ord", F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks")
    )
    rows = rows.where((F.col("bucket") != OTHER_GAP) | (F.col("ticks") > 0))
    # At most six rows: the window total is bounded.
    total = F.sum("ticks").over(Window.partitionBy(F.lit(1)))
    out = rows.withColumn("total", total).where(F.col("total") > 0)
    return out.select("bucket", "ticks", (F.col("ticks") / F.col("total")).alias("share"), "ord").orderBy("ord").drop("ord")


def out_of_session_by_stock_day(trade_ticks: DataFrame, files: DataFrame) -> DataFrame:
    """Out-of-session lines per stock-day and gap, all files of a stock-day together.

    ``share`` is over all distinct lines of the stock-day.  ``files`` is the
    path-key map (``source_file, stock_id, trade_date``).
    """
    dated = files.where(F.col("trade_date").isNotNull()).select("source_file", "stock_id", "trade_date")
    facts = with_tick_facts(trade_ticks)
    per_file_gap = (
        facts.where(_oos(facts))
        .groupBy("source_file", gap_label("sec").alias("bucket"))
        .agg(F.count_distinct("line_no").alias("ticks"))
    )
    gaps = per_file_gap.join(dated, "source_file").groupBy("stock_id", "trade_date", "bucket").agg(
        F.sum("ticks").alias("ticks")
    )
    per_file_total = trade_ticks.groupBy("source_file").agg(F.count_distinct("line_no").alias("n"))
    totals = per_file_total.join(dated, "source_file").groupBy("stock_id", "trade_date").agg(F.sum("n").alias("all"))
    return gaps.join(totals, ["stock_id", "trade_date"]).select(
        "stock_id",
        "trade_date",
        "bucket",
        F.col("ticks").cast("long").alias("ticks"),
        (F.col("ticks") / F.col("all")).alias("share"),
    )


def invalid_time_texts(trade_ticks: DataFrame) -> DataFrame:
    """Raw time texts without an ``h:m:s`` run: distinct lines and files carrying each."""
    facts = with_tick_facts(trade_ticks)
    bad = facts.where(F.col("sec") < 0).select(*LINE_KEY, "time_text")
    lines = distinct_lines(bad, ["time_text"])
    return lines.groupBy("time_text").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    )
