"""Previous closes: cleaning the feed, corrections and the pref each stock-day is built with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.functions import normalize_stock_id, parse_feed_date, parse_number, strip_ws
from tickgrid.operators.ticks import STOCK_DAY


def normalized_prev_closes(prev_closes: DataFrame) -> DataFrame:
    """Every feed record with normalised keys and parsed value, plus the reason it would be dropped."""
    df = prev_closes.select(
        "rec_no",
        normalize_stock_id("stock_id").alias("stock_id"),
        parse_feed_date("trade_date").alias("trade_date"),
        parse_number("prev_close").alias("pref"),
        strip_ws("trade_date").alias("_date_text"),
    )
    drop_reason = (
        F.when(F.col("stock_id").isNull() | (F.col("stock_id") == ""), F.lit("empty_stock_id"))
        .when(F.col("_date_text").isNull() | (F.col("_date_text") == ""), F.lit("empty_date"))
        .when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(F.col("pref").isNull(), F.lit("bad_value"))
    )
    return df.withColumn("drop_reason", drop_reason).drop("_date_text")


def clean_prev_closes(prev_closes: DataFrame) -> DataFrame:
    """One pref per ``(stock_id, trade_date)``: the kept record with the greatest ``rec_no``.

    ``max(struct(rec_no, pref))`` is a plain aggregate, so it combines map-side
    before the shuffle.  Zero and negative values are kept.
    """
    kept = normalized_prev_closes(prev_closes).where(F.col("drop_reason").isNull())
    last = kept.groupBy(*STOCK_DAY).agg(F.max(F.struct("rec_no", "pref")).alias("r"))
    return last.select(*STOCK_DAY, F.col("r.pref").alias("pref"), F.col("r.rec_no").alias("rec_no"))


def prev_close_drop_counts(prev_closes: DataFrame) -> DataFrame:
    """How many feed records were dropped, by cause."""
    return (
        normalized_prev_closes(prev_closes)
        .where(F.col("drop_reason").isNotNull())
        .groupBy("drop_reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def pref_corrections(prev_closes: DataFrame) -> DataFrame:
    """Keys the feed sent more than once (after dropping), with the first and the winning value."""
    norm = normalized_prev_closes(prev_closes)
    keyed = norm.where(F.col("stock_id").isNotNull() & (F.col("stock_id") != "") & F.col("trade_date").isNotNull())
    good = F.col("pref").isNotNull()
    agg = keyed.groupBy(*STOCK_DAY).agg(
        F.count(F.when(good, 1)).alias("records"),
        F.count(F.lit(1)).alias("raw_records"),
        F.min(F.when(good, F.struct("rec_no", "pref"))).alias("first"),
        F.max(F.when(good, F.struct("rec_no", "pref"))).alias("last"),
    )
    return agg.where(F.col("records") >= 2).select(
        *STOCK_DAY,
        "records",
        "raw_records",
        F.col("first.pref").alias("first_value"),
        F.col("last.pref").alias("final_value"),
        (F.col("first.pref") != F.col("last.pref")).alias("changed"),
    )


def first_positive_prices(trade_ticks: DataFrame) -> DataFrame:
    """Per file, the price of the smallest ``line_no`` with a price above 0 (not NaN).

    ``min_by`` keeps fixed-width buffers, so each map task sends at most one
    row per file; copies share line and price and need no removal here.
    """
    p = F.col("price")
    pos = trade_ticks.where(p.isNotNull() & (p > 0) & ~F.isnan(p))
    return pos.groupBy("source_file").agg(F.min_by("price", "line_no").alias("first_price"))


def resolve_prefs(files: DataFrame, prefs: DataFrame, first_prices: DataFrame | None, allow_fallback: bool) -> DataFrame:
    """Attach the pref every dated file is built with.

    ``files`` carries ``source_file``, ``stock_id``, ``trade_date`` and
    ``counted``.  The pref is the cleaned feed value of the same stock-day (no
    date shift).  With ``allow_fallback`` a stock-day without a record uses the
    first positive price of its counted file; a recorded value of zero or below
    is kept and never replaced.
    """
    dated = files.where(F.col("trade_date").isNotNull())
    out = dated.join(prefs.select(*STOCK_DAY, F.col("pref").alias("_feed")), STOCK_DAY, "left")
    if allow_fallback and first_prices is not None:
        fb = (
            dated.where("counted")
            .join(first_prices, "source_file")
            .select(*STOCK_DAY, F.col("first_price").alias("_fallback"))
        )
        out = out.join(fb, STOCK_DAY, "left")
        used = F.col("_feed").isNull() & F.col("_fallback").isNotNull()
        out = out.withColumn("pref", F.coalesce("_feed", "_fallback")).withColumn("used_fallback", used)
        return out.drop("_feed", "_fallback")
    return out.withColumn("pref", F.col("_feed")).withColumn("used_fallback", F.lit(False)).drop("_feed")
