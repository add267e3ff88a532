"""Trade-frequency profile: trades per minute, per file and across files.

No session, price or side filter applies anywhere here.  Per-file percentile
buffers are bounded by the minutes of one file; quantiles across files use a
sort-based, spillable rank computation instead of an in-memory buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.functions import board_type, minute_of_day

PROFILE_QS = (0.5, 0.75, 0.9, 0.95, 0.99, 0.999)
PROFILE_NAMES = ("p50", "p75", "p90", "p95", "p99", "p999")
SPREAD_QS = (0.5, 0.75, 0.9, 0.95, 0.99)
SPREAD_NAMES = ("q50", "q75", "q90", "q95", "q99")
SPREAD_METRICS = ("mean", "p95", "p99", "p999")


def trades_per_minute(trade_ticks: DataFrame) -> DataFrame:
    """Distinct lines per file and minute of day; minutes without trades are absent."""
    m = trade_ticks.select("source_file", "line_no", minute_of_day("time_text").alias("minute"))
    m = m.where(F.col("minute").isNotNull())
    return m.groupBy("source_file", "minute").agg(F.count_distinct("line_no").alias("trades"))


def _profile(per_minute: DataFrame, files: DataFrame, percentiles: F.Column) -> DataFrame:
    dated = files.where(F.col("trade_date").isNotNull()).select("source_file", "stock_id", "trade_date")
    stats = per_minute.join(dated, "source_file").groupBy("source_file", "stock_id", "trade_date").agg(
        F.sum("trades").cast("long").alias("total_trades"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.avg("trades").alias("mean"),
        F.stddev_samp("trades").alias("std"),
        F.min("trades").cast("long").alias("min"),
        F.max("trades").cast("long").alias("max"),
        percentiles.alias("q"),
    )
    std = F.when(F.col("active_minutes") > 1, F.col("std"))
    cols = [F.col("q")[i].cast("double").alias(n) for i, n in enumerate(PROFILE_NAMES)]
    return stats.select(
        "source_file", "stock_id", "trade_date", "total_trades", "active_minutes", "mean",
        std.alias("std"), "min", "max", *cols,
    )


def trade_frequency_profile(per_minute: DataFrame, files: DataFrame) -> DataFrame:
    """Per dated file: totals, mean, sample std, min, max and exact interpolated percentiles."""
    return _profile(per_minute, files, F.percentile(F.col("trades"), list(PROFILE_QS)))


def trade_frequency_profile_approx(per_minute: DataFrame, files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`trade_frequency_profile` with observed-value percentiles of rank error <= n/accuracy."""
    return _profile(per_minute, files, F.percentile_approx(F.col("trades"), list(PROFILE_QS), accuracy))


def trade_frequency_summary(profile: DataFrame, all_files: DataFrame) -> DataFrame:
    """One row: good and failed file counts and unweighted statistics of the per-file profiles."""
    good = profile.agg(
        F.count(F.lit(1)).alias("good_files"),
        F.avg("mean").alias("mean_of_means"),
        F.stddev_samp("mean").alias("std_of_means"),
        F.min("mean").alias("min_of_means"),
        F.max("mean").alias("max_of_means"),
        F.avg("p95").alias("mean_p95"),
        F.avg("p99").alias("mean_p99"),
        F.avg("p999").alias("mean_p999"),
    )
    failed = all_files.select("source_file").distinct().join(profile.select("source_file"), "source_file", "left_anti")
    failed = failed.agg(F.count(F.lit(1)).alias("failed_files"))
    out = good.crossJoin(failed)
    std = F.when(F.col("good_files") > 1, F.col("std_of_means"))
    return out.select(
        "good_files", "failed_files", "mean_of_means", std.alias("std_of_means"), "min_of_means",
        "max_of_means", "mean_p95", "mean_p99", "mean_p999",
    )


# Ranges that the values of a group are cut into for exact ranks.
RANGES = 256


def _long_metrics(profile: DataFrame) -> DataFrame:
    return profile.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in SPREAD_METRICS])
        ).alias("kv")
    ).select("kv.metric", "kv.value").where(F.col("value").isNotNull())


def exact_quantiles(values: DataFrame, group: str, value: str, qs: tuple[float, ...], names: tuple[str, ...]) -> DataFrame:
    """Exact quantiles with linear interpolation at rank ``q*(n-1)``, per group.

    Values are first collapsed to ``(group, value, count)`` and cut into ranges of
    about equal size.  Counts of whole ranges and a running count within each
    give every distinct value its ranks, and each quantile reads the values at the
    two ranks around its position.  So no group passes through one task.
    """
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    cuts = values.groupBy(group).agg(F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)]).alias("cuts"))
    counted = counted.join(F.broadcast(cuts), group).withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col(value)))).drop("cuts")
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.groupBy(group, "range").agg(F.sum("c").alias("s")).select(group, "range", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("base"))
    w = Window.partitionBy(group, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("in_range", F.sum("c").over(w)).join(sums, [group, "range"])
    ranked = ranked.withColumn("hi", F.col("base") + F.col("in_range") - 1).withColumn("lo", F.col("hi") - F.col("c") + 1)
    n = ranked.groupBy(group).agg(F.sum("c").alias("n"))
    pos = n.select(
        group,
        F.explode(F.array(*[F.struct(F.lit(i).alias("qi"), (F.lit(q) * (F.col("n") - 1)).alias("pos")) for i, q in enumerate(qs)])).alias("p"),
    ).select(group, "p.qi", "p.pos", F.floor("p.pos").cast("long").alias("r0"), F.ceil("p.pos").cast("long").alias("r1"))
    r = ranked.select(F.col(group).alias("_g"), F.col(value).alias("_v"), "lo", "hi")
    v0 = pos.join(r, (pos[group] == r["_g"]) & (pos["r0"] >= r["lo"]) & (pos["r0"] <= r["hi"])).select(
        group, "qi", "pos", "r0", F.col("_v").alias("v0")
    )
    r1 = r.select(F.col("_g").alias("_g1"), F.col("_v").alias("v1"), F.col("lo").alias("lo1"), F.col("hi").alias("hi1"))
    p1 = pos.select(F.col(group).alias("_gp"), F.col("qi").alias("qi1"), "r1")
    v1 = p1.join(r1, (p1["_gp"] == r1["_g1"]) & (p1["r1"] >= r1["lo1"]) & (p1["r1"] <= r1["hi1"])).select(
        "_gp", "qi1", "v1"
    )
    both = v0.join(v1, (v0[group] == v1["_gp"]) & (v0["qi"] == v1["qi1"])).select(
        group, "qi", (F.col("v0") + (F.col("pos") - F.col("r0")) * (F.col("v1") - F.col("v0"))).alias("q")
    )
    return both.groupBy(group).agg(*[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(nm) for i, nm in enumerate(names)])


def _with_all_metrics(spark_df: DataFrame, quantiles: DataFrame) -> DataFrame:
    metrics = spark_df.sparkSession.createDataFrame([(m, i) for i, m in enumerate(SPREAD_METRICS)], "metric string, ord int")
    out = metrics.join(quantiles, "metric", "left").orderBy("ord")
    return out.select("metric", *[F.col(n).cast("double").alias(n) for n in SPREAD_NAMES])


def trade_frequency_quantiles(profile: DataFrame) -> DataFrame:
    """Four rows (mean, p95, p99, p999): exact q50-q99 of each per-file statistic across files."""
    q = exact_quantiles(_long_metrics(profile), "metric", "value", SPREAD_QS, SPREAD_NAMES)
    return _with_all_metrics(profile, q)


def trade_frequency_quantiles_approx(profile: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`trade_frequency_quantiles` with approximate (observed-value) quantiles."""
    long = _long_metrics(profile)
    q = long.groupBy("metric").agg(F.percentile_approx("value", list(SPREAD_QS), accuracy).alias("q"))
    q = q.select("metric", *[F.col("q")[i].alias(n) for i, n in enumerate(SPREAD_NAMES)])
    return _with_all_metrics(profile, q)


def trade_frequency_by_board(profile: DataFrame) -> DataFrame:
    """Per board: files, distinct stocks, total trades, mean of per-file means, busiest minute."""
    return profile.groupBy(board_type("stock_id").alias("board")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("stock_id").alias("stocks"),
        F.sum("total_trades").cast("long").alias("total_trades"),
        F.avg("mean").alias("mean_of_means"),
        F.max("max").cast("long").alias("max_minute"),
    )
