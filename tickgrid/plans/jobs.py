"""Heatmap jobs that store their results: full builds, date reruns, resumable batches, daily passes.

Stored tables (see :mod:`tickgrid.plans.store`): ``prev_closes``, ``cells``,
``metadata`` (with the ``source_file`` it was built from), ``status`` and
``frames``, all partitioned by ``trade_date``.  A stock-day delivered in
several files is stored once, from the greatest file; a later build from a
smaller file never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.operators import frames as frame_ops
from tickgrid.operators import bars, forecast, heatmap, prefs
from tickgrid.operators.packing import fill_days
from tickgrid.operators.ticks import STOCK_DAY, tick_files, with_counted_flag
from tickgrid.plans.ingest import TickIngest
from tickgrid.plans.store import TableStore, complete_version, new_version, path_exists
from tickgrid.sources import closes, drop

CELL_COLUMNS = ["stock_id", "trade_date", "slot", "channel", "y", "x", "n", "pixel"]


def upsert_prev_closes(store: TableStore, raw_prev_closes: DataFrame) -> DataFrame:
    """Merge the cleaned feed into the stored close table; returns dropped-record counts by cause."""
    clean = prefs.clean_prev_closes(raw_prev_closes).checkpoint()
    store.replace("prev_closes", clean, clean.select(*STOCK_DAY), STOCK_DAY)
    drops = prefs.prev_close_drop_counts(raw_prev_closes)
    drops.write.mode("errorifexists").parquet(f"{store.root}/reports/prev_close_drops/{new_version()}")
    return drops


def stored_prefs(store: TableStore) -> DataFrame:
    p = store.read("prev_closes")
    if p is None:
        raise ValueError("no previous closes stored yet; upsert them before building")
    return p.select(*STOCK_DAY, "pref")


def repair_closes(spark: SparkSession, trade_ticks: DataFrame, raw_prev_closes: DataFrame, root: str) -> DataFrame:
    """Store the feed's closes, with gaps filled from the trades of the day before, for the next build to use.

    A one-row report of the check is written beside them.  Returns the closes of
    every traded stock-day with where they come from.
    """
    store = TableStore(spark, root)
    upsert_prev_closes(store, raw_prev_closes)
    files = with_counted_flag(tick_files(trade_ticks))
    repaired = bars.repaired_closes(trade_ticks, files, prefs.clean_prev_closes(raw_prev_closes)).checkpoint()
    filled = repaired.where("source = 'trades'").select(*STOCK_DAY, "pref", F.lit(None).cast("long").alias("rec_no"))
    store.replace("prev_closes", filled, filled.select(*STOCK_DAY), STOCK_DAY)
    bars.close_check(repaired).write.mode("errorifexists").parquet(f"{store.root}/reports/close_check/{new_version()}")
    return repaired


def store_minute_bars(
    spark: SparkSession, trade_ticks: DataFrame, closes_by_day: DataFrame, root: str, config: HeatmapConfig = DEFAULT
) -> DataFrame:
    """Store the minute bars of every stock-day in ``trade_ticks``, replacing only theirs; returns all stored bars."""
    store = TableStore(spark, root)
    fmap = heatmap.file_map(trade_ticks, closes_by_day, config).checkpoint()
    found = bars.minute_bars(trade_ticks, heatmap.built_files(fmap), config)
    store.replace("minute_bars", found, fmap.where("counted").select(*STOCK_DAY), STOCK_DAY)
    return store.read("minute_bars")


def build_files(
    spark: SparkSession,
    store: TableStore,
    trade_ticks: DataFrame,
    config: HeatmapConfig = DEFAULT,
    files: DataFrame | None = None,
    replace_dates: DataFrame | None = None,
) -> DataFrame:
    """Build the heatmaps of ``files`` (all files when None) against the stored closes.

    Without ``replace_dates``, a stock-day already stored from a greater file
    keeps its stored rows.  With ``replace_dates`` (a ``trade_date`` column),
    every stored stock-day of those dates is rebuilt from the current tables
    or removed.  Writes cells, metadata and status; returns the status rows
    of the files built.
    """
    config.validate()
    ticks = trade_ticks if files is None else trade_ticks.join(files.select("source_file"), "source_file", "left_semi")
    fmap = heatmap.file_map(ticks, stored_prefs(store), config).checkpoint()
    counters = heatmap.file_counters(ticks).checkpoint()
    return store_build(store, ticks, fmap, counters, heatmap.file_status(fmap, counters), config, replace_dates)


def store_build(
    store: TableStore,
    ticks: DataFrame,
    fmap: DataFrame,
    counters: DataFrame,
    status: DataFrame,
    config: HeatmapConfig = DEFAULT,
    replace_dates: DataFrame | None = None,
) -> DataFrame:
    """Store cells, metadata and ``status`` of the files in ``fmap``; returns their stored status rows.

    ``replace_dates`` works as in :func:`build_files`.
    """
    rebuilt = fmap.where("counted").select("source_file", *STOCK_DAY)
    meta_now = store.read("metadata")
    if replace_dates is not None:
        if meta_now is not None:
            gone = meta_now.join(replace_dates.select("trade_date").distinct(), "trade_date", "left_semi")
            rebuilt = rebuilt.unionByName(
                gone.select("source_file", *STOCK_DAY).join(rebuilt.select(*STOCK_DAY), STOCK_DAY, "left_anti")
            )
    elif meta_now is not None:
        held = meta_now.select(*STOCK_DAY, F.col("source_file").alias("_held"))
        rebuilt = rebuilt.join(held, STOCK_DAY, "left")
        rebuilt = rebuilt.where(F.col("_held").isNull() | (F.col("source_file") >= F.col("_held"))).drop("_held")
    rebuilt = rebuilt.checkpoint()
    targets = rebuilt.select(*STOCK_DAY)

    # Stock-days that keep their stored rows are left out of the file list, before any of their ticks is counted.
    cells = heatmap.cells_from_bins(heatmap.counted_tick_bins(ticks, fmap.join(targets, STOCK_DAY, "left_semi"), config), config)
    store.replace("cells", cells.select(*CELL_COLUMNS), targets, STOCK_DAY)

    meta = heatmap.heatmap_metadata(fmap, counters, config)
    built = heatmap.built_files(fmap).select("source_file", *STOCK_DAY)
    meta = meta.join(built, STOCK_DAY).join(targets, STOCK_DAY, "left_semi")
    store.replace("metadata", meta, targets, STOCK_DAY)

    store.replace("status", status, fmap.select("source_file", "trade_date"), ["source_file"])
    return store.read("status").join(fmap.select("source_file"), "source_file", "left_semi")


def build_heatmaps(
    spark: SparkSession,
    trade_ticks: DataFrame,
    raw_prev_closes: DataFrame,
    root: str,
    config: HeatmapConfig = DEFAULT,
) -> DataFrame:
    """Whole job: upsert closes, validate parameters, store cells, metadata and status.

    Returns the stored status rows; the run summary is written beside them.
    """
    config.validate()
    store = TableStore(spark, root)
    upsert_prev_closes(store, raw_prev_closes)
    status = build_files(spark, store, trade_ticks, config)
    heatmap.run_summary(status).write.mode("errorifexists").parquet(f"{store.root}/reports/run_summary/{new_version()}")
    return status


def build_from_drop(
    spark: SparkSession,
    files: DataFrame,
    root: str,
    close_file: str | None = "*/pref_archive.parquet",
    config: HeatmapConfig = DEFAULT,
) -> DataFrame:
    """Whole job straight from a raw file drop: ticks, closes, heatmaps and one status row per tick file.

    ``close_file`` names the previous-close files to use, with ``*`` for any text, and
    wins over discovery; None takes the file that discovery picks.  Close files in use
    are no tick files.  Ticks are ingested into ``root`` first, so a run that
    was stopped continues and files read before are not read again.  A stock-day is
    built from the greatest readable file that has a close above zero.  Returns the
    stored status rows; bad files get one and never stop the run.
    """
    config.validate()
    used = closes.matching_files(files, close_file) if close_file else closes.pref_discover(files).where("chosen").select("path")
    used = used.checkpoint()
    scanned = drop.tick_file_scan(files, used).checkpoint()
    ingest = TickIngest(spark, f"{root.rstrip('/')}/ingest")
    ingest.run(files, scanned)

    read = ingest.files().join(scanned.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    readable = F.col("reason").isNull()
    greatest = F.max(F.when(readable, F.col("source_file"))).over(Window.partitionBy(*STOCK_DAY))
    counted = readable & (F.col("source_file") == greatest)
    listed = read.select("source_file", *STOCK_DAY, F.coalesce(counted, F.lit(False)).alias("counted"), "reason")
    found = closes.load_pref_files(files, used).select(*STOCK_DAY, "pref").checkpoint()
    fmap = heatmap.map_files(listed, found, config).checkpoint()
    ticks = ingest.ticks().join(scanned.select(F.col("path").alias("source_file")), "source_file", "left_semi").select(
        "source_file", F.col("seq").alias("line_no"), "time_text", "price", "volume", "side", F.lit(None).cast("timestamp").alias("landed_at"))
    counters = heatmap.file_counters(ticks).checkpoint()
    status = heatmap.file_status(fmap.drop("reason"), counters).join(
        listed.where("reason = 'read_error'").select("source_file", F.lit(True).alias("_unread")), "source_file", "left")
    unread = F.coalesce("_unread", F.lit(False))
    status = status.withColumns({
        "status": F.when(unread, "error").otherwise(F.col("status")), "reason": F.when(unread, "read_error").otherwise(F.col("reason")),
        **{c: F.when(unread, 0).otherwise(F.col(c)).cast("long") for c in ("total_ticks", "out_of_session_count", "unknown_type_count")}}).drop("_unread")
    store = TableStore(spark, root)
    stored = store_build(store, ticks, fmap, counters, status, config)
    heatmap.run_summary(stored).write.mode("errorifexists").parquet(f"{store.root}/reports/run_summary/{new_version()}")
    return stored


def stored_heatmaps(spark: SparkSession, trade_ticks: DataFrame, raw_prev_closes: DataFrame, root: str) -> TableStore:
    """The heatmaps stored at ``root``, built first where no finished build is there.

    A build that was stopped is done again: its tables are replaced as a whole.
    """
    finished = f"{root.rstrip('/')}/reports/run_summary"
    if complete_version(spark, finished) is None:
        build_heatmaps(spark, trade_ticks, raw_prev_closes, root)
    return TableStore(spark, root)


def rerun_dates(
    spark: SparkSession,
    trade_ticks: DataFrame,
    raw_prev_closes: DataFrame | None,
    root: str,
    first: str,
    last: str,
    config: HeatmapConfig = DEFAULT,
) -> DataFrame:
    """Rebuild the stored heatmaps of trade dates in ``[first, last]`` from the current tables.

    Other dates are untouched; stock-days of those dates that are no longer
    built lose their stored rows.  Returns the stored cells of the range.
    """
    store = TableStore(spark, root)
    if raw_prev_closes is not None:
        upsert_prev_closes(store, raw_prev_closes)
    files = heatmap.file_map(trade_ticks, stored_prefs(store), config)
    in_range = (F.col("trade_date") >= F.lit(first).cast("date")) & (F.col("trade_date") <= F.lit(last).cast("date"))
    chosen = files.where(in_range).select("source_file", "trade_date")
    dates = spark.createDataFrame([], "trade_date date")
    stored_meta = store.read("metadata")
    if stored_meta is not None:
        dates = stored_meta.where(in_range).select("trade_date")
    dates = dates.unionByName(chosen.select("trade_date")).distinct()
    build_files(spark, store, trade_ticks, config, files=chosen, replace_dates=dates)
    return store.read("cells").where(in_range)


def batch_plan(trade_ticks: DataFrame, batch_files: int) -> DataFrame:
    """``source_file, batch``: files in byte order, ``batch_files`` per batch.

    Ranks come from a range-partitioned sort of the file list (binary string
    order is byte order) and ``zipWithIndex``, never from ticks.
    """
    files = trade_ticks.select("source_file").distinct().orderBy("source_file")
    ranked = files.rdd.zipWithIndex()
    return ranked.map(lambda t: (t[0][0], int(t[1] // batch_files))).toDF("source_file string, batch int")


# What a build reads of a tick.
TICK_COLUMNS = ["source_file", "line_no", "time_text", "price", "volume", "side", "landed_at"]


def batch_ticks(spark: SparkSession, trade_ticks: DataFrame, plan: DataFrame, root: str) -> str:
    """The folder below ``root`` that holds the ticks of each batch apart, written on first use."""
    found = complete_version(spark, root)
    if found is None:
        found = f"{root}/{new_version()}"
        trade_ticks.select(*TICK_COLUMNS).join(plan, "source_file").hint("rebalance", "batch").write.partitionBy("batch").parquet(found)
    return found


def resume_build(
    spark: SparkSession,
    trade_ticks: DataFrame,
    raw_prev_closes: DataFrame,
    root: str,
    batch_files: int = 500,
    config: HeatmapConfig = DEFAULT,
    max_batches: int | None = None,
) -> DataFrame:
    """Build in committed batches of files; a restart skips batches already committed.

    Ticks are first stored by batch, so that each batch reads its own alone.
    ``max_batches`` stops the run after that many new batches, as an
    interruption would.  Returns the stored status rows with their batch.
    """
    if batch_files < 1:
        raise ValueError("batch_files must be at least 1")
    store = TableStore(spark, root)
    done_path = f"{store.root}/_batches"
    if not store.exists("prev_closes"):
        upsert_prev_closes(store, raw_prev_closes)
    plan_path = complete_version(spark, f"{store.root}/_batch_plan")
    if plan_path is None:
        plan_path = f"{store.root}/_batch_plan/{new_version()}"
        batch_plan(trade_ticks, batch_files).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    done = set()
    if path_exists(spark, done_path):
        done = {r["batch"] for r in spark.read.parquet(done_path).select("batch").distinct().collect()}
    batches = sorted(r["batch"] for r in plan.select("batch").distinct().collect())
    ticks = batch_ticks(spark, trade_ticks, plan, f"{store.root}/_batch_ticks")
    schema = trade_ticks.select(*TICK_COLUMNS).schema
    ran = 0
    for b in batches:
        if b in done:
            continue
        if max_batches is not None and ran >= max_batches:
            break
        build_files(spark, store, spark.read.schema(schema).parquet(f"{ticks}/batch={b}"), config)
        spark.createDataFrame([(b,)], "batch int").write.mode("append").parquet(done_path)
        ran += 1
    status = store.read("status")
    return status.join(plan, "source_file").select(
        "source_file", "batch", *[c for c in heatmap.STATUS_COLUMNS if c != "source_file"]
    )


def daily_incremental(
    spark: SparkSession,
    trade_ticks: DataFrame,
    raw_prev_closes: DataFrame,
    root: str,
    config: HeatmapConfig = DEFAULT,
    days_per_pass: int = 50,
) -> DataFrame:
    """Build trade dates in ascending order, each replacing what is stored for it.

    A pass rebuilds its dates from the current ticks and closes, also to nothing.
    A nightly run has one new date; when many are due, ``days_per_pass`` of them
    share a pass and with it the fixed cost of its jobs.  Returns per date: files,
    ok files, cells, counted ticks.
    """
    config.validate()
    store = TableStore(spark, root)
    upsert_prev_closes(store, raw_prev_closes)
    files = tick_files(trade_ticks).select("source_file", "trade_date").where(F.col("trade_date").isNotNull()).checkpoint()
    dates = [r["trade_date"] for r in files.select("trade_date").distinct().orderBy("trade_date").collect()]
    for at in range(0, len(dates), days_per_pass):
        due = files.where(F.col("trade_date").isin(dates[at : at + days_per_pass]))
        build_files(spark, store, trade_ticks, config, files=due, replace_dates=due)
    status, cells = store.read("status"), store.read("cells")
    if status is None or cells is None:
        return spark.createDataFrame([], "trade_date date, files long, ok_files long, cells long, counted_ticks long")
    per_status = (status.join(files.select("source_file"), "source_file", "left_semi").groupBy("trade_date")
                  .agg(F.count("*").alias("files"), F.count_if(F.col("status") == "ok").alias("ok_files")))
    per_cells = cells.groupBy("trade_date").agg(F.count("*").alias("cells"), F.sum("n").alias("counted_ticks"))
    return per_status.join(per_cells, "trade_date", "left").fillna(0, ["cells", "counted_ticks"])


def export_frames(spark: SparkSession, root: str, config: HeatmapConfig = DEFAULT, stock_days: DataFrame | None = None) -> DataFrame:
    """Write dense frames of stored heatmaps (all, or ``stock_days``) after checking their shape.

    Every stock-day must have ``t_slots`` frames of ``channels*H*W`` values;
    a violation raises before anything is written.  Frames of other
    stock-days of the same dates are kept.  Returns the stored frames.
    """
    store = TableStore(spark, root)
    meta = store.read("metadata")
    cells = store.read("cells")
    if meta is None or cells is None:
        raise ValueError("no stored heatmaps to export")
    if stock_days is not None:
        meta = meta.join(stock_days.select(*STOCK_DAY), STOCK_DAY, "left_semi")
    # Stock-days are checked and dealt out by date packed, and filled as they are written.
    days = frame_ops.heatmap_frames(cells, meta, config, packed=True).checkpoint()
    check = days.groupBy(*STOCK_DAY).agg(F.sum("steps").alias("k"), F.min("packed.size").alias("lo"), F.max("packed.size").alias("hi"))
    size = config.t_slots * config.frame_size
    bad = check.where((F.col("k") != config.t_slots) | (F.col("lo") != size) | (F.col("hi") != size)).limit(1).count()
    if bad:
        raise ValueError("frames failed the shape check; nothing was written")
    # Stored arrays are read as arrays that may hold nulls, so they are declared as such.
    filled = fill_days(days.hint("rebalance", "trade_date"), {"pixels": lambda f: f}).withColumn("pixels", F.col("pixels").cast("array<float>"))
    store.replace("frames", filled, meta.select(*STOCK_DAY), STOCK_DAY, by_date=True)
    return store.read("frames")


def forecast_frames(spark: SparkSession, cells: DataFrame, built: DataFrame, root: str, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Forecast the next frames of the later trading days of ``built`` with weights learned from the earlier ones.

    Weights already stored at ``root`` are used as they are.  The losses of the
    forecasts and of two simple baselines are written beside them.  Forecasts are stored as
    one row per cell, which holds for every slot up to the next cell of its position.
    Returns them with one row per slot.
    """
    root = root.rstrip("/")
    dates = forecast.learning_dates(built).checkpoint()
    later = dates.where("not learning")
    learned = complete_version(spark, f"{root}/frame_weights")
    if learned is None:
        learned = f"{root}/frame_weights/{new_version()}"
        known = forecast.known_positions(cells.join(dates.where("learning"), "trade_date", "left_semi"), config)
        forecast.learn_weights(known).write.parquet(learned)
    weights = spark.read.parquet(learned)
    path = f"{root}/frame_forecasts/{new_version()}"
    runs = forecast.position_runs(cells.join(later, "trade_date", "left_semi"), config)
    runs.write.parquet(path)
    stored = spark.read.schema(runs.schema).parquet(path)
    forecast.forecast_losses(stored, built.join(later, "trade_date", "left_semi"), weights, config).write.parquet(
        f"{root}/reports/forecast_losses/{new_version()}")
    return forecast.forecast_frames(forecast.known_in_runs(stored, config), weights)


def write_audit_reports(spark: SparkSession, trade_ticks: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Out-of-session audit: minute CSV (``minute,count``), gap shares and top minutes; returns totals."""
    from tickgrid.operators import audit

    minutes = audit.out_of_session_minutes(spark, trade_ticks)
    minutes.select("minute", "count").coalesce(1).orderBy("minute").write.mode("errorifexists").option(
        "header", True
    ).csv(f"{out}/minutes_csv")
    audit.out_of_session_buckets(spark, trade_ticks).coalesce(1).write.mode("errorifexists").parquet(f"{out}/buckets")
    audit.out_of_session_top_minutes(minutes, k).coalesce(1).write.mode("errorifexists").parquet(f"{out}/top_minutes")
    return audit.out_of_session_totals(trade_ticks)


def write_frequency_reports(spark: SparkSession, trade_ticks: DataFrame, out: str) -> DataFrame:
    """Trade-frequency reports: per-file profile as CSV with a header and the spread across files."""
    from tickgrid.operators import frequency

    files = tick_files(trade_ticks)
    profile = frequency.trade_frequency_profile(frequency.trades_per_minute(trade_ticks), files).checkpoint()
    profile.orderBy("source_file").write.mode("errorifexists").option("header", True).csv(f"{out}/profile_csv")
    frequency.trade_frequency_quantiles(profile).coalesce(1).write.mode("errorifexists").parquet(f"{out}/quantiles")
    return frequency.trade_frequency_summary(profile, files)
