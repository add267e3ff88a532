"""Stored-table jobs: stored results equal the direct queries, reruns and resumes are exact."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tickgrid.operators.ticks import STOCK_DAY
from tickgrid.plans import jobs, queries
from tickgrid.plans.store import TableStore

META_COLUMNS = ["stock_id", "trade_date", "pref", "r_max", "board_type", "total_ticks", "out_of_session_count", "unknown_type_count"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _root():
    return tempfile.mkdtemp(prefix="tickgrid-job-")


def test_build_stores_the_query_results(spark, sf0001):
    t = queries.TickTables(spark, sf0001)
    root = _root()
    status = jobs.build_heatmaps(spark, t.ticks, t.raw_prev_closes, root)
    store = TableStore(spark, root)
    assert _rows(store.read("cells"), jobs.CELL_COLUMNS) == _rows(t.cells(), jobs.CELL_COLUMNS)
    assert _rows(store.read("metadata"), META_COLUMNS) == _rows(t.metadata(), META_COLUMNS)
    cols = ["source_file", "status", "reason", "total_ticks", "out_of_session_count", "unknown_type_count"]
    assert _rows(status, cols) == _rows(t.status(), cols)


def test_resume_after_stop_equals_one_run(spark, sf0001):
    t = queries.TickTables(spark, sf0001)
    full, parts = _root(), _root()
    jobs.resume_build(spark, t.ticks, t.raw_prev_closes, full, batch_files=40)
    for _ in range(10):
        jobs.resume_build(spark, t.ticks, t.raw_prev_closes, parts, batch_files=40, max_batches=1)
    a, b = TableStore(spark, full), TableStore(spark, parts)
    assert _rows(a.read("cells"), jobs.CELL_COLUMNS) == _rows(b.read("cells"), jobs.CELL_COLUMNS)
    assert _rows(b.read("cells"), jobs.CELL_COLUMNS) == _rows(t.cells(), jobs.CELL_COLUMNS)
    # Running again after completion changes nothing.
    jobs.resume_build(spark, t.ticks, t.raw_prev_closes, parts, batch_files=40)
    assert _rows(b.read("cells"), jobs.CELL_COLUMNS) == _rows(t.cells(), jobs.CELL_COLUMNS)


def test_rerun_replaces_only_the_chosen_dates(spark, sf0001):
    t = queries.TickTables(spark, sf0001)
    root = _root()
    jobs.build_heatmaps(spark, t.ticks, t.raw_prev_closes, root)
    store = TableStore(spark, root)
    before = store.read("cells")
    outside = before.where(~F.col("trade_date").between("2024-03-01", "2024-03-08"))
    outside_rows = _rows(outside, jobs.CELL_COLUMNS)
    # Drop one stock-day's ticks from the range: it must vanish from the store.
    gone = t.cells().where(F.col("trade_date").between("2024-03-01", "2024-03-08")).select(*STOCK_DAY).limit(1).collect()
    ticks = t.ticks
    if gone:
        files = t.files.where((F.col("stock_id") == gone[0][0]) & (F.col("trade_date") == gone[0][1])).select("source_file")
        ticks = ticks.join(files, "source_file", "left_anti")
    jobs.rerun_dates(spark, ticks, None, root, "2024-03-01", "2024-03-08")
    after = store.read("cells")
    assert _rows(after.where(~F.col("trade_date").between("2024-03-01", "2024-03-08")), jobs.CELL_COLUMNS) == outside_rows
    expected = queries.heatmap.heatmap_cells(ticks, t.prefs).where(F.col("trade_date").between("2024-03-01", "2024-03-08"))
    got = after.where(F.col("trade_date").between("2024-03-01", "2024-03-08"))
    assert _rows(got, jobs.CELL_COLUMNS) == _rows(expected, jobs.CELL_COLUMNS)
    if gone:
        assert got.where((F.col("stock_id") == gone[0][0]) & (F.col("trade_date") == gone[0][1])).count() == 0


def test_daily_passes_equal_one_build(spark, sf0001):
    t = queries.TickTables(spark, sf0001)
    week = t.files.where(F.col("trade_date").between("2024-03-01", "2024-03-08")).select("source_file")
    ticks = t.ticks.join(week, "source_file")
    root = _root()
    summary = jobs.daily_incremental(spark, ticks, t.raw_prev_closes, root)
    cells = jobs.TableStore(spark, root).read("cells")
    expected = queries.heatmap.heatmap_cells(ticks, t.prefs)
    assert _rows(cells, jobs.CELL_COLUMNS) == _rows(expected, jobs.CELL_COLUMNS)
    per_day = {r["trade_date"]: (r["cells"], r["counted_ticks"]) for r in summary.collect()}
    exp = expected.groupBy("trade_date").agg(F.count(F.lit(1)).alias("c"), F.sum("n").alias("k")).collect()
    for r in exp:
        assert per_day[r["trade_date"]] == (r["c"], r["k"])
    files = t.files.join(week, "source_file").where(F.col("trade_date").isNotNull())
    assert sorted(per_day) == sorted(r[0] for r in files.select("trade_date").distinct().collect())
    # A second run replaces each date with the same rows.
    jobs.daily_incremental(spark, ticks, t.raw_prev_closes, root)
    assert _rows(jobs.TableStore(spark, root).read("cells"), jobs.CELL_COLUMNS) == _rows(expected, jobs.CELL_COLUMNS)
    # Ticks that are gone take their heatmaps with them, although the date has no cells left.
    jobs.daily_incremental(spark, ticks.withColumn("price", F.lit(None).cast("double")), t.raw_prev_closes, root)
    assert jobs.TableStore(spark, root).read("cells").isEmpty()


def test_a_batch_reads_only_its_own_ticks(spark, sf0001):
    t = queries.TickTables(spark, sf0001)
    plan = jobs.batch_plan(t.ticks, 40).checkpoint()
    folder = jobs.batch_ticks(spark, t.ticks, plan, _root())
    files = {r[0] for r in spark.read.parquet(f"{folder}/batch=1").select("source_file").distinct().collect()}
    assert files == {r[0] for r in plan.where("batch = 1").select("source_file").collect()}
    assert spark.read.parquet(folder).count() == t.ticks.count()


def test_exported_frames_are_not_shuffled_filled(spark, sf0001):
    t = queries.TickTables(spark, sf0001)
    root = _root()
    jobs.build_heatmaps(spark, t.ticks, t.raw_prev_closes, root)
    stored = jobs.export_frames(spark, root)
    assert stored.count() == 239 * t.built().count()
    some = t.built().limit(1).select(*STOCK_DAY).checkpoint()
    again = jobs.export_frames(spark, root, stock_days=some)
    assert again.count() == stored.count()
    assert again.selectExpr("sum(aggregate(pixels, 0D, (a, v) -> a + v))").first()[0] > 0


def test_stock_days_that_keep_their_rows_are_not_counted_again(spark, monkeypatch):
    # Made-up trades of one stock-day, delivered in a greater file first.
    def ticks(path):
        return spark.createDataFrame([(path, 1, "09:31:00", 10.0, 100.0, "B")], "source_file string, line_no bigint, time_text string, price double, volume double, side string").selectExpr(
            "*", "CAST('2024-01-02 10:00:00' AS timestamp_ntz) AS landed_at")

    closes = spark.createDataFrame([(1, "600000", "2024-01-02", "10")], "rec_no bigint, stock_id string, trade_date string, prev_close string")
    files, bins = [], jobs.heatmap.counted_tick_bins
    monkeypatch.setattr(jobs.heatmap, "counted_tick_bins", lambda t, fmap, config: files.append(fmap.count()) or bins(t, fmap, config))
    root = tempfile.mkdtemp(prefix="tickgrid-job-")
    for path in ("/t/b/20240102/600000.csv", "/t/a/20240102/600000.csv"):
        jobs.build_heatmaps(spark, ticks(path), closes, root)
    assert files == [1, 0]
    assert TableStore(spark, root).read("cells").count() == 1
