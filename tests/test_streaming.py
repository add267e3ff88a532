"""Landing streams: after everything has arrived, streamed results equal the batch queries.

The test lands the tick table as several files in arrival (``landed_at``)
order and restarts the stream from its checkpoint half-way.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tickgrid.operators import audit, prefs, reports
from tickgrid.operators.ticks import STOCK_DAY
from tickgrid.plans import queries
from tickgrid.sources import tables
from tickgrid.streaming.landing import TickStream, landing_source


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _land(spark, folder, parts=4):
    """Split the tick table into ``parts`` files ordered by landing time."""
    ticks = tables.trade_ticks(spark, folder)
    staged = tempfile.mkdtemp(prefix="tickgrid-land-")
    ticks.repartitionByRange(parts, "landed_at").sortWithinPartitions("landed_at").write.mode("overwrite").parquet(
        staged + "/all"
    )
    files = sorted(f for f in os.listdir(staged + "/all") if f.endswith(".parquet"))
    return staged, files, ticks.schema


def test_stream_restart_equals_batch(spark, sf0001):
    staged, files, schema = _land(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="tickgrid-landing-")
    root = tempfile.mkdtemp(prefix="tickgrid-stream-")
    p = prefs.clean_prev_closes(tables.prev_closes(spark, sf0001))
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        shutil.copy(os.path.join(staged, "all", f), os.path.join(landing, f"{i:04d}.parquet"))
    stream = TickStream(spark, root, p)
    stream.run(landing_source(spark, landing, schema), root + "/_checkpoint")
    for i, f in enumerate(files[half:], start=half):
        shutil.copy(os.path.join(staged, "all", f), os.path.join(landing, f"{i:04d}.parquet"))
    # A new stream object, as after a restart: only the checkpoint and the stored tables carry over.
    stream = TickStream(spark, root, p)
    stream.run(landing_source(spark, landing, schema), root + "/_checkpoint")

    t = queries.TickTables(spark, sf0001)
    cell_cols = ["stock_id", "trade_date", "slot", "channel", "y", "x", "n", "pixel"]
    assert _rows(stream.cells(), cell_cols) == _rows(t.cells(), cell_cols)
    qcols = ["stock_id", "trade_date", "total_ticks", "out_of_session_count", "bad_value_count",
             "unknown_type_count", "counted_ticks"]
    assert _rows(stream.quality(), qcols) == _rows(t.quality(), qcols)
    mcols = ["minute", "label", "count"]
    assert _rows(stream.oos_minutes(), mcols) == _rows(audit.out_of_session_minutes(spark, t.ticks), mcols)
    sc = stream.slot_counts()
    per_slot = sc.groupBy(*STOCK_DAY, "slot", "channel").agg((F.sum("on_time") + F.sum("late")).alias("n"))
    expect = t.cells().groupBy(*STOCK_DAY, "slot", "channel").agg(F.sum("n").alias("n"))
    assert _rows(per_slot, [*STOCK_DAY, "slot", "channel", "n"]) == _rows(expect, [*STOCK_DAY, "slot", "channel", "n"])


def test_stop_before_the_results_and_a_batch_of_copies(spark, sf0001):
    t = queries.TickTables(spark, sf0001)
    stream = TickStream(spark, tempfile.mkdtemp(prefix="tickgrid-stream-"), t.prefs, results=("cells", "slot_counts"))
    early = t.ticks.where("landed_at < '2024-03-15'")
    refresh = stream._refresh

    def stopped(*_):
        raise InterruptedError

    stream._refresh = stopped
    with pytest.raises(InterruptedError):
        stream.process(early, 0)  # the lines are stored, the results aren't
    stream._refresh = refresh
    stream.process(early, 0)
    stream.process(early, 1)  # copies only
    stream.process(t.ticks, 2)
    stream.process(t.ticks, 2)  # replayed after it had finished
    cell_cols = ["stock_id", "trade_date", "slot", "channel", "y", "x", "n", "pixel"]
    assert _rows(stream.cells(), cell_cols) == _rows(t.cells(), cell_cols)
    # Every minute that closed before the last landing was emitted once, with ticks that came in time.
    emitted = stream.closed_minutes()
    assert emitted.count() == emitted.select(*STOCK_DAY, "slot", "channel").distinct().count() > 0


def test_slot_counts_split_on_time_and_late(spark):
    # Made-up ticks: one landed 5 minutes after its minute, one 12 minutes after, one in the next day.
    rows = [
        ("600000", "2024-01-02", 1, 0, 34200, "2024-01-02 09:35:00"),
        ("600000", "2024-01-02", 1, 0, 34210, "2024-01-02 09:42:00"),
        ("600000", "2024-01-02", 2, 1, 34260, "2024-01-03 08:00:00"),
    ]
    df = spark.createDataFrame(rows, "stock_id string, trade_date string, slot int, channel int, sec int, landed_at string")
    df = df.withColumn("trade_date", F.col("trade_date").cast("date")).withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz")
    )
    from tickgrid.streaming.landing import slot_counts

    got = {(r["slot"], r["channel"]): (r["on_time"], r["late"]) for r in slot_counts(df).collect()}
    assert got == {(1, 0): (1, 1), (2, 1): (0, 1)}


def test_keys_are_read_once_per_file(spark):
    # Made-up lines: two of one file, one of them landed twice, and one of a file without a date.
    rows = [("/t/20240102/600000.csv", 1, "09:31:00"), ("/t/20240102/600000.csv", 1, "09:30:00"), ("/t/20240102/600000.csv", 2, "09:32:00"), ("/t/x/600001.csv", 1, "09:33:00")]
    batch = spark.createDataFrame(rows, "source_file string, line_no bigint, at string").selectExpr(
        "source_file", "line_no", "'09:30:00' AS time_text", "10D AS price", "100D AS volume", "'B' AS side", "CAST('2024-01-02 ' || at AS timestamp_ntz) AS landed_at")
    lines = TickStream(spark, tempfile.mkdtemp(prefix="tickgrid-stream-"), None)._new_lines(batch, 0)
    plan = lines._jdf.queryExecution().executedPlan().toString().lower()
    assert "regexp" not in plan and "aggregate" in plan  # lines go to the ledger without being stored before
    assert {(r["stock_id"], str(r["trade_date"]), r["line_no"], r["landed_at"].minute) for r in lines.collect()} == {
        ("600000", "2024-01-02", 1, 30), ("600000", "2024-01-02", 2, 32), ("600001", "None", 1, 33)}


def _made_up_ticks(spark, *files):
    """Two invented trades of each of ``files``, landed one after the other."""
    rows = [(f, n, "09:31:00", 10.0, 100.0, "B", f"2024-01-02 09:{31 + i}:00") for i, f in enumerate(files) for n in (1, 2)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, time_text string, price double, volume double, side string, at string")
    return df.selectExpr("*", "CAST(at AS timestamp_ntz) AS landed_at", "7 AS tran_id").drop("at")


def test_only_touched_stock_days_are_counted_again(spark, monkeypatch):
    from tickgrid.streaming import landing

    counted, count = [], landing.heatmap.tick_quality_counts
    monkeypatch.setattr(landing.heatmap, "tick_quality_counts", lambda lines: counted.append(lines.count()) or count(lines))
    stream = TickStream(spark, tempfile.mkdtemp(prefix="tickgrid-stream-"), None, results=("quality",))
    stream.process(_made_up_ticks(spark, "/t/20240102/600000.csv", "/t/20240102/600001.csv"), 0)
    stream.process(_made_up_ticks(spark, "/t/20240102/600002.csv"), 1)
    stream.process(_made_up_ticks(spark, "/t/20240102/late/600001.csv"), 2)  # a greater file, which counts from now on
    assert counted == [4, 2, 4]
    assert _rows(stream.quality(), ["stock_id", "total_ticks"]) == [("600000", 2), ("600001", 2), ("600002", 2)]


def test_replayed_table_lands_what_the_stream_reads(spark):
    from tickgrid.streaming.landing import replayed

    folder = tempfile.mkdtemp(prefix="tickgrid-landing-") + "/ticks"
    ticks = _made_up_ticks(spark, *(f"/t/20240102/60000{i}.csv" for i in range(9)))
    source = replayed(spark, ticks, folder)
    assert set(source.columns) == {"source_file", "line_no", "time_text", "price", "volume", "side", "landed_at"}
    assert _rows(spark.read.parquet(folder), source.columns) == _rows(ticks, source.columns)
