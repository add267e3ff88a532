"""Structured Streaming over landed tick rows.

One streaming query reads the landing table in arrival order.  Each
micro-batch (``foreachBatch``):

1. keeps the first landing of every line in the batch,
2. drops lines already in the line ledger (only the ledger partitions of the
   batch's path dates are read),
3. stores the new lines in the ledger under ``batch_id=<n>``,
4. refreshes the derived tables: stock-day results are recomputed for the
   stock-days the batch touched, from all their ledger lines, so late rows,
   re-landed copies and a stock-day switching to a greater file are exact;
   out-of-session minutes are counted from the ledger when they are read,
5. emits the on-time counts of minutes that closed since the batch before, and
   marks the batch as finished.

A run may stop anywhere.  A replayed batch that is finished is skipped; one whose
lines are stored but not its results goes on from the stored lines.

The ledger is the state: it is stored Parquet, partitioned by trade date,
not an in-memory state store, so it survives executor loss and scales with
the data.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.functions import minute_label
from tickgrid.functions.clock import slot_start_second
from tickgrid.operators import heatmap, reports
from tickgrid.operators.audit import MINUTES_PER_DAY
from tickgrid.operators.ticks import LINE_KEY, STOCK_DAY, tick_files, with_tick_facts
from tickgrid.plans.store import TableStore, path_exists

LINE_COLUMNS = ["time_text", "price", "volume", "side"]
LEDGER = ("source_file string, line_no bigint, time_text string, price double, volume double, side string, landed_at timestamp_ntz, "
          "stock_id string, trade_date date, batch_id int")
FINISHED = "batch_id int, landed_until timestamp_ntz"
ON_TIME_SECONDS = 11 * 60

RESULTS = ("cells", "quality", "slot_counts", "oos_minutes")


def _committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


class TickStream:
    """Stream state and derived tables of one landing stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefs: DataFrame | None, config: HeatmapConfig = DEFAULT,
                 results: tuple[str, ...] = RESULTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefs = prefs
        self.config = config.validate()
        self.results = results
        self.store = TableStore(spark, self.root)

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/lines"

    def ledger(self) -> DataFrame | None:
        if not path_exists(self.spark, self.ledger_path):
            return None
        return self.spark.read.schema(LEDGER).parquet(self.ledger_path)

    def finished(self) -> DataFrame | None:
        """Batches whose results are stored, with the latest landing time seen by then."""
        path = f"{self.root}/finished"
        return self.spark.read.schema(FINISHED).parquet(path) if path_exists(self.spark, path) else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.finished()
        if before is not None and not before.where(F.col("batch_id") == batch_id).isEmpty():
            return
        folder = f"{self.ledger_path}/batch_id={batch_id}"
        if not _committed(self.spark, folder):
            self._new_lines(batch, batch_id).write.partitionBy("trade_date").parquet(folder)
        new = self.ledger().where(F.col("batch_id") == batch_id)
        dates = [r["trade_date"] for r in new.select("trade_date").distinct().collect()]
        self._refresh(new, dates)
        landed = new.agg(F.max("landed_at").alias("at")).first()["at"]
        until = before.agg(F.max("landed_until").alias("at")).first()["at"] if before is not None else None
        latest = max((t for t in (landed, until) if t is not None), default=None)
        if "slot_counts" in self.results and self.prefs is not None and latest is not None:
            self._emit_closed(until, latest, batch_id)
        self.spark.createDataFrame([(batch_id, latest)], FINISHED).write.mode("append").parquet(f"{self.root}/finished")

    def _new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """First landings of lines that no earlier batch has."""
        aggs = [F.any_value(c).alias(c) for c in LINE_COLUMNS] + [F.min("landed_at").cast("timestamp_ntz").alias("landed_at")]
        # Keys are read from each path once, not for every line of its file.
        files = tick_files(batch).drop("date_rule")
        # Few lines come twice, so they are dealt out before they are grouped, which then sorts them once.
        lines = batch.repartition(*LINE_KEY).groupBy(*LINE_KEY).agg(*aggs).join(files, "source_file")
        dates = [r["trade_date"] for r in files.select("trade_date").distinct().collect()]
        prior = self.ledger()
        if prior is None:
            return lines
        in_dates = F.col("trade_date").isin([d for d in dates if d is not None])
        if None in dates:
            in_dates = in_dates | F.col("trade_date").isNull()
        return lines.join(prior.where(in_dates & (F.col("batch_id") < batch_id)).select(*LINE_KEY), LINE_KEY, "left_anti")

    def _emit_closed(self, since, until, batch_id: int) -> None:
        """Store the on-time counts of minutes that closed after ``since`` and up to ``until``."""
        folder = f"{self.root}/closed_minutes/batch_id={batch_id}"
        if _committed(self.spark, folder):
            return
        # Only trading days between the two times can have minutes that closed since.
        days = None if since is None else [since.date() + datetime.timedelta(n) for n in range((until.date() - since.date()).days + 1)]
        counts = self.store.read("slot_counts", days)
        if counts is None:
            return
        closes = F.col("trade_date").cast("timestamp_ntz") + F.make_dt_interval(secs=(slot_start_second("slot") + ON_TIME_SECONDS).cast("decimal(18,6)"))
        closed = counts.where(closes < F.lit(str(until)).cast("timestamp_ntz"))
        if since is not None:
            closed = closed.where(closes >= F.lit(str(since)).cast("timestamp_ntz"))
        closed.select(*STOCK_DAY, "slot", "channel", "on_time").write.parquet(folder)

    def closed_minutes(self) -> DataFrame:
        """On-time counts as emitted when each minute closed."""
        return self.spark.read.parquet(f"{self.root}/closed_minutes").drop("batch_id")

    def _day_lines(self, touched: DataFrame, dates: list) -> DataFrame:
        """All stored lines of the ``touched`` stock-days, which lie in ``dates``."""
        day = self.ledger().where(F.col("trade_date").isin(dates)).join(touched, STOCK_DAY, "left_semi")
        return day.select(*LINE_KEY, *LINE_COLUMNS, "landed_at")

    def _refresh(self, new: DataFrame, dates: list) -> None:
        dated = [d for d in dates if d is not None]
        if not dated or not any(r in self.results for r in ("cells", "quality", "slot_counts")):
            return
        touched = new.where(F.col("trade_date").isNotNull()).select(*STOCK_DAY).distinct().checkpoint()
        day = self._day_lines(touched, dated)
        if "quality" in self.results:
            self.store.replace("quality", heatmap.tick_quality_counts(day), touched, STOCK_DAY)
        if self.prefs is None:
            return
        fmap = heatmap.file_map(day, self.prefs, self.config)
        bins = heatmap.counted_tick_bins(day, fmap, self.config)
        if "cells" in self.results:
            self.store.replace("cells", heatmap.cells_from_bins(bins, self.config), touched, STOCK_DAY)
        if "slot_counts" in self.results:
            self.store.replace("slot_counts", slot_counts(reports.counted_lines(bins)), touched, STOCK_DAY)

    def run(self, source: DataFrame, checkpoint: str, max_files_per_trigger: int | None = None):
        """Process everything available in ``source`` (a streaming DataFrame), then stop."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def cells(self) -> DataFrame:
        return self.store.read("cells")

    def quality(self) -> DataFrame:
        return self.store.read("quality")

    def slot_counts(self) -> DataFrame:
        return self.store.read("slot_counts")

    def oos_minutes(self) -> DataFrame:
        minutes = self.spark.range(MINUTES_PER_DAY).select(F.col("id").cast("int").alias("minute"))
        lines = self.ledger()
        if lines is None:
            minutes = minutes.withColumn("count", F.lit(None).cast("long"))
        else:
            facts = with_tick_facts(lines).where((F.col("sec") >= 0) & (F.col("slot") < 0) & (F.col("sec") < 86400))
            sums = facts.groupBy(F.floor(F.col("sec") / 60).cast("int").alias("minute")).agg(F.count(F.lit(1)).alias("count"))
            minutes = minutes.join(sums, "minute", "left")
        return minutes.select(
            "minute", minute_label("minute").alias("label"), F.coalesce("count", F.lit(0)).cast("long").alias("count")
        )


def slot_counts(lines: DataFrame) -> DataFrame:
    """On-time and late counted ticks per stock-day, slot and channel.

    A tick is on time when its first landing is at most 11 minutes after the
    start of its trade minute (trade date plus ``sec`` rounded down to the
    minute): the minute closes ten minutes after it ends.
    """
    minute_start = F.col("trade_date").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(F.floor(F.col("sec") / 60) * 60 + ON_TIME_SECONDS).cast("decimal(18,6)")
    )
    on_time = F.col("landed_at").cast("timestamp_ntz") <= minute_start
    return lines.groupBy(*STOCK_DAY, "slot", "channel").agg(
        F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late")
    )


def landing_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing table as a stream, a bounded number of files per micro-batch.

    ``path`` is the landing folder, or a single Parquet file, which is then
    streamed from its folder with a name filter.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


# Files that each part of a replayed table is written as, and that a batch reads, at least.
PART_FILES = 4


def replayed(spark: SparkSession, ticks: DataFrame, folder: str, parts: int = 3) -> DataFrame:
    """A stored tick table as a stream in landing order: ``parts`` batches, each landing after the one before.

    Only the columns that the stream reads are landed, in as many files a part as tasks can run at a time.
    """
    ticks = ticks.select(*LINE_KEY, *LINE_COLUMNS, "landed_at")
    cuts = ticks.agg(F.percentile_approx("landed_at", [i / parts for i in range(1, parts)])).first()[0] or []
    number = F.lit(0)
    for cut in sorted(set(cuts)):
        number = number + (F.col("landed_at").cast("timestamp_ntz") > F.lit(str(cut)).cast("timestamp_ntz")).cast("int")
    files = max(PART_FILES, spark.sparkContext.defaultParallelism)
    for part in range(len(set(cuts)) + 1):
        ticks.where(number == part).repartition(files, *LINE_KEY).write.mode("append").parquet(folder)
    return landing_source(spark, folder, ticks.schema, files)
