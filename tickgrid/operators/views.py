"""Views of stored heatmaps: slices, buy - sell and buy + sell images, extents, timelines.

All work on the sparse ``cells`` table; a missing cell counts as 0.  Day means
divide by the full slot count, never by the number of present rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.operators.packing import fill_days
from tickgrid.operators.ticks import STOCK_DAY


def _channels(channels: tuple[int, ...] | list[int] | None) -> list[int]:
    return [0, 1] if channels is None else [int(c) for c in channels]


def heatmap_slot_slice(cells: DataFrame, slot: int = 1, channels=None, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """One slot of every stored heatmap for the chosen channels; ``value`` is the stored pixel."""
    if not 0 <= int(slot) < config.t_slots:
        raise ValueError(f"slot must lie in 0..{config.t_slots - 1}, got {slot}")
    chosen = cells.where((F.col("slot") == int(slot)) & F.col("channel").isin(_channels(channels)))
    return chosen.select(*STOCK_DAY, "channel", "y", "x", F.col("pixel").alias("value"))


def heatmap_slot_range(cells: DataFrame, max_slots: int = 31, channels=None) -> DataFrame:
    """Cells of the first ``max_slots`` slots for the chosen channels."""
    chosen = cells.where((F.col("slot") < int(max_slots)) & F.col("channel").isin(_channels(channels)))
    return chosen.select(*STOCK_DAY, "slot", "channel", "y", "x", F.col("pixel").alias("value"))


def _signed(sign_sell: int) -> F.Column:
    return F.when(F.col("channel") == 0, F.col("pixel")).otherwise(F.col("pixel") * sign_sell)


def buy_sell_difference(cells: DataFrame) -> DataFrame:
    """Buy pixel minus sell pixel per stock-day, slot, y and x where either has a cell."""
    return cells.groupBy(*STOCK_DAY, "slot", "y", "x").agg(F.sum(_signed(-1)).alias("diff"))


def buy_sell_difference_mean(cells: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Buy - sell summed over all slots and divided by the slot count (empty slots count as 0)."""
    return cells.groupBy(*STOCK_DAY, "y", "x").agg((F.sum(_signed(-1)) / F.lit(float(config.t_slots))).alias("mean_diff"))


def total_activity(cells: DataFrame) -> DataFrame:
    """Buy pixel plus sell pixel per stock-day, slot, y and x where either has a cell."""
    return cells.groupBy(*STOCK_DAY, "slot", "y", "x").agg(F.sum("pixel").alias("total"))


def total_activity_mean(cells: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Buy + sell summed over all slots and divided by the slot count."""
    return cells.groupBy(*STOCK_DAY, "y", "x").agg((F.sum("pixel") / F.lit(float(config.t_slots))).alias("mean_total"))


def difference_extent(cells: DataFrame, metadata: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Largest |buy - sell| per slot image (239 rows) and of the day-mean image (slot null).

    Extents of a stock-day are held as one row, to which its empty slots are added at the end.
    """
    held = cells.repartition(*STOCK_DAY)
    image = lambda slot, extent: F.struct(slot.cast("int").alias("slot"), extent.alias("extent"))
    per_slot = buy_sell_difference(held).groupBy(*STOCK_DAY, "slot").agg(F.max(F.abs("diff")).alias("extent"))
    inside = F.when(F.col("slot").between(0, config.t_slots - 1), image(F.col("slot"), F.col("extent")))
    slots = per_slot.groupBy(*STOCK_DAY).agg(F.collect_list(inside).alias("slots"))
    day = buy_sell_difference_mean(held, config).groupBy(*STOCK_DAY).agg(F.max(F.abs("mean_diff")).alias("mean"))
    days = metadata.select(*STOCK_DAY).join(slots, STOCK_DAY, "left").join(day, STOCK_DAY, "left")
    filled = F.coalesce("slots", F.array().cast("array<struct<slot:int,extent:double>>"))
    empty = F.array_except(F.sequence(F.lit(0), F.lit(config.t_slots - 1)), filled["slot"])
    images = F.concat(filled, F.transform(empty, lambda slot: image(slot, F.lit(0.0))), F.array(image(F.lit(None), F.coalesce("mean", F.lit(0.0)))))
    return days.select(*STOCK_DAY, F.inline(images))


def packed_days(
    cells: DataFrame, metadata: DataFrame, channels: list[int], config: HeatmapConfig = DEFAULT
) -> DataFrame:
    """Every stock-day of ``metadata`` with ``steps`` slot images over the chosen channels, ``packed`` as their cells alone.

    Index is ``slot * size + position(channel) * H * W + y * W + x``, where ``size`` is that of one image.
    A stock-day has at most ``t_slots * size`` cells, so no group is unbounded.  Packed days are
    dealt out to a fixed number of tasks, since they take far more room once they are filled.
    """
    hw = config.height * config.width
    size = len(channels) * hw
    pos = F.lit(0)
    for i, ch in enumerate(channels):
        pos = F.when(F.col("channel") == ch, F.lit(i * hw)).otherwise(pos)
    chosen = cells.where(F.col("channel").isin(channels))
    at = (F.col("slot") * size + pos + F.col("y") * config.width + F.col("x")).cast("int")
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cells outside the session become null, which the list leaves out.  As a filter this would run on every tick.
    cell = F.when(F.col("slot").between(0, config.t_slots - 1), F.struct(at.alias("at"), F.col("pixel").cast("float").alias("v")))
    held = chosen.select(*STOCK_DAY, cell.alias("cell")).groupBy(*STOCK_DAY).agg(F.collect_list("cell").alias("cells"))
    days = metadata.select(*STOCK_DAY).join(held, STOCK_DAY, "left")
    days = days.select(*STOCK_DAY, F.lit(config.t_slots).alias("steps"), F.struct(F.lit(config.t_slots * size).alias("size"), "cells").alias("packed"))
    # By the plain keys, Spark would reuse an earlier shuffle, whose small partitions it merges into a few tasks.
    return days.repartition(tasks, F.xxhash64(*STOCK_DAY))


def dense_images(
    cells: DataFrame, metadata: DataFrame, channels: list[int], config: HeatmapConfig = DEFAULT
) -> DataFrame:
    """Zero-filled per-slot images over the chosen channels, as ``pixels array<float>``; see :func:`packed_days`."""
    return fill_days(packed_days(cells, metadata, channels, config), {"pixels": lambda images: images})


def frame_timeline(cells: DataFrame, metadata: DataFrame, channel: int = 0, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """One channel's image per slot of every stored heatmap, empty slots as zeros."""
    if int(channel) not in (0, 1):
        raise ValueError("channel must be 0 (buy) or 1 (sell)")
    return dense_images(cells, metadata, [int(channel)], config).withColumnRenamed("pixels", "image")


def heatmap_read(cells: DataFrame, metadata: DataFrame, first: str, last: str) -> DataFrame:
    """Stored cells of trade dates in ``[first, last]`` with pref, r_max and board of their stock-day."""
    rng = (F.col("trade_date") >= F.lit(first).cast("date")) & (F.col("trade_date") <= F.lit(last).cast("date"))
    meta = metadata.where(rng).select(*STOCK_DAY, "pref", "r_max", "board_type")
    return cells.where(rng).join(meta, STOCK_DAY)
