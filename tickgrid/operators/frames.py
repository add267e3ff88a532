"""Dense frames for model work: per-slot images, sequences, standardisation and next-frame pairs.

Arithmetic on frames runs in Arrow batches.  Frames of the heatmaps come as packed
stock-days, which are filled only where their frames are needed; other frames come as filled rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.config import DEFAULT, HeatmapConfig
from tickgrid.operators.packing import fill_days, pack_images, split_days, unpack_images, unpack_sequences
from tickgrid.operators.ticks import STOCK_DAY
from tickgrid.operators.views import dense_images, packed_days

STD_EPS = 1e-6
# Frames that a task computes with at a time.
BLOCK_FRAMES = 512


def heatmap_frames(cells: DataFrame, metadata: DataFrame, config: HeatmapConfig = DEFAULT, packed: bool = False) -> DataFrame:
    """Every slot of every built stock-day: ``pixels`` of ``channels*H*W`` floats, zero-filled.

    With ``packed``, they come as packed stock-days, for operators that fill the frames themselves.
    """
    images = packed_days if packed else dense_images
    return images(cells, metadata, list(range(config.channels)), config)


def _packed(frames: DataFrame) -> DataFrame:
    """Filled ``frames``, packed for sorting and grouping."""
    return pack_images(frames.select(*STOCK_DAY, "slot", "pixels"), {"pixels": "packed"})


def frame_sequences(frames: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """One row per stock-day: slots and frames in slot order, with a validity check.

    ``valid`` holds when there are ``t_slots`` frames, slots are exactly
    ``0..t_slots-1`` and every frame has ``channels*H*W`` values.
    ``frames`` may be packed stock-days.
    """
    if "packed" in frames.columns:
        seq = split_days(frames, "frames").withColumn("slots", F.sequence(F.lit(0), F.size("frames") - 1))
    else:
        held = _packed(frames).groupBy(*STOCK_DAY).agg(F.array_sort(F.collect_list(F.struct("slot", "packed"))).alias("s"))
        seq = unpack_sequences(held.select(*STOCK_DAY, F.col("s.slot").alias("slots"), F.col("s.packed").alias("frames")), {"frames": "frames"}, config.t_slots * config.frame_size)
    steps = F.size("frames").cast("int")
    expected = F.sequence(F.lit(0), F.lit(config.t_slots - 1))
    valid = (steps == config.t_slots) & (F.col("slots") == expected) & F.forall("frames", lambda f: F.size(f) == config.frame_size)
    return seq.select(*STOCK_DAY, steps.alias("steps"), valid.alias("valid"), "slots", "frames")


def sequences_to_frames(sequences: DataFrame) -> DataFrame:
    """Inverse of :func:`frame_sequences`: one row per frame."""
    z = F.arrays_zip(F.col("slots").alias("slot"), F.col("frames").alias("pixels"))
    return sequences.select(*STOCK_DAY, F.inline(z)).select(*STOCK_DAY, F.col("slot").cast("int"), "pixels")


def _by_frame(change, name: str, *columns: str):
    """Arrow batches with ``change`` applied to blocks of equally long frames, held as rows of a matrix.

    ``change`` gets one matrix for each of ``columns`` and returns the new frames, called ``name``.
    """
    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_FRAMES):
                batch = whole.slice(start, BLOCK_FRAMES)
                lists = [batch.column(c) for c in columns]
                sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                values = [x.flatten().to_numpy(zero_copy_only=False) for x in lists]
                out = np.empty(ends[-1], np.float32)
                # Frames of a table are of one size, so this is nearly always a single block.
                cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]
                for a, b in zip(cuts, cuts[1:]):
                    if sizes[a]:
                        part = slice(ends[a], ends[b])
                        out[part] = change(*(v[part].reshape(b - a, -1) for v in values)).ravel()
                new = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*STOCK_DAY, "slot")), new], [*STOCK_DAY, "slot", name])

    return run


def _frame_schema(frames: DataFrame, name: str) -> str:
    return ", ".join(f"{c} {frames.schema[c].dataType.simpleString()}" for c in (*STOCK_DAY, "slot")) + f", {name} array<float>"


def _standardized(pixels: np.ndarray) -> np.ndarray:
    v = pixels.astype(np.float64)
    mean = v.mean(axis=1, keepdims=True)
    sd = np.sqrt(((v - mean) ** 2).sum(axis=1, keepdims=True) / max(v.shape[1] - 1, 1))
    return np.where(v.any(axis=1, keepdims=True), (v - mean) / (sd + STD_EPS), v)


def frame_standardize(frames: DataFrame) -> DataFrame:
    """Each frame standardised over both channels: ``(v - mean) / (sample std + 1e-6)``.

    An all-zero frame stays zero.  ``frames`` may be packed stock-days.
    """
    if "packed" in frames.columns:
        return fill_days(frames, {"pixels": _standardized})
    return frames.select(*STOCK_DAY, "slot", "pixels").mapInArrow(_by_frame(_standardized, "pixels", "pixels"), _frame_schema(frames, "pixels"))


def next_frame_pairs(frames: DataFrame) -> DataFrame:
    """Frame at slot t with the frame at t + 1 of the same stock-day (238 pairs a day).

    ``frames`` may be packed stock-days, whose frames lie in order already.
    """
    if "packed" in frames.columns:
        # Each frame is in two pairs but comes from Python once.
        slots = F.transform(F.when(F.size("frames") > 1, F.sequence(F.lit(0), F.size("frames") - 2)), lambda t: F.struct(t.alias("slot")))
        return split_days(frames, "frames").select(*STOCK_DAY, F.inline(slots), "frames").select(
            *STOCK_DAY, "slot", F.get("frames", F.col("slot")).alias("pixels"), F.get("frames", F.col("slot") + 1).alias("next_pixels"))
    w = Window.partitionBy(*STOCK_DAY).orderBy("slot")
    nxt = _packed(frames).withColumn("next", F.lead("packed").over(w)).where(F.col("next").isNotNull())
    return unpack_images(nxt.select(*STOCK_DAY, "slot", "packed", "next"), {"packed": "pixels", "next": "next_pixels"})


def smooth_l1(d: F.Column | str) -> F.Column:
    """Smooth-L1 of an error: ``0.5*d^2`` if ``|d| < 1`` else ``|d| - 0.5``."""
    d = F.col(d) if isinstance(d, str) else d
    return F.when(F.abs(d) < 1, 0.5 * d * d).otherwise(F.abs(d) - 0.5)


def clean_forecasts(forecasts: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Forecast cells inside the frame and the session, the greatest ``forecast_id`` of each position.

    Rows whose pixel is null, NaN or outside [0, 1] are left out first, so that an earlier good value counts.
    """
    inside = (F.col("slot").between(0, config.t_slots - 2) & F.col("channel").between(0, config.channels - 1)
              & F.col("y").between(0, config.height - 1) & F.col("x").between(0, config.width - 1))
    good = forecasts.where(inside & F.col("pixel").between(0.0, 1.0) & ~F.isnan("pixel"))
    return good.groupBy(*STOCK_DAY, "slot", "channel", "y", "x").agg(F.max_by("pixel", "forecast_id").alias("pixel"))


def next_frame_errors(cells: DataFrame, forecasts: DataFrame | None = None, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Next frame minus its forecast, and minus the frame before it, wherever either can differ from 0.

    Works on stored cells: a position without a cell or forecast is 0, so dense frames
    aren't needed.  Columns: stock_id, trade_date, slot (of the earlier frame), channel, y, x,
    model (null without ``forecasts``) and persistence.
    """
    pixel, zero = F.col("pixel").cast("float").cast("double"), F.lit(0.0)

    def part(slot: F.Column, model: F.Column, persistence: F.Column) -> F.Column:
        return F.struct(slot.cast("int").alias("slot"), model.alias("model"), persistence.alias("persistence"))

    position = [*STOCK_DAY, "channel", "y", "x"]
    rows = cells.select(*position, "slot", pixel.alias("pixel"), F.lit(False).alias("given"))
    if forecasts is not None:
        rows = rows.unionByName(forecasts.select(*position, "slot", "pixel", F.lit(True).alias("given")))
    # Each cell counts as the next frame of one slot and the frame of another.  It is shuffled before it
    # is doubled, by stock-day, which also serves the sums and joins that follow.
    pixel = F.col("pixel")
    held = F.array(part(F.col("slot") - 1, pixel, pixel), part(F.col("slot"), zero, -pixel))
    parts = rows.repartition(*STOCK_DAY).select(*position, F.inline(F.when(F.col("given"), F.array(part(F.col("slot"), -pixel, zero))).otherwise(held)))
    return parts.where(F.col("slot").between(0, config.t_slots - 2)).groupBy(*STOCK_DAY, "slot", "channel", "y", "x").agg(
        F.sum("model").alias("model") if forecasts is not None else F.lit(None).cast("double").alias("model"), F.sum("persistence").alias("persistence"))


def scored_days(built: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Built stock-days with at least one forecast cell."""
    return built.select(*STOCK_DAY).distinct().join(forecasts.select(*STOCK_DAY).distinct(), STOCK_DAY, "left_semi")


def next_frame_loss_persistence(cells: DataFrame, built: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Loss of predicting each frame unchanged: mean smooth-L1 per built stock-day, and changed elements."""
    errors = next_frame_errors(cells, None, config).groupBy(*STOCK_DAY).agg(
        F.sum(smooth_l1("persistence")).alias("l"), F.count_if(F.col("persistence") != 0).alias("changed"))
    elements = (config.t_slots - 1) * config.frame_size
    return built.select(*STOCK_DAY).join(errors, STOCK_DAY, "left").select(
        *STOCK_DAY, (F.coalesce("l", F.lit(0.0)) / elements).alias("loss"), F.coalesce("changed", F.lit(0)).cast("long").alias("changed"))


def next_frame_loss(cells: DataFrame, built: DataFrame, forecasts: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """Mean smooth-L1 of the given forecasts and of an unchanged frame, per built stock-day with a forecast."""
    given = clean_forecasts(forecasts, config)
    errors = next_frame_errors(cells, given, config).groupBy(*STOCK_DAY).agg(
        F.sum(smooth_l1("model")).alias("m"), F.sum(smooth_l1("persistence")).alias("p"))
    elements = (config.t_slots - 1) * config.frame_size
    return scored_days(built, given).join(errors, STOCK_DAY).select(
        *STOCK_DAY, (F.col("m") / elements).alias("model_loss"), (F.col("p") / elements).alias("persistence_loss"))


def next_frame_loss_by_slot(cells: DataFrame, built: DataFrame, forecasts: DataFrame, config: HeatmapConfig = DEFAULT) -> DataFrame:
    """The losses of :func:`next_frame_loss` for each slot that has a next one, over all scored stock-days.

    Columns: slot, stock_days, model_loss, persistence_loss; null losses when nothing is scored.
    """
    given = clean_forecasts(forecasts, config)
    scored = scored_days(built, given)
    sums = next_frame_errors(cells, given, config).join(scored, STOCK_DAY, "left_semi").groupBy("slot").agg(
        F.sum(smooth_l1("model")).alias("m"), F.sum(smooth_l1("persistence")).alias("p"))
    slots = cells.sparkSession.range(config.t_slots - 1).select(F.col("id").cast("int").alias("slot"))
    days = scored.agg(F.count("*").alias("stock_days"))
    mean = lambda c: F.when(F.col("stock_days") > 0, F.coalesce(c, F.lit(0.0)) / (F.col("stock_days") * config.frame_size))
    return slots.join(sums, "slot", "left").crossJoin(days).select("slot", "stock_days", mean("m").alias("model_loss"), mean("p").alias("persistence_loss"))


def slot_means(frames: DataFrame) -> DataFrame:
    """The mean frame of each session slot over all stock-days: ``slot, vec``, at most one row per slot.

    ``frames`` may be packed stock-days.  Frames are read once: the first place of each is kept to count them.
    """
    if "packed" in frames.columns:
        # The mean of all days is itself a packed day.
        size, cell = F.col("packed.size").alias("size"), F.posexplode_outer("packed.cells").alias("i", "c")
        places = frames.select("steps", size, cell).groupBy(F.coalesce("c.at", F.lit(0)).alias("at")).agg(
            F.coalesce(F.sum("c.v"), F.lit(0.0)).alias("v"), F.count_if(F.coalesce("i", F.lit(0)) == 0).alias("n"), F.max("steps").alias("steps"), F.max("size").alias("size"))
        total = places.agg(F.sum("n").alias("n"), F.max("steps").alias("steps"), F.max("size").alias("size"), F.collect_list(F.struct("at", "v")).alias("cells"))
        mean = F.transform("cells", lambda c: F.struct(c["at"].alias("at"), (c["v"] / F.col("n")).cast("float").alias("v")))
        return fill_days(total.where("n > 0").select("steps", F.struct("size", mean.alias("cells")).alias("packed")), {"vec": lambda f: f})
    places = frames.select("slot", F.size("pixels").alias("size"), F.posexplode_outer("pixels").alias("i", "v"))
    first = F.coalesce("i", F.lit(0)) == 0
    places = places.where((F.col("v") != 0) | first).groupBy("slot", F.coalesce("i", F.lit(0)).alias("at")).agg(
        F.sum("v").alias("v"), F.count_if(first).alias("n"), F.max("size").alias("size"))
    held = places.groupBy("slot").agg(
        F.sum("n").alias("n"), F.max("size").alias("size"), F.map_from_entries(F.collect_list(F.struct("at", "v"))).alias("m"))
    value = lambda i: F.coalesce(F.try_element_at("m", i) / F.col("n"), F.lit(0.0)).cast("float")
    return held.select("slot", F.transform(F.sequence(F.lit(0), F.col("size") - 1), value).alias("vec"))


def _layer_norm(alpha: float | None):
    def norm(z: np.ndarray, vec: np.ndarray) -> np.ndarray:
        s = (z if alpha is None else z * np.float32(alpha)).astype(np.float64) + vec
        s -= s.mean(axis=1, keepdims=True)
        s /= np.sqrt(np.einsum("ij,ij->i", s, s)[:, None] / s.shape[1] + 1e-5)
        return s

    return norm


def slot_embedding_add(embeddings: DataFrame, slot_vectors: DataFrame, alpha: float | None = 0.1) -> DataFrame:
    """``alpha * z + vec`` of each embedding's slot, normalised to mean 0 and variance 1.

    ``slot_vectors`` (``slot, vec``) has one row per session slot, a fixed small
    size, so every task gets all of it.  Embeddings may come as packed stock-days instead of ``z``.
    """
    norm = _layer_norm(alpha)
    if "packed" in embeddings.columns:
        vectors = {r["slot"]: np.array(r["vec"], np.float32) for r in slot_vectors.collect()}
        if not vectors:
            return embeddings.select(*STOCK_DAY, F.lit(0).alias("slot"), F.lit(None).cast("array<float>").alias("z")).limit(0)
        table = np.stack([vectors[slot] for slot in range(len(vectors))])
        return fill_days(embeddings, {"z": lambda f: norm(f, table)})
    joined = embeddings.join(F.broadcast(slot_vectors), "slot").select(*STOCK_DAY, "slot", "z", "vec")
    return joined.mapInArrow(_by_frame(norm, "z", "z", "vec"), _frame_schema(joined, "z"))
