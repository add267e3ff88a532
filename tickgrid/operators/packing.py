"""Images held as their non-zero cells while Spark moves them, and filled with zeros in Arrow batches at the end.

A packed image is ``struct<size int, cells array<struct<at int, v float>>>``: a few dozen bytes
where the filled one takes ``4 * size``.  Null cells stand for an empty image.

Packed stock-days are rows with ``steps`` and ``packed``: all frames of a day, one after the other, as a single image.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PACKED = "struct<size:int,cells:array<struct<at:int,v:float>>>"
# A filled image has no nulls, which Spark then needn't look for in every value.
FRAME = T.ArrayType(T.FloatType(), False)
# Values of filled images that a task holds at a time.
BLOCK_VALUES = 1 << 21


def _ends(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def fill(packed: pa.StructArray) -> pa.ListArray:
    """Packed images as lists of floats."""
    sizes, cells = packed.flatten()
    starts = _ends(sizes.to_numpy(zero_copy_only=False))
    values = np.zeros(starts[-1], np.float32)
    at, v = cells.flatten().flatten()
    values[np.repeat(starts[:-1], _lengths(cells)) + at.to_numpy()] = v.to_numpy()
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def pack(images: pa.ListArray) -> pa.StructArray:
    """Lists of floats as packed images; the inverse of :func:`fill`."""
    sizes = _lengths(images)
    starts = _ends(sizes)
    values = images.flatten().to_numpy(zero_copy_only=False)
    held = np.flatnonzero(values)
    cells = pa.StructArray.from_arrays([pa.array(held - np.repeat(starts[:-1], sizes)[held], pa.int32()), pa.array(values[held], pa.float32())], ["at", "v"])
    ends = pa.array(np.searchsorted(held, starts), pa.int32())
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(ends, cells)], ["size", "cells"])


def fill_nested(packed: pa.ListArray) -> pa.ListArray:
    """Lists of packed images as lists of lists of floats."""
    return pa.ListArray.from_arrays(pa.array(_ends(_lengths(packed)), pa.int32()), fill(packed.flatten()))


def _replace(df: DataFrame, columns: dict[str, str], change, kind: str, rows: int) -> DataFrame:
    """``df`` with each of ``columns`` changed, ``rows`` rows at a time, and renamed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                yield pa.RecordBatch.from_arrays(
                    [change(c) if n in columns else c for n, c in zip(batch.schema.names, batch.columns)],
                    [columns.get(n, n) for n in batch.schema.names])

    schema = ", ".join(f"`{columns.get(f.name, f.name)}` {kind if f.name in columns else f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(run, schema)


def unpack_images(df: DataFrame, columns: dict[str, str], size: int = 2048) -> DataFrame:
    """``df`` with the packed images in ``columns`` filled, under their new names; ``size`` is about that of an image."""
    return _replace(df, columns, fill, "array<float>", max(1, BLOCK_VALUES // size))


def unpack_sequences(df: DataFrame, columns: dict[str, str], size: int = 239 * 2048) -> DataFrame:
    """As :func:`unpack_images` for columns that hold arrays of packed images."""
    return _replace(df, columns, fill_nested, "array<array<float>>", max(1, BLOCK_VALUES // size))


def pack_images(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with the filled images in ``columns`` packed, under their new names."""
    return _replace(df, columns, pack, PACKED, BLOCK_VALUES // 2048)


def frame_lists(frames: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists of floats."""
    ends = np.arange(len(frames) + 1, dtype=np.int32) * frames.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(frames.astype(np.float32, copy=False).ravel()))


def fill_days(days: DataFrame, make: dict[str, Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """Packed stock-days as one row per slot, from 0.

    For each new column, ``make`` has a function of the day's filled frames (a matrix with a row per slot);
    all of them return equally many rows.  One day is filled at a time.
    """
    keys = [f for f in days.schema if f.name not in ("steps", "packed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                day = batch.slice(i, 1)
                frames = fill(day.column("packed")).flatten().to_numpy().reshape(day.column("steps")[0].as_py(), -1)
                new = [frame_lists(change(frames)) for change in make.values()]
                held = [pa.repeat(day.column(f.name)[0], len(new[0])) for f in keys]
                yield pa.RecordBatch.from_arrays([*held, pa.array(np.arange(len(new[0]), dtype=np.int32)), *new], [*(f.name for f in keys), "slot", *make])

    slot = T.StructField("slot", T.IntegerType())
    return days.mapInArrow(run, T.StructType([*keys, slot, *(T.StructField(name, FRAME) for name in make)]))


def split_days(days: DataFrame, name: str) -> DataFrame:
    """Packed stock-days with their filled frames as one array of arrays, called ``name``."""
    keys = [f for f in days.schema if f.name not in ("steps", "packed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                day = batch.slice(i, 1)
                steps = day.column("steps")[0].as_py()
                frames = frame_lists(fill(day.column("packed")).flatten().to_numpy().reshape(steps, -1))
                yield pa.RecordBatch.from_arrays([*(day.column(f.name) for f in keys), pa.ListArray.from_arrays(pa.array([0, steps], pa.int32()), frames)], [*(f.name for f in keys), name])

    return days.mapInArrow(run, T.StructType([*keys, T.StructField(name, T.ArrayType(FRAME, False))]))
