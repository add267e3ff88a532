"""Readers for the landed tables: tick rows, the previous-close feed and raw file drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_TICKS = "trade_ticks"
PREV_CLOSES = "prev_closes"
DROP_FILES = "drop_files"
FRAME_FORECASTS = "frame_forecasts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def trade_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Landed tick rows: one row per line of a tick file, with re-landed copies."""
    return read_table(spark, folder, TRADE_TICKS)


def prev_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw previous-close records in feed order (``rec_no``)."""
    return read_table(spark, folder, PREV_CLOSES)


def drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """A raw file drop as a binary-file listing: path, modification_time, length, content."""
    return read_table(spark, folder, DROP_FILES)


def frame_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast cells of next-minute frames, one row per predicted cell."""
    return read_table(spark, folder, FRAME_FORECASTS)
