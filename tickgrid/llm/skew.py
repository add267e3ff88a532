"""A join for keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys are counted in this many cells, so that the table of loads is small at any size.
CELLS = 4096
# A cell with fewer rows stays whole.
LEAST_ROWS = 1000


def join_many(many: DataFrame, one: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``many`` joined with ``one``, which has each ``key`` at most once.

    Cells of keys with over four times the average load are dealt over more tasks, and the
    few rows of ``one`` in them are repeated for each.  ``many`` is read twice: pass a
    stored table.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")
    loads = many.groupBy(cell.alias("_cell")).agg(F.count("*").alias("_n"))
    usual = 4 * F.sum("_n").over(Window.partitionBy(F.lit(0))) / CELLS
    heavy = F.broadcast(loads.select("_cell", F.ceil(F.col("_n") / F.greatest(usual, F.lit(LEAST_ROWS))).cast("int").alias("_parts")).filter("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1))
    spread = F.pmod(F.xxhash64(*many.columns), parts).cast("int")
    many = many.withColumn("_cell", cell).join(heavy, "_cell", "left").withColumn("_part", spread).drop("_cell", "_parts")
    one = one.withColumn("_cell", cell).join(heavy, "_cell", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_cell", "_parts")
    return many.join(one, [key, "_part"], how).drop("_part")
