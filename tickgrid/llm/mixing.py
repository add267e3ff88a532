"""Mix document sources to target weights over the course of training.

Every source gets a share of all words by its weight, up to a few passes over its
documents.  Its weight may also change while training runs: the schedule is
integrated into a cumulative demand for words, and inverting that demand at a
document's place in its source gives the document's position in training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.llm.running import total_before, uniform
from tickgrid.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
# Base weights given to the sources in turn, and how each weight changes from the first to the last word of training.
WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5))


def _cycled(values: Sequence[float], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (number % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = 3) -> DataFrame:
    """Words to take from each source, from ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn and share the sum
    of all sizes by them.  No target exceeds ``most_passes`` times its source; what is
    cut off there goes to the other sources by weight.  Returns source, source_no,
    source_size and target, one row per source.
    """
    every = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", _cycled(weights, F.col("source_no")))
               .withColumn("cap", most_passes * F.col("source_size").cast("double")))
    # Sources reach their caps in order of cap by weight.  With the first ones capped, the others share the rest at one level.
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    capped = F.col("cap") <= F.col("level") * F.col("weight")
    return (sources.withColumn("level", level).withColumn("capped", capped)
            .withColumn("shared_level", F.max(F.when(~F.col("capped"), F.col("level"))).over(every))
            .select("source", "source_no", "source_size",
                    F.when(F.col("capped"), F.col("cap")).otherwise(F.col("shared_level") * F.col("weight")).alias("target")))


def position_of(share: Column, start: Column, end: Column) -> Column:
    """When a source whose weight runs evenly from ``start`` to ``end`` has given ``share`` of its words; all in [0, 1]."""
    slope = end - start
    bent = (F.sqrt(start * start + slope * (start + end) * share) - start) / slope
    return F.when(F.abs(slope) < 1e-9, share).otherwise(bent)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS,
        most_passes: int = 3, seed: int = 17) -> DataFrame:
    """Words taken from every row of ``docs`` (doc_id, source, text), and when.

    Each source's rows are taken in a fixed random order, pass after pass, until its
    target is met; the last row taken may be taken in part.  Returns doc_id, size,
    source_size, target, taken and ``passes``, an array of (position, words) with one
    entry per pass that takes the row, in order of first position.  Rows stay one to
    one.  Null and blank texts have size 0 and are never taken; a null source is a
    source; repeated rows are taken like others.  The same input gives the same mix.
    """
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    targets = source_targets(rows, weights, most_passes).withColumnRenamed("source", "_source")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    rows = total_before(rows.withColumn("place", uniform("doc_id", F.lit(seed))), "source_no", "place", "size", "before")
    start, end = (_cycled([r[i] for r in ramps], F.col("source_no")) for i in (0, 1))
    budget = F.round("target").cast("long")

    def one_pass(n: int) -> Column:
        at = F.col("before") + n * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(budget - at, F.col("size")))
        share = F.least(F.lit(1.0), at / F.greatest(budget, F.lit(1)))
        return F.struct(position_of(share, start, end).alias("position"), words.alias("words"))

    passes = F.filter(F.array(*map(one_pass, range(most_passes))), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return (rows.withColumn("passes", passes).withColumn("taken", taken)
            .orderBy(F.coalesce(F.try_element_at("passes", F.lit(1))["position"], 1 + F.col("place")), "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "passes"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, in training order: none, one or several times each.

    A pass that takes under half of a row's words leaves the row out; any other takes it whole.
    """
    plan = mix(docs, **settings).filter("taken > 0").dropDuplicates(["doc_id"])
    positions = F.filter("passes", lambda p: 2 * p["words"] >= F.col("size"))
    plan = plan.select(F.col("doc_id").alias("_id"), F.explode(F.transform(positions, lambda p: p["position"])).alias("_position"))
    return docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_id"))).orderBy("_position", "_id").drop("_id", "_position")
