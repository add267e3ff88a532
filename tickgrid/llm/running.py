"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def total_before(rows: DataFrame, key: str, order: str, value: str, name: str, per_bucket: int = 4096) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows of the same ``key`` that come earlier.

    ``order`` names a column in [0, 1) spread evenly over the rows of a key, and ``key`` a
    column without nulls.  Keys are cut into buckets of about ``per_bucket`` rows along
    that order.  Sums of whole buckets are added up first, then rows within each bucket, so
    a key holding most rows is dealt over many tasks.  Rows equal in ``order`` are taken
    by doc_id and value.
    """
    sized = rows.groupBy(key).agg(F.ceil(F.count("*") / per_bucket).alias("_buckets"))
    # Key and bucket in one column: rows dealt out by the key alone then have to be dealt anew.
    rows = rows.join(sized, key).withColumn("_bucket", F.struct(F.col(key).alias("key"), F.floor(F.col(order) * F.col("_buckets")).alias("at")))
    earlier = Window.partitionBy("_bucket.key").orderBy("_bucket.at").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy("_bucket").agg(F.sum(value).alias("_sum"))
            .select("_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")))
    within = Window.partitionBy("_bucket").orderBy(order, "doc_id", value).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(sums, "_bucket")
            .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_bucket", "_buckets", "_base"))
