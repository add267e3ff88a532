"""Connected components of a link table by contracting links round after round."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.session import job_dir


def stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read again.

    Unlike a checkpoint, a written table has its true size.  Sizes guessed from joins
    multiply round after round, until planning takes longer than the work.
    """
    path = job_dir(table.sparkSession, "steps", uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (a, b): node and component, its smallest node.

    In each round every component joins its smallest neighbour, chains are shortened, and
    links within one component are dropped.  Rounds grow with the logarithm of the
    longest path.  Intermediate tables are stored, so a lost executor costs one round.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct())
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    while True:
        both = links.union(links.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("child")).agg(F.least(F.min("b"), F.first("a")).alias("parent")))
        above = parents.select(F.col("child").alias("parent"), F.col("parent").alias("above"))
        parents = stored(parents.join(above, "parent").select("child", F.col("above").alias("parent")))
        labels = stored(labels.join(parents, F.col("component") == F.col("child"), "left")
                  .select("node", F.coalesce("parent", "component").alias("component")))
        links = stored(links.join(parents, F.col("a") == F.col("child")).select(F.col("parent").alias("a"), "b")
                 .join(parents, F.col("b") == F.col("child")).select("a", F.col("parent").alias("b"))
                 .filter("a <> b").distinct())
        if links.isEmpty():
            return labels
