"""Deal documents into equal shards that keep linked documents together.

Documents with equal texts are linked.  Labels start out at random.  In each round
documents move to the shard that holds most of their neighbours, as far as that shard
has room.  Rows over a shard's final quota then fill the free places of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.llm.running import total_before, uniform
from tickgrid.session import shared_dir

# Groups up to this size are moved as a whole when a shard is too full.
SMALL_GROUP = 64


def assign_shards(docs: DataFrame, shards: int = 24, rounds: int = 3, slack: float = 0.25) -> DataFrame:
    """Shard and slot for every row of ``docs`` (doc_id, text); row counts of shards differ by one at most.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, shard, slot (0 upwards without
    gaps in each shard) and ``linked``, whether another row has the same text.  Rows stay
    one to one; a null text counts as empty, and repeated rows are linked rows.  While
    labels move, a shard may exceed an equal share by ``slack``.  The same input gives the
    same shards, but for rows that repeat a doc_id and text, which may trade places.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("group"))
    sizes = rows.groupBy("group").agg(F.count("*").alias("members")).filter("members > 1")
    rows = (rows.join(sizes, "group", "left").withColumn("linked", F.col("members").isNotNull())
            .withColumn("shard", F.pmod(F.xxhash64("group", "doc_id"), F.lit(shards)).cast("int")).checkpoint())
    total = rows.count()
    room = total / shards * (1 + slack)
    numbers = docs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    for turn in range(rounds):
        held = rows.filter("linked").groupBy("group", "shard").agg(F.count("*").alias("n"))
        # Ties go to a shard chosen by chance for each group, as one shard for all would soon be full.
        best = held.groupBy("group").agg(F.max(F.struct("n", F.xxhash64("group", "shard").alias("tie"), "shard"))["shard"].alias("goal"))
        aims = rows.join(best, "group", "left").withColumn("goal", F.coalesce("goal", "shard"))
        filled = rows.groupBy("shard").agg(F.count("*").alias("filled"))
        wanted = aims.filter("goal <> shard").groupBy(F.col("goal").alias("shard")).agg(F.count("*").alias("wanted"))
        odds = (numbers.join(filled, "shard", "left").join(wanted, "shard", "left")
                .select(F.col("shard").alias("goal"), ((room - F.coalesce("filled", F.lit(0))) / F.col("wanted")).alias("odds")))
        moves = (F.col("goal") != F.col("shard")) & (uniform("doc_id", F.lit(turn)) < F.coalesce("odds", F.lit(0.0)))
        rows = (aims.join(F.broadcast(odds), "goal", "left").withColumn("shard", F.when(moves, F.col("goal")).otherwise(F.col("shard")))
                .drop("goal", "odds").checkpoint())
    # Large groups come first in a shard, then small ones, so that rows without links are the first to leave a full
    # shard, and then whole groups.  Rows of a large group are spread, as they would be one task otherwise.
    small = F.coalesce(F.col("members") <= SMALL_GROUP, F.lit(False))
    place = F.when(small, uniform("group", F.lit(rounds))).otherwise(uniform("doc_id", F.lit(rounds)))
    ranked = total_before(rows.withColumn("place", (place + F.when(small, 1.0).when(F.col("linked"), 0.0).otherwise(2.0)) / 3).withColumn("one", F.lit(1)),
                          "shard", "place", "one", "slot")
    quota = F.lit(total // shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    ranked = ranked.withColumn("over", F.col("slot") >= quota).checkpoint()
    free = (numbers.join(rows.groupBy("shard").agg(F.count("*").alias("n")), "shard", "left").fillna(0, ["n"])
            .withColumn("free", F.greatest(quota - F.col("n"), F.lit(0)))
            .withColumn("upto", F.sum("free").over(Window.orderBy("shard"))).filter("free > 0")
            .agg(F.array_sort(F.collect_list(F.struct("upto", "shard", "n", "free"))).alias("places")))
    over = total_before(ranked.filter("over").withColumn("all", F.lit(0)).withColumn("place", place), "all", "place", "one", "turn")
    to = F.filter("places", lambda p: p["upto"] > F.col("turn"))[0]
    moved = (over.crossJoin(F.broadcast(free)).withColumn("to", to)
             .withColumn("shard", F.col("to.shard")).withColumn("slot", F.col("to.n") + F.col("turn") - (F.col("to.upto") - F.col("to.free"))))
    columns = ["doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "linked"]
    return ranked.filter("not over").select(columns).unionByName(moved.select(columns))
