"""Drop lines that several documents share, keeping them where they stand first.

Distinct line hashes are indexed in shards.  Each shard is a minimal perfect hash
over compact arrays: a fingerprint, a count of documents and the smallest doc_id of
every line.  Documents send only hashes to the shards and get back those to drop, so
line texts are never joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.perfect_hash import PerfectHash
from tickgrid.llm.textscan import ASCII_WHITE, slices
from tickgrid.session import shared_dir

# Line hashes that one shard, or one probing task, takes.
PER_SHARD = 500_000


def line_key(line: str, least: int) -> bytes | None:
    """A line without outer ASCII white space and with A-Z lower-cased; None if under ``least`` code points."""
    line = line.strip(ASCII_WHITE)
    return line.encode("utf-8").lower() if len(line) >= least else None


def line_hash(key: bytes) -> tuple[int, int]:
    """A signed 64-bit hash that places the line, and an independent 32-bit fingerprint."""
    digest = xxhash.xxh3_128_intdigest(key)
    place = digest & (2**64 - 1)
    return place - ((place >> 63) << 64), (digest >> 64) & 0x7FFFFFFF


def _line_rows(least: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, places, prints = [], [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                keys = {k for line in (text or "").split("\n") if (k := line_key(line, least)) is not None}
                for place, mark in map(line_hash, keys):
                    ids.append(at)
                    places.append(place)
                    prints.append(mark)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int64()), pa.array(prints, pa.int32()), batch.column("doc_id").take(pa.array(ids, pa.int64()))],
                ["place", "mark", "doc_id"])

    return rows


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    places = table["place"].to_numpy().astype(np.int64).view(np.uint64)
    _, first = np.unique(places, return_index=True)
    table, places = table.take(pa.array(first)), places[first]
    hashed = PerfectHash.build(places)
    order = np.argsort(hashed.slots(places))
    arrays = [table[c].to_numpy().astype(t)[order].tobytes() for c, t in (("mark", np.uint32), ("n", np.uint32), ("owner", np.int64))]
    return pa.table({
        "shard": pa.array([key[0].as_py()], pa.int64()), "probes": pa.array([int(np.sum(table["n"].to_numpy()))], pa.int64()),
        "sizes": pa.array([hashed.sizes], pa.list_(pa.int64())), "levels": pa.array([hashed.levels], pa.list_(pa.binary())),
        "marks": pa.array([arrays[0]], pa.binary()), "counts": pa.array([arrays[1]], pa.binary()), "owners": pa.array([arrays[2]], pa.binary()),
    })


def _probe(probes: pa.Table, index: pa.Table) -> pa.Table:
    if not probes.num_rows or not index.num_rows:
        return pa.table({"doc_id": pa.array([], pa.int64()), "place": pa.array([], pa.int64())})
    row = index.slice(0, 1).to_pylist()[0]
    marks, counts, owners = (np.frombuffer(row[c], t) for c, t in (("marks", np.uint32), ("counts", np.uint32), ("owners", np.int64)))
    places, ids = probes["place"].to_numpy(), probes["doc_id"].to_numpy()
    slots = PerfectHash(row["sizes"], row["levels"]).slots(places.view(np.uint64))
    drop = (slots >= 0) & (marks[slots] == probes["mark"].to_numpy().astype(np.uint32)) & (counts[slots] > 1) & (owners[slots] != ids)
    return pa.table({"doc_id": pa.array(ids[drop], pa.int64()), "place": pa.array(places[drop], pa.int64())})


def _keep_lines(least: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_lines, n_dropped, texts = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist()):
                lines = (text or "").split("\n")
                kept = lines
                if drop:
                    drop = set(drop)
                    kept = [x for x in lines if (k := line_key(x, least)) is None or line_hash(k)[0] not in drop]
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"])

    return keep


def drop_shared_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``docs`` (doc_id long, text) without lines that an earlier document holds.

    Lines are compared without outer white space and letter case (A-Z).  A line of at
    least ``least`` code points found under two or more doc_ids stays only under the
    smallest, with all its repeats there.  Returns doc_id, n_lines, n_dropped and the
    remaining text, one row per input row.  Null and empty texts are one empty line.
    Rows that repeat a doc_id count as one document; rows without a doc_id keep all
    their lines.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    lines = (docs.filter(F.col("doc_id").isNotNull() & (F.length("text") >= least))
             .mapInArrow(_line_rows(least), "place bigint, mark int, doc_id bigint").checkpoint())
    shards = max(1, -(-lines.count() // PER_SHARD))
    shard = F.pmod("place", F.lit(shards)).alias("shard")
    several = F.min("doc_id") < F.max("doc_id")
    index = (lines.groupBy("place", "mark").agg(F.when(several, F.count("*")).otherwise(1).cast("long").alias("n"), F.min("doc_id").alias("owner"))
             .groupBy(shard).applyInArrow(_build_shard, "shard bigint, probes bigint, sizes array<bigint>, levels array<binary>, marks binary, counts binary, owners binary")
             .checkpoint())
    # A line that very many documents hold loads its shard; such shards are copied, and their probes dealt over the copies.
    copies = F.ceil(F.col("probes") / PER_SHARD)
    spread = lines.withColumn("of", shard).join(index.select("shard", copies.alias("copies")), F.col("of") == F.col("shard"))
    probes = spread.select(F.col("of").alias("shard"), F.pmod(F.xxhash64("doc_id"), "copies").alias("copy"), "place", "mark", "doc_id")
    indexes = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    drops = (probes.groupBy("shard", "copy").cogroup(indexes.groupBy("shard", "copy")).applyInArrow(_probe, "doc_id bigint, place bigint")
             .groupBy(F.col("doc_id").alias("drop_id")).agg(F.collect_set("place").alias("drop")))
    return (docs.join(drops, F.col("doc_id") == F.col("drop_id"), "left").select("doc_id", "text", "drop")
            .mapInArrow(_keep_lines(least), "doc_id bigint, n_lines bigint, n_dropped bigint, text string"))
