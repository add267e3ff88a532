"""Group near-duplicate documents by b-bit MinHash.

A document is its set of word shingles.  Minima of many hash functions are banded to
find candidates, and the low bits of the minima are packed into a signature.  The
share of equal low bits, corrected for chance, estimates similarity and orders the
candidates.  Links are confirmed on the full sets: first along the strongest candidates,
which join most copies, then between all documents of a bucket whose groups are still apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.components import connected_components, stored
from tickgrid.llm.textscan import mix, scan, slices

HASHES = 192
BANDS, ROWS = 38, 5
LOW_BITS = 2
# Rows of one band compared at a time; larger buckets are cut, and two landmarks go with every part.
BLOCK = 512
# How far below the limit an estimate may lie.
MARGIN = 0.16
# Bits of the parity sketch that rules out pairs for certain.
PARITY_BITS = 1024

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 31, HASHES, dtype=np.int64) * 2 + 1).astype(np.uint32)[:, None]
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.int64).astype(np.uint32)[:, None]
_BAND_FACTORS = (_random.integers(0, 1 << 62, ROWS, dtype=np.int64) * 2 + 1).astype(np.uint64)
_BAND_NUMBERS = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words are one shingle, none give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    joined = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15 | 1) + words[k : k + n]
    return np.unique(mix(joined))


def minima(items: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a shingle set."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 2048):
        out = np.minimum(out, (short[None, at : at + 2048] * _FACTORS + _SHIFTS).min(axis=1))
    return out


def pack(minima: np.ndarray) -> bytes:
    """Low bits of the minima, one plane of bits after the other."""
    spread = (minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - LOW_BITS)
    return b"".join(np.packbits((spread >> np.uint32(k)).astype(np.uint8) & 1).tobytes() for k in range(LOW_BITS))


def parity(items: np.ndarray) -> bytes:
    """Whether an odd number of members falls on each bit: two sets differ in at least as many members as their bits do."""
    return np.packbits(np.bincount((items % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS).astype(np.uint8) & 1).tobytes()


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity estimated from packed signatures (rows of uint64), corrected for low bits equal by chance."""
    planes = (a ^ b).reshape(*np.broadcast_shapes(a.shape, b.shape)[:-1], LOW_BITS, HASHES // 64)
    differ = np.bitwise_count(np.bitwise_or.reduce(planes, axis=-2)).sum(axis=-1, dtype=np.int64)
    chance = 0.5**LOW_BITS
    return ((1 - differ / HASHES) - chance) / (1 - chance)


def _signatures(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = scan(batch.column("text"))
            n, contents, packed, odd, bands = [], [], [], [], []
            for a, b in zip(found.first[:-1], found.first[1:]):
                items = shingles(found.hashes[a:b], size)
                n.append(len(items))
                if not len(items):
                    contents.append(None), packed.append(None), odd.append(None), bands.append(None)
                    continue
                low = minima(items)
                # Two sums over the mixed members name the set.
                contents.append(np.array([items.sum(), mix(items ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()], np.uint64).tobytes())
                packed.append(pack(low)), odd.append(parity(items))
                keys = (low[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                bands.append(mix(keys + _BAND_NUMBERS).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(contents, pa.binary()), pa.array(packed, pa.binary()), pa.array(odd, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "signature", "parity", "bands"])

    return rows


def _strongest(signatures: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """Edges of the strongest spanning forest of a block: copies of one text need one edge each instead of all pairs."""
    n = len(signatures)
    alike = estimate(signatures[:, None, :], signatures[None, :, :])
    np.fill_diagonal(alike, -1.0)
    edges = []
    best, by = alike[0].copy(), np.zeros(n, dtype=np.int64)
    open_ = np.ones(n, dtype=bool)
    open_[0] = False
    for _ in range(n - 1):
        at = int(np.argmax(np.where(open_, best, -2.0)))
        if best[at] >= least:
            edges.append((at, int(by[at]), best[at]))
        open_[at] = False
        closer = alike[at] > best
        best[closer], by[closer] = alike[at][closer], at
    return edges


def _pairs(a: np.ndarray, b: np.ndarray, alike: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(alike, pa.float64())], ["a", "b", "alike"])


def _per_block(compare: Callable, least: float, percent: int):
    """Apply ``compare`` to runs of whole blocks in rows sorted by block."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            cuts = np.flatnonzero(np.diff(rest["block"].to_numpy())) + 1
            if len(cuts):
                yield run(rest.slice(0, int(cuts[-1])), np.concatenate(([0], cuts)))
                rest = rest.slice(int(cuts[-1]))
        if rest is not None and rest.num_rows:
            yield run(rest, np.array([0, rest.num_rows]))

    def run(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        return compare(table, signatures, cuts, least, percent)

    return pairs


def _forests(table: pa.Table, signatures: np.ndarray, cuts: np.ndarray, least: float, percent: int) -> pa.RecordBatch:
    """The strongest spanning forest of each block."""
    ids = table["member"].to_numpy()
    two = cuts[:-1][np.diff(cuts) == 2]
    alike = estimate(signatures[two], signatures[two + 1])
    near = alike >= least
    a, b, s = [ids[two[near]]], [ids[two[near] + 1]], [alike[near]]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if hi - lo > 2:
            _, first = np.unique(ids[lo:hi], return_index=True)  # landmarks may come twice
            if found := _strongest(signatures[lo + first], least):
                x, y, strength = zip(*found)
                a.append(ids[lo + first[list(x)]]), b.append(ids[lo + first[list(y)]]), s.append(np.array(strength))
    return _pairs(*map(np.concatenate, (a, b, s)))


def _between_groups(table: pa.Table, signatures: np.ndarray, cuts: np.ndarray, least: float, percent: int) -> pa.RecordBatch:
    """All pairs of a block's asking row and another row that may be alike and are in different groups."""
    ids, groups, asks, sizes = (table[x].to_numpy() for x in ("member", "within", "asks", "size"))
    odd = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(len(ids), -1)
    a, b, s = [ids[:0]], [ids[:0]], [np.zeros(0)]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        x, y = lo + np.flatnonzero(asks[lo:hi]), lo + np.flatnonzero(~asks[lo:hi])
        alike = estimate(signatures[x][:, None, :], signatures[y][None, :, :])
        i, j = np.nonzero((alike >= least) & (groups[x][:, None] != groups[y][None, :]))
        for at in range(0, len(i), 1 << 16):
            one, other = x[i[at : at + (1 << 16)]], y[j[at : at + (1 << 16)]]
            # Sets that differ in d members share (total - d) / 2 and cover (total + d) / 2.
            differ = np.maximum(np.bitwise_count(odd[one] ^ odd[other]).sum(axis=1, dtype=np.int64), np.abs(sizes[one] - sizes[other]))
            total = sizes[one] + sizes[other]
            may = 100 * (total - differ) >= percent * (total + differ)
            a.append(ids[one[may]]), b.append(ids[other[may]]), s.append(alike[i, j][at : at + (1 << 16)][may])
    return _pairs(*map(np.concatenate, (a, b, s)))


def _sets(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = scan(batch.column("text"))
            sets = [shingles(found.hashes[a:b], size).view(np.int64) for a, b in zip(found.first[:-1], found.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "items"])

    return rows


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id long, text).

    Two documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` percent of their union; groups are what links connect.  A-Z counts as
    lower case.  Returns doc_id, n_shingles, component_id (smallest doc_id of the group)
    and kept (whether the row is that document), one row per input row.  Texts without
    words, or null, are linked with nothing; rows without a doc_id stay alone and are
    kept; repeated rows are one document.  A pair at exactly the limit is missed with a
    probability of about one in a hundred thousand.
    """
    least = percent / 100 - MARGIN
    docs = docs.select("doc_id", "text")
    rows = stored(docs.mapInArrow(_signatures(words), "doc_id bigint, n_shingles bigint, content binary, signature binary, parity binary, bands array<bigint>"))
    # Equal sets are one class, and only its first document is compared.
    classes = stored(rows.filter("doc_id is not null and content is not null").groupBy("content")
               .agg(F.min("doc_id").alias("member"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"),
                    F.first("parity").alias("parity"), F.first("bands").alias("bands")))
    # Signatures travel only with members of a bucket that has others.
    members = classes.select("member", F.explode("bands").alias("band"))
    buckets = stored(members.groupBy("band").agg(F.count("*").alias("n"), F.min("member").alias("low"), F.max("member").alias("high")).filter("n > 1"))
    shared = stored(members.join(buckets.select("band", "n"), "band"))

    def compared(rows: DataFrame, compare: Callable, *sketches: str) -> DataFrame:
        return stored(rows.join(classes.select("member", "signature", *sketches), "member").repartition("block").sortWithinPartitions("block")
                .mapInArrow(_per_block(compare, least, percent), "a bigint, b bigint, alike double").groupBy("a", "b").agg(F.max("alike").alias("alike")))

    def sets_of(pairs: DataFrame) -> DataFrame:
        # Stored, few ids have a known small size and are sent to the texts; the texts aren't shuffled to find them.
        wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        return stored(docs.join(wanted, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(_sets(words), "doc_id bigint, items array<bigint>")
                .dropDuplicates(["doc_id"]))

    def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("x")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("y")), "b"))
        common = F.size(F.array_intersect("x", "y"))
        return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")

    parts = F.ceil(F.col("n") / BLOCK)
    block = F.xxhash64("band", "part").alias("block")
    dealt = shared.select("member", "band", F.pmod(F.xxhash64("member", "band"), parts).alias("part"))
    landmarks = (buckets.filter(parts > 1).select("band", "low", "high", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
                 .select(F.explode(F.array("low", "high")).alias("member"), "band", "part"))
    pairs = compared(dealt.union(landmarks).select("member", block), _forests)
    sets = sets_of(pairs)

    # First the strongest candidate of every document, then the other edges of the forests between groups still apart.
    ends = pairs.select(F.col("a").alias("id"), "alike", "a", "b").union(pairs.select("b", "alike", "a", "b"))
    first = ends.groupBy("id").agg(F.max(F.struct("alike", "a", "b")).alias("x")).select("x.a", "x.b").distinct()
    links = stored(confirmed(first, sets))
    labels = connected_components(links)
    label = lambda end: labels.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in"))
    apart = (pairs.join(first, ["a", "b"], "left_anti").join(label("a"), "a", "left").join(label("b"), "b", "left")
             .filter(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b"))
    links = stored(links.union(confirmed(apart, sets)))
    labels = connected_components(links)

    # Buckets that still hold several groups: all members outside the largest one ask every member, in blocks.
    placed = shared.filter("n > 2").join(labels, F.col("member") == F.col("node"), "left").select("member", "band", F.coalesce("component", "member").alias("within"))
    mixed = (placed.groupBy("band", "within").agg(F.count("*").alias("n")).groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "within")).alias("main"))
             .filter("n > main.n").select("band", F.col("main.within").alias("main"), parts.alias("across"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("down")))
    zero, spread = F.lit(0).cast("long"), F.xxhash64("member", "band")
    answers = F.transform(F.sequence(zero, F.col("down") - 1), lambda i: F.struct(i.alias("i"), F.pmod(spread, "across").alias("j"), F.lit(False).alias("asks")))
    asks = F.transform(F.sequence(zero, F.col("across") - 1), lambda j: F.struct(F.pmod(spread, "down").alias("i"), j.alias("j"), F.lit(True).alias("asks")))
    cells = (placed.join(mixed, "band").withColumn("cell", F.explode(F.when(F.col("within") == F.col("main"), answers).otherwise(F.concat(answers, asks))))
             .select("member", "within", "cell.asks", F.xxhash64("band", "cell.i", "cell.j").alias("block")))
    others = compared(cells, _between_groups, "parity", "size").join(pairs, ["a", "b"], "left_anti")
    labels = connected_components(links.union(confirmed(others.select("a", "b"), sets_of(others))))

    grouped = classes.join(labels, F.col("member") == F.col("node"), "left").select("content", F.coalesce("component", "member").alias("group_id"))
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("group_id", "doc_id"))
    return (rows.select("doc_id", "n_shingles", "content").join(grouped, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
