"""The tree of common beginnings of conversations, with totals for every branch.

A node stands for the conversations that share their first turns.  Totals of branches are
rolled up by centroid decomposition: a node that halves its component is taken out, the
total of what hangs below it is added to all nodes from there to the component's top, and
the parts are treated alike.  So the work grows with the logarithm of the tree's size and not
with its depth.  Large trees are first cut into layers by the number of turns below a node,
and the components of a layer are rolled up side by side before the layer above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.llm.components import stored
from tickgrid.llm.skew import join_many

# Turns below a node of the lowest layer; each layer above takes this many times more.
LAYER = 100_000
# Turns of a conversation that are put in order at a time.
RUN = 1024
# Conversation ids of a node that are joined to one text at a time.
IDS = 1 << 16
NO_IDS = hashlib.sha256(b"").hexdigest()


def _running(rows: DataFrame, run: Column, order: list[Column | str], **values: Column) -> DataFrame:
    """``rows`` with sums of ``values`` up to each row of its conversation, and a first sum's total as ``length``.

    ``run`` cuts conversations into runs along ``order``, so that no task sorts a whole one.
    """
    rows = rows.withColumn("run", run)
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "run").agg(*(F.sum(v).alias(n) for n, v in values.items()))
    sums = sums.select("conv_id", "run", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in values),
                       F.sum(next(iter(values))).over(Window.partitionBy("conv_id")).alias("length"))
    so_far = Window.partitionBy("conv_id", "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *(F.sum(v).over(so_far).alias(n) for n, v in values.items()))
    kept = [c for c in rows.columns if c not in values and c != "run"]
    return rows.join(sums, ["conv_id", "run"]).select(*kept, *((F.col(n) + F.col(f"{n}_before")).alias(n) for n in values), "length")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation: conv_id, depth, length, bytes of the last turn and path, a digest of the turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = stored(turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"), F.octet_length(text).cast("long").alias("bytes")))
    run = F.coalesce(F.floor(F.col("turn") / RUN), F.lit(-1 << 62))
    ranked = stored(_running(turns, run, [F.col("turn").asc_nulls_first(), "x", "y"], depth=F.lit(1)).drop("turn"))
    # Sums over hashes of turns with their places name a beginning; halves of hashes can't overflow.
    places = F.xxhash64("depth", "x", "y"), F.xxhash64("y", "depth", "x")
    halves = {f"h{i}{j}": F.shiftright(p, 32) if j else p.bitwiseAND(F.lit(0xFFFFFFFF)) for i, p in enumerate(places) for j in (0, 1)}
    summed = _running(ranked.withColumnRenamed("length", "turns"), F.floor(F.col("depth") / RUN), ["depth"], **halves)
    path = F.struct(F.xxhash64("depth", *halves).alias("a"), F.xxhash64(*reversed(halves), "depth").alias("b"))
    begun = summed.select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("turns").cast("long").alias("length"), "bytes", path.alias("path"))
    ids = conversations.select("conv_id").filter("conv_id is not null").distinct().join(
        ranked.groupBy("conv_id").agg(F.max("length").cast("long").alias("length")), "conv_id", "left")
    zero = F.lit(0).cast("long")
    starts = ids.select("conv_id", zero.alias("depth"), F.coalesce("length", zero).alias("length"), zero.alias("bytes"),
                        F.struct(zero.alias("a"), zero.alias("b")).alias("path"))
    return stored(starts.union(begun))


def _tops(parent: np.ndarray, top: np.ndarray) -> np.ndarray:
    """The nearest node at or above each one that is a ``top``."""
    up = np.where(top, np.arange(len(parent)), parent)
    while not np.array_equal(further := up[up], up):
        up = further
    return up


def rolled_up(parent: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each node and all below it, for several trees at once.

    ``parent`` has the index of each node's parent, or -1.  ``size`` measures what each node
    holds with all below it, and grows strictly from a node to its parent.
    """
    size, sums = size.copy(), np.zeros_like(values)
    top, left = parent < 0, np.ones(len(parent), bool)
    component = _tops(parent, top)
    while left.any():
        path = left & (2 * size >= size[component])
        least = np.full(len(parent), np.iinfo(np.int64).max)
        np.minimum.at(least, component[path], size[path])
        centroid = path & (size == least[component])
        top = top | (centroid[parent] & (parent >= 0))
        parts = _tops(parent, top)
        totals = np.zeros_like(values)
        np.add.at(totals, parts[left], values[left])
        below, at = np.zeros_like(values), np.flatnonzero(centroid)
        below[component[at]] = values[at]
        under = np.flatnonzero(top & left & (parent >= 0))
        under = under[centroid[parent[under]]]
        np.add.at(below, component[parent[under]], totals[under])
        sums[path] += below[component[path]]
        size[path] -= least[component[path]]
        left &= ~centroid
        component = parts
    return sums


def _rolled_up_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Roll up runs of whole components, in rows sorted by their top."""

    def run(t: pa.Table) -> pa.RecordBatch:
        conv, depth, above = (t[c].to_numpy() for c in ("conv_id", "depth", "above"))
        inside = (conv != t["top_conv"].to_numpy()) | (depth != t["top_depth"].to_numpy())
        names, deepest = np.unique(conv), int(depth.max()) + 1
        codes = np.searchsorted(names, conv) * deepest + depth
        order = np.argsort(codes)
        parent = np.full(len(conv), -1)
        wanted = np.searchsorted(names, above[inside]) * deepest + depth[inside] - 1
        parent[inside] = order[np.searchsorted(codes, wanted, sorter=order)]
        sums = rolled_up(parent, t["below"].to_numpy(), np.stack([t["leaves"].to_numpy(), t["saved"].to_numpy()], axis=1))
        return pa.RecordBatch.from_arrays([*(t[c].combine_chunks() for c in ("conv_id", "depth", "above")), pa.array(~inside), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                          ["conv_id", "depth", "above", "is_top", "leaves", "saved"])

    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        ends = np.flatnonzero((np.diff(rest["top_conv"].to_numpy()) != 0) | (np.diff(rest["top_depth"].to_numpy()) != 0)) + 1
        if len(ends):
            yield run(rest.slice(0, int(ends[-1])))
            rest = rest.slice(int(ends[-1]))
    if rest is not None and rest.num_rows:
        yield run(rest)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined texts of each node, in rows sorted by node and place."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
            if node != (conv, depth):
                if digest:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), d)) for d in done], DIGESTS)
    if digest:
        yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), (*node, digest.hexdigest())))], DIGESTS)


DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, layer: int = LAYER) -> DataFrame:
    """Nodes of the tree of common beginnings of ``turns`` (conv_id long, turn, role, text).

    Each distinct sequence of a conversation's first turns is a node, and so is the empty
    beginning that all share.  Returns, all long but the last: conv_id, the smallest that begins
    so, and depth, the number of turns, which name a node; parent_conv_id (null for the
    root); n_convs, the conversations that begin so; n_children; n_leaves, nodes
    without children at or below the node; saved_tokens, the bytes of text that storing each
    node's last turn once saves at or below it; ends_sha256, a digest of the ids, ascending and
    joined by commas, of the conversations that end there.

    Turns are taken in order, null first, and those of equal number in a fixed order.  Null roles and texts
    are empty; rows without a conv_id are left out.  ``conversations`` (conv_id) adds those
    without turns.  Without any conversation there is no node.  A task holds at most
    ``layer`` leaves of a layer with the nodes above them.
    """
    rows = _prefixes(turns, turns if conversations is None else conversations.select("conv_id"))
    nodes = stored(rows.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("below"), F.max("bytes").alias("bytes")))
    most, limits = nodes.agg(F.max("below")).first()[0] or 0, [layer]
    while limits[-1] < most:
        limits.append(limits[-1] * layer)
    level = sum((F.col("below") > limit).cast("int") for limit in limits)
    placed = stored(join_many(rows.select("conv_id", "depth", "length", "path"), nodes.select("path", F.col("conv_id").alias("owner"), level.alias("level")), "path"))
    # A conversation owns the nodes that it is the smallest of: those from some depth on.
    here = F.struct("depth", "owner")
    lines = (placed.groupBy("conv_id", "level").agg(F.min(here).alias("top"), F.max(F.when(F.col("owner") != F.col("conv_id"), here)).alias("last"))
             .select(F.struct("conv_id", "level").alias("line"), "top", F.max("last").over(Window.partitionBy("conv_id")).alias("last")))
    lined = stored(nodes.select("*", level.alias("level")).withColumn("line", F.struct("conv_id", "level")))
    above = F.when(F.col("depth") > 0, F.when(F.col("last.depth") == F.col("depth") - 1, F.col("last.owner")).otherwise(F.col("conv_id")))
    nodes = stored(join_many(lined, lines, "line").select(
        "conv_id", "depth", "n_convs", "below", "level", above.alias("above"), F.col("top.owner").alias("top_conv"), F.col("top.depth").alias("top_depth"),
        (F.col("below") == F.col("n_convs")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")))

    sums = None
    for at in range(len(limits)):
        part = nodes.filter(F.col("level") == at)
        if sums is not None:
            hanging = (sums.filter("is_top and depth > 0").groupBy(F.col("above").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                       .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
            part = part.join(hanging, ["conv_id", "depth"], "left").withColumns(
                {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved")})
        part = part.select("conv_id", "depth", F.coalesce("above", F.lit(-1)).alias("above"), "below", "top_conv", "top_depth", "leaves", "saved")
        done = stored(part.repartition("top_conv", "top_depth").sortWithinPartitions("top_conv", "top_depth").mapInArrow(
            _rolled_up_components, "conv_id bigint, depth bigint, above bigint, is_top boolean, leaves bigint, saved bigint"))
        sums = done if sums is None else sums.union(done)

    children = nodes.filter("depth > 0").groupBy(F.col("above").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    ends = (placed.filter("depth = length").groupBy(F.col("owner"), "depth", F.floor(F.col("conv_id") / IDS).alias("place"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .withColumnRenamed("owner", "conv_id").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "place")
            .select("conv_id", "depth", "ids").mapInArrow(_digests, "conv_id bigint, depth bigint, ends_sha256 string"))
    node = ["conv_id", "depth"]
    return (nodes.select(*node, F.col("above").alias("parent_conv_id"), "n_convs")
            .join(sums.select(*node, F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")), node)
            .join(children, node, "left").join(ends, node, "left")
            .select(*node, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
