"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut a text at byte positions.  Positions where both cut bound the groups
of tokens that stand for the same bytes, and every token of one side of a group is linked
with every token of the other.  Character offsets and piece spans are coarse: tokens that
hold only some bytes of a character are placed by the bytes that they decode to.

Neither tokenizer joins characters across a word's leading blank or line break, so each
distinct word of a block of documents is encoded once.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.components import stored
from tickgrid.llm.textscan import slices

# A word with the white space before it.  Other white space than blanks and line breaks may belong to the word before.
WORD = re.compile(r"\s*\S+(?:(?![ \n])\s+\S*)*|\s+")
CROSSING = re.compile(r"[^\s▁][ \n▁]")
# Characters encoded at a time.
SLICE = 1 << 20
# Distinct words of a block of documents, which share one table of links.
BLOCK_WORDS = 400_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ROWS = pa.schema([("doc_id", pa.int64()), ("block", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups", pa.string()), ("words", pa.list_(pa.int32())),
                  ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64())), ("links", pa.list_(pa.int32())), ("link_first", pa.list_(pa.int32()))])
ROWS_DDL = (f"doc_id bigint, block bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, groups string, words array<int>, "
            "pairs array<bigint>, docs array<bigint>, links array<int>, link_first array<int>")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Side:
    """One tokenizer: ``encode`` gives ids and byte spans, ``bytes`` what each id decodes to."""

    def __init__(self, values: list[bytes], encode):
        self.encode = encode
        self.bytes = pa.array(values, pa.large_binary())
        self.lengths = np.array([len(v) for v in values], np.int64)
        self.names = pa.array([str(i) for i in range(len(values))], pa.string())


@lru_cache(maxsize=1)
def byte_level_side(path: str) -> Side:
    """A byte-level tokenizer file; special tokens' strings in texts are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters = byte_letters()
    values = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        values[i] = bytes(letters[c] for c in token)

    def encode(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2)
        if not text.isascii():
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            at = np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))))
            spans = at[spans]
        return np.array(found.ids, np.int64), spans[:, 0], spans[:, 1]

    return Side(values, encode)


@lru_cache(maxsize=1)
def piece_side(path: str) -> Side:
    """A sentence-piece model with byte fallback, which puts a blank before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(CROSSING.search(p) for p in pieces):
        raise ValueError("a piece goes on after the end of a word")
    values = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = model.encode(text, return_type="proto").pieces
        spans = np.array([(p.id, p.begin, p.end) for p in found], np.int64).reshape(-1, 3)
        return spans[:, 0], spans[:, 1], spans[:, 2]

    return Side(values, encode)


def ends(side: Side, ids: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Byte position where each token ends; spans that don't fit a token's bytes are refined by those."""
    n = np.arange(len(ids))
    total = np.cumsum(side.lengths[ids])
    last = np.maximum.accumulate(np.where(end - begin == side.lengths[ids], n, -1))
    return np.where(last >= 0, end[last] + total - total[last], total)


@dataclass
class Words:
    """Alignment of distinct words: tokens of both sides in order, cut into groups and words.

    ``a_first`` and ``b_first`` bound the tokens of each group, ``first`` the groups of each word.
    Words that a tokenizer doesn't give back are not ``whole``, and have no groups.
    """

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    first: np.ndarray
    whole: np.ndarray


def _align(a: Side, b: Side, words: list[str]) -> Words:
    """Align words that may stand next to each other in a text."""
    text = "x" + "".join(words)  # the blank that the piece model adds goes to a word of its own
    data = text.encode()
    ids, begins, stops = a.encode(text)
    a_ends = ends(a, ids, begins, stops)
    a_ids, ids, (begins, stops) = ids, *(lambda f: (f[0], f[1:]))(b.encode(text))
    begins = begins + 1
    begins[0] = 0
    b_ends = ends(b, ids, begins, stops + 1) - 1
    given = [b"".join(side.bytes.take(pa.array(i)).to_pylist()) for side, i in ((a, a_ids), (b, ids))]
    if given != [data, b" " + data]:
        if len(words) == 1:
            none = np.zeros(0, np.int64)
            return Words(none, none, np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(2, np.int64), np.zeros(1, bool))
        half = len(words) // 2
        return joined([_align(a, b, words[:half]), _align(a, b, words[half:])])
    cuts = np.intersect1d(a_ends, b_ends)
    first = np.searchsorted(cuts, np.cumsum([1, *(len(w.encode()) for w in words)]))
    a_first, b_first = (np.concatenate(([0], np.searchsorted(e, cuts, side="right"))) for e in (a_ends, b_ends))
    skip = first[0] + 1
    return Words(a_ids[a_first[skip] :], ids[b_first[skip] :], a_first[skip:] - a_first[skip], b_first[skip:] - b_first[skip],
                 first - first[0], np.ones(len(words), bool))


def joined(parts: list[Words]) -> Words:
    def bounds(name: str) -> np.ndarray:
        out, base = [np.zeros(1, np.int64)], 0
        for p in parts:
            out.append(getattr(p, name)[1:] + base)
            base += getattr(p, name)[-1]
        return np.concatenate(out)

    return Words(*(np.concatenate([getattr(p, n) for p in parts]) for n in ("a", "b")), *map(bounds, ("a_first", "b_first", "first")),
                 np.concatenate([p.whole for p in parts]))


def _joined_text(first: np.ndarray, strings: pa.Array, by: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), strings), by)


def _texts(words: Words, a: Side, b: Side) -> pa.Array:
    """Groups of each word as text: ids of both sides joined by commas, a bar between the sides, a semicolon between groups."""
    sides = [_joined_text(first, side.names.take(pa.array(ids)), ",") for side, ids, first in ((a, words.a, words.a_first), (b, words.b, words.b_first))]
    return _joined_text(words.first, pc.binary_join_element_wise(*sides, "|"), ";")


def _link_codes(words: Words, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Every link of each word as a_id * n_b + b_id, and where each word's links begin."""
    of_a, of_b = np.diff(words.a_first), np.diff(words.b_first)
    each = np.repeat(of_b, of_a)  # links of every token of the first side
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    other = np.repeat(np.repeat(words.b_first[:-1], of_a), each) + nth
    first = np.concatenate(([0], np.cumsum(of_a * of_b)))[words.first]
    return np.repeat(words.a, each) * n_b + words.b[other], first


def _per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[first])


def _ranges(first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions between the bounds of the chosen parts, and the bounds of these parts when put together."""
    sizes = first[at + 1] - first[at]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return np.repeat(first[at] - bounds[:-1], sizes) + np.arange(bounds[-1]), bounds


def _chosen(words: Words, at: np.ndarray) -> Words:
    groups, first = _ranges(words.first, at)
    (a, a_first), (b, b_first) = _ranges(words.a_first, groups), _ranges(words.b_first, groups)
    return Words(words.a[a], words.b[b], a_first, b_first, first, words.whole[at])


class Block:
    """Distinct words of a run of documents, aligned as they come up."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.index: dict[str, int] = {}
        self.words = _empty_words()
        self.texts = pa.array([], pa.string())
        self.seen: list[np.ndarray] = []

    def add(self, texts: list[str | None]) -> dict[str, np.ndarray | pa.Array]:
        index = self.index
        before = len(index)
        rows = [np.fromiter((index.setdefault(w, len(index)) for w in WORD.findall(" " + t)), np.int32) if t else np.zeros(0, np.int32) for t in texts]
        new = list(itertools.islice(index, before, None))
        if new:
            found = self._aligned(new)
            self.words = joined([self.words, found])
            self.texts = pa.concat_arrays([self.texts, _texts(found, self.a, self.b)])
        w = self.words
        rows = [r if w.whole[r].all() else r[:0] for r in rows]
        self.seen += rows
        first, flat = np.concatenate(([0], np.cumsum([len(r) for r in rows]))), np.concatenate(rows)
        of_a, of_b = np.diff(w.a_first), np.diff(w.b_first)
        counts = {"n_a": np.diff(w.a_first[w.first]), "n_b": np.diff(w.b_first[w.first]), "n_groups": np.diff(w.first),
                  "n_links": _per_row(of_a * of_b, w.first)}
        groups = _joined_text(first, self.texts.take(pa.array(flat)), ";")
        return {name: _per_row(each[flat], first) for name, each in counts.items()} | {
            "groups": groups, "words": pa.ListArray.from_arrays(first.astype(np.int32), pa.array(flat))}

    def _aligned(self, words: list[str]) -> Words:
        """Words that end in white space stand at the end of a text only, and are aligned alone."""
        parts, at, size = [], 0, 0
        for i, w in enumerate(words):
            size += len(w)
            if w[-1].isspace() or size > SLICE or i == len(words) - 1:
                to = i if w[-1].isspace() else i + 1
                parts += [_align(self.a, self.b, words[at:to])] * (to > at) + [_align(self.a, self.b, words[to : i + 1])] * (i + 1 > to)
                at, size = i + 1, 0
        return joined(parts)

    def links(self) -> dict[str, np.ndarray]:
        """Distinct links of the block, in how many of its documents each occurs, and each word's links by number."""
        codes, first = _link_codes(self.words, len(self.b.lengths))
        pairs, links = np.unique(codes, return_inverse=True)
        docs = np.zeros(len(pairs), np.int64)
        for row in self.seen:
            docs[np.unique(links[_ranges(first, np.unique(row))[0]])] += 1
        return {"pairs": pairs, "docs": docs, "links": links.astype(np.int32), "link_first": first.astype(np.int32)}

    def next(self) -> Block:
        """A new block that knows the words which came up more than once in this one."""
        block = Block(self.a, self.b)
        again = np.flatnonzero(np.bincount(np.concatenate([np.zeros(0, np.int32), *self.seen]), minlength=len(self.index)) > 1)[: BLOCK_WORDS // 2]
        kept = set(again.tolist())
        block.index = {w: n for n, w in enumerate(w for i, w in enumerate(self.index) if i in kept)}
        block.words, block.texts = _chosen(self.words, again), self.texts.take(pa.array(again))
        return block


def _empty_words() -> Words:
    none, start = np.zeros(0, np.int64), np.zeros(1, np.int64)
    return Words(none, none, start, start, start, np.zeros(0, bool))


def _record(columns: dict, n: int) -> pa.RecordBatch:
    """A batch with the given columns, and nulls in the others."""
    arrays = [columns.get(f.name) for f in ROWS]
    return pa.RecordBatch.from_arrays([pa.nulls(n, f.type) if x is None else pa.array(x, f.type) if isinstance(x, (np.ndarray, list)) else x
                                       for x, f in zip(arrays, ROWS)], schema=ROWS)


# The block that the next task of this Python worker starts with.
_following: dict[tuple[str, str], Block] = {}


def _aligned_rows(a_path: str, b_path: str, block_words: int):
    """A row per document, and after each block one with its links."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level_side(a_path), piece_side(b_path)
        number, paths = TaskContext.get().partitionId() << 32, (a_path, b_path)
        block = _following.pop(paths, None) or Block(*sides)
        for batch in slices(batches, most=4 << 20):
            found = block.add(batch.column("text").to_pylist())
            yield _record(found | {"doc_id": batch.column("doc_id"), "block": np.full(batch.num_rows, number)}, batch.num_rows)
            if len(block.index) > block_words:
                yield _record({"block": [number]} | {k: [v] for k, v in block.links().items()}, 1)
                number, block = number + 1, block.next()
        if block.seen:
            yield _record({"block": [number]} | {k: [v] for k, v in block.links().items()}, 1)
            _following[paths] = block.next()

    return rows


SUMS = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in [*COUNTS, "n_best", "count_sum"]), ("groups", pa.string())])


def _summed(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the counts of all links of each document of a block."""
    _following.clear()  # no more words to come
    table = block.filter(pc.is_valid(block["links"]))
    docs = block.filter(pc.is_null(block["links"]))
    links, first = (pc.list_flatten(table[c]).to_numpy() for c in ("links", "link_first"))
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(docs["words"]).to_numpy()))).astype(np.int64)
    words = pc.list_flatten(docs["words"]).to_numpy()
    sums = []
    for name in ("best", "docs"):
        values = np.zeros(int(links.max(initial=-1)) + 1, np.int64)
        values[counts["at"].to_numpy()] = counts[name].to_numpy()
        sums.append(_per_row(_per_row(values[links], first)[words], bounds))
    return pa.Table.from_arrays([docs["doc_id"], *(docs[c] for c in COUNTS), *map(pa.array, sums), docs["groups"]], schema=SUMS)


def align(docs: DataFrame, byte_level_path: str, piece_path: str, groups: Column | None = None,
          block_words: int = BLOCK_WORDS) -> DataFrame:
    """Groups of tokens of two tokenizers that stand for the same bytes, for each of ``docs`` (doc_id long, text).

    Returns doc_id, n_a and n_b (tokens of either side), n_groups, n_links (pairs of tokens
    in one group), count_sum (the sum over links of how many documents of ``docs`` hold that
    pair of ids linked), n_best (links whose count is the highest of their first id) and
    groups, one row per input row.  ``groups`` lists ids, as in ``12,7|3;9|4,4``; that text is
    longer than the document, so pass a column computed from it, such as a digest, if that does.

    A blank is put before each text.  Null and empty texts, and those that either tokenizer
    doesn't give back byte by byte, have no tokens: zeros and an empty list.  Strings of special
    tokens are plain text.  Repeated rows and rows without a doc_id count as documents of their own.
    Both paths name files that every Python process can open.  A block of documents ends when it
    has more than ``block_words`` distinct words, which bounds a task's memory.
    """
    kept = F.col("groups") if groups is None else groups
    rows = stored(docs.select("doc_id", "text").mapInArrow(_aligned_rows(byte_level_path, piece_path, block_words), ROWS_DDL).withColumn("groups", kept.cast("string")))
    tables = rows.filter("links is not null")
    ids = len(piece_side(piece_path).lengths)
    pairs = (tables.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "x"))
             .select("block", "at", "x.pairs", "x.docs").filter("docs > 0"))
    totals = pairs.groupBy("pairs").agg(F.sum("docs").alias("docs")).withColumn("a", F.expr(f"pairs div {ids}"))
    highest = totals.groupBy("a").agg(F.max("docs").alias("highest"))
    totals = totals.join(highest, "a").select("pairs", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    counts = pairs.select("block", "at", "pairs").join(totals, "pairs").select(F.col("block").alias("of"), "at", "docs", "best")
    schema = ", ".join(["doc_id bigint", *(f"{c} bigint" for c in [*COUNTS, "n_best", "count_sum"]), "groups string"])
    return (rows.select("block", "doc_id", *COUNTS, "groups", "words", "links", "link_first").groupBy("block")
            .cogroup(counts.groupBy("of")).applyInArrow(_summed, schema))
