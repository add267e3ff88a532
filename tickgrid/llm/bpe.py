"""Encode texts by byte-pair merges, and decode the ids again.

Symbols of a word form a doubly linked list, and a queue holds neighbours that may merge,
those of the lowest rank first.  A merge leaves queued entries behind whose symbols have
changed since; they are skipped when their turn comes.  The tokenizer's own rules for
folding and splitting texts come from its file.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickgrid.llm.textscan import slices

# Words and pieces of words that each Python worker remembers before it starts afresh; about 200 MB.
REMEMBERED = 600_000


class BytePairs:
    """A tokenizer file whose merges are applied here.

    White space must separate words and be dropped, so that words are encoded one by one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        model = settings["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback") or settings.get("decoder"):
            raise ValueError("only byte-pair merges with whole vocabulary strings are known")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        added = settings["added_tokens"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in added}
        self.specials = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if added else None
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]
        library = Tokenizer.from_file(path)
        if library.pre_tokenizer.pre_tokenize_str("a b") != [("a", (0, 1)), ("b", (2, 3))]:
            raise ValueError("the tokenizer keeps white space")
        self.fold, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        names = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())
        self.pieces: dict[str, list[int]] = {}
        self.words: dict[bytes, bytes] = {}

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece of text, letter by letter merged in the order of ranks."""
        letters = [*piece[:-1], piece[-1] + self.suffix]
        symbols = [i for i in map(self.vocabulary.get, letters) if i is not None]
        n, merges = len(symbols), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(*merges[pair], at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        queue = [(rank, at, left, right, new) for rank, new, at, left, right in queue]
        heapq.heapify(queue)
        while queue:
            _, at, left, right, new = heapq.heappop(queue)
            gone = after[at]
            if gone >= n or symbols[at] != left or symbols[gone] != right:
                continue
            symbols[at], symbols[gone] = new, -1
            after[at] = far = after[gone]
            if far < n:
                before[far] = at
                if found := merges.get((new, symbols[far])):
                    heapq.heappush(queue, (found[0], at, new, symbols[far], found[1]))
            near = before[at]
            if near >= 0 and (found := merges.get((symbols[near], new))):
                heapq.heappush(queue, (found[0], near, symbols[near], new, found[1]))
        return [s for s in symbols if s >= 0]

    def _learn(self, words: list[bytes]) -> None:
        for word in words:
            text, ids = word.decode(), []
            for part in self.specials.split(text) if self.specials else [text]:
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for piece, _ in self.split(self.fold(part)):
                        if (known := self.pieces.get(piece)) is None:
                            known = self.pieces[piece] = self.merge(piece)
                        ids += known
            self.words[word] = np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Ids of each text; null texts have none."""
        split = [(t or "").encode().split() for t in texts]
        new = {w for ws in split for w in ws if w not in self.words}
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = {w for ws in split for w in ws}
        self._learn(list(new))
        rows = [b"".join(map(self.words.__getitem__, ws)) for ws in split]
        first = np.concatenate(([0], np.cumsum([len(r) // 4 for r in rows]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(first), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Vocabulary strings of each row of ids, joined by a blank."""
        strings = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values).cast(pa.string()))
        return pc.binary_join(strings, " ")


@lru_cache(maxsize=1)
def _known(path: str) -> BytePairs:
    """Kept from task to task, with the words that it knows."""
    return BytePairs(path)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id long, text), and the text that they decode to: doc_id, ids, decoded.

    Texts are encoded whole, without begin or end tokens; strings of special tokens inside
    texts become those tokens.  Null, empty and blank texts have no ids and decode to an empty
    text.  One row per input row, repeated rows and rows without a doc_id included.
    ``tokenizer_path`` names a file that every Python process can open.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _known(tokenizer_path)
        for batch in slices(batches, most=4 << 20):
            ids = pairs.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pairs.decode(ids)], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, ids array<int>, decoded string")
