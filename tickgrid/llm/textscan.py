"""Word scanning over Arrow text columns, shared by the jobs of this subpackage.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D),
with A-Z lower-cased on request.  :func:`scan` hashes every word of a batch with
array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ASCII_WHITE = " \t\n\x0b\x0c\r"
CLOSING = np.isin(np.arange(256), list(b".,;:!?\"')"))

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, _SEGMENT + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for base in (_BASE, inverse):
            table = np.full(n, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can deal out rows."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def bare(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ends of words without up to three closing punctuation marks."""
    for _ in range(3):
        ends = ends - (CLOSING[data[ends - 1]] & (ends > starts + 1))
    return ends


def opening(size: int) -> Callable:
    """Ends of the first ``size`` bytes of words."""
    return lambda data, starts, ends: np.minimum(ends, starts + size)


@dataclass
class Scan:
    """Words of a batch: ``hashes``, their byte ``starts`` and ``ends``, and the row each begins in.

    ``forms`` has the hashes of the forms asked for, word by word.
    ``offsets`` bound the rows in ``data``; ``first[i]:first[i + 1]`` are the words of row ``i``.
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    forms: list[np.ndarray]

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.n_words)

    def repeats(self) -> np.ndarray:
        """Per row, the words equal to the one before."""
        same = np.concatenate(([False], self.hashes[1:] == self.hashes[:-1])) if len(self.hashes) else np.zeros(0, bool)
        same[self.first[:-1][self.n_words > 0]] = False
        return np.diff(np.concatenate(([0], np.cumsum(same)))[self.first])

    def count_bytes(self, table: np.ndarray) -> np.ndarray:
        """Per row, the number of bytes whose entry in the 256-entry ``table`` is true."""
        return np.diff(np.concatenate(([0], np.cumsum(table[self.data], dtype=np.int64)))[self.offsets])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; nulls are empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan(texts: pa.Array, lower: bool = True, forms: tuple[Callable, ...] = ()) -> Scan:
    """Hash all words of a string column, and each of the given ``forms`` of them."""
    data, offsets = text_buffers(texts)
    found = []
    at, n = 0, len(data)
    while at < n:
        to = min(n, at + _SEGMENT)
        while to < n and not SPACE[data[to]]:
            near = np.flatnonzero(SPACE[data[to : to + _SEGMENT]])
            to = min(n, to + (int(near[0]) if len(near) else _SEGMENT))
        breaks = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        starts, ends, hashes = _scan_segment(data[at:to], breaks, lower, forms)
        found.append((starts + at, ends + at, *hashes))
        at = to
    empty = np.zeros(0, np.int64)
    starts, ends, hashes, *more = (np.concatenate(x) for x in zip(*found)) if found else (empty, empty, *[empty.astype(np.uint64)] * (1 + len(forms)))
    return Scan(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets), more)


def _scan_segment(data: np.ndarray, breaks: np.ndarray, lower: bool, forms: tuple[Callable, ...]):
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    first[breaks] = inside[1:-1][breaks]
    breaks = breaks[breaks > 0]
    last[breaks - 1] = inside[1:-1][breaks - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    letters = (LOWER[data] if lower else data).astype(np.uint64)
    letters += np.uint64(1)
    letters *= power[: len(data)]
    np.cumsum(letters, out=sums[1:])
    cuts = (ends, *(form(data, starts, ends) for form in forms))
    return starts, ends, [mix((sums[cut] - sums[starts]) * inverse[starts]) for cut in cuts]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each holds about ``most`` bytes; a longer text comes alone."""
    for batch in batches:
        texts = batch.column(column)
        if not len(texts):
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at, base = 0, 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, base + most, side="right")))
            yield batch.slice(at, to - at)
            at, base = to, int(ends[to - 1])
