"""A minimal perfect hash over 64-bit keys, built and probed with array operations.

Each level owns a bit table twice as long as its keys.  Keys alone in their bit
stay there; the others move on to the next level.  A key's slot is the number of
bits set before its own, so ``n`` keys fill the slots 0 to ``n - 1``.
"""

from __future__ import annotations

import numpy as np

from tickgrid.llm.textscan import mix

_STEP = 0x9E3779B97F4A7C15


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ np.uint64((_STEP * (level + 1)) & (2**64 - 1))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Levels of packed bits; :meth:`build` makes one from distinct keys."""

    def __init__(self, sizes: list[int], levels: list[bytes]):
        self.sizes, self.levels = sizes, levels
        self._ranks: list[tuple[np.ndarray, np.ndarray]] = []
        before = 0
        for size, packed in zip(sizes, levels):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=size)
            ranks = np.cumsum(bits, dtype=np.int64) + before - 1
            before = int(ranks[-1]) + 1
            self._ranks.append((bits.astype(bool), ranks))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct uint64 values."""
        sizes, levels = [], []
        while len(keys):
            size = max(8, 2 * len(keys))
            at = _bits(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone).tobytes())
            keys = keys[~alone[at]]
        return cls(sizes, levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of every key; a key that was not built in gets any slot, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        rest = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self._ranks):
            at = _bits(keys[rest], level, len(bits))
            hit = bits[at]
            out[rest[hit]] = ranks[at[hit]]
            rest = rest[~hit]
            if not len(rest):
                break
        return out
