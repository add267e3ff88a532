"""Heatmap parameters, validated once on the driver before any job starts."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

BINNING_MODES = ("tanh", "linear")


@dataclass(frozen=True)
class HeatmapConfig:
    """Shape and binning of the per-minute price x volume heatmaps.

    ``t_slots`` and ``channels`` only size dense frames; the slot and side rules
    themselves are fixed by the exchange calendar.  ``r_max`` overrides the
    board's daily price limit (log of the limit ratio) for every stock when set.
    """

    t_slots: int = 239
    channels: int = 2
    height: int = 32
    width: int = 32
    r_max: float | None = None
    s: float = 0.02
    v_cap: float = 50000.0
    pixel_scale: bool = True
    count_cap: int = 128
    allow_fallback_pref: bool = False
    binning_mode: str = "tanh"

    def validate(self) -> "HeatmapConfig":
        """Raise ``ValueError`` for a parameter no stock-day could be built with."""
        if self.height <= 1 or self.width <= 1:
            raise ValueError("height and width must both exceed 1")
        if self.t_slots <= 0 or self.channels <= 0:
            raise ValueError("t_slots and channels must be positive")
        if not self.s > 0 or math.isinf(self.s):
            raise ValueError("s must be a positive finite number")
        if not self.v_cap > 0 or math.isinf(self.v_cap):
            raise ValueError("v_cap must be a positive finite number")
        if self.pixel_scale and self.count_cap <= 0:
            raise ValueError("count_cap must be positive when pixels are scaled")
        if self.binning_mode not in BINNING_MODES:
            raise ValueError(f"binning_mode must be one of {BINNING_MODES}")
        if self.r_max is not None:
            if not self.r_max > 0 or math.isinf(self.r_max):
                raise ValueError("r_max must be a positive finite number when given")
        return self

    def with_(self, **changes) -> "HeatmapConfig":
        return replace(self, **changes).validate()

    @property
    def frame_size(self) -> int:
        return self.channels * self.height * self.width


DEFAULT = HeatmapConfig()
