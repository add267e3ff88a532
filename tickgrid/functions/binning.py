"""Board, price-limit, side and bin expressions for heatmap cells.

The order of floating-point operations follows the bin definitions exactly;
``floor`` exposes last-bit differences, so no epsilon is added and
``width_bucket`` is not used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickgrid.functions.keys import normalize_stock_id

INF = float("inf")
# White space a side value may be padded with (ASCII controls, no-break and ideographic spaces).
_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Daily price limits as the log of the limit ratio: 20% for the ChiNext (gem)
# and STAR boards, 10% for every other board.
R_MAX_WIDE = math.log(1.2)
R_MAX_NARROW = math.log(1.1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def board_type(stock_id: Column | str) -> Column:
    """``star`` (688...), ``gem`` (300..., 301...), ``main_board`` (other 6, 0, 3...) or ``unknown``."""
    s = normalize_stock_id(stock_id)
    return (
        F.when(s.startswith("688"), F.lit("star"))
        .when(s.startswith("300") | s.startswith("301"), F.lit("gem"))
        .when(s.startswith("6") | s.startswith("0") | s.startswith("3"), F.lit("main_board"))
        .otherwise(F.lit("unknown"))
    )


def price_limit(board: Column | str, override: float | None = None) -> Column:
    """``r_max`` of a board; a configured override applies to every board."""
    if override is not None:
        return F.lit(float(override))
    b = _col(board)
    return F.when(b.isin("gem", "star"), F.lit(R_MAX_WIDE)).otherwise(F.lit(R_MAX_NARROW))


def side_channel(side: Column | str) -> Column:
    """0 for a buy (B), 1 for a sell (S) after trimming white space and upper-casing; else null."""
    # translate + trim instead of a regex: the side is parsed once per tick.
    t = F.upper(F.trim(F.translate(_col(side), _WHITESPACE, " " * len(_WHITESPACE))))
    return F.when(t == "B", F.lit(0)).when(t == "S", F.lit(1)).cast("int")


def good_price(price: Column | str) -> Column:
    """Finite and positive; ``< inf`` also rules out NaN, which Spark orders above infinity."""
    p = _col(price)
    return p.isNotNull() & (p > 0) & (p < INF)


def good_volume(volume: Column | str) -> Column:
    v = _col(volume)
    return v.isNotNull() & (v >= 0) & (v < INF)


def _clip_index(i: Column, size: int) -> Column:
    return F.least(F.greatest(i, F.lit(0)), F.lit(size - 1)).cast("int")


def price_bin_tanh(price: Column | str, pref: Column | str, r_max: Column | str, width: int, s: float) -> Column:
    """Tanh-scaled log return against pref: finest near zero, ``price == pref`` is the middle bin."""
    r = _col(r_max)
    ret = F.log(_col(price) / _col(pref))
    clipped = F.least(F.greatest(ret, -r), r)
    t = F.tanh(clipped / F.lit(float(s))) / F.tanh(r / F.lit(float(s)))
    return _clip_index(F.floor((t + 1) / 2 * (width - 1)), width)


def price_bin_linear(price: Column | str, pref: Column | str, r_max: Column | str, width: int) -> Column:
    """Price ratio binned evenly over ``[exp(-r_max), exp(r_max)]``."""
    r = _col(r_max)
    lo = F.exp(-r)
    hi = F.exp(r)
    ratio = F.least(F.greatest(_col(price) / _col(pref), lo), hi)
    return _clip_index(F.floor((ratio - lo) / (hi - lo) * (width - 1)), width)


def volume_bin(volume: Column | str, height: int, v_cap: float) -> Column:
    """``log1p(volume)`` capped at ``log1p(v_cap)``, binned evenly; the top bin holds the cap."""
    cap = math.log1p(float(v_cap))
    v = F.least(F.log1p(_col(volume)), F.lit(cap))
    return _clip_index(F.floor(v / F.lit(cap) * (height - 1)), height)


def pixel_value(n: Column | str, pixel_scale: bool, count_cap: int) -> Column:
    """Trade count to a pixel in [0, 1] on a capped log scale, or the raw count when unscaled."""
    c = _col(n)
    if not pixel_scale:
        return c.cast("double")
    cap = math.log1p(float(count_cap))
    return (F.least(F.log1p(c), F.lit(cap)) / F.lit(cap)).cast("double")
