"""Clock-time expressions: trade time text to seconds, session slots and minutes.

All functions map ``Column -> Column`` and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first h:m:s run anywhere in the text, one or two digits each.
HMS_PATTERN = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"

# Session calendar in seconds after midnight; each range includes its start and
# excludes its end.  Call auction 09:25-09:26 is slot 0, the morning session
# 09:30-11:30 slots 1-120, the afternoon 13:00-14:57 slots 121-237 and the
# closing auction 15:00-15:01 slot 238.  239 slots in all.
OPEN_AUCTION = (33900, 33960)
MORNING = (34200, 41400)
AFTERNOON = (46800, 53820)
CLOSE_AUCTION = (54000, 54060)
SESSION_SLOTS = 239

# Named gaps outside the session, in seconds; start included, end excluded.
# Seconds 53820-53880 (14:57-14:58) fall in no named gap and are labelled "other".
GAP_LABELS = (
    "before_0925",
    "between_0926_0930",
    "between_1130_1300",
    "between_1458_1500",
    "after_1501",
)
OTHER_GAP = "other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clock_fast_path(t: Column) -> Column:
    """Seconds for the common ``HH:MM:SS`` and ``H:MM:SS`` texts without a regex; else null.

    One ``translate`` maps every digit to ``d`` so a single comparison checks
    the shape.  Both shapes give exactly what the regex rule gives, so this is
    only a cheaper route to the same value for most rows.
    """
    shape = F.translate(t, "0123456789d", "ddddddddddx")  # a letter d is no digit

    def secs(hl: int, m0: int, s0: int) -> Column:
        h = F.substring(t, 1, hl).cast("int")
        return h * 3600 + F.substring(t, m0, 2).cast("int") * 60 + F.substring(t, s0, 2).cast("int")

    return F.when(shape == "dd:dd:dd", secs(2, 4, 7)).when(shape == "d:dd:dd", secs(1, 3, 6))


def time_to_seconds(text: Column | str) -> Column:
    """Seconds after midnight of the first ``h:m:s`` run in the text; -1 if none.

    No range check: ``24:00:05`` gives 86405.  Null or empty text gives -1.
    """
    t = _col(text)
    h = F.regexp_extract(t, HMS_PATTERN, 1)
    m = F.regexp_extract(t, HMS_PATTERN, 2)
    s = F.regexp_extract(t, HMS_PATTERN, 3)
    by_regex = F.when(h == "", F.lit(-1)).otherwise(h.cast("int") * 3600 + m.cast("int") * 60 + s.cast("int"))
    return F.when(t.isNull(), F.lit(-1)).otherwise(F.coalesce(_clock_fast_path(t), by_regex)).cast("int")


def _slot_of_minute(m: int) -> int:
    sec = m * 60
    if OPEN_AUCTION[0] <= sec < OPEN_AUCTION[1]:
        return 0
    if MORNING[0] <= sec < MORNING[1]:
        return 1 + (sec - MORNING[0]) // 60
    if AFTERNOON[0] <= sec < AFTERNOON[1]:
        return 121 + (sec - AFTERNOON[0]) // 60
    if CLOSE_AUCTION[0] <= sec < CLOSE_AUCTION[1]:
        return 238
    return -1


# Every session boundary falls on a whole minute, so the slot of a second is
# the slot of its minute: one array lookup instead of a chain of range tests.
SLOT_BY_MINUTE = tuple(_slot_of_minute(m) for m in range(1440))
# One SQL array literal: a single call builds the lookup table.
_SLOT_TABLE_SQL = "array(" + ",".join(str(v) for v in SLOT_BY_MINUTE) + ")"


def session_slot(sec: Column | str) -> Column:
    """Session slot 0-238 of a second of the day, or -1 outside the session."""
    table = F.expr(_SLOT_TABLE_SQL)
    minute = F.floor(_col(sec) / 60).cast("int")
    return F.coalesce(F.get(table, minute), F.lit(-1)).cast("int")


def slot_start_second(slot: Column | str) -> Column:
    """First second of the day that falls in a session slot (null for -1)."""
    k = _col(slot)
    return (
        F.when(k == 0, F.lit(OPEN_AUCTION[0]))
        .when((k >= 1) & (k <= 120), MORNING[0] + (k - 1) * 60)
        .when((k >= 121) & (k <= 237), AFTERNOON[0] + (k - 121) * 60)
        .when(k == 238, F.lit(CLOSE_AUCTION[0]))
        .cast("int")
    )


def gap_label(sec: Column | str) -> Column:
    """Named out-of-session gap of a parsed second; null inside the session."""
    s = _col(sec)
    return (
        F.when(session_slot(s) >= 0, F.lit(None).cast("string"))
        .when(s < OPEN_AUCTION[0], F.lit("before_0925"))
        .when((s >= OPEN_AUCTION[1]) & (s < MORNING[0]), F.lit("between_0926_0930"))
        .when((s >= MORNING[1]) & (s < AFTERNOON[0]), F.lit("between_1130_1300"))
        .when((s >= 53880) & (s < CLOSE_AUCTION[0]), F.lit("between_1458_1500"))
        .when(s >= CLOSE_AUCTION[1], F.lit("after_1501"))
        .otherwise(F.lit(OTHER_GAP))
    )


_INT_PART = r"^\s*[+-]?[0-9]+\s*$"


def minute_of_day(text: Column | str) -> Column:
    """``hour*60 + minute`` from the first two ``:``-separated parts of the trimmed text.

    Unlike :func:`time_to_seconds` it accepts ``09:30`` and rejects a date
    prefix such as ``2024-01-02 09:30:01``.  Null when it does not apply.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    parts = F.split(t, ":")
    h = F.get(parts, 0)
    m = F.get(parts, 1)
    ok = (F.size(parts) >= 2) & h.rlike(_INT_PART) & m.rlike(_INT_PART)
    hh = F.regexp_replace(h, r"\s", "").try_cast("int")
    mm = F.regexp_replace(m, r"\s", "").try_cast("int")
    return F.when(ok, hh * 60 + mm).cast("int")


def minute_label(minute: Column | str) -> Column:
    """``HH:MM`` for minutes 0-1439, else null."""
    m = _col(minute)
    return F.when(
        (m >= 0) & (m < 1440),
        F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), (m % 60).cast("int")),
    )
