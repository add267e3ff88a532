"""Key expressions: stock id and trading day from tick-file paths and feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One folder whose first run of digits has exactly N digits; non-digits around
# the run (such as 2024年 or 4月) are ignored.  Written without look-arounds so
# the same text serves both Spark and DuckDB.
_RUN_END = r"(?:[^/0-9][^/]*)?/"


def _folder_run(n: str) -> str:
    return r"[^/0-9]*([0-9]{" + n + r"})" + _RUN_END


# Date rules, tried in order; the greedy "^.*/" prefix makes each rule pick the
# innermost folder (or run of folders) that fits, and an earlier rule wins at
# any depth.
DATE_RULE_ISO = r"^.*/([0-9]{4}-[0-9]{2}-[0-9]{2})/"
DATE_RULE_8 = r"^.*/" + _folder_run("8")
DATE_RULE_YMD = r"^.*/" + _folder_run("4") + _folder_run("1,2") + _folder_run("1,2")
DATE_RULE_YM_D = r"^.*/" + _folder_run("6") + _folder_run("1,2")

_WS_EDGES = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim white space (tabs and newlines included) from both ends."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def normalize_stock_id(c: Column | str) -> Column:
    """Trim, and zero-pad all-digit codes shorter than six characters.

    Longer codes and codes with other characters (``600000.SH``) are kept as they are.
    """
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]{1,5}$"), F.lpad(t, 6, "0")).otherwise(t)


def file_name(path: Column | str) -> Column:
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def stock_id_from_path(path: Column | str) -> Column:
    """The file name without its last suffix, trimmed and zero-padded."""
    name = file_name(path)
    stem = F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)
    return normalize_stock_id(F.when(stem == "", name).otherwise(stem))


def _dir_of(path: Column | str) -> Column:
    # Folders only: everything up to the last slash, with a leading slash so
    # that the first folder is bounded like the others.
    return F.concat(F.lit("/"), F.regexp_extract(_col(path), r"^(.*/)[^/]*$", 1))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def date_from_path(path: Column | str) -> Column:
    """Struct ``(trade_date date, date_rule int)`` by the four folder rules.

    The first rule whose folder pattern matches decides; a match that is not a
    calendar day gives a null date and a null rule, as does no match at all.
    """
    d = _dir_of(path)
    iso = F.regexp_extract(d, DATE_RULE_ISO, 1)
    r8 = F.regexp_extract(d, DATE_RULE_8, 1)
    y3 = F.regexp_extract(d, DATE_RULE_YMD, 1)
    m3 = F.regexp_extract(d, DATE_RULE_YMD, 2)
    d3 = F.regexp_extract(d, DATE_RULE_YMD, 3)
    ym4 = F.regexp_extract(d, DATE_RULE_YM_D, 1)
    d4 = F.regexp_extract(d, DATE_RULE_YM_D, 2)
    date = (
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
        .when(r8 != "", F.try_to_date(r8, "yyyyMMdd"))
        .when(y3 != "", _ymd(y3, m3, d3))
        .when(ym4 != "", _ymd(F.substring(ym4, 1, 4), F.substring(ym4, 5, 2), d4))
    )
    rule = (
        F.when(iso != "", F.lit(1))
        .when(r8 != "", F.lit(2))
        .when(y3 != "", F.lit(3))
        .when(ym4 != "", F.lit(4))
    )
    return F.struct(date.alias("trade_date"), F.when(date.isNotNull(), rule).cast("int").alias("date_rule"))


# Date forms of the previous-close feed, each gated by an exact shape so no parser guesses.
FEED_DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
)
# Close files come from many places and use more forms.
FILE_DATE_FORMS = (
    *FEED_DATE_FORMS,
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$", "yyyy.M.d"),
)
MIDNIGHT = r"[ T]00:00(:00(\.0+)?)?$"


def _parse_date(text: Column, forms: tuple[tuple[str, str], ...]) -> Column:
    out = None
    for shape, fmt in forms:
        parsed = F.try_to_date(text, fmt)
        out = F.when(text.rlike(shape), parsed) if out is None else out.when(text.rlike(shape), parsed)
    return out


def parse_feed_date(c: Column | str) -> Column:
    """Date from ``YYYY-MM-DD``, ``YYYYMMDD``, ``YYYY/MM/DD`` or ``MM/DD/YYYY``; else null."""
    return _parse_date(strip_ws(c), FEED_DATE_FORMS)


def parse_file_date(c: Column | str) -> Column:
    """Date from a year-first form with ``-``, ``/``, ``.`` or nothing between, or ``MM/DD/YYYY``; else null.

    Months and days may lack their zero, and a time of midnight may follow.
    """
    return _parse_date(F.regexp_replace(strip_ws(c), MIDNIGHT, ""), FILE_DATE_FORMS)


# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Excludes NaN, Infinity and Spark's lenient "1d".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column | str) -> Column:
    """Text to a finite double, or null when it is not a plain number."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
