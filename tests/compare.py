"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("trade_ticks", "prev_closes", "drop_files", "frame_forecasts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(df, folder: str, sql: str, digits: int = 6):
    cols, drows = duck(folder, sql)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    srows = spark_rows(df, cols)
    a, b = normalize(srows, digits), normalize(drows, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = sorted(sa - sb, key=repr)[:5]
        only_d = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} duckdb rows; spark-only {only_s}; duckdb-only {only_d}")
