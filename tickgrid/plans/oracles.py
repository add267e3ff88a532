"""DuckDB SQL stating what the queries return, as an independent check of the Spark plans.

The SQL runs over views named after the landed tables (``trade_ticks``,
``prev_closes``).  It is written for a single-node engine from the rules the
queries document, not derived from the Spark code.
"""

from __future__ import annotations

# Shared building blocks ------------------------------------------------------

# Distinct lines, their clock facts and classes.
TICK_LINES_SQL = r"""
lines AS (
  SELECT source_file, line_no,
         any_value(time_text) AS time_text, any_value(price) AS price,
         any_value(volume) AS volume, any_value(side) AS side, min(landed_at) AS landed_at,
         count(*) AS copies
  FROM trade_ticks GROUP BY source_file, line_no
),
timed AS (
  SELECT *,
    CASE WHEN time_text IS NULL OR regexp_extract(time_text, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 1) = '' THEN -1
         ELSE CAST(regexp_extract(time_text, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 1) AS INT) * 3600
            + CAST(regexp_extract(time_text, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 2) AS INT) * 60
            + CAST(regexp_extract(time_text, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 3) AS INT) END AS sec
  FROM lines
),
facts AS (
  SELECT *,
    CASE WHEN sec >= 33900 AND sec < 33960 THEN 0
         WHEN sec >= 34200 AND sec < 41400 THEN 1 + (sec - 34200) // 60
         WHEN sec >= 46800 AND sec < 53820 THEN 121 + (sec - 46800) // 60
         WHEN sec >= 54000 AND sec < 54060 THEN 238 ELSE -1 END AS slot,
    CASE upper(regexp_replace(side, '^\s+|\s+$', '', 'g')) WHEN 'B' THEN 0 WHEN 'S' THEN 1 END AS channel,
    (price IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND isfinite(volume) AND volume >= 0) AS good
  FROM timed
)"""

FILE_KEYS_SQL = r"""
fnames AS (
  SELECT DISTINCT source_file,
    '/' || regexp_extract(source_file, '^(.*/)[^/]*$', 1) AS d,
    regexp_extract(source_file, '([^/]*)$', 1) AS name
  FROM trade_ticks
),
fparts AS (
  SELECT source_file,
    regexp_replace(CASE WHEN regexp_extract(name, '^(.+)\.[^.]*$', 1) = '' THEN name
                        ELSE regexp_extract(name, '^(.+)\.[^.]*$', 1) END, '^\s+|\s+$', '', 'g') AS stem,
    regexp_extract(d, '^.*/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS r1,
    regexp_extract(d, '^.*/[^/0-9]*([0-9]{8})(?:[^/0-9][^/]*)?/', 1) AS r2,
    regexp_extract(d, '^.*/[^/0-9]*([0-9]{4})(?:[^/0-9][^/]*)?/[^/0-9]*([0-9]{1,2})(?:[^/0-9][^/]*)?/[^/0-9]*([0-9]{1,2})(?:[^/0-9][^/]*)?/', 1) AS y3,
    regexp_extract(d, '^.*/[^/0-9]*([0-9]{4})(?:[^/0-9][^/]*)?/[^/0-9]*([0-9]{1,2})(?:[^/0-9][^/]*)?/[^/0-9]*([0-9]{1,2})(?:[^/0-9][^/]*)?/', 2) AS m3,
    regexp_extract(d, '^.*/[^/0-9]*([0-9]{4})(?:[^/0-9][^/]*)?/[^/0-9]*([0-9]{1,2})(?:[^/0-9][^/]*)?/[^/0-9]*([0-9]{1,2})(?:[^/0-9][^/]*)?/', 3) AS d3,
    regexp_extract(d, '^.*/[^/0-9]*([0-9]{6})(?:[^/0-9][^/]*)?/[^/0-9]*([0-9]{1,2})(?:[^/0-9][^/]*)?/', 1) AS ym4,
    regexp_extract(d, '^.*/[^/0-9]*([0-9]{6})(?:[^/0-9][^/]*)?/[^/0-9]*([0-9]{1,2})(?:[^/0-9][^/]*)?/', 2) AS d4
  FROM fnames
),
fdates AS (
  SELECT source_file,
    CASE WHEN regexp_full_match(stem, '[0-9]{1,5}') THEN lpad(stem, 6, '0') ELSE stem END AS stock_id,
    CASE WHEN r1 <> '' THEN 1 WHEN r2 <> '' THEN 2 WHEN y3 <> '' THEN 3 WHEN ym4 <> '' THEN 4 END AS rule,
    CAST(CASE WHEN r1 <> '' THEN try_strptime(r1, '%Y-%m-%d')
         WHEN r2 <> '' THEN try_strptime(r2, '%Y%m%d')
         WHEN y3 <> '' THEN try_strptime(y3 || '-' || lpad(m3, 2, '0') || '-' || lpad(d3, 2, '0'), '%Y-%m-%d')
         WHEN ym4 <> '' THEN try_strptime(substr(ym4, 1, 4) || '-' || substr(ym4, 5, 2) || '-' || lpad(d4, 2, '0'), '%Y-%m-%d')
         END AS DATE) AS trade_date
  FROM fparts
),
files AS (
  SELECT source_file, stock_id, trade_date, CASE WHEN trade_date IS NULL THEN NULL ELSE rule END AS date_rule,
    trade_date IS NOT NULL AND source_file = max(source_file) OVER (PARTITION BY stock_id, trade_date) AS counted
  FROM fdates
)"""

PREFS_SQL = r"""
pc AS (
  SELECT rec_no,
    CASE WHEN regexp_full_match(regexp_replace(stock_id, '^\s+|\s+$', '', 'g'), '[0-9]{1,5}')
         THEN lpad(regexp_replace(stock_id, '^\s+|\s+$', '', 'g'), 6, '0')
         ELSE regexp_replace(stock_id, '^\s+|\s+$', '', 'g') END AS stock_id,
    regexp_replace(trade_date, '^\s+|\s+$', '', 'g') AS dt,
    regexp_replace(prev_close, '^\s+|\s+$', '', 'g') AS pv
  FROM prev_closes
),
pc2 AS (
  SELECT rec_no, stock_id,
    CAST(CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d')
         WHEN regexp_full_match(dt, '[0-9]{8}') THEN try_strptime(dt, '%Y%m%d')
         WHEN regexp_full_match(dt, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(dt, '%Y/%m/%d')
         WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(dt, '%m/%d/%Y') END AS DATE) AS trade_date,
    CASE WHEN regexp_full_match(pv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(pv AS DOUBLE) END AS pref
  FROM pc
),
prefs AS (
  SELECT stock_id, trade_date, arg_max(pref, rec_no) AS pref, max(rec_no) AS rec_no
  FROM pc2 WHERE stock_id IS NOT NULL AND stock_id <> '' AND trade_date IS NOT NULL AND pref IS NOT NULL
  GROUP BY stock_id, trade_date
)"""

BOARD_SQL = r"""CASE WHEN starts_with({s}, '688') THEN 'star'
  WHEN starts_with({s}, '300') OR starts_with({s}, '301') THEN 'gem'
  WHEN starts_with({s}, '6') OR starts_with({s}, '0') OR starts_with({s}, '3') THEN 'main_board' ELSE 'unknown' END"""


def _board(col: str) -> str:
    return BOARD_SQL.format(s=col)


def _rmax(col: str) -> str:
    return f"CASE WHEN ({_board(col)}) IN ('gem', 'star') THEN ln(1.2) ELSE ln(1.1) END"


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


# Counted ticks of built stock-days (one file per stock-day, pref > 0).
BUILT_SQL = r"""
built AS (
  SELECT f.source_file, f.stock_id, f.trade_date, p.pref, {rmax} AS r_max
  FROM files f JOIN prefs p USING (stock_id, trade_date)
  WHERE f.counted AND p.pref > 0
),
counted AS (
  SELECT b.stock_id, b.trade_date, b.pref, b.r_max, x.*
  FROM facts x JOIN built b USING (source_file)
  WHERE x.slot >= 0 AND x.good AND x.channel IS NOT NULL
)""".replace("{rmax}", _rmax("f.stock_id"))


def _cells_sql(xbin: str) -> str:
    return _with(TICK_LINES_SQL, FILE_KEYS_SQL, PREFS_SQL, BUILT_SQL) + f"""
SELECT stock_id, trade_date, slot, channel,
  CAST(least(greatest(floor(least(ln(1 + volume), ln(50001)) / ln(50001) * 31), 0), 31) AS INT) AS y,
  CAST(least(greatest({xbin}, 0), 31) AS INT) AS x,
  count(*) AS n,
  least(ln(1 + count(*)), ln(129)) / ln(129) AS pixel
FROM counted GROUP BY ALL"""


TANH_X = "floor((tanh(least(greatest(ln(price / pref), -r_max), r_max) / 0.02) / tanh(r_max / 0.02) + 1) / 2 * 31)"
LINEAR_X = "floor((least(greatest(price / pref, exp(-r_max)), exp(r_max)) - exp(-r_max)) / (exp(r_max) - exp(-r_max)) * 31)"

HEATMAP_CELLS_SQL = _cells_sql(TANH_X)
HEATMAP_CELLS_LINEAR_SQL = _cells_sql(LINEAR_X)

TICK_QUALITY_COUNTS_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL) + r"""
SELECT f.stock_id, f.trade_date,
  count(*) AS total_ticks,
  count(*) FILTER (WHERE slot < 0) AS out_of_session_count,
  count(*) FILTER (WHERE slot >= 0 AND NOT good) AS bad_value_count,
  count(*) FILTER (WHERE slot >= 0 AND good AND channel IS NULL) AS unknown_type_count,
  count(*) FILTER (WHERE slot >= 0 AND good AND channel IS NOT NULL) AS counted_ticks
FROM facts x JOIN files f USING (source_file)
WHERE f.counted GROUP BY ALL"""

FILE_STATUS_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL, PREFS_SQL) + r"""
, per_file AS (
  SELECT source_file, count(*) AS n,
    count(*) FILTER (WHERE slot < 0) AS oos,
    count(*) FILTER (WHERE slot >= 0 AND good AND channel IS NULL) AS unk
  FROM facts GROUP BY source_file
)
SELECT f.source_file, f.stock_id, f.trade_date,
  CASE WHEN f.trade_date IS NULL THEN 'error' WHEN p.pref IS NULL THEN 'skipped'
       WHEN p.pref <= 0 THEN 'error' ELSE 'ok' END AS status,
  CASE WHEN f.trade_date IS NULL THEN 'parse_error' WHEN p.pref IS NULL THEN 'pref_missing'
       WHEN p.pref <= 0 THEN 'pref_invalid' END AS reason,
  CASE WHEN f.trade_date IS NULL THEN 0 ELSE n END AS total_ticks,
  CASE WHEN f.trade_date IS NOT NULL AND p.pref > 0 THEN oos ELSE 0 END AS out_of_session_count,
  CASE WHEN f.trade_date IS NOT NULL AND p.pref > 0 THEN unk ELSE 0 END AS unknown_type_count,
  false AS used_fallback_pref
FROM files f JOIN per_file USING (source_file) LEFT JOIN prefs p USING (stock_id, trade_date)"""

RUN_SUMMARY_SQL = "WITH st AS (" + FILE_STATUS_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + r")) " + r"""
SELECT count(*) AS total_files,
  count(*) FILTER (WHERE status = 'ok') AS processed,
  count(*) FILTER (WHERE status = 'skipped') AS skipped,
  count(*) FILTER (WHERE status = 'error') AS failed,
  coalesce(sum(unknown_type_count) FILTER (WHERE status = 'ok'), 0) AS unknown_type_total,
  coalesce(sum(out_of_session_count) FILTER (WHERE status = 'ok'), 0) AS out_of_session_total
FROM st"""

LOAD_PREV_CLOSES_SQL = _with(PREFS_SQL) + "\nSELECT stock_id, trade_date, pref, rec_no FROM prefs"

PATH_KEYS_SQL = _with(FILE_KEYS_SQL) + "\nSELECT source_file, stock_id, trade_date, date_rule FROM files"

STOCK_BOARDS_SQL = _with(FILE_KEYS_SQL) + f"""
SELECT DISTINCT stock_id, {_board('stock_id')} AS board, {_rmax('stock_id')} AS r_max FROM files"""

OUT_OF_SESSION_TOTALS_SQL = _with(TICK_LINES_SQL) + r"""
SELECT count(*) AS total_ticks,
  count(*) FILTER (WHERE sec >= 0 AND slot = -1) AS out_of_session,
  count(*) FILTER (WHERE sec = -1) AS invalid_time
FROM facts"""

OUT_OF_SESSION_TICKS_SQL = _with(TICK_LINES_SQL) + r"""
SELECT source_file, line_no, time_text, sec FROM facts WHERE sec >= 0 AND slot = -1"""

OUT_OF_SESSION_MINUTES_SQL = _with(TICK_LINES_SQL) + r"""
, c AS (SELECT sec // 60 AS minute, count(*) AS n FROM facts WHERE sec >= 0 AND slot = -1 AND sec < 86400 GROUP BY 1)
SELECT CAST(m.minute AS INT) AS minute, printf('%02d:%02d', m.minute // 60, m.minute % 60) AS label, coalesce(c.n, 0) AS count
FROM (SELECT range AS minute FROM range(1440)) m LEFT JOIN c USING (minute)"""

OUT_OF_SESSION_BUCKETS_SQL = _with(TICK_LINES_SQL) + r"""
, o AS (
  SELECT CASE WHEN sec < 33900 THEN 'before_0925'
              WHEN sec >= 33960 AND sec < 34200 THEN 'between_0926_0930'
              WHEN sec >= 41400 AND sec < 46800 THEN 'between_1130_1300'
              WHEN sec >= 53880 AND sec < 54000 THEN 'between_1458_1500'
              WHEN sec >= 54060 THEN 'after_1501' ELSE 'other' END AS bucket
  FROM facts WHERE sec >= 0 AND slot = -1
),
labels AS (SELECT * FROM (VALUES ('before_0925'), ('between_0926_0930'), ('between_1130_1300'),
                                 ('between_1458_1500'), ('after_1501'), ('other')) t(bucket)),
c AS (SELECT l.bucket, count(o.bucket) AS ticks FROM labels l LEFT JOIN o USING (bucket) GROUP BY l.bucket)
SELECT bucket, ticks, ticks / sum(ticks) OVER () AS share FROM c
WHERE (bucket <> 'other' OR ticks > 0) AND (SELECT count(*) FROM o) > 0"""

INVALID_TIME_TEXTS_SQL = _with(TICK_LINES_SQL) + r"""
SELECT time_text, count(*) AS rows, count(DISTINCT source_file) AS files FROM facts WHERE sec = -1 GROUP BY time_text"""

MINUTE_SQL = r"""CASE WHEN len(string_split(regexp_replace(time_text, '^\s+|\s+$', '', 'g'), ':')) >= 2
   AND regexp_full_match(string_split(regexp_replace(time_text, '^\s+|\s+$', '', 'g'), ':')[1], '\s*[+-]?[0-9]+\s*')
   AND regexp_full_match(string_split(regexp_replace(time_text, '^\s+|\s+$', '', 'g'), ':')[2], '\s*[+-]?[0-9]+\s*')
  THEN CAST(trim(string_split(regexp_replace(time_text, '^\s+|\s+$', '', 'g'), ':')[1]) AS INT) * 60
     + CAST(trim(string_split(regexp_replace(time_text, '^\s+|\s+$', '', 'g'), ':')[2]) AS INT) END"""

TRADES_PER_MINUTE_SQL = _with(TICK_LINES_SQL) + f"""
, m AS (SELECT source_file, {MINUTE_SQL} AS minute FROM lines)
SELECT source_file, CAST(minute AS INT) AS minute, count(*) AS trades FROM m WHERE minute IS NOT NULL GROUP BY ALL"""

TRADE_FREQUENCY_PROFILE_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL) + f"""
, m AS (SELECT source_file, {MINUTE_SQL} AS minute FROM lines),
t AS (SELECT source_file, minute, count(*) AS trades FROM m WHERE minute IS NOT NULL GROUP BY ALL)
SELECT t.source_file, f.stock_id, f.trade_date,
  sum(trades) AS total_trades, count(*) AS active_minutes, avg(trades) AS mean,
  CASE WHEN count(*) > 1 THEN stddev_samp(trades) END AS std,
  min(trades) AS min, max(trades) AS max,
  quantile_cont(trades, 0.5) AS p50, quantile_cont(trades, 0.75) AS p75, quantile_cont(trades, 0.9) AS p90,
  quantile_cont(trades, 0.95) AS p95, quantile_cont(trades, 0.99) AS p99, quantile_cont(trades, 0.999) AS p999
FROM t JOIN files f USING (source_file) WHERE f.trade_date IS NOT NULL GROUP BY ALL"""

SESSION_TIME_MAP_SQL = r"""
WITH d AS (SELECT DISTINCT time_text FROM trade_ticks WHERE time_text IS NOT NULL),
s AS (
  SELECT time_text,
    CASE WHEN regexp_extract(time_text, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 1) = '' THEN -1
         ELSE CAST(regexp_extract(time_text, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 1) AS INT) * 3600
            + CAST(regexp_extract(time_text, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 2) AS INT) * 60
            + CAST(regexp_extract(time_text, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 3) AS INT) END AS sec,
    """ + MINUTE_SQL + r""" AS minute
  FROM d
)
SELECT time_text, sec,
  CASE WHEN sec >= 33900 AND sec < 33960 THEN 0
       WHEN sec >= 34200 AND sec < 41400 THEN 1 + (sec - 34200) // 60
       WHEN sec >= 46800 AND sec < 53820 THEN 121 + (sec - 46800) // 60
       WHEN sec >= 54000 AND sec < 54060 THEN 238 ELSE -1 END AS slot,
  minute,
  CASE WHEN minute >= 0 AND minute < 1440 THEN printf('%02d:%02d', minute // 60, minute % 60) END AS label
FROM s"""

PREF_CORRECTIONS_SQL = r"""
WITH """ + PREFS_SQL.strip().split("prefs AS (")[0].rstrip().rstrip(",") + r"""
, keyed AS (SELECT * FROM pc2 WHERE stock_id IS NOT NULL AND stock_id <> '' AND trade_date IS NOT NULL)
SELECT stock_id, trade_date,
  count(pref) AS records, count(*) AS raw_records,
  arg_min(pref, rec_no) FILTER (WHERE pref IS NOT NULL) AS first_value,
  arg_max(pref, rec_no) FILTER (WHERE pref IS NOT NULL) AS final_value,
  arg_min(pref, rec_no) FILTER (WHERE pref IS NOT NULL) <> arg_max(pref, rec_no) FILTER (WHERE pref IS NOT NULL) AS changed
FROM keyed GROUP BY ALL HAVING count(pref) >= 2"""

DATA_QUALITY_REPORT_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL) + r"""
SELECT f.trade_date,
  sum(copies) AS rows, sum(copies) - count(*) AS relanded_copies,
  count(*) FILTER (WHERE sec = -1) AS invalid_time,
  count(*) FILTER (WHERE sec >= 0 AND slot = -1) AS out_of_session,
  count(*) FILTER (WHERE slot >= 0 AND NOT good) AS bad_value,
  count(*) FILTER (WHERE slot >= 0 AND good AND channel IS NULL) AS unknown_side,
  count(*) FILTER (WHERE slot >= 0 AND good AND channel IS NOT NULL) AS counted,
  count(*) FILTER (WHERE sec >= 0 AND CAST(landed_at AS TIMESTAMP) > CAST(f.trade_date AS TIMESTAMP) + to_seconds(sec + 3600)) AS late_landed
FROM facts x JOIN files f USING (source_file) WHERE f.trade_date IS NOT NULL GROUP BY f.trade_date"""

UNKNOWN_SIDE_VALUES_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL) + r"""
SELECT side, count(*) AS rows FROM facts x JOIN files f USING (source_file)
WHERE f.counted AND slot >= 0 AND good AND channel IS NULL GROUP BY side"""

DUPLICATE_STOCK_DAYS_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL) + r"""
, pf AS (SELECT source_file, count(*) AS n FROM lines GROUP BY source_file),
j AS (SELECT f.stock_id, f.trade_date, f.source_file, pf.n, f.counted FROM files f JOIN pf USING (source_file) WHERE f.trade_date IS NOT NULL)
SELECT stock_id, trade_date, count(*) AS files, max(source_file) AS kept_file,
  sum(n) FILTER (WHERE counted) AS kept_rows, coalesce(sum(n) FILTER (WHERE NOT counted), 0) AS dropped_rows
FROM j GROUP BY ALL HAVING count(*) >= 2"""

SLOT_ACTIVITY_PROFILE_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL, PREFS_SQL, BUILT_SQL) + r"""
, g AS (SELECT s.range AS slot, c.range AS channel FROM range(239) s, range(2) c),
a AS (SELECT slot, channel, count(*) AS trades, sum(volume) AS volume, count(DISTINCT (stock_id, trade_date)) AS stock_days
      FROM counted GROUP BY ALL)
SELECT CAST(g.slot AS INT) AS slot, CAST(g.channel AS INT) AS channel,
  coalesce(a.trades, 0) AS trades, coalesce(a.volume, 0) AS volume, coalesce(a.stock_days, 0) AS stock_days
FROM g LEFT JOIN a USING (slot, channel)"""

LIMIT_EDGE_TICKS_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL, PREFS_SQL, BUILT_SQL) + r"""
SELECT stock_id, trade_date, count(*) AS counted_ticks,
  count(*) FILTER (WHERE ln(price / pref) > r_max) AS above_limit,
  count(*) FILTER (WHERE ln(price / pref) < -r_max) AS below_limit,
  count(*) FILTER (WHERE volume >= 50000) AS at_volume_cap
FROM counted GROUP BY ALL"""

DAILY_BUY_SELL_IMBALANCE_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL, PREFS_SQL, BUILT_SQL) + r"""
, a AS (
  SELECT stock_id, trade_date,
    count(*) FILTER (WHERE channel = 0) AS buys, count(*) FILTER (WHERE channel = 1) AS sells,
    coalesce(sum(volume) FILTER (WHERE channel = 0), 0.0) AS bv, coalesce(sum(volume) FILTER (WHERE channel = 1), 0.0) AS sv
  FROM counted GROUP BY ALL
),
j AS (
  SELECT b.stock_id, b.trade_date, coalesce(a.buys, 0) AS buys, coalesce(a.sells, 0) AS sells,
    coalesce(a.bv, 0.0) AS buy_volume, coalesce(a.sv, 0.0) AS sell_volume
  FROM built b LEFT JOIN a USING (stock_id, trade_date)
)
SELECT stock_id, trade_date, buys, sells, buy_volume, sell_volume,
  CASE WHEN buys + sells = 0 THEN NULL ELSE (buys - sells) / (buys + sells) END AS imbalance,
  CASE WHEN buy_volume + sell_volume = 0 THEN NULL
       ELSE (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS volume_imbalance
FROM j"""

ACTIVE_SLOTS_PER_DAY_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL, PREFS_SQL, BUILT_SQL) + r"""
, a AS (SELECT stock_id, trade_date, count(DISTINCT slot) AS k, min(slot) AS f, max(slot) AS l FROM counted GROUP BY ALL)
SELECT b.stock_id, b.trade_date, CAST(coalesce(a.k, 0) AS INT) AS active_slots,
  CAST(239 - coalesce(a.k, 0) AS INT) AS empty_slots, CAST(a.f AS INT) AS first_slot, CAST(a.l AS INT) AS last_slot
FROM built b LEFT JOIN a USING (stock_id, trade_date)"""

STATUS_BY_DATE_SQL = "WITH st AS (" + FILE_STATUS_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + r")) " + r"""
SELECT trade_date, count(*) AS files,
  count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE reason = 'pref_missing') AS pref_missing,
  count(*) FILTER (WHERE reason = 'pref_invalid') AS pref_invalid,
  coalesce(sum(total_ticks) FILTER (WHERE status <> 'ok'), 0) AS ticks_not_built
FROM st WHERE trade_date IS NOT NULL GROUP BY trade_date"""

OUT_OF_SESSION_TOP_MINUTES_SQL = "WITH m AS (" + OUT_OF_SESSION_MINUTES_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + r""")),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, minute DESC) AS INT) AS rank, minute, label, count
      FROM m WHERE count > 0)
SELECT rank, minute, label, count FROM r WHERE rank <= 10"""


BUSIEST_CELLS_TOP_K_SQL = "WITH c AS (" + HEATMAP_CELLS_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + r""")),
r AS (
  SELECT stock_id, trade_date,
    CAST(row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY n DESC, slot, channel, y, x) AS INT) AS rank,
    slot, channel, y, x, n
  FROM c
)
SELECT * FROM r WHERE rank <= 10"""

OUT_OF_SESSION_BY_STOCK_DAY_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL) + r"""
, t AS (SELECT f.stock_id, f.trade_date, x.sec, x.slot FROM facts x JOIN files f USING (source_file)
        WHERE f.trade_date IS NOT NULL),
tot AS (SELECT stock_id, trade_date, count(*) AS n FROM t GROUP BY ALL),
o AS (
  SELECT stock_id, trade_date,
    CASE WHEN sec < 33900 THEN 'before_0925'
         WHEN sec >= 33960 AND sec < 34200 THEN 'between_0926_0930'
         WHEN sec >= 41400 AND sec < 46800 THEN 'between_1130_1300'
         WHEN sec >= 53880 AND sec < 54000 THEN 'between_1458_1500'
         WHEN sec >= 54060 THEN 'after_1501' ELSE 'other' END AS bucket
  FROM t WHERE sec >= 0 AND slot = -1
)
SELECT o.stock_id, o.trade_date, o.bucket, count(*) AS ticks, count(*) / any_value(tot.n) AS share
FROM o JOIN tot USING (stock_id, trade_date) GROUP BY o.stock_id, o.trade_date, o.bucket"""

BOARD_DAILY_ACTIVITY_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL, PREFS_SQL, BUILT_SQL) + f"""
, q AS (
  SELECT f.stock_id, f.trade_date, count(*) AS total_ticks,
    count(*) FILTER (WHERE slot < 0) AS oos,
    count(*) FILTER (WHERE slot >= 0 AND good AND channel IS NULL) AS unk,
    count(*) FILTER (WHERE slot >= 0 AND good AND channel IS NOT NULL) AS cnt
  FROM facts x JOIN files f USING (source_file) WHERE f.counted GROUP BY ALL
)
SELECT {_board('b.stock_id')} AS board_type, b.trade_date, count(*) AS stock_days,
  sum(q.total_ticks) AS total_ticks, sum(q.cnt) AS counted_ticks, sum(q.oos) AS out_of_session, sum(q.unk) AS unknown_side
FROM built b JOIN q USING (stock_id, trade_date) GROUP BY ALL"""


OUT_OF_SESSION_FIRST_FILES_SQL = _with(TICK_LINES_SQL) + r"""
, ff AS (SELECT source_file FROM (SELECT DISTINCT source_file FROM trade_ticks) ORDER BY source_file LIMIT 100)
SELECT (SELECT count(*) FROM ff) AS files, count(*) AS total_ticks,
  count(*) FILTER (WHERE sec >= 0 AND slot = -1) AS out_of_session,
  count(*) FILTER (WHERE sec = -1) AS invalid_time
FROM facts WHERE source_file IN (SELECT source_file FROM ff)"""

TRADE_FREQUENCY_BY_BOARD_SQL = "WITH p AS (" + TRADE_FREQUENCY_PROFILE_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + f"""))
SELECT {_board('stock_id')} AS board, count(*) AS files, count(DISTINCT stock_id) AS stocks,
  sum(total_trades) AS total_trades, avg(mean) AS mean_of_means, max(max) AS max_minute
FROM p GROUP BY 1"""


VOLUME_BIN_PROFILE_SQL = "WITH c AS (" + HEATMAP_CELLS_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + f"""))
SELECT {_board('stock_id')} AS board_type, y AS volume_bin,
  coalesce(sum(n) FILTER (WHERE channel = 0), 0) AS buys,
  coalesce(sum(n) FILTER (WHERE channel = 1), 0) AS sells, sum(n) AS trades,
  count(DISTINCT (stock_id, trade_date)) AS stock_days
FROM c GROUP BY ALL"""


def _over_cells(select: str, sql: str = HEATMAP_CELLS_SQL) -> str:
    return "WITH c AS (" + sql.replace("WITH ", "SELECT * FROM (WITH ", 1) + ")) " + select


# Views of the stored cells.  An absent cell is 0, and day means divide by all 239 slots.
HEATMAP_SLOT_SLICE_SQL = _over_cells("SELECT stock_id, trade_date, channel, y, x, pixel AS value FROM c WHERE slot = 1")
HEATMAP_SLOT_RANGE_SQL = _over_cells("SELECT stock_id, trade_date, slot, channel, y, x, pixel AS value FROM c WHERE slot < 31")
SIGNED_SQL = "sum(CASE channel WHEN 0 THEN pixel ELSE -pixel END)"
BUY_SELL_DIFFERENCE_SQL = _over_cells(f"SELECT stock_id, trade_date, slot, y, x, {SIGNED_SQL} AS diff FROM c GROUP BY ALL")
BUY_SELL_DIFFERENCE_MEAN_SQL = _over_cells(f"SELECT stock_id, trade_date, y, x, {SIGNED_SQL} / 239 AS mean_diff FROM c GROUP BY ALL")
TOTAL_ACTIVITY_SQL = _over_cells("SELECT stock_id, trade_date, slot, y, x, sum(pixel) AS total FROM c GROUP BY ALL")
TOTAL_ACTIVITY_MEAN_SQL = _over_cells("SELECT stock_id, trade_date, y, x, sum(pixel) / 239 AS mean_total FROM c GROUP BY ALL")

PIXEL_VALUE_HISTOGRAM_SQL = _over_cells("""
SELECT channel, CAST(least(n, 128) AS INT) AS capped_n, max(pixel) AS pixel, count(*) AS cells, CAST(sum(n) AS BIGINT) AS trades,
  count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share,
  sum(count(*)) OVER (PARTITION BY channel ORDER BY least(n, 128)) / sum(count(*)) OVER (PARTITION BY channel) AS share_up_to
FROM c GROUP BY channel, least(n, 128)""")

PRICE_BIN_PROFILE_SQL = f"""
WITH c AS (SELECT 'tanh' AS binning_mode, * FROM ({HEATMAP_CELLS_SQL}) UNION ALL SELECT 'linear', * FROM ({HEATMAP_CELLS_LINEAR_SQL})),
b AS (SELECT {_board('stock_id')} AS board, binning_mode, x, n FROM c),
t AS (SELECT board, binning_mode, sum(n) AS total FROM b GROUP BY ALL)
SELECT board, binning_mode, CAST(g.x AS INT) AS x,
  CAST(coalesce((SELECT sum(n) FROM b WHERE b.board = t.board AND b.binning_mode = t.binning_mode AND b.x = g.x), 0) AS BIGINT) AS trades,
  coalesce((SELECT sum(n) FROM b WHERE b.board = t.board AND b.binning_mode = t.binning_mode AND b.x = g.x), 0) / total AS share
FROM t, (SELECT unnest(range(32)) AS x) g"""

PREF_COVERAGE_BY_DATE_SQL = _with(FILE_KEYS_SQL, PREFS_SQL) + f""",
traded AS (SELECT DISTINCT stock_id, trade_date FROM files WHERE trade_date IS NOT NULL),
held AS (SELECT t.*, p.pref, {_board('t.stock_id')} AS board FROM traded t LEFT JOIN prefs p USING (stock_id, trade_date)),
gaps AS (SELECT trade_date, board, count(*) AS n FROM held WHERE pref IS NULL GROUP BY ALL)
SELECT trade_date, count(*) AS stocks, count(pref) AS with_close, count(*) FILTER (pref <= 0) AS not_positive, count(pref) / count(*) AS coverage,
  coalesce((SELECT list(board ORDER BY n DESC, board) FROM gaps g WHERE g.trade_date = held.trade_date), []) AS missing_boards
FROM held GROUP BY trade_date"""

# Forecasts of the next slot's frame against the stored cells, element by element.
NEXT_FRAME_LOSS_BY_SLOT_SQL = _with(TICK_LINES_SQL, FILE_KEYS_SQL, PREFS_SQL, BUILT_SQL) + f""",
c AS (SELECT stock_id, trade_date, slot, channel, y, x, CAST(CAST(pixel AS FLOAT) AS DOUBLE) AS pixel FROM ({HEATMAP_CELLS_SQL})),
f AS (SELECT stock_id, trade_date, slot, channel, y, x, arg_max(pixel, forecast_id) AS pixel FROM frame_forecasts
  WHERE slot BETWEEN 0 AND 237 AND channel BETWEEN 0 AND 1 AND y BETWEEN 0 AND 31 AND x BETWEEN 0 AND 31 AND NOT isnan(pixel) AND pixel BETWEEN 0 AND 1 GROUP BY ALL),
days AS (SELECT DISTINCT stock_id, trade_date FROM built SEMI JOIN f USING (stock_id, trade_date)),
nxt AS (SELECT stock_id, trade_date, slot - 1 AS slot, channel, y, x, pixel FROM c WHERE slot >= 1),
m AS (SELECT slot, coalesce(nxt.pixel, 0) - coalesce(f.pixel, 0) AS d FROM (nxt FULL JOIN f USING (stock_id, trade_date, slot, channel, y, x)) SEMI JOIN days USING (stock_id, trade_date)),
p AS (SELECT slot, coalesce(nxt.pixel, 0) - coalesce(c.pixel, 0) AS d FROM (nxt FULL JOIN c USING (stock_id, trade_date, slot, channel, y, x)) SEMI JOIN days USING (stock_id, trade_date)),
k AS (SELECT count(*) AS stock_days FROM days)
SELECT CAST(s.slot AS INT) AS slot, stock_days,
  CASE WHEN stock_days > 0 THEN coalesce((SELECT sum(CASE WHEN abs(d) < 1 THEN d * d / 2 ELSE abs(d) - 0.5 END) FROM m WHERE m.slot = s.slot), 0) / (stock_days * 2048) END AS model_loss,
  CASE WHEN stock_days > 0 THEN coalesce((SELECT sum(CASE WHEN abs(d) < 1 THEN d * d / 2 ELSE abs(d) - 0.5 END) FROM p WHERE p.slot = s.slot), 0) / (stock_days * 2048) END AS persistence_loss
FROM (SELECT unnest(range(238)) AS slot) s, k"""


def _early(sql: str) -> str:
    """The cell statement over what was known at 15:30 of each trading day."""
    ticks = sql.replace("FROM trade_ticks", "FROM (SELECT t.* FROM trade_ticks t JOIN file_days USING (source_file) WHERE landed_at < trade_date + INTERVAL 930 MINUTE)")
    return ticks.replace("FROM prev_closes", "FROM (SELECT p.* FROM prev_closes p JOIN close_days USING (rec_no) WHERE loaded_at < day + INTERVAL 930 MINUTE)")


FIND_STALE_HEATMAPS_SQL = f"""
WITH file_days AS MATERIALIZED (SELECT source_file, stock_id, trade_date FROM ({_with(FILE_KEYS_SQL)} SELECT * FROM files) WHERE trade_date IS NOT NULL),
close_days AS MATERIALIZED (SELECT rec_no, trade_date AS day FROM ({_with(PREFS_SQL)} SELECT * FROM pc2)),
was AS MATERIALIZED ({_early(HEATMAP_CELLS_SQL)}), now AS MATERIALIZED ({HEATMAP_CELLS_SQL}),
pref_was AS MATERIALIZED (SELECT * FROM ({_early(_with(PREFS_SQL))} SELECT * FROM prefs) WHERE pref > 0),
pref_now AS MATERIALIZED (SELECT * FROM ({_with(PREFS_SQL)} SELECT * FROM prefs) WHERE pref > 0),
cells AS (SELECT stock_id, trade_date, coalesce(was.n, 0) AS a, coalesce(now.n, 0) AS b FROM was FULL JOIN now USING (stock_id, trade_date, slot, channel, y, x)),
sums AS (SELECT stock_id, trade_date, sum(a) AS a, sum(b) AS b, count(*) FILTER (a <> b) AS changed FROM cells GROUP BY ALL)
SELECT stock_id, trade_date, w.pref AS pref_then, n.pref AS pref_now, CAST(coalesce(a, 0) AS BIGINT) AS trades_then, CAST(coalesce(b, 0) AS BIGINT) AS trades_now,
  coalesce(changed, 0) AS changed_cells
FROM (SELECT DISTINCT stock_id, trade_date FROM file_days) LEFT JOIN sums USING (stock_id, trade_date)
LEFT JOIN pref_was w USING (stock_id, trade_date) LEFT JOIN pref_now n USING (stock_id, trade_date)
WHERE coalesce(changed, 0) > 0 OR w.pref IS DISTINCT FROM n.pref"""

ORACLE_SQL: dict[str, str] = {
    "heatmap_cells": HEATMAP_CELLS_SQL,
    "heatmap_slot_slice": HEATMAP_SLOT_SLICE_SQL,
    "heatmap_slot_range": HEATMAP_SLOT_RANGE_SQL,
    "buy_sell_difference": BUY_SELL_DIFFERENCE_SQL,
    "buy_sell_difference_mean": BUY_SELL_DIFFERENCE_MEAN_SQL,
    "total_activity": TOTAL_ACTIVITY_SQL,
    "total_activity_mean": TOTAL_ACTIVITY_MEAN_SQL,
    "pixel_value_histogram": PIXEL_VALUE_HISTOGRAM_SQL,
    "price_bin_profile": PRICE_BIN_PROFILE_SQL,
    "pref_coverage_by_date": PREF_COVERAGE_BY_DATE_SQL,
    "next_frame_loss_by_slot": NEXT_FRAME_LOSS_BY_SLOT_SQL,
    "find_stale_heatmaps": FIND_STALE_HEATMAPS_SQL,
    "heatmap_cells_linear": HEATMAP_CELLS_LINEAR_SQL,
    "tick_quality_counts": TICK_QUALITY_COUNTS_SQL,
    "file_status": FILE_STATUS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "load_prev_closes": LOAD_PREV_CLOSES_SQL,
    "pref_corrections": PREF_CORRECTIONS_SQL,
    "path_keys": PATH_KEYS_SQL,
    "stock_boards": STOCK_BOARDS_SQL,
    "session_time_map": SESSION_TIME_MAP_SQL,
    "out_of_session_totals": OUT_OF_SESSION_TOTALS_SQL,
    "out_of_session_ticks": OUT_OF_SESSION_TICKS_SQL,
    "out_of_session_minutes": OUT_OF_SESSION_MINUTES_SQL,
    "out_of_session_buckets": OUT_OF_SESSION_BUCKETS_SQL,
    "invalid_time_texts": INVALID_TIME_TEXTS_SQL,
    "trades_per_minute": TRADES_PER_MINUTE_SQL,
    "trade_frequency_profile": TRADE_FREQUENCY_PROFILE_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "unknown_side_values": UNKNOWN_SIDE_VALUES_SQL,
    "duplicate_stock_days": DUPLICATE_STOCK_DAYS_SQL,
    "slot_activity_profile": SLOT_ACTIVITY_PROFILE_SQL,
    "limit_edge_ticks": LIMIT_EDGE_TICKS_SQL,
    "daily_buy_sell_imbalance": DAILY_BUY_SELL_IMBALANCE_SQL,
    "active_slots_per_day": ACTIVE_SLOTS_PER_DAY_SQL,
    "status_by_date": STATUS_BY_DATE_SQL,
    "out_of_session_top_minutes": OUT_OF_SESSION_TOP_MINUTES_SQL,
    "busiest_cells_top_k": BUSIEST_CELLS_TOP_K_SQL,
    "out_of_session_by_stock_day": OUT_OF_SESSION_BY_STOCK_DAY_SQL,
    "board_daily_activity": BOARD_DAILY_ACTIVITY_SQL,
    "out_of_session_first_files": OUT_OF_SESSION_FIRST_FILES_SQL,
    "trade_frequency_by_board": TRADE_FREQUENCY_BY_BOARD_SQL,
    "volume_bin_profile": VOLUME_BIN_PROFILE_SQL,
}
