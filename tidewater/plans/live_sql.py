"""What the jobs of :mod:`tidewater.plans.live` return once all input has arrived, as DuckDB SQL over the tables."""

from __future__ import annotations

from tidewater.plans import readings_sql
from tidewater.plans.visits import PV_UV_PER_MINUTE_SQL

ALLOWED_LATENESS_STREAM_SQL = readings_sql.ALLOWED_LATENESS_WINDOWS_SQL

WINDOW_TOP_N_STREAM_SQL = readings_sql.WINDOW_TOP_N_SQL

RECENT_LEVELS_STREAM_SQL = f"""SELECT t.*, n.avg_vc, n.cnt AS row_cnt
FROM ({readings_sql.OVER_TIME_RANGE_SQL}) t JOIN ({readings_sql.OVER_ROWS_SQL}) n USING (seq)"""

COUNT_WINDOWS_STREAM_SQL = readings_sql.COUNT_WINDOWS_SQL

SLIDING_COUNT_WINDOWS_STREAM_SQL = readings_sql.SLIDING_COUNT_WINDOWS_SQL

REMEMBERED_LEVELS_STREAM_SQL = readings_sql.LAST_VALUE_TTL_SQL

LEVEL_COUNTS_STREAM_SQL = """SELECT seq, id, vc, row_number() OVER (PARTITION BY id, vc ORDER BY pt, seq) AS seen
FROM (SELECT DISTINCT * FROM water_readings) WHERE vc IS NOT NULL"""

PV_UV_STREAM_SQL = PV_UV_PER_MINUTE_SQL

CHECK_MATCHES_STREAM_SQL = """WITH l AS (SELECT DISTINCT * FROM water_readings), r AS (SELECT DISTINCT * FROM gauge_checks)
SELECT coalesce(l.id, r.id) AS id, l.seq AS left_seq, r.seq AS right_seq
FROM l FULL JOIN r ON l.id = r.id AND r.ts BETWEEN l.ts - 2000 AND l.ts + 2000"""

# Readings with a level from 0 to 1000, their watermark at arrival, and the river of their sensor at the time.
_RIVERS = """WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm
  FROM (SELECT DISTINCT * FROM water_readings)),
g AS (SELECT DISTINCT ON (id, registered_at) * FROM sensor_registry ORDER BY id, registered_at, river NULLS LAST, site NULLS LAST),
r AS (SELECT w.*, g.river FROM w ASOF JOIN g ON w.id = g.id AND make_timestamptz(w.ts * 1000) >= g.registered_at
      WHERE vc BETWEEN 0 AND 1000)"""

RIVER_PEAK_BULLETINS_SQL = _RIVERS + """, s AS (
  SELECT *, ts // 10000 * 10000 AS ws, CASE WHEN wm >= ts // 10000 * 10000 + 9999 THEN (pt, seq) END AS late FROM r),
m AS (SELECT river, ws, late, max(vc) AS vc FROM s GROUP BY ALL),
b AS (SELECT *, max(vc) OVER (PARTITION BY river, ws ORDER BY late NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
      FROM m)
SELECT river, make_timestamptz(ws * 1000) AS window_start,
  CAST(row_number() OVER (PARTITION BY river, ws ORDER BY late NULLS FIRST) AS INTEGER) AS revision, vc AS peak_vc
FROM b WHERE peak IS NULL OR vc > peak"""

RIVER_RECORD_LOG_SQL = _RIVERS + """, p AS (
  SELECT r.seq, r.river, r.id, r.vc, count(e.seq) FILTER (e.vc >= r.vc) AS above, list(e.seq ORDER BY e.vc DESC, e.pt, e.seq)[3] AS third
  FROM r LEFT JOIN r e ON r.river IS NOT DISTINCT FROM e.river AND (e.pt, e.seq) < (r.pt, r.seq) GROUP BY ALL)
SELECT seq, river, id, vc, CAST(above + 1 AS INTEGER) AS rnk, third AS out_seq FROM p WHERE above < 3"""

VISITOR_RETENTION_SQL = """WITH v AS (SELECT DISTINCT user_id, CAST(floor(epoch_us(row_time) / 600000000) AS BIGINT) AS period FROM visit_log),
c AS (SELECT *, min(period) OVER (PARTITION BY user_id) AS cohort FROM v),
g AS (SELECT cohort, period, count(*) AS visitors FROM c GROUP BY 1, 2)
SELECT *, max(visitors) OVER (PARTITION BY cohort) AS cohort_size, visitors / max(visitors) OVER (PARTITION BY cohort) AS share FROM g"""

CLEANED_LEVELS_SQL = """WITH r AS (SELECT DISTINCT seq, id, ts, vc, vc IS NOT NULL AND vc <> -1 AS usable FROM water_readings),
k AS (SELECT *, count(*) FILTER (usable) OVER (PARTITION BY id ORDER BY ts, seq) AS n FROM r),
p AS (SELECT seq, id, ts, unnest(CASE WHEN usable THEN [n - 3, n - 2, n - 1, n + 1, n + 2, n + 3]
  ELSE [n - 2, n - 1, n, n + 1, n + 2, n + 3] END) AS n FROM k),
m AS (SELECT p.seq, median(k.vc) AS m FROM p JOIN k ON k.usable AND k.id = p.id AND k.n = p.n AND abs(k.ts - p.ts) <= 60000 GROUP BY p.seq),
s AS (SELECT r.*, m, CASE WHEN vc IS NULL THEN 'missing' WHEN vc = -1 THEN 'fault' WHEN abs(vc - m) > 10 THEN 'spike' ELSE 'ok' END AS status
  FROM r LEFT JOIN m USING (seq))
SELECT seq, id, ts, vc, status, CAST(CASE status WHEN 'ok' THEN vc ELSE m END AS DOUBLE) AS level FROM s"""

SPEND_LEADERBOARD_SQL = """WITH t AS (SELECT dim, CAST(floor(epoch_us(row_time) / 600000000) AS BIGINT) AS period, user_id,
  CAST(sum(price) AS BIGINT) AS spent FROM visit_log WHERE price IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dim, period ORDER BY spent DESC, user_id) AS INTEGER) AS rnk FROM t)
SELECT r.dim, r.period, r.rnk, r.user_id, r.spent, p.rnk AS previous_rnk
FROM r LEFT JOIN r AS p ON p.dim IS NOT DISTINCT FROM r.dim AND p.period = r.period - 1 AND p.user_id = r.user_id WHERE r.rnk <= 10"""

UNCONFIRMED_CHECKS_SQL = """WITH r AS (SELECT DISTINCT id, ts FROM water_readings), c AS (SELECT DISTINCT seq, id, ts, vc FROM gauge_checks),
s AS (SELECT id, site FROM sensor_registry QUALIFY row_number() OVER (PARTITION BY id ORDER BY registered_at DESC, site NULLS LAST) = 1),
b AS (SELECT c.*, r.ts AS last_ts FROM c ASOF LEFT JOIN r ON c.id = r.id AND c.ts > r.ts),
a AS (SELECT b.*, r.ts AS next_ts FROM b ASOF LEFT JOIN r ON b.id = r.id AND b.ts <= r.ts)
SELECT seq, a.id, ts, vc, last_ts, site FROM a LEFT JOIN s ON a.id = s.id
WHERE coalesce(ts - last_ts > 60000, true) AND coalesce(next_ts - ts > 60000, true)"""
