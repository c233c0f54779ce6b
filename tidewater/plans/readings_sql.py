"""Reference SQL (DuckDB dialect) for the reading jobs in :mod:`tidewater.plans.readings`.

Each constant states what its job returns, over views named after the
tables.  Tests run them on DuckDB and compare with the Spark jobs.
"""

# One row per record: redelivered copies are identical rows.
_R = "WITH r AS (SELECT DISTINCT * FROM water_readings)\n"
_G = "g AS (SELECT DISTINCT * FROM gauge_checks)\n"


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


GROUPED_SUM_SQL = _R + "SELECT id, CAST(sum(vc) AS BIGINT) AS total FROM r GROUP BY id"

GLOBAL_COUNT_SQL = "SELECT count(*) AS cnt FROM water_readings"

WINDOW_ROLLUP_SQL = _R + f""", w AS (SELECT *, (ts // 5000) * 5000 AS ws FROM r)
SELECT {_ts('ws')} AS window_start, {_ts('ws + 5000')} AS window_end, id, false AS is_total,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS total FROM w GROUP BY ws, id
UNION ALL
SELECT {_ts('ws')}, {_ts('ws + 5000')}, NULL, true, count(*), CAST(sum(vc) AS BIGINT) FROM w GROUP BY ws"""

_ARRIVAL = "PARTITION BY id ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_SUM_SQL = _R + f"SELECT seq, id, vc, CAST(sum(vc) OVER ({_ARRIVAL}) AS BIGINT) AS running_total FROM r"

RUNNING_MIN_MAX_SQL = _R + f"""SELECT seq, id, first_value(ts) OVER ({_ARRIVAL}) AS first_ts,
       max(vc) OVER ({_ARRIVAL}) AS max_vc, min(vc) OVER ({_ARRIVAL}) AS min_vc FROM r"""

RUNNING_MIN_MAX_BY_SQL = _R + f""", m AS (
  SELECT seq, id,
    max(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 'p': -epoch_us(pt), 'q': -seq, 's': seq, 't': ts}} END) OVER ({_ARRIVAL}) AS hi,
    min(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 'p': epoch_us(pt), 'q': seq, 's': seq, 't': ts}} END) OVER ({_ARRIVAL}) AS lo
  FROM r)
SELECT seq, id, hi.s AS max_seq, hi.t AS max_ts, hi.v AS max_vc, lo.s AS min_seq, lo.t AS min_ts, lo.v AS min_vc FROM m"""

RUNNING_REDUCE_SQL = _R + f"SELECT seq, id, ts, CAST(sum(vc) OVER ({_ARRIVAL}) AS BIGINT) AS sum_vc FROM r"

RUNNING_AVG_SQL = _R + f"SELECT seq, id, CAST(avg(CAST(vc AS DOUBLE)) OVER ({_ARRIVAL}) AS DOUBLE) AS avg_vc FROM r"

OVER_TIME_RANGE_SQL = _R + """SELECT seq, id, ts, vc,
  count(vc) OVER w AS cnt, CAST(sum(vc) OVER w AS BIGINT) AS total
FROM r WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW)"""

OVER_ROWS_SQL = _R + """SELECT seq, id, ts, vc,
  avg(CAST(vc AS DOUBLE)) OVER w AS avg_vc, count(vc) OVER w AS cnt
FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)"""

DEDUP_FIRST_SQL = _R + """SELECT id, vc, seq, ts FROM r
QUALIFY row_number() OVER (PARTITION BY id, vc ORDER BY ts, seq) = 1"""

TOP_N_PER_SENSOR_SQL = _R + """SELECT id, CAST(rn AS INTEGER) AS rn, seq, ts, vc FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY vc DESC, seq) AS rn FROM r WHERE vc IS NOT NULL)
WHERE rn <= 3"""

WINDOW_TOP_N_SQL = _R + f""", c AS (
  SELECT (ts // 5000 - i) * 5000 AS ws, vc, count(*) AS cnt
  FROM r, (VALUES (0), (1)) AS h(i) WHERE vc IS NOT NULL GROUP BY 1, 2)
SELECT {_ts('ws')} AS window_start, {_ts('ws + 10000')} AS window_end, vc, cnt,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, vc) AS INTEGER) AS rn
FROM c QUALIFY rn <= 2"""

RUNNING_TOP_K_SQL = _R + f"""SELECT seq, id,
  list_sort(list_filter(list(vc) OVER ({_ARRIVAL}), lambda x: x IS NOT NULL), 'DESC')[1:3] AS top3 FROM r"""

_WM = "max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

LATENESS_AUDIT_SQL = _R + f""", l AS (SELECT seq, id, ts, {_WM} - 3001 AS wm FROM r)
SELECT seq, id, ts, wm, wm - ts AS behind_ms, coalesce(ts < wm, false) AS is_late FROM l"""


def _closed_windows(delay_ms: int) -> str:
    return _R + f""", l AS (SELECT *, {_WM} - {delay_ms + 1} AS wm, (ts // 10000) * 10000 AS ws FROM r)
SELECT id, {_ts('ws')} AS window_start, {_ts('ws + 10000')} AS window_end, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS total
FROM l WHERE wm IS NULL OR wm < ws + 9999 GROUP BY id, ws"""


ORDERED_STREAM_WINDOWS_SQL = _closed_windows(0)
OUT_OF_ORDER_WINDOWS_SQL = _closed_windows(3000)

_FATE = _R + f""", l AS (SELECT *, {_WM} - 3001 AS wm, (ts // 10000) * 10000 AS ws FROM r),
f AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
                     WHEN wm < ws + 9999 + 2000 THEN 'late_accepted' ELSE 'dropped' END AS fate FROM l)
"""

ALLOWED_LATENESS_WINDOWS_SQL = _FATE + f""", o AS (
  SELECT id, ws, count(*) AS c0, CAST(sum(vc) AS BIGINT) AS t0 FROM f WHERE fate = 'on_time' GROUP BY id, ws),
lt AS (
  SELECT id, ws, row_number() OVER w AS firing, count(*) OVER w AS cl, CAST(sum(vc) OVER w AS BIGINT) AS tl
  FROM f WHERE fate = 'late_accepted'
  WINDOW w AS (PARTITION BY id, ws ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, {_ts('ws')} AS window_start, 0 AS firing, c0 AS cnt, t0 AS total FROM o
UNION ALL
SELECT lt.id, {_ts('lt.ws')}, CAST(firing AS INTEGER), coalesce(c0, 0) + cl,
       CASE WHEN t0 IS NULL AND tl IS NULL THEN NULL ELSE coalesce(t0, 0) + coalesce(tl, 0) END
FROM lt LEFT JOIN o ON lt.id = o.id AND lt.ws = o.ws"""

LATE_ROWS_SQL = _FATE + f"SELECT seq, id, ts, vc, {_ts('ws')} AS window_start FROM f WHERE fate = 'dropped'"

IDLE_TOLERANT_WINDOWS_SQL = f"""WITH r AS (SELECT DISTINCT * FROM water_readings WHERE vc IS NOT NULL),
l AS (SELECT *, {_WM} - 1 AS wm, (ts // 10000) * 10000 AS ws, CAST(((vc % 2) + 2) % 2 AS INTEGER) AS parity FROM r)
SELECT parity, {_ts('ws')} AS window_start, {_ts('ws + 10000')} AS window_end, count(*) AS cnt
FROM l WHERE wm IS NULL OR wm < ws + 9999 GROUP BY parity, ws"""

JUMP_ALERTS_SQL = _R + """, p AS (SELECT seq, id, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY pt, seq) AS prev_vc FROM r)
SELECT seq, id, prev_vc, vc FROM p WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10"""

LAST_VALUE_TTL_SQL = _R + """, g AS (
  SELECT *, CASE WHEN lag(pt) OVER (PARTITION BY id ORDER BY pt, seq) IS NULL
                   OR pt - lag(pt) OVER (PARTITION BY id ORDER BY pt, seq) >= INTERVAL 5 SECOND THEN 1 ELSE 0 END AS gap
  FROM r),
s AS (SELECT *, sum(gap) OVER (PARTITION BY id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS seg FROM g)
SELECT seq, id, last_value(CASE WHEN vc > 10 THEN vc END IGNORE NULLS) OVER (
  PARTITION BY id, seg ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_vc
FROM s"""

EVENT_TIME_TIMER_SQL = _R + f"""SELECT DISTINCT id, {_ts('ts + 5000')} AS deadline,
  (SELECT max(ts) FROM r) - 3001 >= ts + 5000 AS fired_in_stream FROM r"""

PROCESSING_TIME_TIMER_SQL = _R + """SELECT DISTINCT id, make_timestamp(epoch_us(pt) + 5000000) AS fire_at FROM r"""

SENSOR_CHANGELOG_SQL = _R + f""", t AS (
  SELECT id, seq, CAST(sum(vc) OVER ({_ARRIVAL}) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY id ORDER BY pt, seq) AS n FROM r),
p AS (SELECT *, lag(total) OVER (PARTITION BY id ORDER BY n) AS prev FROM t)
SELECT id, seq, '+I' AS op, total FROM p WHERE n = 1
UNION ALL SELECT id, seq, '-U', prev FROM p WHERE n > 1 AND total IS DISTINCT FROM prev
UNION ALL SELECT id, seq, '+U', total FROM p WHERE n > 1 AND total IS DISTINCT FROM prev"""

FILTER_SENSOR_SQL = _R + "SELECT seq, id, ts, vc, pt FROM r WHERE id = 'WL-HUB-01'"

CONDITIONAL_EXPAND_SQL = _R + """SELECT seq, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM r WHERE id = 'WL-HUB-01'
UNION ALL SELECT seq, 0, CAST(ts AS VARCHAR) FROM r WHERE id = 'WL-HUB-02'
UNION ALL SELECT seq, 1, CAST(vc AS VARCHAR) FROM r WHERE id = 'WL-HUB-02'"""

SPLIT_EVEN_ODD_SQL = _R + """SELECT 'even' AS branch, seq, id, vc FROM r WHERE vc % 2 = 0
UNION ALL SELECT 'odd', seq, id, vc FROM r WHERE vc % 2 = 1"""

ROUTE_READINGS_SQL = _R + """SELECT seq, id, CASE WHEN id = 'WL-HUB-01' THEN 'hub1' WHEN id = 'WL-HUB-02' THEN 'hub2'
  ELSE 'main' END AS route FROM r"""

THRESHOLD_ALERTS_SQL = _R + "SELECT seq, id, vc, coalesce(vc > 10, false) AS warning FROM r"

UNION_ALL_STREAMS_SQL = """SELECT seq, id, ts, vc FROM water_readings UNION ALL SELECT seq, id, ts, vc FROM gauge_checks"""

TAGGED_UNION_SQL = """SELECT 'reading' AS origin,
  coalesce(id, '') || ',' || coalesce(CAST(ts AS VARCHAR), '') || ',' || coalesce(CAST(vc AS VARCHAR), '') AS value
FROM water_readings
UNION ALL SELECT 'line', msg_value FROM sensor_lines"""


def _windowed(expr_ws: str, size: int, extra: str = "") -> str:
    return (f"SELECT id, {_ts(expr_ws)} AS window_start, {_ts(expr_ws + ' + ' + str(size))} AS window_end, "
            f"count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS total{extra}")


TUMBLING_WINDOW_COUNTS_SQL = _R + f", w AS (SELECT *, (ts // 10000) * 10000 AS ws FROM r)\n{_windowed('ws', 10000)} FROM w GROUP BY id, ws"

SLIDING_WINDOW_SUMS_SQL = _R + f""", w AS (SELECT *, (ts // 5000 - i) * 5000 AS ws FROM r, (VALUES (0), (1)) AS h(i))
{_windowed('ws', 10000)} FROM w GROUP BY id, ws"""

SESSION_WINDOWS_SQL = _R + """, g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 5000 THEN 0 ELSE 1 END AS brk FROM r),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000) AS window_start, make_timestamp((max(ts) + 5000) * 1000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS total FROM s GROUP BY id, sid"""

DYNAMIC_SESSION_WINDOWS_SQL = """WITH r AS (SELECT DISTINCT * FROM water_readings WHERE vc > 0),
e AS (SELECT *, ts + CAST(vc AS BIGINT) * 10 AS te FROM r),
g AS (SELECT *, CASE WHEN ts <= max(te) OVER (PARTITION BY id ORDER BY ts, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS brk FROM e),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000) AS window_start, make_timestamp(max(te) * 1000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS total FROM s GROUP BY id, sid"""

CUMULATE_WINDOWS_SQL = _R + f""", w AS (
  SELECT r.*, (ts // 6000) * 6000 AS p, j FROM r, (VALUES (1), (2), (3)) AS h(j)
  WHERE (ts // 6000) * 6000 + j * 2000 > ts)
SELECT id, {_ts('p')} AS window_start, {_ts('p + j * 2000')} AS window_end, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS total FROM w GROUP BY id, p, j"""

PROCESSING_TIME_WINDOWS_SQL = _R + """, w AS (SELECT *, (epoch_us(pt) // 10000000) * 10000000 AS ws FROM r)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS total FROM w GROUP BY id, ws"""

COUNT_WINDOWS_SQL = _R + """, n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pt, seq) AS k FROM r)
SELECT id, CAST((k - 1) // 5 + 1 AS BIGINT) AS grp, arg_min(seq, k) AS first_seq, arg_max(seq, k) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS total
FROM n GROUP BY id, (k - 1) // 5 HAVING count(*) = 5"""

SLIDING_COUNT_WINDOWS_SQL = _R + """, n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pt, seq) AS k FROM r),
w AS (SELECT id, k AS n, count(*) OVER f AS cnt, first_value(seq) OVER f AS first_seq, seq AS last_seq,
             CAST(sum(vc) OVER f AS BIGINT) AS total
      FROM n WINDOW f AS (PARTITION BY id ORDER BY k ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT id, CAST(n AS BIGINT) AS n, cnt, first_seq, last_seq, total FROM w WHERE n % 2 = 0"""

UNKEYED_WINDOW_COUNTS_SQL = _R + f""", w AS (SELECT *, (ts // 10000) * 10000 AS ws FROM r)
SELECT {_ts('ws')} AS window_start, {_ts('ws + 10000')} AS window_end, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS total, count(DISTINCT id) AS sensors FROM w GROUP BY ws"""

WINDOW_REDUCE_SQL = _R + f""", w AS (SELECT *, (ts // 10000) * 10000 AS ws FROM r)
SELECT id, {_ts('ws')} AS window_start, {_ts('ws + 10000')} AS window_end,
       arg_max(ts, (epoch_us(pt), seq)) AS last_ts, CAST(sum(vc) AS BIGINT) AS total FROM w GROUP BY id, ws"""

WINDOW_AGGREGATE_SQL = "WITH " + _G + f""", w AS (SELECT *, (ts // 10000) * 10000 AS ws FROM g)
{_windowed('ws', 10000)} FROM w GROUP BY id, ws"""

WINDOW_CONTENTS_SQL = _R + f""", w AS (SELECT *, (ts // 10000) * 10000 AS ws FROM r)
SELECT id, {_ts('ws')} AS window_start, {_ts('ws + 10000')} AS window_end, count(*) AS cnt,
       list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS rows FROM w GROUP BY id, ws"""

WINDOW_JOIN_SQL = _R + ", " + _G + f"""SELECT r.seq AS left_seq, g.seq AS right_seq, r.id, {_ts('(r.ts // 10000) * 10000')} AS window_start,
       r.vc AS left_vc, g.vc AS right_vc
FROM r JOIN g ON r.id = g.id AND r.ts // 10000 = g.ts // 10000"""

INTERVAL_JOIN_SQL = _R + ", " + _G + """SELECT r.seq AS left_seq, g.seq AS right_seq, r.id, r.ts AS left_ts, g.ts AS right_ts,
       r.vc AS left_vc, g.vc AS right_vc
FROM r JOIN g ON r.id = g.id AND g.ts BETWEEN r.ts - 2000 AND r.ts + 2000"""

INTERVAL_JOIN_LATE_SQL = _R + ", " + _G + """, u AS (
  SELECT 0 AS side, seq, id, ts, pt FROM r UNION ALL SELECT 1, seq, id, ts, pt FROM g),
m AS (
  SELECT *,
    max(CASE WHEN side = 0 THEN ts END) OVER o - 3001 AS wl,
    max(CASE WHEN side = 1 THEN ts END) OVER o - 3001 AS wr
  FROM u WINDOW o AS (ORDER BY pt, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT *, coalesce(ts < least(wl, wr) AND wl IS NOT NULL AND wr IS NOT NULL, false) AS late FROM m)
SELECT 'left_late' AS kind, seq AS left_seq, CAST(NULL AS BIGINT) AS right_seq, id FROM k WHERE side = 0 AND late
UNION ALL SELECT 'right_late', NULL, seq, id FROM k WHERE side = 1 AND late
UNION ALL SELECT 'pair', a.seq, b.seq, a.id FROM k a JOIN k b
  ON a.side = 0 AND b.side = 1 AND NOT a.late AND NOT b.late AND a.id = b.id
 AND b.ts BETWEEN a.ts - 2000 AND a.ts + 2000"""

_REG = "SELECT r.seq, r.id, r.ts, r.vc, s.site, s.river, s.registered_at"
REGISTRY_INNER_JOIN_SQL = _R + f"{_REG} FROM r JOIN sensor_registry s ON r.id = s.id"
REGISTRY_LEFT_JOIN_SQL = _R + f"{_REG} FROM r LEFT JOIN sensor_registry s ON r.id = s.id"
_REG2 = "SELECT r.seq, r.id, r.ts, r.vc, s.id AS reg_id, s.site, s.river, s.registered_at"
REGISTRY_RIGHT_JOIN_SQL = _R + f"{_REG2} FROM r RIGHT JOIN sensor_registry s ON r.id = s.id"
REGISTRY_FULL_JOIN_SQL = _R + f"{_REG2} FROM r FULL JOIN sensor_registry s ON r.id = s.id"

_RULES = """rules AS (SELECT pt AS rpt, arg_max(threshold, rule_seq) AS threshold FROM level_rules GROUP BY pt)"""

DYNAMIC_THRESHOLD_ALERTS_SQL = _R + ", " + _RULES + """, a AS (
  SELECT r.seq, r.id, r.vc, coalesce(rules.threshold, 0) AS threshold
  FROM r ASOF LEFT JOIN rules ON r.pt >= rules.rpt)
SELECT seq, id, vc, threshold FROM a WHERE vc > threshold"""

SENSOR_ALERT_FEED_SQL = _R + ", " + _RULES + """, a AS (
  SELECT r.seq, r.id, r.vc, coalesce(rules.threshold, 0) AS threshold
  FROM r ASOF LEFT JOIN rules ON r.pt >= rules.rpt),
p AS (SELECT seq, id, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY pt, seq) AS prev_vc FROM r)
SELECT seq, id, 'threshold' AS kind, vc, threshold AS ref FROM a WHERE vc > threshold
UNION ALL SELECT seq, id, 'jump', vc, prev_vc FROM p WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10"""

RIVER_HOURLY_LEVELS_SQL = _R + """, reg AS (
  SELECT id, epoch_us(registered_at) AS rat, river FROM sensor_registry
  QUALIFY row_number() OVER (PARTITION BY id, registered_at ORDER BY river ASC NULLS LAST, site ASC NULLS LAST) = 1),
j AS (SELECT r.*, reg.river FROM r ASOF JOIN reg ON r.id = reg.id AND r.ts * 1000 >= reg.rat)
SELECT river, make_timestamp((ts // 3600000) * 3600000 * 1000) AS hour, count(*) AS readings,
       count(DISTINCT id) AS sensors, avg(CAST(vc AS DOUBLE)) AS avg_vc, max(vc) AS max_vc
FROM j GROUP BY river, ts // 3600000"""

SENSOR_QUALITY_REPORT_SQL = """WITH c AS (SELECT seq, count(*) AS copies FROM water_readings GROUP BY seq),
r AS (SELECT DISTINCT * FROM water_readings)
SELECT r.id, CAST(sum(c.copies) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(c.copies) - count(*) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE vc IS NULL) AS null_vc, count(*) FILTER (WHERE vc = -1) AS fault_vc,
       count(*) FILTER (WHERE vc < -1 OR vc > 1000) AS out_of_range,
       count(*) FILTER (WHERE ts < epoch_ms(pt) - 60000) AS late, min(ts) AS first_ts, max(ts) AS last_ts
FROM r JOIN c USING (seq) GROUP BY r.id"""

SENSOR_OUTAGES_SQL = _R + """, p AS (
  SELECT id, seq, pt, lag(pt) OVER (PARTITION BY id ORDER BY pt, seq) AS prev FROM r)
SELECT id, seq, prev AS gap_start, pt AS gap_end, (epoch_us(pt) - epoch_us(prev)) // 1000 AS gap_ms
FROM p WHERE epoch_us(pt) - epoch_us(prev) > 60000000"""

RIVER_DAILY_EXTREMES_SQL = _R + """, reg AS (
  SELECT id, epoch_us(registered_at) AS rat, river FROM sensor_registry
  QUALIFY row_number() OVER (PARTITION BY id, registered_at ORDER BY river ASC NULLS LAST, site ASC NULLS LAST) = 1),
j AS (SELECT r.*, reg.river, CAST(make_timestamp((r.ts // 86400000) * 86400000 * 1000) AS DATE) AS day
      FROM r ASOF JOIN reg ON r.id = reg.id AND r.ts * 1000 >= reg.rat WHERE r.vc IS NOT NULL),
hi AS (SELECT river, day, vc, id, ts FROM j
       QUALIFY row_number() OVER (PARTITION BY river, day ORDER BY vc DESC, seq) = 1),
lo AS (SELECT river, day, vc, id, ts FROM j
       QUALIFY row_number() OVER (PARTITION BY river, day ORDER BY vc ASC, seq) = 1),
n AS (SELECT river, day, count(*) AS readings FROM j GROUP BY river, day)
SELECT n.river, n.day, n.readings, hi.vc AS max_vc, hi.id AS max_id, hi.ts AS max_ts,
       lo.vc AS min_vc, lo.id AS min_id, lo.ts AS min_ts
FROM n JOIN hi ON n.river IS NOT DISTINCT FROM hi.river AND n.day = hi.day
       JOIN lo ON n.river IS NOT DISTINCT FROM lo.river AND n.day = lo.day"""

VALUE_HISTOGRAM_SQL = _R + """, c AS (SELECT id, vc, count(*) AS n FROM r GROUP BY id, vc)
SELECT id, map_from_entries(coalesce(list({'k': vc, 'v': n}) FILTER (WHERE vc IS NOT NULL),
                                     []::STRUCT(k INTEGER, v BIGINT)[])) AS histogram
FROM c GROUP BY id"""
