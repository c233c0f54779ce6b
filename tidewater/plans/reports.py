"""Reports that combine several steps over readings, gauge checks and visits.

Readings and checks are taken one row per record (``seq``), as in
:mod:`tidewater.plans.readings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.correlation import correlations
from tidewater.operators.joins import as_of
from tidewater.operators.lateness import with_watermark_labels
from tidewater.operators.ranking import top_n
from tidewater.operators.scan import ROWS_PER_BLOCK, Scan, arrival_scan, block_width, numeric_scan
from tidewater.operators.windows import tumbling_start
from tidewater.plans.readings import last_arrival, thresholds_in_force
from tidewater.plans.visits import minute_number
from tidewater.sources.tables import read_table, readings

MAX_LEVEL = 1000
FAULT = -1


def _width(spark: SparkSession, base: str, name: str, value, rows_per_block: int) -> int:
    """Block width measured on the stored table, before repeats are removed."""
    return block_width(read_table(spark, base, name), value, rows_per_block)


def hot_sensor_running_sum(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every surge record, its sensor's total level so far; a sensor with a third of all rows is split by time."""
    total = Scan("running_total", "sum", F.col("vc").cast("long"))
    width = _width(spark, base, "surge_readings", F.unix_micros("pt"), rows_per_block)
    s = arrival_scan(readings(spark, base, "surge_readings"), ["id"], [total], width=width)
    return s.select("seq", "id", "vc", "running_total")


def flood_incidents(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor, each unbroken stretch of levels above the threshold in force, with start, end and peak.

    Every record learns the last record before it that was not high.  The high records of
    one stretch share it, and so does the one record that ends the stretch, so a single
    aggregate finds them all.  ``ended`` is NULL while a stretch goes on.
    """
    width = _width(spark, base, "water_readings", F.unix_micros("pt"), rows_per_block)
    usable = readings(spark, base).where((F.col("vc") != FAULT) & F.col("vc").isNotNull())
    judged = thresholds_in_force(usable, read_table(spark, base, "level_rules"),
                                 last_arrival(read_table(spark, base, "water_readings")))
    judged = judged.withColumn("high", F.col("vc") > F.col("threshold"))
    place = F.struct("pt", "seq")
    s = arrival_scan(judged, ["id"], [Scan("_low", "max", F.when(~F.col("high"), place), inclusive=False)], width=width)
    first = F.min(F.when(F.col("high"), place))
    peak = F.max(F.when(F.col("high"), F.struct("vc", (-F.unix_micros("pt")).alias("p"), (-F.col("seq")).alias("q"))))
    runs = s.groupBy("id", "_low").agg(
        first.alias("_first"), F.min(F.when(~F.col("high"), F.col("pt"))).alias("ended"),
        F.count_if("high").alias("readings"), peak.alias("_peak"))
    return runs.where("readings > 0").select(
        "id", F.col("_first.seq").alias("first_seq"), F.col("_first.pt").alias("started"), "ended", "readings",
        F.col("_peak.vc").alias("peak_vc"), (-F.col("_peak.q")).alias("peak_seq"))


def gauge_drift_report(spark: SparkSession, base: str, within_ms: int = 2000,
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per gauge, how far its checks lie from the sensor's nearest reading at most ``within_ms`` away.

    The nearest reading is the last one at or before the check or the first one after it.
    One as-of join finds both without listing the pairs in between.
    """
    usable = F.col("vc").between(0, MAX_LEVEL)
    checks = readings(spark, base, "gauge_checks").where(usable).select("seq", "id", "ts", "vc")
    # Of readings at the same time the smallest seq counts.
    near = readings(spark, base).where(usable).groupBy("id", F.col("ts").alias("at")).agg(
        F.min(F.struct("seq", "vc")).alias("r"))
    width = _width(spark, base, "water_readings", F.col("ts"), rows_per_block)
    both = as_of(checks, near, ["id"], F.col("ts"), F.col("at"), ["at", "r"], "seq", width=width, next_too=True)

    def candidate(at: str, reading: str):
        distance = F.abs(F.col(at) - F.col("ts"))
        return F.when(distance <= within_ms, F.struct(distance.alias("d"), F.col(f"{reading}.seq"), F.col(f"{reading}.vc")))

    diff = F.least(candidate("at", "r"), candidate("next_at", "next_r"))["vc"] - F.col("vc")
    return both.select("id", diff.alias("diff")).groupBy("id").agg(
        F.count("*").alias("checks"), F.count("diff").alias("matched"), F.avg("diff").alias("mean_diff"),
        F.avg(F.abs("diff")).alias("mean_abs_diff"), F.max(F.abs("diff")).alias("max_abs_diff"))


def minute_level_series(spark: SparkSession, base: str, longest_gap: int = 60) -> DataFrame:
    """Per gauge, one level per minute: the mean where measured, a straight line over gaps up to ``longest_gap`` minutes."""
    checks = readings(spark, base, "gauge_checks").where("vc is not null")
    minute = F.floor(F.col("ts") / 60000).cast("long")
    means = checks.groupBy("id", minute.alias("a")).agg(F.avg("vc").alias("level_a"))
    order = Window.partitionBy("id").orderBy("a")
    pairs = means.withColumns({"b": F.lead("a").over(order), "level_b": F.lead("level_a").over(order)})
    last = F.when(F.col("b") - F.col("a") <= longest_gap, F.col("b") - 1).otherwise(F.col("a"))
    filled = pairs.withColumn("minute", F.explode(F.sequence("a", last)))
    measured = F.col("minute") == F.col("a")
    line = F.col("level_a") + (F.col("level_b") - F.col("level_a")) * (F.col("minute") - F.col("a")) / (
        F.col("b") - F.col("a"))
    return filled.select("id", "minute", F.when(measured, F.col("level_a")).otherwise(line).alias("level"),
                         measured.alias("measured"))


def audience_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per dimension and minute: new visitors, returning ones, and how many there have been so far.

    A visitor's minutes are reduced to distinct ones first, so a crawler costs one row per minute.
    """
    seen = read_table(spark, base, "visit_log").select("dim", "user_id", minute_number("row_time").alias("minute")).distinct()
    first = F.min("minute").over(Window.partitionBy("dim", "user_id"))
    per_minute = seen.withColumn("new", F.col("minute") == first).groupBy("dim", "minute").agg(
        F.count_if("new").alias("new_visitors"), F.count_if(~F.col("new")).alias("returning_visitors"))
    so_far = F.sum("new_visitors").over(Window.partitionBy("dim").orderBy("minute"))
    return per_minute.withColumn("visitors_so_far", so_far)


def watermark_delay_plan(spark: SparkSession, base: str, targets: tuple[int, ...] = (900, 950, 990, 999, 1000),
                         size_ms: int = 10_000, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """How long windows must wait for late readings: per target (of 1000 readings), the shortest delay that keeps it.

    Each reading needs a delay of its own: as far as event time had passed its window's end when
    it arrived.  Counting readings by the delay they need gives every target's answer at once.
    Without readings, no delay is needed.
    """
    width = _width(spark, base, "water_readings", F.unix_micros("pt"), rows_per_block)
    met = with_watermark_labels(readings(spark, base), "ts", 0, width=width)
    needed = F.greatest(F.col("wm") + 2 - (tumbling_start("ts", size_ms) + size_ms), F.lit(0))
    delays = met.groupBy(F.coalesce(needed, F.lit(0)).alias("delay_ms")).agg(F.count("*").alias("n"))
    kept = numeric_scan(delays, [], ["delay_ms"], [Scan("kept", "sum", F.col("n"))], width=size_ms)
    total = delays.agg(F.sum("n")).scalar()
    enough = kept.withColumn("total", total).agg(*[
        F.min(F.when(F.col("kept") * 1000 >= F.col("total") * t, F.struct("delay_ms", (F.col("total") - F.col("kept")).alias("lost")))
              ).alias(str(t)) for t in targets])
    plan = F.array(*[F.struct(F.lit(t).alias("target"), F.coalesce(F.col(f"{t}.delay_ms"), F.lit(0)).alias("delay_ms"),
                              F.coalesce(F.col(f"{t}.lost"), F.lit(0)).alias("lost")) for t in targets])
    return enough.select(F.inline(plan))


def stand_in_sensors(spark: SparkSession, base: str, least_minutes: int = 30) -> DataFrame:
    """For every sensor, the one on its river whose level moves most alike, to stand in during an outage.

    Levels are compared minute by minute.  Of partners that are equally alike, the one with the smallest id counts.
    """
    newest = [F.desc("registered_at"), F.asc_nulls_last("river")]
    rivers = top_n(read_table(spark, base, "sensor_registry"), ["id"], newest, 1).where("river is not null").select("id", "river")
    usable = readings(spark, base).where(F.col("vc").between(0, MAX_LEVEL))
    levels = usable.groupBy("id", F.floor(F.col("ts") / 60000).cast("long").alias("minute")).agg(F.avg("vc").alias("level"))
    pairs = correlations(levels.join(rivers, "id"), "river", "id", "minute", "level", least_minutes)
    alike = pairs.withColumn("_best", F.max("r").over(Window.partitionBy("id"))).where("r >= _best - 1e-9")
    return top_n(alike, ["id"], [F.asc("other")], 1).select(
        "id", "river", F.col("other").alias("stand_in"), "r", F.col("n").alias("minutes"), "mean_diff")


HOT_SENSOR_RUNNING_SUM_SQL = """SELECT seq, id, vc,
  CAST(sum(vc) OVER (PARTITION BY id ORDER BY pt, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM (SELECT DISTINCT * FROM surge_readings)"""

FLOOD_INCIDENTS_SQL = """WITH r AS (SELECT DISTINCT * FROM water_readings WHERE vc <> -1),
rules AS (SELECT pt, arg_max(threshold, rule_seq) AS threshold FROM level_rules GROUP BY pt),
t AS (SELECT r.*, r.vc > coalesce(rules.threshold, 0) AS high FROM r ASOF LEFT JOIN rules ON r.pt >= rules.pt),
g AS (SELECT *, count(*) FILTER (NOT high) OVER w AS run, lead(pt) OVER w AS next_pt FROM t
  WINDOW w AS (PARTITION BY id ORDER BY pt, seq))
SELECT id, first(seq ORDER BY pt, seq) AS first_seq, min(pt) AS started, last(next_pt ORDER BY pt, seq) AS ended,
  count(*) AS readings, max(vc) AS peak_vc, first(seq ORDER BY vc DESC, pt, seq) AS peak_seq
FROM g WHERE high GROUP BY id, run"""

GAUGE_DRIFT_REPORT_SQL = """WITH c AS (SELECT DISTINCT * FROM gauge_checks WHERE vc BETWEEN 0 AND 1000),
r AS (SELECT DISTINCT * FROM water_readings WHERE vc BETWEEN 0 AND 1000),
p AS (SELECT c.id, c.seq, first(r.vc - c.vc ORDER BY abs(r.ts - c.ts), r.seq) AS diff
  FROM c LEFT JOIN r ON r.id = c.id AND r.ts BETWEEN c.ts - 2000 AND c.ts + 2000 GROUP BY c.id, c.seq)
SELECT id, count(*) AS checks, count(diff) AS matched, avg(diff) AS mean_diff, avg(abs(diff)) AS mean_abs_diff,
  max(abs(diff)) AS max_abs_diff FROM p GROUP BY id"""

MINUTE_LEVEL_SERIES_SQL = """WITH m AS (SELECT id, CAST(floor(ts / 60000) AS BIGINT) AS a, avg(vc) AS la
  FROM (SELECT DISTINCT * FROM gauge_checks) WHERE vc IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, lead(a) OVER w AS b, lead(la) OVER w AS lb FROM m WINDOW w AS (PARTITION BY id ORDER BY a)),
x AS (SELECT *, unnest(generate_series(a, CASE WHEN b - a <= 60 THEN b - 1 ELSE a END)) AS minute FROM n)
SELECT id, minute, CASE WHEN minute = a THEN la ELSE la + (lb - la) * (minute - a) / (b - a) END AS level,
  minute = a AS measured FROM x"""

AUDIENCE_GROWTH_SQL = """WITH v AS (SELECT DISTINCT dim, user_id,
  CAST(floor(epoch_us(row_time) / 60000000) AS BIGINT) AS minute FROM visit_log),
f AS (SELECT *, min(minute) OVER (PARTITION BY dim, user_id) AS earliest FROM v),
m AS (SELECT dim, minute, count(*) FILTER (minute = earliest) AS new_visitors,
  count(*) FILTER (minute > earliest) AS returning_visitors FROM f GROUP BY dim, minute)
SELECT *, CAST(sum(new_visitors) OVER (PARTITION BY dim ORDER BY minute) AS BIGINT) AS visitors_so_far FROM m"""

WATERMARK_DELAY_PLAN_SQL = """WITH m AS (SELECT ts, max(ts) OVER (ORDER BY pt, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM (SELECT DISTINCT * FROM water_readings)),
n AS (SELECT greatest(coalesce(newest - CAST(floor(ts / 10000) + 1 AS BIGINT) * 10000 + 1, 0), 0) AS delay, count(*) AS n FROM m GROUP BY 1),
k AS (SELECT delay, sum(n) OVER (ORDER BY delay) AS kept, sum(n) OVER () AS total FROM n)
SELECT target, min(delay) AS delay_ms, CAST(max(total - kept) AS BIGINT) AS lost
FROM k JOIN (SELECT unnest([900, 950, 990, 999, 1000]) AS target) ON kept * 1000 >= total * target GROUP BY target"""

STAND_IN_SENSORS_SQL = """WITH g AS (SELECT id, river FROM sensor_registry
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY registered_at DESC, river NULLS LAST) = 1),
l AS (SELECT id, river, floor(ts / 60000) AS minute, avg(vc) AS level FROM (SELECT DISTINCT * FROM water_readings) JOIN g USING (id)
  WHERE vc BETWEEN 0 AND 1000 AND river IS NOT NULL GROUP BY ALL),
p AS (SELECT a.id, a.river, b.id AS stand_in, corr(a.level, b.level) AS r, count(*) AS minutes, avg(a.level - b.level) AS mean_diff
  FROM l AS a JOIN l AS b ON a.river = b.river AND a.minute = b.minute AND a.id <> b.id GROUP BY ALL
  HAVING count(*) >= 30 AND min(a.level) < max(a.level) AND min(b.level) < max(b.level)),
m AS (SELECT *, max(r) OVER (PARTITION BY id) AS best FROM p)
SELECT id, river, stand_in, r, minutes, mean_diff FROM m WHERE r >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY id ORDER BY stand_in) = 1"""
