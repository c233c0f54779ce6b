"""Jobs over the water-level readings (``water_readings``, ``gauge_checks``,
``level_rules``, ``sensor_registry``).

Each job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the tables.  Readings are taken one row per record (``seq``):
redelivered copies are identical rows and count once.  Arrival order is
``pt`` then ``seq``; event time is ``ts`` in epoch milliseconds.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.hashing import register_string_hash
from tidewater.functions.text_forms import reading_line
from tidewater.operators import lateness, windows
from tidewater.operators.joins import interval_join as interval_pairs, window_join as window_pairs
from tidewater.operators.ranking import most_frequent, running_top_k, top_n
from tidewater.operators.routing import expand_by_key, full_join_small, right_join_small
from tidewater.operators.scan import (
    ROWS_PER_BLOCK, Scan, arrival_micros, arrival_scan, block_width, blocks_of, numeric_scan, prefix_scan,
)
from tidewater.session import job_folder
from tidewater.sinks import deliver_branches, deliver_outputs
from tidewater.sources.tables import read_table, readings, shuffle_tasks, table_path

HUB_1 = "WL-HUB-01"
HUB_2 = "WL-HUB-02"


def _r(spark: SparkSession, base: str) -> DataFrame:
    return readings(spark, base, "water_readings")


def _vc_long():
    return F.col("vc").cast("long")


def _arrival_width(spark: SparkSession, base: str, rows_per_block: int) -> int:
    """Block width (micros of arrival time) measured on the stored table, before de-duplication."""
    raw = read_table(spark, base, "water_readings").select("pt")
    return block_width(raw, F.unix_micros("pt"), rows_per_block)


def _event_width(spark: SparkSession, base: str, rows_per_block: int, scale: int = 1) -> int:
    """Block width over event time ``ts * scale``, measured on the stored table."""
    raw = read_table(spark, base, "water_readings").select("ts")
    return block_width(raw, F.col("ts") * scale, rows_per_block)


# ---------------------------------------------------------------- aggregates

def grouped_sum(spark: SparkSession, base: str) -> DataFrame:
    """Total level per sensor over all records (BIGINT, NULL levels ignored)."""
    return _r(spark, base).groupBy("id").agg(F.sum(_vc_long()).alias("total"))


def global_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows stored in the readings table, copies included."""
    return read_table(spark, base, "water_readings").agg(F.count(F.lit(1)).alias("cnt"))


def window_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per 5 s event-time window: level sum per sensor plus one total row."""
    return windows.window_rollup(_r(spark, base), "id", "ts", 5000)


def sensor_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: stored rows, records, redeliveries, NULL, fault (-1), out-of-range and late levels, time span.

    Copies are counted per record first (copies are identical rows, so this is
    a hash aggregate over whole rows, spread by the unique ``seq``), then
    per sensor with a partial aggregate, so a hot sensor costs no more than
    its share of rows.
    """
    raw = read_table(spark, base, "water_readings")
    per_record = raw.groupBy("seq", "id", "ts", "vc", "pt").agg(F.count(F.lit(1)).alias("copies"))
    vc = F.col("vc")
    late = F.col("ts") < F.unix_millis("pt") - F.lit(60000)
    return per_record.groupBy("id").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.count(F.when(vc.isNull(), 1)).alias("null_vc"),
        F.count(F.when(vc == -1, 1)).alias("fault_vc"),
        F.count(F.when((vc < -1) | (vc > 1000), 1)).alias("out_of_range"),
        F.count(F.when(late, 1)).alias("late"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def approx_level_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of the level per sensor (rank error well under 1%).

    ``percentile_approx`` keeps a mergeable sketch per group, built
    map-side, so no group's values are ever gathered in one place.
    """
    r = _r(spark, base).where(F.col("vc").isNotNull())
    q = F.percentile_approx("vc", [0.5, 0.95], 10000)
    return r.groupBy("id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"))


def value_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, a map from each non-NULL level to its number of records.

    Counted per (sensor, level) with map-side combine; only the distinct
    levels of a sensor are gathered into its map.
    """
    r = _r(spark, base)
    counts = r.groupBy("id", "vc").agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col("vc").isNotNull(), F.struct(F.col("vc").alias("key"), F.col("n").alias("value")))
    return counts.groupBy("id").agg(F.map_from_entries(F.collect_list(entry)).alias("histogram"))


# ------------------------------------------------------ running, in arrival order

def running_sum(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every record, its sensor's total level so far in arrival order."""
    s = arrival_scan(_r(spark, base), ["id"], [Scan("running_total", "sum", _vc_long())], rows_per_block=rows_per_block,
                     width=_arrival_width(spark, base, rows_per_block))
    return s.select("seq", "id", "vc", "running_total")


def running_min_max(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every record, its sensor's highest and lowest level so far, and the ts of its first record."""
    first = F.struct(F.col("pt"), F.col("seq"), F.col("ts"))
    s = arrival_scan(_r(spark, base), ["id"], [
        Scan("_first", "min", first), Scan("max_vc", "max", F.col("vc")), Scan("min_vc", "min", F.col("vc")),
    ], rows_per_block=rows_per_block, width=_arrival_width(spark, base, rows_per_block))
    return s.select("seq", "id", F.col("_first.ts").alias("first_ts"), "max_vc", "min_vc")


def running_min_max_by(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every record, the whole earlier-or-current record of its sensor with the highest and the lowest level.

    Ties go to the earliest arrival: the maximum is taken over
    (vc, -arrival) and the minimum over (vc, arrival), as structs.
    """
    has = F.col("vc").isNotNull()
    micros = F.unix_micros("pt")
    hi = F.when(has, F.struct(F.col("vc").alias("v"), (-micros).alias("p"), (-F.col("seq")).alias("q"),
                              F.col("seq").alias("s"), F.col("ts").alias("t")))
    lo = F.when(has, F.struct(F.col("vc").alias("v"), micros.alias("p"), F.col("seq").alias("q"),
                              F.col("seq").alias("s"), F.col("ts").alias("t")))
    s = arrival_scan(_r(spark, base), ["id"], [Scan("_hi", "max", hi), Scan("_lo", "min", lo)],
                     rows_per_block=rows_per_block, width=_arrival_width(spark, base, rows_per_block))
    return s.select("seq", "id",
                    F.col("_hi.s").alias("max_seq"), F.col("_hi.t").alias("max_ts"), F.col("_hi.v").alias("max_vc"),
                    F.col("_lo.s").alias("min_seq"), F.col("_lo.t").alias("min_ts"), F.col("_lo.v").alias("min_vc"))


def running_reduce(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Fold each sensor's records in arrival order into (latest ts, summed level)."""
    s = arrival_scan(_r(spark, base), ["id"], [Scan("sum_vc", "sum", _vc_long())], rows_per_block=rows_per_block,
                     width=_arrival_width(spark, base, rows_per_block))
    return s.select("seq", "id", "ts", "sum_vc")


def running_avg(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every record, its sensor's mean level so far, as DOUBLE from a BIGINT sum and a count."""
    s = arrival_scan(_r(spark, base), ["id"], [Scan("_s", "sum", _vc_long()), Scan("_n", "count", F.col("vc"))],
                     rows_per_block=rows_per_block, width=_arrival_width(spark, base, rows_per_block))
    return s.select("seq", "id", F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias("avg_vc"))


def running_top3(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every record, its sensor's three largest levels so far, descending, repeats kept."""
    t = running_top_k(_r(spark, base), ["id"], "vc", 3, out="top3", rows_per_block=rows_per_block,
                      width=_arrival_width(spark, base, rows_per_block))
    return t.select("seq", "id", "top3")


def jump_alerts(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Records whose level differs from the sensor's previous record by more than 10 (the first is compared with 0)."""
    return _jumps(_r(spark, base), rows_per_block, _arrival_width(spark, base, rows_per_block))


def _jumps(r: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None, limit: int = 10) -> DataFrame:
    prev = F.struct(F.col("pt"), F.col("seq"), F.col("vc"))
    s = arrival_scan(r, ["id"], [Scan("_prev", "max", prev, inclusive=False)], rows_per_block=rows_per_block,
                     width=width)
    prev_vc = F.when(F.col("_prev").isNull(), F.lit(0)).otherwise(F.col("_prev.vc"))
    s = s.withColumn("prev_vc", prev_vc)
    return s.where(F.abs(F.col("vc").cast("long") - F.col("prev_vc")) > limit).select("seq", "id", "prev_vc", "vc")


def sensor_changelog(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Running level sum per sensor as a changelog: '+I' first, then '-U' old and '+U' new on every change."""
    s = arrival_scan(_r(spark, base), ["id"], [
        Scan("total", "sum", _vc_long()), Scan("_k", "count", F.col("vc")), Scan("_n", "count", F.lit(1)),
    ], rows_per_block=rows_per_block, width=_arrival_width(spark, base, rows_per_block))
    has = F.col("vc").isNotNull()
    prev_known = F.col("_k") - F.when(has, 1).otherwise(0)
    prev = F.when(prev_known > 0, F.col("total") - F.coalesce(_vc_long(), F.lit(0)))
    s = s.withColumn("_prev", prev)
    changes = F.when(F.col("_n") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("total").alias("v")))) \
        .when(~F.col("_prev").eqNullSafe(F.col("total")),
              F.array(F.struct(F.lit("-U").alias("op"), F.col("_prev").alias("v")),
                      F.struct(F.lit("+U").alias("op"), F.col("total").alias("v"))))
    e = s.select("id", "seq", F.explode(changes).alias("_c"))
    return e.select("id", "seq", F.col("_c.op").alias("op"), F.col("_c.v").alias("total"))


def last_value_ttl(spark: SparkSession, base: str, ttl_seconds: int = 5,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor: read the remembered level, then remember the level if above 10; memory expires after a gap.

    The remembered value at a record is the latest level > 10 among earlier
    records since the last arrival gap of ``ttl_seconds`` or more.  Arrival
    gaps cut the records into sessions (segments of memory); one blocked pass
    finds each record's segment start and the latest earlier record above 10.
    """
    r = _r(spark, base).withColumn("_us", F.unix_micros("pt"))
    big = F.when(F.col("vc") > 10, F.struct(F.col("_us").alias("us"), F.col("seq"), F.col("vc")))
    s = windows.session_starts(r, ["id"], "_us", "_us", ttl_seconds * 1_000_000 - 1, "seq",
                               rows_per_block=rows_per_block, width=_arrival_width(spark, base, rows_per_block),
                               earlier_max={"_big": big}, tasks=shuffle_tasks(spark, base, "water_readings"))
    stored = F.when(F.col("_big.us") >= F.col("_start"), F.col("_big.vc"))
    return s.select("seq", "id", stored.alias("stored_vc"))


def count_windows(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor, one result per 5 records in arrival order; a partial last group gives nothing."""
    return windows.count_windows(_r(spark, base), ["id"], 5, rows_per_block=rows_per_block,
                                 width=_arrival_width(spark, base, rows_per_block)).select(
        "id", "grp", "first_seq", "last_seq", "total")


def sliding_count_windows(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor, at every second record, a result over the last five records or fewer."""
    return windows.sliding_count_windows(_r(spark, base), ["id"], 5, 2, rows_per_block=rows_per_block,
                                         width=_arrival_width(spark, base, rows_per_block)).select(
        "id", "n", "cnt", "first_seq", "last_seq", "total")


# ------------------------------------------------------------ analytic windows

def over_time_range(spark: SparkSession, base: str, frame_ms: int = 10000,
                    rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every record, count and sum of its sensor's levels with ts in [ts - 10 s, ts].

    Computed as the difference of two prefix totals per sensor
    (:func:`tidewater.operators.windows.range_frame_totals`), so even a
    sensor whose readings within one frame exceed a task is split.
    """
    r = _r(spark, base)
    out = windows.range_frame_totals(r, ["id"], "ts", frame_ms, rows_per_block=rows_per_block,
                                     width=_event_width(spark, base, rows_per_block))
    return out.select("seq", "id", "ts", "vc", "cnt", "total")


def over_rows(spark: SparkSession, base: str, preceding: int = 5, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every record, mean and count of its sensor's levels over it and the 5 records before it by (ts, seq).

    One shuffle by (sensor, block of ts); the rows a block's first records
    need from before the block are carried in from the previous blocks' tails
    (:func:`tidewater.operators.windows.row_frame_stats`).
    """
    r = _r(spark, base)
    out = windows.row_frame_stats(r, ["id"], ["ts", "seq"], preceding, rows_per_block=rows_per_block,
                                  width=_event_width(spark, base, rows_per_block))
    return out.select("seq", "id", "ts", "vc", "avg_vc", "cnt")


def dedup_first(spark: SparkSession, base: str) -> DataFrame:
    """The earliest record (smallest ts, then seq) of each (sensor, level); all NULL levels of a sensor form one group."""
    first = F.min(F.struct(F.col("ts"), F.col("seq"))).alias("_f")
    return _r(spark, base).groupBy("id", "vc").agg(first).select("id", "vc", F.col("_f.seq").alias("seq"),
                                                                F.col("_f.ts").alias("ts"))


def top_n_per_sensor(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The three highest-level records of each sensor, ranked (ties by seq)."""
    r = _r(spark, base).where(F.col("vc").isNotNull())
    t = top_n(r, ["id"], [F.col("vc").desc(), F.col("seq").asc()], n)
    return t.select("id", F.col("rn").cast("int"), "seq", "ts", "vc")


def window_top_n(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Per 10 s window sliding by 5 s, the two most frequent levels over all sensors."""
    r = _r(spark, base).where(F.col("vc").isNotNull())
    w = windows.with_sliding(r.select("ts", "vc"), "ts", 10000, 5000)
    t = most_frequent(w, ["window_start", "window_end"], "vc", n)
    return t.select("window_start", "window_end", "vc", "cnt", F.col("rn").cast("int"))


# ------------------------------------------------------------------ time windows

def tumbling_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s event-time window: records and level sum."""
    return windows.tumbling_counts(_r(spark, base), ["id"], "ts", 10000).select(
        "id", "window_start", "window_end", "cnt", "total")


def sliding_window_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, records and level sum over 10 s windows sliding by 5 s."""
    return windows.sliding_counts(_r(spark, base), ["id"], "ts", 10000, 5000,
                                  tasks=shuffle_tasks(spark, base, "water_readings")).select(
        "id", "window_start", "window_end", "cnt", "total")


def session_windows(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor, sessions of records that end after a gap of more than 5 s in event time."""
    return windows.gap_sessions(_r(spark, base), ["id"], "ts", 5000, rows_per_block=rows_per_block,
                                width=_event_width(spark, base, rows_per_block),
                                tasks=shuffle_tasks(spark, base, "water_readings"))


def dynamic_session_windows(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor, sessions where each record with a positive level covers [ts, ts + level * 10 ms)."""
    r = _r(spark, base).where(F.col("vc") > 0).withColumn("_end", F.col("ts") + _vc_long() * 10)
    return windows.span_sessions(r, ["id"], "ts", "_end", rows_per_block=rows_per_block,
                                 width=_event_width(spark, base, rows_per_block),
                                 tasks=shuffle_tasks(spark, base, "water_readings"))


def cumulate_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, windows sharing one start every 6 s and growing by 2 s up to 6 s."""
    return windows.cumulating_counts(_r(spark, base), ["id"], "ts", 2000, 6000,
                                     tasks=shuffle_tasks(spark, base, "water_readings")).select(
        "id", "window_start", "window_end", "cnt", "total")


def processing_time_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, records and level sum over 10 s tumbling windows of arrival time."""
    r = _r(spark, base).withColumn("_pt_ms", F.floor(F.unix_micros("pt") / 1000).cast("long"))
    return windows.tumbling_counts(r, ["id"], "_pt_ms", 10000).select(
        "id", "window_start", "window_end", "cnt", "total")


def unkeyed_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Over all sensors, per 10 s window: records, level sum and distinct sensors."""
    w = windows.with_tumbling(_r(spark, base), "ts", 10000)
    return w.groupBy("window_start", "window_end").agg(
        *windows.count_and_total(), F.count_distinct("id").alias("sensors"))


def window_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s window: ts of the last-arrived record and the level sum."""
    w = windows.with_tumbling(_r(spark, base), "ts", 10000)
    return w.groupBy("id", "window_start", "window_end").agg(
        F.max_by("ts", F.struct(F.col("pt"), F.col("seq"))).alias("last_ts"), F.sum(_vc_long()).alias("total"))


def window_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per gauge and 10 s window: true record count and incremental level sum."""
    g = readings(spark, base, "gauge_checks")
    return windows.tumbling_counts(g, ["id"], "ts", 10000).select("id", "window_start", "window_end", "cnt", "total")


def window_contents(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s window: bounds, count and every record (seq, ts, vc) sorted by seq."""
    w = windows.with_tumbling(_r(spark, base), "ts", 10000)
    rec = F.struct(F.col("seq"), F.col("ts"), F.col("vc"))
    return w.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list(rec)).alias("rows"))


# ---------------------------------------------------------- watermarks and late data

def _labelled(spark: SparkSession, base: str, delay_ms: int, rows_per_block: int) -> DataFrame:
    return lateness.with_watermark_labels(_r(spark, base), "ts", delay_ms, rows_per_block=rows_per_block,
                                          width=_arrival_width(spark, base, rows_per_block))


def lateness_audit(spark: SparkSession, base: str, delay_ms: int = 3000,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every record with the watermark it met on arrival and how far behind it was."""
    l = _labelled(spark, base, delay_ms, rows_per_block)
    return l.select("seq", "id", "ts", "wm", (F.col("wm") - F.col("ts")).alias("behind_ms"),
                    F.coalesce(F.col("ts") < F.col("wm"), F.lit(False)).alias("is_late"))


def ordered_stream_windows(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """10 s window counts per sensor with no wait: rows behind a closed window are dropped."""
    l = lateness.with_window_fate(_labelled(spark, base, 0, rows_per_block), "ts", 10000)
    return lateness.closed_window_counts(l, ["id"], 10000)


def allowed_lateness_windows(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """10 s window counts per sensor, emitted at the watermark and re-emitted per late row within 2 s."""
    l = lateness.with_window_fate(_labelled(spark, base, 3000, rows_per_block), "ts", 10000, 2000)
    return lateness.lateness_firings(l, ["id"]).select("id", "window_start", "firing", "cnt", "total")


def late_rows(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Records that missed their window beyond the allowed lateness, written to an output of their own."""
    l = lateness.with_window_fate(_labelled(spark, base, 3000, rows_per_block), "ts", 10000, 2000)
    late = l.where(F.col("fate") == "dropped").select("seq", "id", "ts", "vc", "fate",
                                                      windows.ms_ts(F.col("_ws")).alias("window_start"))
    return _delivered(spark, base, late, "fate", "late_rows").drop("fate")


def event_time_timer(spark: SparkSession, base: str, delay_ms: int = 3000, after_ms: int = 5000) -> DataFrame:
    """Per sensor, one timer at ts + 5 s; fired while the stream runs when the final watermark reaches it."""
    r = _r(spark, base)
    top = read_table(spark, base, "water_readings").agg(F.max("ts").alias("m")).first()["m"]
    final_wm = None if top is None else int(top) - delay_ms - 1
    t = r.select("id", (F.col("ts") + F.lit(after_ms)).alias("_d")).distinct()
    fired = F.lit(False) if final_wm is None else (F.lit(final_wm) >= F.col("_d"))
    return t.select("id", windows.ms_ts(F.col("_d")).alias("deadline"), fired.alias("fired_in_stream"))


def processing_time_timer(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, one timer 5 s after each arrival; equal (sensor, time) timers fire once."""
    r = _r(spark, base)
    return r.select("id", (F.col("pt") + F.expr("INTERVAL 5 SECONDS")).alias("fire_at")).distinct()


# ---------------------------------------------------------------------- routing

def filter_sensor(spark: SparkSession, base: str, sensor: str = HUB_1) -> DataFrame:
    """The records of one sensor, id compared exactly."""
    return _r(spark, base).where(F.col("id") == F.lit(sensor)).select("seq", "id", "ts", "vc", "pt")


def conditional_expand(spark: SparkSession, base: str) -> DataFrame:
    """Zero, one or two text outputs per record depending on its sensor."""
    rules = {HUB_1: [F.col("vc")], HUB_2: [F.col("ts"), F.col("vc")]}
    return expand_by_key(_r(spark, base), "id", rules)


def _delivered(spark: SparkSession, base: str, df: DataFrame, branch: str, job: str) -> DataFrame:
    return deliver_branches(df, branch, job_folder(spark, job, table_path(base, "water_readings")))


def split_even_odd(spark: SparkSession, base: str) -> DataFrame:
    """Even and odd levels as two outputs, from one scan (a negative odd level has remainder -1 and is in neither)."""
    branch = F.when(F.col("vc") % 2 == 0, "even").when(F.col("vc") % 2 == 1, "odd")
    rows = _r(spark, base).select(branch.alias("branch"), "seq", "id", "vc").where("branch is not null")
    return _delivered(spark, base, rows, "branch", "split_even_odd")


def route_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every record routed to exactly one of three outputs: 'hub1', 'hub2' or 'main'."""
    route = (F.when(F.col("id") == HUB_1, F.lit("hub1")).when(F.col("id") == HUB_2, F.lit("hub2"))
             .otherwise(F.lit("main")))
    return _delivered(spark, base, _r(spark, base).select("seq", "id", route.alias("route")), "route", "route_readings")


def threshold_alerts(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """Every record in the main output, and each one above the limit also in an output of warnings.

    Returns the main output, whose column ``warning`` tells which records have one.
    """
    warning = F.coalesce(F.col("vc") > limit, F.lit(False)).alias("warning")
    outputs = deliver_outputs(_r(spark, base).select("seq", "id", "vc", warning), {"main": F.lit(True), "warnings": F.col("warning")},
                              job_folder(spark, "threshold_alerts", table_path(base, "water_readings")))
    return outputs["main"]


def union_all_streams(spark: SparkSession, base: str) -> DataFrame:
    """Both sensor tables merged, every stored row kept."""
    cols = ["seq", "id", "ts", "vc"]
    return read_table(spark, base, "water_readings").select(*cols).unionByName(
        read_table(spark, base, "gauge_checks").select(*cols))


def tagged_union(spark: SparkSession, base: str) -> DataFrame:
    """Readings and raw topic lines as one text stream, tagged with their origin."""
    r = read_table(spark, base, "water_readings").select(
        F.lit("reading").alias("origin"), reading_line(F.col("id"), F.col("ts"), F.col("vc")).alias("value"))
    lines = read_table(spark, base, "sensor_lines").select(F.lit("line").alias("origin"), F.col("msg_value").alias("value"))
    return r.unionByName(lines)


# ------------------------------------------------------------------------ joins

def _registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_registry")


def registry_inner_join(spark: SparkSession, base: str) -> DataFrame:
    """Each record with every registry entry of its sensor; unregistered sensors left out."""
    reg = _registry(spark, base)
    return _r(spark, base).join(reg, "id", "inner").select(
        "seq", "id", "ts", "vc", "site", "river", "registered_at")


def registry_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Each record with its registry entries, or with empty registry fields when there are none."""
    reg = _registry(spark, base)
    return _r(spark, base).join(reg, "id", "left").select(
        "seq", "id", "ts", "vc", "site", "river", "registered_at")


def registry_right_join(spark: SparkSession, base: str) -> DataFrame:
    """Records joined to registry entries, keeping entries of sensors that never reported."""
    j = right_join_small(_r(spark, base).select("seq", "id", "ts", "vc"),
                         _registry(spark, base).withColumnRenamed("id", "reg_id"), "id", "reg_id")
    return j.select("seq", "id", "ts", "vc", "reg_id", "site", "river", "registered_at")


def registry_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of records and registry entries on the sensor id."""
    j = full_join_small(_r(spark, base).select("seq", "id", "ts", "vc"),
                        _registry(spark, base).withColumnRenamed("id", "reg_id"), "id", "reg_id")
    return j.select("seq", "id", "ts", "vc", "reg_id", "site", "river", "registered_at")


def window_join(spark: SparkSession, base: str) -> DataFrame:
    """Records and gauge checks of the same sensor in the same 10 s tumbling window."""
    j = window_pairs(_r(spark, base).select("seq", "id", "ts", "vc"),
                     readings(spark, base, "gauge_checks").select("seq", "id", "ts", "vc"), "id", "ts", 10000)
    return j.select(F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"), F.col("l_id").alias("id"),
                    "window_start", F.col("l_vc").alias("left_vc"), F.col("r_vc").alias("right_vc"))


def interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Records paired with gauge checks of the same sensor at most 2 s earlier or later."""
    j = interval_pairs(_r(spark, base).select("seq", "id", "ts", "vc"),
                       readings(spark, base, "gauge_checks").select("seq", "id", "ts", "vc"), "id", "ts", -2000, 2000)
    return j.select(F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"), F.col("l_id").alias("id"),
                    F.col("l_ts").alias("left_ts"), F.col("r_ts").alias("right_ts"),
                    F.col("l_vc").alias("left_vc"), F.col("r_vc").alias("right_vc"))


def interval_join_late(spark: SparkSession, base: str, delay_ms: int = 3000,
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Interval join where rows behind the joint watermark go to per-side late outputs.

    Both sides merge into one arrival order (pt, side, seq); each side's
    watermark is an exclusive running maximum of its own times, and the
    joint watermark is the smaller one once both exist.
    """
    cols = ["seq", "id", "ts", "vc", "pt"]
    # Copies are identical rows, so one de-duplication of the tagged union
    # serves both sides and both branches of the scan read one shuffle.
    u = (read_table(spark, base, "water_readings").select(*cols).withColumn("side", F.lit(0))
         .unionByName(read_table(spark, base, "gauge_checks").select(*cols).withColumn("side", F.lit(1)))
         .distinct())
    micros = arrival_micros("pt")
    width = _arrival_width(spark, base, rows_per_block)
    s = prefix_scan(u, [], [F.col("pt"), F.col("side"), F.col("seq")], blocks_of(micros, width), [
        Scan("_ml", "max", F.when(F.col("side") == 0, F.col("ts")), inclusive=False),
        Scan("_mr", "max", F.when(F.col("side") == 1, F.col("ts")), inclusive=False),
    ])
    wm = F.when(F.col("_ml").isNotNull() & F.col("_mr").isNotNull(),
                F.least(F.col("_ml"), F.col("_mr")) - F.lit(delay_ms + 1))
    s = s.select("side", "seq", "id", "ts", F.coalesce(F.col("ts") < wm, F.lit(False)).alias("late"))
    # Late and punctual rows are written once; the late outputs and both sides of the join read them from there.
    s = _delivered(spark, base, s, "late", "interval_join_labels")
    left_late = s.where((F.col("side") == 0) & F.col("late")).select(
        F.lit("left_late").alias("kind"), F.col("seq").alias("left_seq"), F.lit(None).cast("long").alias("right_seq"), "id")
    right_late = s.where((F.col("side") == 1) & F.col("late")).select(
        F.lit("right_late").alias("kind"), F.lit(None).cast("long").alias("left_seq"), F.col("seq").alias("right_seq"), "id")
    on_time = s.where(~F.col("late"))
    pairs = interval_pairs(on_time.where(F.col("side") == 0).select("seq", "id", "ts"),
                           on_time.where(F.col("side") == 1).select("seq", "id", "ts"), "id", "ts", -2000, 2000)
    pairs = pairs.select(F.lit("pair").alias("kind"), F.col("l_seq").alias("left_seq"),
                         F.col("r_seq").alias("right_seq"), F.col("l_id").alias("id"))
    return _delivered(spark, base, left_late.unionByName(right_late).unionByName(pairs), "kind", "interval_join_late")


def thresholds_in_force(rows: DataFrame, rules: DataFrame, last: datetime.datetime | None) -> DataFrame:
    """Add ``threshold``: the rule with the greatest (pt, rule_seq) at or before each row's arrival, else 0.

    A rule holds until the next one.  Its hours meet the hour of a row, so the few rules can be
    broadcast and the rows stay where they are.  ``last`` is the latest arrival of any row.
    """
    hour = 3600
    latest = rules.groupBy("pt").agg(F.max_by("threshold", "rule_seq").alias("threshold"))
    until = F.lead("pt").over(Window.orderBy("pt"))  # over the rules alone
    latest = latest.select(F.col("pt").alias("_from"), until.alias("_until"), "threshold")
    end = F.greatest("_from", F.least("_until", F.lit(last).cast("timestamp")))
    hours = F.sequence(*(F.floor(F.unix_seconds(t) / hour) for t in (F.col("_from"), end)))
    latest = latest.withColumn("_hour", F.explode(hours))
    holds = ((F.floor(F.unix_seconds("pt") / hour) == F.col("_hour")) & (F.col("pt") >= F.col("_from"))
             & (F.col("_until").isNull() | (F.col("pt") < F.col("_until"))))
    return rows.join(latest, holds, "left").withColumn("threshold", F.coalesce("threshold", F.lit(0))).drop("_from", "_until", "_hour")


def last_arrival(rows: DataFrame) -> datetime.datetime | None:
    return rows.agg(F.max("pt")).first()[0]


def threshold_alerts_for(rows: DataFrame, rules: DataFrame, last: datetime.datetime | None = None) -> DataFrame:
    """Rows whose level exceeds the threshold in force at their arrival: seq, id, vc, threshold."""
    t = thresholds_in_force(rows, rules, last or last_arrival(rows))
    return t.where(F.col("vc") > F.col("threshold")).select("seq", "id", "vc", "threshold")


def sensor_alert_feed(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Threshold alerts and jump alerts merged into one feed, tagged by kind."""
    width = _arrival_width(spark, base, rows_per_block)
    last = last_arrival(read_table(spark, base, "water_readings"))
    th = threshold_alerts_for(_r(spark, base), read_table(spark, base, "level_rules"), last).select(
        "seq", "id", F.lit("threshold").alias("kind"), "vc", F.col("threshold").alias("ref"))
    jp = _jumps(_r(spark, base), rows_per_block, width).select(
        "seq", "id", F.lit("jump").alias("kind"), "vc", F.col("prev_vc").alias("ref"))
    return th.unionByName(jp)


def with_river(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with the river of the registry entry valid at their event time; unregistered ones left out.

    An entry is valid until the sensor's next one.  The registry is small beside the readings,
    so Spark can join it without moving them.
    """
    pick = Window.partitionBy("id", "registered_at").orderBy(F.col("river").asc_nulls_last(),
                                                            F.col("site").asc_nulls_last())
    reg = registry.withColumn("_k", F.row_number().over(pick)).where(F.col("_k") == 1).select("id", "registered_at", "river")
    following = F.lead("registered_at").over(Window.partitionBy("id").orderBy("registered_at"))
    reg = reg.select("id", "river", F.unix_micros("registered_at").alias("_from"), F.unix_micros(following).alias("_until"))
    at = F.col("ts") * 1000
    valid = (at >= F.col("_from")) & (F.col("_until").isNull() | (at < F.col("_until")))
    return rows.join(reg, "id").where(valid).select(*rows.columns, "river")


def _river_of_readings(spark: SparkSession, base: str) -> DataFrame:
    return with_river(_r(spark, base), _registry(spark, base))


def river_hourly_levels(spark: SparkSession, base: str) -> DataFrame:
    """Hourly level statistics per river, each record joined to the registry entry valid at its event time."""
    j = _river_of_readings(spark, base)
    hour = windows.ms_ts(F.floor(F.col("ts") / 3600000).cast("long") * 3600000)
    return j.groupBy("river", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("id").alias("sensors"),
        F.avg(F.col("vc").cast("double")).alias("avg_vc"), F.max("vc").alias("max_vc"))


def limit_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Any ten stored rows of the readings table."""
    return read_table(spark, base, "water_readings").limit(n)


def scalar_hash(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct sensor id with its 32-bit UTF-16 string hash, computed by a registered SQL function."""
    name = register_string_hash(spark)
    ids = read_table(spark, base, "water_readings").select("id").distinct()
    return ids.select("id", F.call_function(name, F.col("id")).alias("hash"))


def sensor_outages(spark: SparkSession, base: str, gap_seconds: int = 60,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor, every silence of more than ``gap_seconds`` between consecutive arrivals.

    One row per record that ends such a silence: id, seq, gap_start (the
    previous arrival), gap_end (this arrival) and gap_ms.  The previous
    arrival is an exclusive running maximum in arrival order.
    """
    s = arrival_scan(_r(spark, base), ["id"], [Scan("_prev", "max", F.col("pt"), inclusive=False)],
                     rows_per_block=rows_per_block, width=_arrival_width(spark, base, rows_per_block))
    gap_us = F.unix_micros("pt") - F.unix_micros("_prev")
    return s.where(gap_us > F.lit(gap_seconds * 1_000_000)).select(
        "id", "seq", F.col("_prev").alias("gap_start"), F.col("pt").alias("gap_end"),
        F.floor(gap_us / 1000).cast("long").alias("gap_ms"))


def river_daily_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Per river and UTC day, the highest and lowest level with the sensor and event time that reached them.

    Readings join the registry entry valid at their event time (as in
    :func:`river_hourly_levels`); ties go to the smaller seq.  Extremes are
    struct maxima and minima, combined map-side.
    """
    j = _river_of_readings(spark, base).where(F.col("vc").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400_000).cast("int"))
    hi = F.max(F.struct(F.col("vc"), (-F.col("seq")).alias("q"), F.col("id"), F.col("ts")))
    lo = F.min(F.struct(F.col("vc"), F.col("seq").alias("q"), F.col("id"), F.col("ts")))
    g = j.groupBy("river", day.alias("day")).agg(F.count(F.lit(1)).alias("readings"), hi.alias("_hi"), lo.alias("_lo"))
    return g.select("river", "day", "readings",
                    F.col("_hi.vc").alias("max_vc"), F.col("_hi.id").alias("max_id"), F.col("_hi.ts").alias("max_ts"),
                    F.col("_lo.vc").alias("min_vc"), F.col("_lo.id").alias("min_id"), F.col("_lo.ts").alias("min_ts"))
