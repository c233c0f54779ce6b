"""Jobs that publish results while a stream runs and correct or complete them later.

Each ``(spark, base)`` job runs until all arrived input is processed and returns what has been
published, together with the results that hold if nothing else arrives.  Running it again goes
on from where it stopped; nothing is published twice or lost.  ``interval`` in the streams of
:mod:`tidewater.streaming` makes them run on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.cleaning import with_clean_level
from tidewater.operators.ranking import record_candidates, running_top_k, top_n
from tidewater.operators.scan import ROWS_PER_BLOCK, Scan, arrival_micros, arrival_scan, block_width, blocks_of, numeric_scan
from tidewater.operators.silence import heard_spans, silent_checks, with_last_reading
from tidewater.plans.readings import with_river
from tidewater.session import job_folder
from tidewater.sources.tables import RECORD_KEYS, read_table, read_table_by_size, read_table_stream, table_path
from tidewater.streaming.continued import (
    LAST_ROWS, MEMORY, Outputs, continued_stream, count_windows, remembered_levels, running_counts,
)
from tidewater.streaming.released import (
    Context, frequent_values, last_rows, matches, recent_levels, released_results, released_stream, within,
)
from tidewater.streaming.revised import revised_results, revised_stream
from tidewater.streaming.runner import (
    batch_outputs, latest_per_key, latest_version, no_rows, read_batch_outputs, run_to_completion,
    stateful_batches, with_trigger,
)
from tidewater.streaming.windows import firing_windows_stream, peak_revisions, peak_revisions_stream, window_firings

# How long results wait for late rows where every row shall count.
PATIENCE_MS = 3_600_000


# What names a reading among redeliveries.
RECORD = RECORD_KEYS["water_readings"]


def _arrivals(spark: SparkSession, base: str) -> DataFrame:
    """The readings' files as a stream, in arrival order, redeliveries included; jobs count each ``RECORD`` once."""
    return read_table_by_size(spark, base, "water_readings")


# ------------------------------------------------------------ corrected windows

def allowed_lateness_stream(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """10 s window counts per sensor, published at the watermark and again for each row up to 2 s late."""
    f = job_folder(spark, "allowed_lateness_stream", table_path(base, "water_readings"))
    run_to_completion(firing_windows_stream(_arrivals(spark, base), "id string", f"{f}/out", f"{f}/checkpoint", 10_000, 3000, 2000,
                                            rows_per_block=rows_per_block, once=RECORD))
    return window_firings(spark, "id string", f"{f}/out", open_too=True)


def river_peak_bulletins(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each river's highest level per 10 s window, and a correction whenever a late reading raises it."""
    f = job_folder(spark, "river_peak_bulletins", table_path(base, "water_readings"), table_path(base, "sensor_registry"))

    def rivers(rows: DataFrame) -> DataFrame:
        return with_river(rows.where("vc between 0 and 1000"), read_table(spark, base, "sensor_registry"))

    run_to_completion(peak_revisions_stream(_arrivals(spark, base), "river string", f"{f}/out", f"{f}/checkpoint", 10_000, 3000, rivers,
                                            rows_per_block=rows_per_block, once=RECORD))
    return peak_revisions(spark, "river string", f"{f}/out", open_too=True)


# ----------------------------------------------- results that wait for event time

def _released(spark: SparkSession, base: str, job: str, rows: DataFrame, results: Callable[[DataFrame], DataFrame], context: Context,
              delay_ms: int, once: list[str] = RECORD) -> DataFrame:
    f = job_folder(spark, job, table_path(base, "water_readings"))
    run_to_completion(released_stream(rows, f"{f}/out", f"{f}/checkpoint", results, context, delay_ms, once=once))
    return released_results(spark, f"{f}/out", results, rows.schema, delay_ms, waiting_too=True)


def check_matches_stream(spark: SparkSession, base: str, how: str = "full", reach_ms: int = 2000, delay_ms: int = PATIENCE_MS) -> DataFrame:
    """Readings and gauge checks of a sensor at most 2 s apart, and those of either side without a partner."""
    sides = [read_table_by_size(spark, base, name).withColumn("side", F.lit(side))
             for side, name in enumerate(("water_readings", "gauge_checks"))]
    rows = sides[0].unionByName(sides[1])
    results = matches("id", reach_ms, how)
    return _released(spark, base, f"check_matches_stream-{how}", rows, results, within(2 * reach_ms), delay_ms,
                     ["side", *RECORD]).select(
        "id", "left_seq", "right_seq")


def window_top_n_stream(spark: SparkSession, base: str, n: int = 2, delay_ms: int = PATIENCE_MS) -> DataFrame:
    """The two most frequent levels of every 10 s window sliding by 5 s, published once the window is over."""
    results = frequent_values("vc", 10_000, 5000, n)
    found = _released(spark, base, f"window_top_n_stream-{n}", _arrivals(spark, base), results, within(10_000), delay_ms)
    return found.select("window_start", "window_end", "vc", "cnt", F.col("rn").cast("int"))


def recent_levels_stream(spark: SparkSession, base: str, delay_ms: int = PATIENCE_MS) -> DataFrame:
    """For every reading, its sensor's level count and sum over the last 10 s, and mean and count over the last six readings."""
    found = _released(spark, base, "recent_levels_stream", _arrivals(spark, base), recent_levels("id", 10_000, 5),
                      last_rows("id", 5, 10_000), delay_ms)
    return found.select("seq", "id", "ts", "vc", "cnt", "total", "avg_vc", "row_cnt")


# ------------------------------------------------------- going on in arrival order

def _continued(spark: SparkSession, base: str, job: str, kept: str, step: Outputs, output: str, schema: str) -> DataFrame:
    f = job_folder(spark, job, table_path(base, "water_readings"))
    run_to_completion(continued_stream(_arrivals(spark, base), f"{f}/out", f"{f}/checkpoint", kept, step, once=RECORD))
    return read_batch_outputs(spark, f"{f}/out", output, spark.createDataFrame([], schema).schema)


WINDOWS = "id string, n bigint, cnt bigint, first_seq bigint, last_seq bigint, total bigint"


def count_windows_stream(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor, a result for every five readings as soon as the fifth has arrived."""
    found = _continued(spark, base, "count_windows_stream", LAST_ROWS, count_windows(5, 5, rows_per_block), "windows", WINDOWS)
    return found.select("id", (F.col("n") / 5).cast("bigint").alias("grp"), "first_seq", "last_seq", "total")


def sliding_count_windows_stream(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor, at every second reading, a result over the last five readings or fewer."""
    return _continued(spark, base, "sliding_count_windows_stream", LAST_ROWS, count_windows(5, 2, rows_per_block), "windows", WINDOWS)


def remembered_levels_stream(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For every reading, the last level above 10 that its sensor remembers; 5 s without a reading erase it."""
    return _continued(spark, base, "remembered_levels_stream", MEMORY, remembered_levels(10, 5000, rows_per_block), "levels",
                      "seq bigint, id string, stored_vc int")


def level_counts_stream(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each sensor's histogram as a log of changes: for every reading with a level, how often the sensor has had it so far."""
    f = job_folder(spark, "level_counts_stream", table_path(base, "water_readings"))
    rows = _arrivals(spark, base).where("vc is not null").select("seq", "id", "vc", "pt")
    step = running_counts(["id", "vc"], lambda b, scan: arrival_scan(b, ["id", "vc"], [scan], rows_per_block=rows_per_block))
    run_to_completion(continued_stream(rows, f"{f}/out", f"{f}/checkpoint", "id string, vc int, before bigint", step, once=RECORD))
    schema = spark.createDataFrame([], "seq bigint, id string, vc int, seen bigint").schema
    return read_batch_outputs(spark, f"{f}/out", "counted", schema)


# ------------------------------------------------------------------- records

RECORDS = "seq bigint, river string, id string, vc int, rnk int, out_seq bigint"
# Parts of a block of arrival time; readings are compared with the highest ones of the parts before theirs.
PARTS_PER_BLOCK = 64
KEPT_RECORDS = "river string, group string, best struct<vc:int,pt:bigint,order:bigint,seq:bigint,id:string>, pt timestamp, seq bigint"


def record_log_stream(stream: DataFrame, folder: str, checkpoint: str, with_group: Callable[[DataFrame], DataFrame], n: int = 3,
                      interval: str | None = None, rows_per_block: int = ROWS_PER_BLOCK, once: list[str] | None = None):
    """Keep the ``n`` highest readings of every river and log each change with the reading that it pushes out.

    The highest readings so far are all that a micro-batch needs from earlier ones.  They go
    first through the same running ranking as the new rows, which then find them in place.
    Readings that cannot come in are left out before, so the ranking sorts and holds few.
    """

    def outputs(batch: DataFrame, batch_id: int, earlier: int | None, newest: int | None) -> dict[str, DataFrame]:
        spark = batch.sparkSession
        version = latest_version(spark, f"{folder}/kept", batch_id)
        # The group is never null, unlike the river.  Of equal levels, the one that arrived first ranks higher.
        best = F.struct("vc", (-F.unix_micros("pt")).alias("pt"), (-F.col("seq")).alias("order"), "seq", "id")
        rows = with_group(batch).select("river", F.coalesce(F.concat(F.lit("="), "river"), F.lit("")).alias("group"),
                                        "vc", "id", "pt", "seq")
        kept = no_rows(spark, KEPT_RECORDS) if version is None else spark.read.schema(KEPT_RECORDS).parquet(version)
        kept = kept.select("river", "group", "best.vc", "best.id", "pt", "seq")
        rows = rows.withColumn("new", F.lit(True)).unionByName(kept.withColumn("new", F.lit(False)))
        width = block_width(batch, arrival_micros(), rows_per_block)
        part = blocks_of(arrival_micros(), max(1, width // PARTS_PER_BLOCK))
        rows = record_candidates(rows, ["group"], "vc", n, part).withColumn("best", best)
        ranked = running_top_k(rows, ["group"], "best", n + 1, "top", width=width)
        place = F.array_position("top", F.col("best")).cast("int")
        changes = ranked.where(F.col("new") & place.between(1, n)).select(
            "seq", "river", "best.id", "best.vc", place.alias("rnk"), F.get("top", F.lit(n))["seq"].alias("out_seq"))
        highest = top_n(rows, ["group"], [F.desc("best")], n, "_rank").select("river", "group", "best", "pt", "seq")
        return {"shared": rows, "changes": changes, "kept": highest}

    return with_trigger(stream.writeStream.foreachBatch(stateful_batches(folder, outputs, "kept", once=once)).option(
        "checkpointLocation", checkpoint), interval)


def river_record_log(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every change of a river's three highest readings: which came in, at which rank, and which one it pushed out."""
    f = job_folder(spark, "river_record_log", table_path(base, "water_readings"), table_path(base, "sensor_registry"))

    def rivers(rows: DataFrame) -> DataFrame:
        return with_river(rows.where("vc between 0 and 1000"), read_table(spark, base, "sensor_registry"))

    run_to_completion(record_log_stream(_arrivals(spark, base), f"{f}/out", f"{f}/checkpoint", rivers, rows_per_block=rows_per_block,
                                        once=RECORD))
    changes = read_batch_outputs(spark, f"{f}/out", "changes", spark.createDataFrame([], RECORDS).schema)
    return changes


# ------------------------------------------------------------------- visitors

VISITORS = "dim string, minute bigint, user_id bigint, pv bigint, sum_price bigint, max_price bigint, min_price bigint, batch_id bigint"


def visitors_stream(visits: DataFrame, folder: str, checkpoint: str, interval: str | None = None):
    """Keep one running row per dimension, minute and visitor, so that a late visit neither adds a visitor twice nor is lost."""
    minute = F.floor(F.unix_micros("row_time") / 60_000_000).cast("bigint")
    seen = visits.groupBy("dim", minute.alias("minute"), "user_id").agg(
        F.count("*").alias("pv"), F.sum("price").alias("sum_price"), F.max("price").alias("max_price"), F.min("price").alias("min_price"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_outputs(folder, {"visitors": lambda b: b.withColumn("batch_id", F.lit(batch_id).cast("bigint"))})(batch, batch_id)

    return with_trigger(seen.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint), interval)


def pv_uv_stream(spark: SparkSession, base: str) -> DataFrame:
    """Visits, prices and exact distinct visitors per dimension and minute, kept current while visits arrive."""
    f = job_folder(spark, "pv_uv_stream", table_path(base, "visit_log"))
    run_to_completion(visitors_stream(read_table_stream(spark, base, "visit_log"), f"{f}/out", f"{f}/checkpoint"))
    rows = read_batch_outputs(spark, f"{f}/out", "visitors", spark.createDataFrame([], VISITORS).schema)
    latest = latest_per_key(rows, ["dim", "minute", "user_id"])
    return latest.groupBy("dim", "minute").agg(
        F.sum("pv").alias("pv"), F.sum("sum_price").alias("sum_price"), F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"), F.count("user_id").alias("uv"))


def attendance_stream(visits: DataFrame, folder: str, checkpoint: str, period_s: int, interval: str | None = None):
    """Write down once that a visitor came in a period; further visits in it add nothing, late ones still count."""
    period = F.floor(F.unix_micros("row_time") / (period_s * 1_000_000)).cast("bigint")
    came = visits.select("user_id", period.alias("period")).dropDuplicates(["user_id", "period"])
    return with_trigger(came.writeStream.foreachBatch(batch_outputs(folder, {"came": lambda b: b})).option(
        "checkpointLocation", checkpoint), interval)


def retention(came: DataFrame) -> DataFrame:
    """Visitors grouped by their first period, and how many of each group come in every period.

    Takes one row per visitor and period.
    """
    first = came.groupBy("user_id").agg(F.min("period").alias("cohort"))
    groups = came.join(first, "user_id").groupBy("cohort", "period").agg(F.count("*").alias("visitors"))
    # All visitors of a cohort come in its own period.
    sizes = groups.where("period = cohort").select("cohort", F.col("visitors").alias("cohort_size"))
    return groups.join(sizes, "cohort").select("cohort", "period", "visitors", "cohort_size",
                                               (F.col("visitors") / F.col("cohort_size")).alias("share"))


def visitor_retention(spark: SparkSession, base: str, period_s: int = 600) -> DataFrame:
    """How many of the visitors who first came in the same ten minutes come back in every later ten minutes."""
    f = job_folder(spark, f"visitor_retention-{period_s}", table_path(base, "visit_log"))
    run_to_completion(attendance_stream(read_table_stream(spark, base, "visit_log"), f"{f}/out", f"{f}/checkpoint", period_s))
    return retention(read_batch_outputs(spark, f"{f}/out", "came", spark.createDataFrame([], "user_id bigint, period bigint").schema))


# --------------------------------------------------- results that late rows revise

def cleaned_levels(spark: SparkSession, base: str, period_ms: int = 600_000) -> DataFrame:
    """Every reading with its status (missing, fault, spike or ok) and a usable level, from the readings around it."""
    f = job_folder(spark, f"cleaned_levels-{period_ms}", table_path(base, "water_readings"))

    def stored(batch: DataFrame) -> DataFrame:
        return batch.select("seq", "id", "ts", "vc", F.floor(F.col("ts") / period_ms).cast("bigint").alias("period"))

    def results(rows: DataFrame) -> DataFrame:
        return with_clean_level(rows, "id").withColumn("final_at", F.col("ts"))

    run_to_completion(revised_stream(_arrivals(spark, base), f"{f}/out", f"{f}/checkpoint", stored, results, once=RECORD))
    return revised_results(spark, f"{f}/out", "seq bigint, id string, ts bigint, vc int, status string, level double",
                           waiting_too=True).drop("period")


def leaders(n: int, period_ms: int, rows_per_block: int = ROWS_PER_BLOCK) -> Callable[[DataFrame], DataFrame]:
    """Per dimension and period, the ``n`` visitors who spent most, each with the rank held in the period before."""

    def results(spent: DataFrame) -> DataFrame:
        # The group is never null, unlike the dimension.
        totals = spent.groupBy(F.coalesce(F.concat(F.lit("="), "dim"), F.lit("")).alias("group"), "dim", "period", "user_id").agg(
            F.sum("spent").alias("spent")).withColumn("less", -F.col("spent"))
        width = block_width(spent, F.col("spent"), rows_per_block)
        ranked = numeric_scan(totals, ["group", "period"], ["less", "user_id"], [Scan("rnk", "count", F.lit(1))], width=width)
        ranked = ranked.withColumn("rnk", F.col("rnk").cast("int"))
        previous = ranked.select("group", (F.col("period") + 1).alias("period"), "user_id", F.col("rnk").alias("previous_rnk"))
        return ranked.where(F.col("rnk") <= n).join(previous, ["group", "period", "user_id"], "left").select(
            "dim", "period", "rnk", "user_id", "spent", "previous_rnk", ((F.col("period") + 1) * period_ms - 1).alias("final_at"))

    return results


def spend_leaderboard(spark: SparkSession, base: str, n: int = 10, period_ms: int = 600_000, waiting_too: bool = True,
                      rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per dimension and ten minutes, the visitors who spent most and where each stood in the ten minutes before.

    A board counts as published once its period is over; ``waiting_too`` adds those of periods still open.
    """
    f = job_folder(spark, f"spend_leaderboard-{n}-{period_ms}", table_path(base, "visit_log"))
    visits = read_table_stream(spark, base, "visit_log").where("price is not null").withColumn("ts", F.unix_millis("row_time"))

    def stored(batch: DataFrame) -> DataFrame:
        return batch.groupBy("dim", F.floor(F.col("ts") / period_ms).cast("bigint").alias("period"), "user_id").agg(
            F.sum("price").alias("spent"))

    run_to_completion(revised_stream(visits, f"{f}/out", f"{f}/checkpoint", stored, leaders(n, period_ms, rows_per_block)))
    return revised_results(spark, f"{f}/out", "dim string, rnk int, user_id bigint, spent bigint, previous_rnk int", waiting_too).select(
        "dim", "period", "rnk", "user_id", "spent", "previous_rnk")


def unconfirmed_checks(spark: SparkSession, base: str, reach_ms: int = 60_000, waiting_too: bool = True,
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Gauge checks during which the sensor was silent: its last reading before each, and the site to visit.

    A check is reported once event time is ``reach_ms`` past it, and no longer when a late reading
    confirms it.  ``waiting_too`` adds the checks that are unconfirmed so far.
    """
    f = job_folder(spark, f"unconfirmed_checks-{reach_ms}", table_path(base, "water_readings"), table_path(base, "gauge_checks"))
    nothing = F.lit(None)
    readings = read_table_by_size(spark, base, "water_readings").select(
        nothing.cast("bigint").alias("seq"), "id", "ts", nothing.cast("int").alias("vc"))
    checks = read_table_by_size(spark, base, "gauge_checks").select("seq", "id", "ts", "vc")

    def results(spans: DataFrame) -> DataFrame:
        wait = F.when(F.col("seq").isNotNull(), reach_ms + 1).otherwise(0)
        return silent_checks(spans, reach_ms).withColumn("final_at", F.col("ts") + wait)

    run_to_completion(revised_stream(readings.unionByName(checks), f"{f}/out", f"{f}/checkpoint",
                                     lambda batch: heard_spans(batch, reach_ms, 60 * reach_ms), results))
    found = revised_results(spark, f"{f}/out", "seq bigint, id string, ts bigint, vc int, last_ts bigint", waiting_too)
    latest = F.min(F.struct((-F.unix_micros("registered_at")).alias("age"), F.col("site").isNull().alias("unnamed"), "site"))
    sites = read_table(spark, base, "sensor_registry").groupBy("id").agg(latest["site"].alias("site"))
    return with_last_reading(found, rows_per_block).join(sites, "id", "left").select("seq", "id", "ts", "vc", "last_ts", "site")
