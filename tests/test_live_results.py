"""Results that are published while a stream runs equal those of the whole table, across batches and restarts."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark, write_table
from pyspark.sql import functions as F
from tidewater.plans import live, live_sql
from tidewater.sources.tables import read_table_by_size
from tidewater.streaming.continued import continued_stream
from tidewater.streaming.runner import FIT_CACHED_TASKS, run_to_completion

CUTS = {"water_readings": ["pt", "seq"], "gauge_checks": ["pt", "seq"], "visit_log": ["row_time"]}


def _arriving(folder, tables, parts):
    """The given parts (of three) of the small tables in arrival order, each in a file of its own."""
    for name in tables:
        rows = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).to_pandas().sort_values(CUTS[name], kind="stable")
        rows = rows.astype(object).where(rows.notna(), None)
        cuts = [0, len(rows) // 4, 2 * len(rows) // 3, len(rows)]
        for part in parts:
            write_table(folder, name, list(rows.iloc[cuts[part]:cuts[part + 1]].itertuples(index=False, name=None)),
                        file_name=f"{name}-{part}.parquet")


TABLES = {"check_matches_stream": ["water_readings", "gauge_checks"], "pv_uv_stream": ["visit_log"], "visitor_retention": ["visit_log"],
          "spend_leaderboard": ["visit_log"], "unconfirmed_checks": ["water_readings", "gauge_checks"]}

# Jobs whose micro-batches are bounded by size, not by a number of files.
TAKEN_TOGETHER = [
    "unconfirmed_checks",
    "window_top_n_stream",
    "allowed_lateness_stream",
    "check_matches_stream",
    "cleaned_levels",
    "count_windows_stream",
    "level_counts_stream",
    "recent_levels_stream",
    "remembered_levels_stream",
    "river_peak_bulletins",
    "river_record_log",
    "sliding_count_windows_stream",
]


def _check_after_two_runs(spark, folder, job, first, second):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), "sensor_registry.parquet")), os.path.join(folder, "sensor_registry.parquet"))
    run, tables = getattr(live, job), TABLES.get(job, ["water_readings"])
    _arriving(folder, tables, first)
    run(spark, folder).count()
    _arriving(folder, tables, second)
    want = rows_of_duck(duck(data_dir("sf0.001")), getattr(live_sql, f"{job.upper()}_SQL"))
    assert_same_rows(rows_of_spark(run(spark, folder)), want, job)


@pytest.mark.parametrize("job", ["allowed_lateness_stream", "river_peak_bulletins", "check_matches_stream", "window_top_n_stream",
                                 "recent_levels_stream", "river_record_log", "pv_uv_stream", "count_windows_stream",
                                 "sliding_count_windows_stream", "remembered_levels_stream", "level_counts_stream", "visitor_retention",
                                 "cleaned_levels", "spend_leaderboard", "unconfirmed_checks"])
def test_results_after_a_restart_equal_the_whole_table(spark, tmp_tables, job):
    _check_after_two_runs(spark, tmp_tables, job, [0, 1], [2])


@pytest.mark.parametrize("job", ["count_windows_stream", "sliding_count_windows_stream"])
@pytest.mark.parametrize("rows_per_block", [3, 400])
def test_count_windows_reach_over_blocks_and_micro_batches(spark, tmp_tables, job, rows_per_block):
    spark.conf.set("spark.tidewater.rowsPerBlock", rows_per_block)
    try:
        _check_after_two_runs(spark, tmp_tables, job, [0, 1], [2])
    finally:
        spark.conf.unset("spark.tidewater.rowsPerBlock")


def test_a_small_micro_batch_is_cached_by_few_tasks(spark, tmp_tables):
    _arriving(tmp_tables, ["water_readings"], [0])
    used, before = [], spark.conf.get(FIT_CACHED_TASKS)

    def step(batch, kept):
        used.append(batch.select(F.spark_partition_id()).distinct().count())
        return {"kept": kept}

    run_to_completion(continued_stream(read_table_by_size(spark, tmp_tables, "water_readings"), f"{tmp_tables}/out", f"{tmp_tables}/checkpoint",
                                       "seq bigint", step, once=["seq"]))
    assert used == [1]
    assert spark.conf.get(FIT_CACHED_TASKS) == before


@pytest.mark.parametrize("job", TAKEN_TOGETHER)
def test_small_files_are_taken_together(spark, tmp_tables, tmp_path_factory, job):
    jobs = str(tmp_path_factory.mktemp("jobs"))
    before = {key: spark.conf.get(key) for key in ("spark.tidewater.bytesPerTrigger", "spark.tidewater.jobFolder")}
    spark.conf.unset("spark.tidewater.bytesPerTrigger")
    spark.conf.set("spark.tidewater.jobFolder", jobs)
    try:
        _check_after_two_runs(spark, tmp_tables, job, [0, 1, 2], [])
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(glob.glob(f"{jobs}/tidewater/*/*/*/checkpoint/commits/[0-9]*")) == 1


# Jobs that drop repeated records by a small table of record numbers, not one state store entry for each.
COUNTED_ONCE = [
    "window_top_n_stream",
    "allowed_lateness_stream",
    "check_matches_stream",
    "level_counts_stream",
    "recent_levels_stream",
    "remembered_levels_stream",
    "sliding_count_windows_stream",
]


@pytest.mark.parametrize("job", COUNTED_ONCE)
def test_records_that_are_sent_again_later_count_once(spark, tmp_tables, tmp_path_factory, job):
    before, jobs = spark.conf.get("spark.tidewater.jobFolder"), str(tmp_path_factory.mktemp("jobs"))
    _arriving(tmp_tables, ["water_readings"], [1])
    again = shutil.move(os.path.join(tmp_tables, "water_readings-1.parquet"), os.path.join(tmp_tables, "again"))
    spark.conf.set("spark.tidewater.jobFolder", jobs)
    try:
        _arriving(tmp_tables, TABLES.get(job, ["water_readings"]), [0, 1, 2])
        getattr(live, job)(spark, tmp_tables).count()
        shutil.copy(again, os.path.join(tmp_tables, "water_readings-again.parquet"))
        _check_after_two_runs(spark, tmp_tables, job, [], [])
    finally:
        spark.conf.set("spark.tidewater.jobFolder", before)
    assert not glob.glob(f"{jobs}/tidewater/*/*/*/checkpoint/state/*")


@pytest.mark.parametrize("job", ["pv_uv_stream", "visitor_retention", "cleaned_levels", "spend_leaderboard", "unconfirmed_checks"])
def test_rows_that_come_last_but_happened_first_revise_the_results(spark, tmp_tables, job):
    _check_after_two_runs(spark, tmp_tables, job, [1, 2], [0])


def test_a_board_is_published_when_its_period_is_over_and_corrected_later(spark, tmp_tables):
    def at(minute):
        return datetime(2024, 5, 1, 10, minute, tzinfo=timezone.utc)

    def boards():
        found = live.spend_leaderboard(spark, tmp_tables, waiting_too=False).orderBy("period", "rnk").collect()
        return [(r.rnk, r.user_id, r.spent, r.previous_rnk) for r in found]

    write_table(tmp_tables, "visit_log", [("a", 1, 5, at(1)), ("a", 2, 7, at(2))], "visit_log-0.parquet")
    assert boards() == []
    write_table(tmp_tables, "visit_log", [("a", 1, 3, at(12))], "visit_log-1.parquet")
    assert boards() == [(1, 2, 7, None), (2, 1, 5, None)]
    write_table(tmp_tables, "visit_log", [("a", 1, 4, at(3)), ("a", 2, 1, at(25))], "visit_log-2.parquet")
    assert boards() == [(1, 1, 9, None), (2, 2, 7, None), (1, 1, 3, 1)]


def test_a_silent_check_is_reported_when_its_time_has_passed_and_withdrawn_by_a_late_reading(spark, tmp_tables):
    at = datetime(2024, 5, 1, 10, tzinfo=timezone.utc)
    hour = 3_600_000

    def reports():
        found = live.unconfirmed_checks(spark, tmp_tables, waiting_too=False, rows_per_block=2).orderBy("seq").collect()
        return [(r.seq, r.last_ts, r.site) for r in found]

    write_table(tmp_tables, "sensor_registry", [("a", "old", "r", at), ("a", None, "r", at.replace(hour=11)), ("a", "weir", "r", at.replace(hour=11))])
    write_table(tmp_tables, "gauge_checks", [(1, "a", 9 * hour, 5, at), (1, "a", 9 * hour, 5, at), (2, "a", 9 * hour + 50_000, None, at),
                                             (3, "b", 9 * hour, 5, at)], "gauge_checks-0.parquet")
    write_table(tmp_tables, "water_readings", [(1, "a", 2 * hour, 5, at), (2, "a", 9 * hour + 60_000, None, at)], "water_readings-0.parquet")
    assert reports() == []  # the reading confirms both checks of a; that of b may still be confirmed
    write_table(tmp_tables, "gauge_checks", [(4, "a", 7 * hour, 5, at), (5, "a", 12 * hour, 5, at)], "gauge_checks-1.parquet")
    assert reports() == [(3, None, None), (4, 2 * hour, "weir")]
    write_table(tmp_tables, "water_readings", [(3, "b", 9 * hour - 60_000, 1, at), (4, "a", 7 * hour - 60_001, 1, at)], "water_readings-1.parquet")
    assert reports() == [(4, 7 * hour - 60_001, "weir")]
