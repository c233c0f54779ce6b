"""Physical plans: native jobs stay in the JVM, filters reach the scan, hot keys are split."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from conftest import data_dir, rows_of_spark
from tidewater.plans import readings, reports, text, visits
from tidewater.sources import tables
from tidewater.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


NATIVE = ["grouped_sum", "running_sum", "running_min_max_by", "jump_alerts", "sensor_changelog", "last_value_ttl",
          "over_time_range", "over_rows", "session_windows", "lateness_audit", "allowed_lateness_windows",
          "interval_join", "window_join", "river_hourly_levels", "window_top_n",
          "count_windows", "sliding_count_windows", "scalar_hash"]


@pytest.mark.parametrize("name", NATIVE)
def test_native_jobs_have_no_python_operator(spark, name):
    p = plan_text(getattr(readings, name)(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow"):
        assert marker not in p, f"{name} runs Python: {marker}"


def test_filter_reaches_the_scan(spark):
    p = plan_text(readings.filter_sensor(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,WL-HUB-01)]" in p


def test_scan_reads_only_needed_columns(spark):
    p = plan_text(visits.traffic_per_city_minute(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,city_id:int,traffic_time:bigint,traffic:double>" in p
    p = plan_text(text.word_count(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in p


def test_running_window_is_partitioned_by_key_and_block(spark):
    p = plan_text(readings.running_sum(spark, data_dir("sf0.001"), rows_per_block=100))
    assert "hashpartitioning(id" in p and "_blk" in p


def test_range_frame_sorts_readings_without_a_second_row_for_each(spark):
    p = plan_text(readings.over_time_range(spark, data_dir("sf0.001"), rows_per_block=100))
    assert "Union" not in p
    # One sort of the readings, one of the blocks' totals.
    assert len(re.findall(r"^\(\d+\) Window", p, re.M)) == 2
    # Only one branch moves the readings; the other moves each task's totals.
    assert p.count("REPARTITION_BY_COL") == 1


def test_drift_report_looks_back_and_ahead_in_one_scan(spark):
    p = plan_text(reports.gauge_drift_report(spark, data_dir("sf0.001"), rows_per_block=100))
    # One shuffle for the rows and one for the totals of their blocks.
    assert p.count("REPARTITION_BY_COL") == 2


def test_top_n_limits_before_the_shuffle(spark):
    p = plan_text(readings.top_n_per_sensor(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(rows_of_spark(readings.running_avg(spark, base, rows_per_block=300)))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(rows_of_spark(readings.running_avg(spark, base, rows_per_block=5000)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_partition_by_modulo_places_rows(spark):
    df = visits.partition_by_modulo(spark, data_dir("sf0.001"))
    from pyspark.sql import functions as F
    placed = df.select("part", F.spark_partition_id().alias("pid")).distinct().collect()
    assert all(r.part == r.pid for r in placed)


def test_rows_per_block_setting_changes_blocks_not_results(spark):
    from tidewater.operators.scan import ROWS_PER_BLOCK_KEY
    base = data_dir("sf0.001")
    default = sorted(rows_of_spark(readings.running_sum(spark, base)))
    spark.conf.set(ROWS_PER_BLOCK_KEY, "64")
    try:
        small = readings.running_sum(spark, base)
        assert sorted(rows_of_spark(small)) == default
    finally:
        spark.conf.unset(ROWS_PER_BLOCK_KEY)


def test_few_rules_meet_the_readings_without_a_shuffle(spark):
    base = data_dir("sf0.001")
    rows, rules = read_table(spark, base, "water_readings"), read_table(spark, base, "level_rules")
    joined = plan_text(readings.threshold_alerts_for(rows, rules))
    assert "BroadcastHashJoin" in joined and "SortMergeJoin" not in joined


def test_a_small_registry_meets_the_readings_without_a_shuffle(spark):
    base = data_dir("sf0.001")
    rows, registry = read_table(spark, base, "water_readings"), read_table(spark, base, "sensor_registry")
    joined = plan_text(readings.with_river(rows, registry))
    assert "BroadcastHashJoin" in joined and "SortMergeJoin" not in joined


# Jobs whose rows go to more tasks when the table is larger.
SPREAD = [
    "sliding_window_sums",
    "cumulate_windows",
    "last_value_ttl",
    "session_windows",
    "dynamic_session_windows",
]


@pytest.mark.parametrize("name", SPREAD)
def test_a_larger_table_goes_to_more_tasks(spark, monkeypatch, name):
    base = data_dir("sf0.001")
    want = sorted(rows_of_spark(getattr(readings, name)(spark, base)), key=str)
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 2000)
    tasks = tables.shuffle_tasks(spark, base, "water_readings")
    df = getattr(readings, name)(spark, base)
    spread = re.findall(rf"hashpartitioning\((\w+)#[^)]*, {tasks}\), REPARTITION_BY_NUM", plan_text(df))
    assert tasks > 8 and {"seq", "id"} <= set(spread)
    assert sorted(rows_of_spark(df), key=str) == want
