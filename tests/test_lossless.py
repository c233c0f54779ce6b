"""Streams and sinks keep every record: late ones, tables stored as folders, replays and odd ids.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

from conftest import write_table
from pyspark.sql import functions as F
from tidewater.functions.numbers import strict_int
from tidewater.operators.scan import block_width
from tidewater.plans import readings
from tidewater.streaming.runner import batch_outputs, read_batch_outputs
from test_streams import at


def _row(seq, arrival, sensor="s1", level=5):
    return (seq, sensor, 1000 * seq, level, at(arrival))


def test_a_replayed_batch_replaces_what_a_broken_attempt_left(spark, tmp_tables):
    batch = spark.createDataFrame([(1,), (2,)], "n INT")
    folder = f"{tmp_tables}/out"
    batch.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/rows/batch=0")
    batch_outputs(folder, {"rows": lambda b: b})(batch, 0)
    assert sorted(r.n for r in read_batch_outputs(spark, folder, "rows", batch.schema).collect()) == [1, 2]


def test_branches_are_outputs_of_their_own(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", [_row(1, 0, level=4), _row(2, 1, level=7), _row(3, 2, level=-3), _row(4, 3, level=None)])
    split = readings.split_even_odd(spark, tmp_tables)
    folders = {f.split("/")[-2] for f in split.inputFiles()}
    assert folders == {"branch=even", "branch=odd"}
    assert sorted((r.branch, r.seq) for r in split.collect()) == [("even", 1), ("odd", 2)]
    assert sorted((r.warning, r.seq) for r in readings.threshold_alerts(spark, tmp_tables, 6).collect()) == [
        (False, 1), (False, 3), (False, 4), (True, 2)]


def test_a_line_break_is_no_part_of_an_integer(spark):
    rows = spark.createDataFrame([("3",), (" 3 ",), ("3\n",), ("3\r",)], "v STRING").select(strict_int(F.col("v")).alias("n"))
    assert [r.n for r in rows.collect()] == [3, 3, None, None]


def test_one_time_in_the_wrong_unit_does_not_widen_all_blocks(spark):
    times = spark.range(10_000).select((F.col("id") + 1_714_953_600_000).alias("t"))
    odd = times.unionByName(spark.createDataFrame([(1_714_953_600,)], "t BIGINT"))
    assert block_width(odd, F.col("t"), 100) < 2 * block_width(times, F.col("t"), 100)
