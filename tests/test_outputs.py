"""Outputs that users read elsewhere: file sizes, database reads, warnings and the console.  All rows are made up for the tests."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

from conftest import write_table
from tidewater.plans import readings
from tidewater.sinks import console_stream
from tidewater.sources.tables import read_table_stream
from tidewater.streaming.runner import run_to_completion
from test_streams import at


def _rows(first, count, vc=5):
    return [(i, f"sensor-{i % 7}", i, vc, at(i)) for i in range(first, first + count)]


def test_every_reading_is_in_the_main_output_and_warnings_are_extra(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", [*_rows(0, 3), *_rows(3, 2, 11), *_rows(5, 1, None)])
    main = readings.threshold_alerts(spark, tmp_tables)
    assert sorted((r.seq, r.warning) for r in main.collect()) == [(0, False), (1, False), (2, False), (3, True), (4, True), (5, False)]
    run = main.inputFiles()[0].removeprefix("file:").rsplit("/main/", 1)[0]
    assert sorted(r.seq for r in spark.read.parquet(f"{run}/warnings").collect()) == [3, 4]


def test_console_prints_every_micro_batch(tmp_tables):
    """In a process of its own, whose output is at hand."""
    write_table(tmp_tables, "water_readings", _rows(7, 1))
    code = ("from tidewater.session import build_session; from tidewater.sinks import console_stream;"
            "from tidewater.sources.tables import read_table_stream; from tidewater.streaming.runner import run_to_completion;"
            f"rows = read_table_stream(build_session('local[2]', 2), {tmp_tables!r}, 'water_readings').select('id');"
            "run_to_completion(console_stream(rows, 'printed').trigger(availableNow=True))")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=tmp_tables,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert "Batch: 0" in done.stdout and "sensor-0" in done.stdout, done.stderr[-2000:]
