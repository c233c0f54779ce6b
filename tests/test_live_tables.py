"""Windows that close while a stream runs, the status board, committed log records and forecasts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from conftest import data_dir, write_table
from pyspark.sql import functions as F
from tidewater.plans import forecasts, topics
from tidewater.sources.tables import read_table_stream, readings
from tidewater.streaming.runner import run_to_completion
from tidewater.streaming.windows import closing_windows_stream, emitted_windows
from test_streams import at


def _reading(seq, second, sensor="s1", level=5):
    return (seq, sensor, second * 1000, level, at(seq))


def test_windows_close_when_the_watermark_passes_them(spark, tmp_tables):
    def closed_after(rows, name, open_too=False):
        write_table(tmp_tables, "water_readings", rows, file_name=f"water_readings{name}.parquet")
        stream = read_table_stream(spark, tmp_tables, "water_readings")
        run_to_completion(closing_windows_stream(stream, "id string", f"{tmp_tables}/out", f"{tmp_tables}/state", 10_000, 3000))
        found = emitted_windows(spark, "id string", f"{tmp_tables}/out", 10_000, open_too).collect()
        return sorted((r.id, r.window_start.second, r.cnt) for r in found)

    assert closed_after([_reading(1, 1), _reading(2, 12), _reading(3, 2, "s2")], "") == []
    # From here on s2 is silent; its window closes all the same.
    assert closed_after([_reading(4, 3), _reading(5, 13)], "-2") == [("s1", 0, 2), ("s2", 0, 1)]
    # The record at 4 s is too late; the window at 10 s goes on over three batches.
    everything = closed_after([_reading(6, 4), _reading(7, 14), _reading(8, 21)], "-3", open_too=True)
    assert everything == [("s1", 0, 2), ("s1", 10, 3), ("s1", 20, 1), ("s2", 0, 1)]


def test_aborted_and_open_transactions_stay_unseen(spark, tmp_tables):
    log = [(None, None), (1, None), (2, None), (1, "ABORT"), (2, None), (2, "COMMIT"), (1, None), (None, None), (2, None),
           (2, "COMMIT")]
    rows = [("t", 0, offset, at(offset), producer, control, None if control else f"m{offset}")
            for offset, (producer, control) in enumerate(log)]
    write_table(tmp_tables, "topic_log", [*rows, rows[2]])
    for rows_per_block in (2, 1000):
        found = topics.committed_log_records(spark, tmp_tables, rows_per_block).collect()
        assert sorted(r.msg_value for r in found) == ["m0", "m2", "m4"]


def test_forecast_beats_the_last_level_and_ignores_what_comes_later(spark, tmp_tables):
    base = data_dir("sf0.01")
    usable = readings(spark, base).where("vc between 0 and 1000")
    last = usable.where(F.col("pt") < F.lit(forecasts.CUT)).groupBy("id").agg(F.max_by("vc", F.struct("ts", "seq")).alias("last"))
    actual = usable.groupBy("id", F.floor(F.col("ts") / 60000).alias("minute")).agg(F.avg("vc").alias("actual"))
    error = forecasts.level_forecast(spark, base).join(actual, ["id", "minute"]).join(last, "id").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("last") - F.col("actual")))).first()
    assert error[0] < error[1] / 2

    before = forecasts.CUT - dt.timedelta(minutes=5)
    row = (1, "one", int(before.timestamp()) * 1000, 40, before)
    later = (2, "one", int(forecasts.CUT.timestamp()) * 1000, 900, forecasts.CUT)
    write_table(tmp_tables, "water_readings", [row, later])
    assert {r.forecast for r in forecasts.level_forecast(spark, tmp_tables).collect()} == {40.0}


def test_forecast_shuffles_minutes_and_no_waves(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", [_reading(1, 1)])
    plan = forecasts.level_forecast(spark, tmp_tables)._jdf.queryExecution().executedPlan().toString()
    # Everything above the step that tries the waves (the first generator) comes earlier in the plan's text.
    after_waves = plan[:plan.rindex("Generate explode(")]
    assert "Exchange" not in after_waves
