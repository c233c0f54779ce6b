"""Streaming jobs: results equal the batch results, across batch cuts and restarts.

Sensor ids, times, levels and text lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from conftest import write_table
from tidewater.plans import text, topics
from tidewater.sources.tables import read_table_stream
from tidewater.streaming.runner import run_to_completion

T0 = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)


def at(s: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


def _counts(df):
    return {r.word: r.cnt for r in df.collect()}


def _reading(seq, vc, arrival):
    return (seq, "s1", 1000 * seq, vc, at(arrival))


def test_ingest_quarantines_bad_records(spark, tmp_tables):
    # Raw records made up for the test, good and malformed.
    values = ["s1,100,5", "s1, 200 , 6 ,x", "s1,1.5,3", "s1,100,", "short,1", None, "s2,9,2147483648", "ü,7,-1"]
    rows = [("t", 0, i, at(i), None, v) for i, v in enumerate(values)] + [("t", 0, 0, at(0), None, values[0])]
    write_table(tmp_tables, "sensor_lines", rows)
    good = sorted((r.kafka_offset, r.id, r.ts, r.vc) for r in topics.ingest_sensor_lines(spark, tmp_tables).collect())
    assert good == [(0, "s1", 100, 5), (1, "s1", 200, 6), (7, "ü", 7, -1)]
    bad = sorted(r.kafka_offset for r in topics.ingest_rejects(spark, tmp_tables).collect())
    assert bad == [2, 3, 4, 5, 6]


def test_relay_delivers_each_record_once_after_restart(spark, tmp_tables):
    rows = [("t", 0, 0, at(0), b"k", "a"), ("t", 0, 1, at(1), None, None), ("t", 0, 0, at(0), b"k", "a")]
    write_table(tmp_tables, "sensor_lines", rows)
    topics.exactly_once_relay(spark, tmp_tables)
    write_table(tmp_tables, "sensor_lines", [("t", 1, 0, at(2), b"", "b")], file_name="sensor_lines-2.parquet")
    got = sorted((r.src_partition, r.src_offset, r.msg_key, r.msg_value)
                 for r in topics.exactly_once_relay(spark, tmp_tables).collect())
    assert got == [(0, 0, bytearray(b"k"), "a"), (0, 1, None, None), (1, 0, bytearray(b""), "b")]


def test_shard_counts_go_on_after_a_restart(spark, tmp_tables):
    first = [("t", p, o, at(o), None, "x") for p, o in ((0, 0), (0, 1), (1, 0), (0, 1))]
    write_table(tmp_tables, "sensor_lines", first)
    got = sorted(tuple(r) for r in topics.running_count_per_shard(spark, tmp_tables).collect())
    assert got == [("t", 0, 0, 1), ("t", 0, 1, 2), ("t", 1, 0, 1)]
    later = [("t", p, o, at(o), None, None) for p, o in ((0, 1), (0, 2), (2, 5), (0, 4))]
    write_table(tmp_tables, "sensor_lines", later, file_name="sensor_lines-2.parquet")
    again = sorted(tuple(r) for r in topics.running_count_per_shard(spark, tmp_tables).collect())
    assert again == sorted([*got, ("t", 0, 2, 3), ("t", 0, 4, 4), ("t", 2, 5, 1)])


def test_stream_reader_sees_new_files(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", [_reading(1, 5, 0)])
    write_table(tmp_tables, "water_readings", [_reading(2, 6, 1)], file_name="water_readings-2.parquet")
    s = read_table_stream(spark, tmp_tables, "water_readings", max_files_per_trigger=1)
    out = os.path.join(tmp_tables, "out")
    w = (s.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(tmp_tables, "cp")).trigger(availableNow=True))
    run_to_completion(w)
    assert spark.read.parquet(out).count() == 2


def test_native_watermark_windows_close_and_match_batch_windows(spark, tmp_tables):
    from tidewater.plans import readings
    from tidewater.streaming.windows import event_time_window_counts, session_counts
    rows = [(1, "s1", 1000, 1, at(0)), (2, "s1", 4000, 2, at(1)), (3, "s2", 12000, 5, at(2)),
            (4, "s1", 11000, None, at(3))]
    write_table(tmp_tables, "water_readings", rows)
    # A far-future reading arrives last so every earlier window closes.
    write_table(tmp_tables, "water_readings", [(9, "zz", 10_000_000, 0, at(9))], file_name="water_readings-9.parquet")
    for name, frame in (("tumbling", event_time_window_counts(
            read_table_stream(spark, tmp_tables, "water_readings", max_files_per_trigger=1), ["id"], "ts",
            "10 seconds", "3 seconds")),
            ("sessions", session_counts(read_table_stream(spark, tmp_tables, "water_readings", max_files_per_trigger=1),
                                        ["id"], "ts", "5 seconds", "3 seconds"))):
        out = os.path.join(tmp_tables, name)
        w = (frame.writeStream.format("parquet").option("path", out).outputMode("append")
             .option("checkpointLocation", os.path.join(tmp_tables, f"cp-{name}")).trigger(availableNow=True))
        run_to_completion(w)
        got = {tuple(r) for r in spark.read.parquet(out).where("id <> 'zz'").collect()}
        batch = (readings.tumbling_window_counts if name == "tumbling" else readings.session_windows)(spark, tmp_tables)
        assert got == {tuple(r) for r in batch.where("id <> 'zz'").collect()}, name


def test_stream_joins_equal_batch_joins_when_nothing_is_late(spark, tmp_tables):
    from tidewater.plans import readings
    from tidewater.streaming.joins import interval_join_stream, window_join_stream
    left = [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("a", 9)]
    right = [("a", 1), ("a", 11), ("b", 2), ("b", 12), ("c", 14), ("d", 15)]
    write_table(tmp_tables, "water_readings", [(i + 1, k, s * 1000, 1, at(i)) for i, (k, s) in enumerate(left)])
    write_table(tmp_tables, "gauge_checks", [(i + 1, k, s * 1000, 1, at(i)) for i, (k, s) in enumerate(right)])
    cols = ["seq", "id", "ts", "vc", "pt"]
    for name, make, batch in (
            ("interval", lambda l, r: interval_join_stream(l, r, "id", "ts", -2000, 2000), readings.interval_join),
            ("window", lambda l, r: window_join_stream(l, r, "id", "ts", "10 seconds"), readings.window_join)):
        l = read_table_stream(spark, tmp_tables, "water_readings").select(*cols)
        r = read_table_stream(spark, tmp_tables, "gauge_checks").select(*cols)
        out = os.path.join(tmp_tables, name)
        w = (make(l, r).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(tmp_tables, f"cp-{name}")).trigger(availableNow=True))
        run_to_completion(w)
        got = {(x.l_seq, x.r_seq) for x in spark.read.parquet(out).collect()}
        want = {(x.left_seq, x.right_seq) for x in batch(spark, tmp_tables).collect()}
        assert got == want, name


def test_event_time_timers_fire_once_per_sensor_and_deadline(spark, tmp_tables):
    from tidewater.streaming.timers import event_time_timers
    rows = [(1, "s1", 1000, 1, at(0)), (2, "s1", 1000, 2, at(1)), (3, "s1", 4000, 3, at(2)), (4, "s2", 2000, 4, at(3))]
    write_table(tmp_tables, "water_readings", rows)
    # A far-future reading arrives last and moves the watermark past every deadline.
    write_table(tmp_tables, "water_readings", [(9, "zz", 10_000_000, 0, at(9))], file_name="water_readings-9.parquet")
    s = read_table_stream(spark, tmp_tables, "water_readings", max_files_per_trigger=1)
    out = os.path.join(tmp_tables, "timers")
    w = (event_time_timers(s).writeStream.format("parquet").option("path", out).outputMode("append")
         .option("checkpointLocation", os.path.join(tmp_tables, "cp")).trigger(availableNow=True))
    run_to_completion(w)
    got = sorted((r.id, r.deadline_ms) for r in spark.read.parquet(out).collect())
    assert got == [("s1", 6000), ("s1", 9000), ("s2", 7000)]


def test_a_first_micro_batch_is_not_joined_with_an_empty_table(spark, tmp_path):
    from tidewater.streaming.continued import MEMORY, _kept
    kept = _kept(spark, str(tmp_path), MEMORY, 0)
    joined = spark.range(5).selectExpr("string(id) id").join(kept, "id", "left")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == 5 and joined.columns == ["id", "last_us", "stored"]
