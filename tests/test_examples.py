"""Small worked examples, built as tables by each test, with hand-derived results.

Sensor ids, times and levels below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import struct

from pyspark.sql import functions as F

from conftest import write_table
from tidewater.functions.hashing import register_string_hash
from tidewater.functions.tokens import space_tokens
from tidewater.operators import lateness, windows
from tidewater.plans import frames, readings, scores, text

T0 = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def epoch(ms: int) -> dt.datetime:
    """A naive UTC time ``ms`` milliseconds after the epoch, as collected from a UTC session."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def sensor_rows(values, ts=None, ids=None, gaps=None):
    """Readings in arrival order: seq = 1, 2, ...; arrival one second apart unless ``gaps`` says otherwise."""
    rows, t = [], 0.0
    for i, v in enumerate(values):
        t = gaps[i] if gaps else float(i)
        rows.append((i + 1, ids[i] if ids else "s1", ts[i] if ts else 1000 * (i + 1), v, at(t)))
    return rows


def collect(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_tokens_follow_single_space_splitting(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), ("x\ty",), (None,)], "line string")
    got = [r[0] for r in df.select(space_tokens(F.col("line"))).collect()]
    assert got == [["a", "", "b"], [""], [], ["x\ty"], None]


def test_word_count_and_split_on_lines(spark, tmp_tables):
    lines = ["hello river", "hello world", "hello gauge", "hello river", "hello world", "hello gauge", "  ", ""]
    write_table(tmp_tables, "text_lines", [(i + 1, "f.txt", l) for i, l in enumerate(lines)])
    counts = dict(collect(text.word_count(spark, tmp_tables), "word", "cnt"))
    assert counts == {"hello": 6, "river": 2, "world": 2, "gauge": 2, "": 1}
    running = collect(text.running_word_count(spark, tmp_tables, rows_per_block=2), "word", "cnt")
    assert sorted(c for w, c in running if w == "hello") == [1, 2, 3, 4, 5, 6]
    outer = text.lateral_split_outer(spark, tmp_tables)
    assert collect(outer.where("line_id = 7"), "pos", "new_word", "new_length") == [(None, None, None)]
    assert text.lateral_split(spark, tmp_tables).where("line_id = 7").count() == 0


def test_string_hash_examples(spark):
    name = register_string_hash(spark)
    got = spark.sql(f"SELECT {name}('s1'), {name}('s2'), {name}('s3'), {name}(''), {name}(NULL)").first()
    assert tuple(got) == (3614, 3615, 3616, 0, None)


def test_reduce_and_changelog(spark, tmp_tables):
    rows = sensor_rows([1, 11, 2, 3, 21], ts=[1, 11, 2, 3, 21], ids=["s1", "s1", "s2", "s3", "s1"])
    write_table(tmp_tables, "water_readings", rows)
    red = sorted(collect(readings.running_reduce(spark, tmp_tables, rows_per_block=2), "seq", "id", "ts", "sum_vc"))
    assert red == [(1, "s1", 1, 1), (2, "s1", 11, 12), (3, "s2", 2, 2), (4, "s3", 3, 3), (5, "s1", 21, 33)]

    rows = sensor_rows([1, 2, 2, 3, 4], ids=["s1", "s1", "s2", "s3", "s3"])
    write_table(tmp_tables, "water_readings", rows)
    log = collect(readings.sensor_changelog(spark, tmp_tables, rows_per_block=2), "id", "seq", "op", "total")
    assert sorted(log) == sorted([("s1", 1, "+I", 1), ("s1", 2, "-U", 1), ("s1", 2, "+U", 3), ("s2", 3, "+I", 2),
                                  ("s3", 4, "+I", 3), ("s3", 5, "-U", 3), ("s3", 5, "+U", 7)])


def test_min_max_by_keeps_whole_rows_and_earliest_tie(spark, tmp_tables):
    rows = sensor_rows([1, 11, 11, None, 0])
    write_table(tmp_tables, "water_readings", rows)
    got = sorted(collect(readings.running_min_max_by(spark, tmp_tables, rows_per_block=2),
                         "seq", "max_seq", "max_vc", "min_seq", "min_vc"))
    assert got == [(1, 1, 1, 1, 1), (2, 2, 11, 1, 1), (3, 2, 11, 1, 1), (4, 2, 11, 1, 1), (5, 2, 11, 5, 0)]


def test_jump_alerts_compare_first_reading_with_zero(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", sensor_rows([11, 21, 32, 5, None, 40]))
    got = sorted(collect(readings.jump_alerts(spark, tmp_tables, rows_per_block=2), "seq", "prev_vc", "vc"))
    assert got == [(1, 0, 11), (3, 21, 32), (4, 32, 5)]


def test_last_value_expires_after_gap(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", sensor_rows([20, 1, 1, 1], gaps=[0, 4, 8, 14]))
    got = sorted(collect(readings.last_value_ttl(spark, tmp_tables, rows_per_block=2), "seq", "stored_vc"))
    assert got == [(1, None), (2, 20), (3, 20), (4, None)]


def test_running_top3_keeps_repeats(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", sensor_rows([5, 9, 9, None, 1, 7]))
    got = dict(collect(readings.running_top3(spark, tmp_tables, rows_per_block=2), "seq", "top3"))
    assert got[1] == [5] and got[4] == [9, 9, 5] and got[6] == [9, 9, 7]


def test_count_windows(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", sensor_rows(list(range(1, 8))))
    full = collect(readings.count_windows(spark, tmp_tables, rows_per_block=3), "grp", "first_seq", "last_seq", "total")
    assert full == [(1, 1, 5, 15)]
    sliding = sorted(collect(readings.sliding_count_windows(spark, tmp_tables, rows_per_block=3),
                             "n", "cnt", "first_seq", "last_seq", "total"))
    assert sliding == [(2, 2, 1, 2, 3), (4, 4, 1, 4, 10), (6, 5, 2, 6, 20)]


def test_session_windows_merge_exact_gap(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", sensor_rows([1, 1, 1], ts=[0, 5000, 11000]))
    got = sorted(collect(readings.session_windows(spark, tmp_tables, rows_per_block=1), "window_start", "window_end", "cnt"))
    assert got == [(epoch(0), epoch(10000), 2), (epoch(11000), epoch(16000), 1)]


def test_dynamic_sessions_chain_spans(spark, tmp_tables):
    # (ts ms, level): spans of level * 10 ms: [0,100) [20,30) [80,90) [200,220).
    write_table(tmp_tables, "water_readings", sensor_rows([10, 1, 1, 2, 0], ts=[0, 20, 80, 200, 300]))
    got = sorted((r.cnt, r.total) for r in readings.dynamic_session_windows(spark, tmp_tables, rows_per_block=1).collect())
    assert got == [(1, 2), (3, 12)]


def test_cumulate_windows(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", sensor_rows([1000, 3000, 5000], ts=[1000, 3000, 5000]))
    got = sorted(r.total for r in readings.cumulate_windows(spark, tmp_tables).collect())
    assert got == [1000, 4000, 9000]


def test_over_time_range_includes_lower_bound(spark, tmp_tables):
    write_table(tmp_tables, "water_readings", sensor_rows([1, 1, 1], ts=[0, 10000, 11000]))
    got = sorted(collect(readings.over_time_range(spark, tmp_tables, rows_per_block=1), "ts", "cnt"))
    assert got == [(0, 1), (10000, 2), (11000, 2)]


def test_allowed_lateness_example(spark, tmp_tables):
    # Arrivals at event times 1, 13, 2, 15, 3 s: a 10 s window, 3 s delay, 2 s lateness.
    write_table(tmp_tables, "water_readings", sensor_rows([1, 1, 1, 1, 1], ts=[1000, 13000, 2000, 15000, 3000]))
    fired = sorted(collect(readings.allowed_lateness_windows(spark, tmp_tables, rows_per_block=2)
                           .where(F.unix_millis("window_start") == 0), "firing", "cnt"))
    assert fired == [(0, 1), (1, 2)]
    late = collect(readings.late_rows(spark, tmp_tables, rows_per_block=2), "seq", "ts")
    assert late == [(5, 3000)]


def test_recorded_trace_with_three_second_windows(spark):
    base = 1639100000000
    times = [10955, 9955, 8955, 7955, 11955, 12955, 13955, 16955]
    rows = [(i + 1, f"s{[3, 2, 1, 0, 4, 5, 6, 7][i]}", base + t, 1, at(i)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int, pt timestamp")
    l = lateness.with_window_fate(lateness.with_watermark_labels(df, "ts", 2000, rows_per_block=3), "ts", 3000)
    assert l.where("fate = 'dropped'").count() == 0
    ws = {r.id: r._ws - base for r in l.collect()}
    assert {k for k, v in ws.items() if v == 7000} == {"s0", "s1", "s2"}
    assert {k for k, v in ws.items() if v == 10000} == {"s3", "s4", "s5"}


def test_window_and_interval_joins(spark, tmp_tables):
    left = [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("a", 9)]
    right = [("a", 1), ("a", 11), ("b", 2), ("b", 12), ("c", 14), ("d", 15)]
    write_table(tmp_tables, "water_readings", [(i + 1, k, s * 1000, 1, at(i)) for i, (k, s) in enumerate(left)])
    write_table(tmp_tables, "gauge_checks", [(i + 1, k, s * 1000, 1, at(i)) for i, (k, s) in enumerate(right)])
    name = {i + 1: f"{k}{s}" for i, (k, s) in enumerate(left)}
    rname = {i + 1: f"{k}{s}" for i, (k, s) in enumerate(right)}
    wj = {(name[a], rname[b]) for a, b in collect(readings.window_join(spark, tmp_tables), "left_seq", "right_seq")}
    assert wj == {("a1", "a1"), ("a2", "a1"), ("b3", "b2"), ("a9", "a1")}
    ij = {(name[a], rname[b]) for a, b in collect(readings.interval_join(spark, tmp_tables), "left_seq", "right_seq")}
    assert ij == {("a1", "a1"), ("a2", "a1"), ("b3", "b2"), ("a9", "a11")}


def test_weighted_average_native_and_registered(spark, tmp_tables):
    rows = [("zs", 80, 3), ("zs", 90, 4), ("zs", 95, 4), ("ls", 75, 4), ("ls", 65, 4), ("ls", 85, 4),
            ("zero", 50, 0), ("none", None, 3)]
    write_table(tmp_tables, "score_sheets", rows)
    got = dict(collect(scores.weighted_avg(spark, tmp_tables), "name", "w_avg"))
    assert abs(got["zs"] - 980 / 11) < 1e-9 and got["ls"] == 75.0 and got["zero"] is None and got["none"] is None
    spark.read.parquet(f"{tmp_tables}/score_sheets.parquet").createOrReplaceTempView("sheets")
    sql = dict(tuple(r) for r in spark.sql("SELECT name, weighted_avg(score, weight) FROM sheets GROUP BY name").collect())
    assert abs(sql["zs"] - got["zs"]) < 1e-9 and sql["zero"] is None


def test_top2_ranks_repeats_and_hides_non_positive_on_request(spark, tmp_tables):
    write_table(tmp_tables, "score_sheets", [("a", 5, 1), ("a", 5, 1), ("a", 1, 1), ("b", -1, 1), ("b", 0, 1)])
    got = sorted(collect(scores.top2_per_name(spark, tmp_tables), "name", "score", "rnk"))
    assert got == [("a", 5, 1), ("a", 5, 2), ("b", -1, 2), ("b", 0, 1)]
    assert scores.top2_per_name(spark, tmp_tables, positive_only=True).where("name = 'b'").count() == 0


def test_waveform_decoding_and_rejects(spark, tmp_tables):
    f32 = bytes.fromhex("0000803F000000C0")
    f64 = bytes.fromhex("000000000000F03F")
    nan = struct.pack("<f", float("nan"))
    rows = [(1, "ch-0001", at(0), 4, f32), (2, "ch-0001", at(0), 8, f64), (3, "ch-0002", at(0), 4, f32[:6]),
            (4, "ch-0002", at(0), 4, b""), (5, "ch-0003", at(0), 8, None), (6, "ch-0003", at(0), 4, nan + f32[:4]),
            (1, "ch-0001", at(0), 4, f32)]
    write_table(tmp_tables, "wave_frames", rows)
    got = sorted(collect(frames.waveform_samples(spark, tmp_tables), "frame_id", "pos", "sample"), key=str)
    assert [g for g in got if g[0] in (1, 2)] == [(1, 0, 1.0), (1, 1, -2.0), (2, 0, 1.0)]
    assert collect(frames.waveform_rejects(spark, tmp_tables), "frame_id") == [(3,)]
    stats = {r.channel: r for r in frames.waveform_channel_stats(spark, tmp_tables).collect()}
    assert stats["ch-0003"].nan_samples == 1 and stats["ch-0003"].samples == 2 and stats["ch-0003"].max_sample == 1.0


def test_windows_helpers_place_edges(spark):
    df = spark.createDataFrame([(4000,)], "ts long")
    got = sorted(r.window_start for r in windows.with_sliding(df, "ts", 5000, 3000).collect())
    assert [int(x.replace(tzinfo=dt.timezone.utc).timestamp()) for x in got] == [0, 3]
