"""Properties: blocked scans equal a plain running computation, whatever the blocks;
outputs partition their input; a folded changelog equals the final totals.

Keys and values are generated for the tests, with a hot key, ties and NULLs.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from tidewater.operators.joins import as_of
from tidewater.operators.ranking import record_candidates
from tidewater.operators.scan import Scan, blocks_of, prefix_scan
from tidewater.operators.windows import range_frame_totals
from tidewater.plans import readings

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),   # key, a third or more on one key
              st.integers(0, 30),                                 # order value, with ties
              st.one_of(st.none(), st.integers(-5, 50))),         # value, sometimes NULL
    min_size=1, max_size=40)


def brute_force(rows):
    """Running sum, count, max and exclusive max per key in (order, seq) order."""
    out = {}
    by_key = {}
    for seq, (k, o, v) in enumerate(rows):
        by_key.setdefault(k, []).append((o, seq, v))
    for k, items in by_key.items():
        total, count, top, before = None, 0, None, None
        for o, seq, v in sorted(items):
            prev_top = before
            if v is not None:
                total = v if total is None else total + v
                count += 1
                top = v if top is None else max(top, v)
            out[seq] = (total, count, top, prev_top)
            before = top
    return out


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, width=st.integers(1, 12))
def test_prefix_scan_matches_brute_force(spark, rows, width):
    df = spark.createDataFrame([(i, k, o, v) for i, (k, o, v) in enumerate(rows)], "seq long, k string, o long, v int")
    got = prefix_scan(df, ["k"], [F.col("o"), F.col("seq")], blocks_of(F.col("o"), width), [
        Scan("s", "sum", F.col("v").cast("long")), Scan("c", "count", F.col("v")),
        Scan("m", "max", F.col("v")), Scan("p", "max", F.col("v"), inclusive=False)])
    assert {r.seq: (r.s, r.c, r.m, r.p) for r in got.collect()} == brute_force(rows)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, frame=st.integers(0, 15), width=st.integers(1, 12))
def test_range_frames_match_brute_force(spark, rows, frame, width):
    df = spark.createDataFrame([(i, k, o, v) for i, (k, o, v) in enumerate(rows)] + [(-1, None, 0, 1)],
                               "seq long, k string, o long, vc int")
    expected = {}
    for seq, (key, order, _) in enumerate(rows):
        levels = [v for k, o, v in rows if k == key and order - frame <= o <= order and v is not None]
        expected[seq] = (len(levels), sum(levels) if levels else None)
    # The row without a key has no frame and is left out.
    assert {r.seq: (r.cnt, r.total) for r in range_frame_totals(df, ["k"], "o", frame, width=width).collect()} == expected


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, entries=st.sets(st.tuples(st.sampled_from(["hot", "a"]), st.integers(0, 30))), width=st.integers(1, 12))
def test_as_of_finds_the_entries_on_both_sides(spark, rows, entries, width):
    df = spark.createDataFrame([(i, k, o) for i, (k, o, _) in enumerate(rows)] + [(-1, None, 0)], "seq long, k string, o long")
    table = spark.createDataFrame([*entries, (None, 0)], "k string, at long")
    expected = {seq: (max((t for k, t in entries if k == key and t <= o), default=None),
                      min((t for k, t in entries if k == key and t > o), default=None)) for seq, (key, o, _) in enumerate(rows)}
    # The row without a key is left out.
    found = as_of(df, table, ["k"], F.col("o"), F.col("at"), ["at"], "seq", width=width, next_too=True)
    assert {r.seq: (r.at, r.next_at) for r in found.collect()} == expected


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, k=st.integers(1, 3), width=st.integers(1, 12))
def test_record_candidates_hold_every_row_that_came_in(spark, rows, k, width):
    df = spark.createDataFrame([(i, key, o, v) for i, (key, o, v) in enumerate(rows)], "seq long, k string, o long, v int")
    came_in = {seq for seq, (key, o, v) in enumerate(rows) if v is not None and sum(
        other == key and w is not None and w >= v and (p, i) < (o, seq) for i, (other, p, w) in enumerate(rows)) < k}
    found = [r.seq for r in record_candidates(df, ["k"], "v", k, blocks_of(F.col("o"), width)).collect()]
    assert came_in <= set(found) and len(set(found)) == len(found)


def test_record_candidates_leave_out_most_rows(spark):
    # Rows 0 to 999 in ten parts, all of one level but for a record in the last part; the first row has no time.
    df = spark.range(1000).selectExpr("id as seq", "'a' as k", "if(id = 0, null, id) as o", "if(id = 950, 8, 7) as v")
    found = sorted(r.seq for r in record_candidates(df, ["k"], "v", 3, blocks_of(F.col("o"), 100)).collect())
    assert found == [*range(200), 950]


def test_folded_changelog_equals_the_totals(spark):
    base = data_dir("sf0.001")
    log = readings.sensor_changelog(spark, base, rows_per_block=200).collect()
    state = {}
    for r in sorted(log, key=lambda r: (r.seq, r.op != "-U")):
        if r.op in ("+I", "+U"):
            state[r.id] = r.total
    totals = {r.id: r.total for r in readings.grouped_sum(spark, base).collect()}
    assert state == totals


def test_routes_cover_every_record_once(spark):
    base = data_dir("sf0.001")
    routes = readings.route_readings(spark, base)
    assert routes.count() == routes.select("seq").distinct().count() == readings.lateness_audit(spark, base).count()
