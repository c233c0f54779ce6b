"""Jobs without exact reference SQL: approximations within their bounds, exact round trips, brute force."""

from __future__ import annotations

import os
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tidewater.plans import readings, visits


def _bases():
    out = [data_dir("sf0.01")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return out + ([odd] if os.path.isdir(odd) else [])


@pytest.mark.parametrize("base", _bases())
def test_approximate_quantiles_within_rank_error(spark, base):
    values = {}
    con = duckdb.connect()
    for sensor, vc in con.execute(
            f"SELECT id, vc FROM (SELECT DISTINCT * FROM read_parquet('{base}/water_readings.parquet')) "
            "WHERE vc IS NOT NULL").fetchall():
        values.setdefault(sensor, []).append(vc)
    for r in readings.approx_level_quantiles(spark, base).collect():
        vs = values[r.id]
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_value_histogram_matches_counting(spark):
    base = data_dir("sf0.01")
    t = pq.read_table(os.path.join(base, "water_readings.parquet")).to_pandas().drop_duplicates("seq")
    want = {}
    for sensor, vc in zip(t["id"], t["vc"]):
        want.setdefault(sensor, Counter())
        if vc == vc and vc is not None:
            want[sensor][int(vc)] += 1
    got = {r.id: dict(r.histogram) for r in readings.value_histogram(spark, base).collect()}
    assert got == {k: dict(v) for k, v in want.items()}


def _java_hash(s: str) -> int:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize("base", _bases())
def test_scalar_hash_matches_utf16_fold(spark, base):
    rows = readings.scalar_hash(spark, base).collect()
    assert rows and all(r.hash == _java_hash(r.id) for r in rows)


_TRAFFIC = re.compile(r"^TrafficData\{userId=(.*), cityId=(.*), trafficTime=(.*), traffic=(.*)\}$")


@pytest.mark.parametrize("base", _bases())
def test_traffic_text_parses_back_to_the_rows(spark, base):
    def parse(text):
        u, c, t, x = _TRAFFIC.match(text).groups()
        num = (lambda s: None if s == "null" else int(s))
        val = None if x == "null" else float(x)
        return num(u), num(c), num(t), ("nan" if val is not None and val != val else val)

    got = Counter(parse(r.value) for r in visits.traffic_topic_values(spark, base).collect())
    t = pq.read_table(os.path.join(base, "traffic_records.parquet")).to_pylist()
    want = Counter((r["user_id"], r["city_id"], r["traffic_time"],
                    "nan" if r["traffic"] is not None and r["traffic"] != r["traffic"] else r["traffic"]) for r in t)
    assert got == want


def test_limit_rows_returns_stored_rows(spark):
    base = data_dir("sf0.01")
    rows = readings.limit_rows(spark, base).collect()
    stored = {}
    for r in pq.read_table(os.path.join(base, "water_readings.parquet")).to_pylist():
        stored[r["seq"]] = (r["id"], r["ts"], r["vc"])
    assert len(rows) == 10
    assert all(stored[r.seq] == (r.id, r.ts, r.vc) for r in rows)
