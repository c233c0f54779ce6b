"""Correlations from matrix blocks equal those of the plain definition."""

from __future__ import annotations

import numpy as np
import pytest
from tidewater.operators.correlation import correlations


def test_blocks_of_series_and_times_give_the_plain_correlation(spark):
    rng = np.random.default_rng(4)
    series = {("g", f"s{k}"): {int(t): float(rng.integers(0, 50)) for t in rng.choice(40, 25, replace=False)} for k in range(7)}
    series["g", "flat"] = {t: 3.1 for t in range(40)}
    series["h", "s1"] = {t: float(t) for t in range(40)}
    rows = [(group, name, t, v) for (group, name), values in series.items() for t, v in values.items()]
    table = spark.createDataFrame(rows, "river string, id string, minute bigint, level double")
    got = {(r.river, r.id, r.other): (r.r, r.n, r.mean_diff)
           for r in correlations(table, "river", "id", "minute", "level", 12, size=3, times_per_block=16).collect()}
    want = {}
    for (group, a), x in series.items():
        for (other_group, b), y in series.items():
            shared = sorted(x.keys() & y.keys())
            if group == other_group and a != b and len(shared) >= 12 and "flat" not in (a, b):
                left, right = np.array([x[t] for t in shared]), np.array([y[t] for t in shared])
                want[group, a, b] = (np.corrcoef(left, right)[0, 1], len(shared), (left - right).mean())
    assert len(want) > 20
    assert got.keys() == want.keys()
    for pair, values in want.items():
        assert got[pair] == pytest.approx(values)
