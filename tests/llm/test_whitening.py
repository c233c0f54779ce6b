"""Whitened embeddings against a plain computation over all rows.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from tidewater.llm import whitening

KIND = "vec_id bigint, embedding array<double>, vector string, weight int"


def _rows(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "v", 2) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("frequent", [whitening.FREQUENT, 0.2])
def test_components_equal_a_plain_computation(spark, monkeypatch, frequent):
    monkeypatch.setattr(whitening, "FREQUENT", frequent)
    rng = np.random.default_rng(2)
    vectors = list(rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))) + [np.full(5, 0.5)] * 40
    odd = [None, [], [1, 2, None, 4, 5], [1, 2, float("nan"), 4, 5], [1, 2, 3, 4, float("inf")], [1, 2, 3]]
    frame = spark.createDataFrame(_rows(vectors + odd), KIND)
    got = {r.vec_id: r for r in whitening.whitened(frame).collect()}
    assert set(got) == set(range(100))
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    total = x.sum(axis=0)
    assert [got[i].deviation for i in range(100)] == [sum((100 * int(a) - int(s)) ** 2 for a, s in zip(v, total)) for v in x]
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 100)
    values, axes = values[::-1], axes[:, ::-1]
    found = np.array([got[i].whitened for i in range(100)])
    want = centred @ axes / np.sqrt(values)
    signs = np.sign((found * want).sum(axis=0))
    np.testing.assert_allclose(found * signs, want, atol=1e-9)
    np.testing.assert_allclose(got[0].explained, values / values.sum(), rtol=1e-9)
    assert got[0].n == 100 and got[0].identity_error < 1e-9


def test_tables_without_variance_or_rows(spark):
    frame = spark.createDataFrame(_rows([[1, 2], [1, 2]]), KIND)
    assert [(r.deviation, r.whitened) for r in whitening.whitened(frame).collect()] == [(0, []), (0, [])]
    assert whitening.whitened(frame.limit(0)).count() == 0
    assert whitening.whitened(spark.createDataFrame(_rows([None, []]), KIND)).count() == 0


def test_deviations_stay_exact_beyond_64_bits():
    vectors, sums = np.array([[3, 5], [3_000_000_000, 5]]), np.array([3, 5])
    assert whitening._deviation(vectors, 1, sums) == [0, 8999999982000000009]
    assert whitening._deviation(vectors, 10, sums) == [27**2 + 45**2, None]
