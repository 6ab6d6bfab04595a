"""Whitened vectors against numpy's own eigenvectors, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tickwise.llm.spectrum import count_below, leading_eigenpairs
from tickwise.llm.whitening import whiten


def plain(rows, components: int = 4, scale: int = 256):
    """Per row the exact deviation and the size of each whitened entry."""
    good = [(i, [math.floor(c * scale) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in good}))
    n, mean = len(fit), fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    out = []
    for i, x in good:
        deviation = sum((n * c - int(s)) ** 2 for c, s in zip(x, fit.sum(axis=0)))
        white = (np.array(x) - mean) @ vectors / np.sqrt(values)
        out += [(i, k + 1, n, deviation, abs(white[k]), values[k] / np.trace((fit - mean).T @ (fit - mean) / n)) for k in range(len(values))]
    return out


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(c) for c in rng.standard_normal(6) * [3, 2, 1, 1, 0.5, 0.1]]) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(50)] + [rows[1], (500, None), (501, [float("nan")] * 6), (502, [float("inf")] + [0.0] * 5), (503, [None] + [0.0] * 5)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, n int, component string")
    stored = [(r.vec_id, r.embedding) for r in table.collect()]
    got = sorted(map(tuple, whiten(table).collect()), key=lambda r: r[:2])
    expected = sorted(plain(stored), key=lambda r: r[:2])
    assert len(got) == len(expected) == 4 * 351
    for g, e in zip(got, expected):
        assert g[:4] == e[:4]
        assert abs(g[4]) == pytest.approx(e[4], abs=1e-9) and g[5] == pytest.approx(e[5], rel=1e-9) and g[6] < 1e-9
    first = {r[1]: r[4] for r in got if r[0] == 0}
    assert all(r[4] == first[r[1]] for r in got if 400 <= r[0] < 450)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    mixed = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (3, [3.0, 2.0]), (4, [1.0]), (5, [])], schema)
    assert sorted((r.vec_id, r.component, r.n) for r in whiten(mixed).collect()) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_far_entries_keep_exact_deviations(spark):
    rows = [(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 5.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id for r in got} == {1, 2, 3} and all(r.deviation is None for r in got)


@pytest.mark.parametrize("values", [[9, 4, 3, 2, 1], [5, 5, 5, 1, 0], [7, 7 - 1e-9, 1, 1, 1], [1e8, 1, 1e-3, 0, 0], [2]])
def test_slicing_finds_all_leading_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [count_below(matrix, s) for s in (0.5, 4.5, 1e9)] == [sum(v < s for v in values) for s in (0.5, 4.5, 1e9)]
    found, vectors = leading_eigenpairs(matrix, 4)
    expected = [v for v in values[:4] if v > 0]
    assert np.allclose(found, expected, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))
