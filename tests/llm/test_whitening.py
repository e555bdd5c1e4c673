"""Whitened embeddings, held against a dense eigendecomposition."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from linemill.llm import queries, whitening
from linemill.sources.tables import table


def spectrum(draws, values: list[float]) -> np.ndarray:
    axes = np.linalg.qr(draws.standard_normal((len(values), len(values))))[0]
    matrix = axes @ np.diag(values) @ axes.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [[3.0], [9.0, 5.0, 2.0, 1.0], [5.0] * 4 + [4.0] * 3 + [1.0] * 20, [2 + 1e-9 * i for i in range(30)], [1e3, 1.0, 1e-3] + [0.0] * 10, [0.0] * 5],
)
def test_leading_eigenpairs(values):
    matrix = spectrum(np.random.default_rng(2), values)
    found, axes = whitening.leading_eigenpairs(matrix, 16)
    wanted = sorted((v for v in values if v), reverse=True)[:16]
    assert np.allclose(found, wanted, rtol=1e-9)
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(axes @ matrix, found[:, None] * axes, atol=1e-12 * max(values))


def test_inertia_counts_equal_those_of_all_eigenvalues():
    matrix = spectrum(np.random.default_rng(3), list(range(-10, 11)))
    assert [whitening.eigenvalues_above(matrix, s + 0.5) for s in range(-11, 11)] == list(range(21, -1, -1))


def test_all_embeddings(spark, tables):
    rows = {r.vec_id: np.floor(np.array(r.embedding, float) * 64).astype(int) + 10**6 for r in table(spark, tables, "embeddings").collect()}
    fit = np.unique(np.array(list(rows.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = defaultdict(dict)
    for r in queries.whitened_vectors(spark, tables).collect():
        found[r.component][r.vec_id] = r
    assert list(found) and set(found) == set(range(1, 17))
    for component, by_id in found.items():
        assert by_id.keys() == rows.keys()
        ids = sorted(by_id)
        wanted = (np.array([rows[i] for i in ids]) * n - sums) / n @ axes[:, -component] / np.sqrt(values[-component])
        got = np.array([by_id[i].whitened for i in ids])
        assert np.allclose(got, wanted, atol=1e-8) or np.allclose(got, -wanted, atol=1e-8)
        assert np.isclose(by_id[ids[0]].explained, values[-component] / values.sum(), rtol=1e-9)
        assert all(r.n == n and r.identity_error < 1e-8 and r.deviation == sum((int(x) * n - int(s)) ** 2 for x, s in zip(rows[i], sums)) for i, r in by_id.items())


def test_odd_and_empty_tables(spark):
    # made-up vectors: missing, with gaps, not finite, empty, of another length, far out, repeated
    odd = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [], [1.0, 2.0, 3.0], [1e30, 0.0]]
    good = [[1.0, 2.0], [1.0, 2.0], [3.0, -1.0], [0.5, 0.25], [1e9, 5.0]]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(odd + good)] + [(None, good[0], 1)], "vec_id bigint, embedding array<float>, n int")
    found = whitening.whiten(vectors).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 7, 8, 9, 10, 11]
    entries = [[int(np.floor(np.float32(x) * 64.0)) for x in v] for v in good]
    fit = {tuple(v) for v in entries}
    sums = [sum(v[d] for v in fit) for d in range(2)]
    exact = {i + 7: sum((4 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in enumerate(entries)}
    assert {r.vec_id: int(r.deviation) for r in found if r.vec_id} == exact
    assert all(r.n == 4 for r in found)
    same = whitening.whiten(vectors.filter("vec_id IN (7, 8)")).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, []), (1, 0, [])]
    assert whitening.whiten(vectors.filter("vec_id < 4")).count() == whitening.whiten(vectors.limit(0)).count() == 0
