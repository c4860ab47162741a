import math
import os

import numpy as np
import pytest

from sitelens.llm import whitening
from sitelens.llm.spectrum import leading_eigenpairs, positive_eigenvalues

SCHEMA = "vec_id long, embedding array<float>, whitened string, deviation int"


def _symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [5.0], [3.0, 1.0, 2.0, -4.0], [1.0] * 20, [7.0] * 3 + [2.0] * 9 + [0.0] * 8,
    [5 - 1e-9 * i for i in range(6)] + [0.1] * 10, list(np.random.default_rng(3).random(60))])
def test_eigenpairs_equal_a_full_solver(values):
    matrix = _symmetric(values)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    got, vectors = leading_eigenpairs(matrix, 16, 1e-9)
    want = want[want > 1e-9][:16]
    assert np.allclose(got, want, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * got, atol=1e-11)
    assert positive_eigenvalues(matrix - 1.5 * np.eye(len(values))) == (np.array(values) > 1.5).sum()


def _expected(vectors):
    """All columns of the query by numpy's own solver and Python's whole numbers."""
    steps = {i: [math.floor(64 * float(c)) + 1_000_000 for c in v] for i, v in vectors.items()}
    fit = np.array(sorted(set(map(tuple, steps.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, units = np.linalg.eigh(centred.T @ centred / n)
    values, units = values[::-1][:16], units[:, ::-1][:, :16]
    white = {i: (np.array(x) - sums / n) @ units / np.sqrt(values) for i, x in steps.items()}
    deviation = {i: sum((n * a - int(s)) ** 2 for a, s in zip(x, sums)) for i, x in steps.items()}
    return n, values / (centred**2).sum() * n, white, deviation


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_embeddings_equal_a_full_decomposition(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = {r.vec_id: r.embedding for r in spark.read.parquet(f"{d}/embeddings.parquet").collect()}
    n, explained, white, deviation = _expected(raw)
    rows = whitening.whitened_embeddings(spark, d).collect()
    assert len(rows) == 16 * len(raw)
    got = np.zeros((len(raw), 16))
    place = {vec_id: i for i, vec_id in enumerate(raw)}
    for r in rows:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
    want = np.array([white[i] for i in raw])
    signs = np.sign((got * want).sum(axis=0))  # a component may point either way
    assert np.allclose(got * signs, want, atol=1e-8)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], "x", 1), (1, [1.0, 0.0], "x", 1), (None, [0.0, 1.0], None, None), (2, [3.0, 1.5], "", 2),
            (3, None, "x", 1), (4, [], "x", 1), (5, [1.0, None], "x", 1), (6, [math.nan, 1.0], "x", 1),
            (7, [math.inf, 1.0], "x", 1), (8, [1.0, 2.0, 3.0], "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    fitted = whitening.fit_whitening(df)
    assert fitted.vectors == 3 and fitted.axes.shape == (2, 2)
    got = whitening.whiten(df, fitted)
    assert got.columns == ["vec_id", "embedding", "whitened", "deviation"]
    assert sorted((r.vec_id or 0) for r in got.collect()) == [0, 1, 1, 2]


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0)] * 3, SCHEMA)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[]] * 3
    assert whitening.fit_whitening(same.limit(0)) is None
    assert whitening.whiten(same, None).collect() == []


def test_deviation_beyond_a_long_is_null(spark):
    far = spark.createDataFrame([(1, [1e12, 0.0], "", 0), (2, [0.0, 1.0], "", 0)], SCHEMA)
    got = whitening.whiten(far, whitening.fit_whitening(far)).collect()
    assert [r.deviation for r in got] == [None, None]
    assert np.allclose([abs(r.whitened[0]) for r in got], 1)
