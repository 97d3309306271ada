"""Whitened vectors against NumPy's eigenvectors, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from prepkit.llm import embedding_whitening as whitening


@pytest.mark.parametrize("values", [
    [7.0], [3.0, 3.0, 3.0], [5.0] * 4 + [5 - 1e-9] * 4 + [2.0, 1.0, 0.5], [1e6, 1.0, 1e-3, 0.0, 0.0]])
def test_eigenvectors_of_equal_and_close_values(values):
    size = len(values)
    turned = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    matrix = turned @ np.diag(values) @ turned.T
    diagonal, side, q = whitening.tridiagonal(matrix)
    found = whitening.largest_eigenvalues(diagonal, side, 8)
    vectors = q @ whitening.eigenvectors(diagonal, side, found)
    assert np.allclose(found, values[:8], rtol=0, atol=1e-14 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-13 * values[0])


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 6)) * [90, 50, 30, 20, 10, 5]).astype(int) + 1_000_000
    df = spark.createDataFrame([(i, v.tolist(), "mine") for i, v in enumerate(x)], "id int, x array<long>, other string")
    model = whitening.fit(df.repartition(5), "x", components=4)
    got = sorted(whitening.whiten(df, "x", model).collect())
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([r.whitened for r in got])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    assert [r.deviation for r in got] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whitening.identity_error(df, "x", model) < 1e-9
    assert {r.other for r in got} == {"mine"}


def test_odd_vectors_and_empty_tables(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 2.0]), (2, [3.0, 2.0]), (3, None), (4, []), (5, [1.0, None]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "id int, v array<double>")
    model = whitening.fit(df, "v")
    # The second entry never differs, so that one direction is left.
    assert model.n == 3 and len(model.variances) == 1
    got = {r.id: r.whitened for r in whitening.whiten(df, "v", model).collect()}
    assert [i for i in got if got[i] is None] == [3, 4, 5, 6, 7, 8]
    assert abs(got[1][0] - got[2][0]) < 1e-12 and abs(abs(got[0][0]) - 2 ** 0.5) < 1e-12
    assert whitening.fit(df.where("id > 2 and id < 8"), "v") is None
    same = whitening.fit(df.where("id = 1"), "v")
    assert len(same.variances) == 0 and whitening.whiten(df.where("id = 1"), "v", same).first().whitened == []
