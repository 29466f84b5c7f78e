"""Whitened embeddings against a dense eigenvalue decomposition; the vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.llm.whitening import count_above, leading_components, tridiagonal, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def spectrum(values, rng):
    q = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = (q * values) @ q.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(1, 1.2, 64), np.exp(-0.3 * np.arange(64)), np.repeat([5.0, 1.0], 12), np.ones(30), np.array([3.0]),
    np.concatenate(([3.0, 2.0, 1.0], np.zeros(20))), np.zeros(4), np.concatenate(([1e6], np.linspace(1, 2, 40)))])
def test_components_of_many_spectra(values):
    matrix = spectrum(400 * values, np.random.default_rng(5))
    expected = np.sort(400 * values[values > 0])[::-1][:16]
    found, vectors = leading_components(matrix, 16)
    np.testing.assert_allclose(found, expected, rtol=1e-9)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * (1 + 400 * values.max()))


def test_inertia_counts_eigenvalues():
    matrix = spectrum(np.arange(-10.0, 11), np.random.default_rng(2))
    reduced = tridiagonal(matrix)
    assert [count_above(*reduced, x - 0.5) for x in range(-10, 12)] == list(range(21, -1, -1))


def test_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(1, 0.1, 20)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist(), 2) for i in range(150)]
    rows += [(None, vectors[8].tolist(), None), (2000, None, 1), (2001, [math.nan] * 20, 1), (2002, [math.inf] + [0.0] * 19, 1),
             (2003, [None] + [0.0] * 19, 1), (2004, [1.0, 2.0], 1), (2005, [3.0, 2.5], 1), (2006, [], 1), (2007, [4.0], 1)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    x_fit = np.unique(x, axis=0)
    n, covariance = len(x_fit), np.cov(x_fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    white = (x - x_fit.mean(0)) @ axes / np.sqrt(values)
    whole = x.astype(int).astype(object)
    deviation = ((n * whole - np.unique(x, axis=0).astype(int).sum(0)) ** 2).sum(1)
    main = got[(got["vec_id"] < 2000) | got["vec_id"].isna()]
    assert len(main) == 451 * 16 and set(main["n"]) == {n} and got["identity_error"].max() < 1e-9
    ids = main["vec_id"].fillna(8).astype(int)
    source = np.where(ids >= 1000, 7, ids)
    signs = np.sign(white[0]) * np.sign(main[main["vec_id"] == 0].sort_values("component")["whitened"].to_numpy())
    at = main["component"].to_numpy() - 1
    np.testing.assert_allclose(main["whitened"], white[source, at] * signs[at], atol=1e-7)
    np.testing.assert_allclose(main["explained"], (values / np.trace(covariance))[at], rtol=1e-9)
    assert [int(v) for v in main["deviation"]] == [int(deviation[k]) for k in source]
    # the two vectors of length 2 lie on one line; the single one of length 1 has no variance
    short = got[got["vec_id"] >= 2000].sort_values("vec_id")
    assert short["vec_id"].tolist() == [2004, 2005] and np.allclose(np.abs(short["whitened"]), 1)


def test_empty_table(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
