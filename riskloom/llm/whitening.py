"""Whitening of embeddings along their strongest principal components.

The covariance is summed up by Spark over the distinct vectors.  Its leading
eigenpairs come from the FEAST method: a quadrature of complex shifted solves
around an interval of the real axis projects random vectors onto the components
inside, and a Rayleigh-Ritz step extracts them.  The number of eigenvalues in
the interval is known beforehand from inertia counts, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import by_length, slices, stored


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the inertia of ``matrix`` at every shift (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (size := np.linalg.norm(v)) > 0:
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Eigenvalues greater than ``shift``: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    positive, pivot = 0, 1.0
    for d, e in zip(diagonal - shift, np.concatenate(([0.0], off))):
        pivot = d - e * e / pivot
        if abs(pivot) < least:
            pivot = -least
        positive += pivot > 0
    return positive


def feast(matrix: np.ndarray, low: float, high: float, count: int, nodes: int = 8,
          rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs of a symmetric matrix in the interval from ``low`` to ``high``, largest first."""
    size = len(matrix)
    points, weights = np.polynomial.legendre.leggauss(nodes)
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(0.5j * np.pi * (1 - points))  # upper half of the circle; the lower half mirrors it
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 4)))
    scale, best = np.abs(matrix).sum(1).max(), np.inf
    for _ in range(rounds):
        projected = sum(w * radius * (turn * np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, basis)).real
                        for w, turn in zip(weights, turns))
        q = np.linalg.qr(projected)[0]
        values, small = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ small
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        if len(inside) == count:
            error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max() / scale
            if error < 1e-15 or error < 1e-12 and error > best / 2:  # no longer improving
                return values[inside], basis[:, inside]
            best = min(best, error)
    raise ArithmeticError(f"found {len(inside)} of {count} components between {low} and {high}")


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` eigenpairs of a covariance matrix with eigenvalues above rounding error, largest first."""
    high = 1.0001 * np.abs(covariance).sum(1).max()  # no eigenvalue exceeds the largest row sum
    floor, counts = 1e-10 * high, tridiagonal(covariance)
    wanted = min(wanted, count_above(*counts, floor)) if high > 0 else 0
    found, known = [np.zeros((len(covariance), 0))], 0
    while known < wanted:
        # intervals get narrower towards zero, so that the ends of each stay sharp
        low, top = max(high / 4, floor), high
        while count_above(*counts, low) > wanted + wanted // 4 and top - low > 1e-6 * high:  # equal ones stay together
            middle = (low + top) / 2
            low, top = (middle, top) if count_above(*counts, middle) >= wanted else (low, middle)
        total = count_above(*counts, low)
        if total > known:
            found.append(feast(covariance, low, high, total - known)[1])
        known, high = total, low
    q = np.linalg.qr(np.hstack(found))[0]
    values, small = np.linalg.eigh(q.T @ covariance @ q)
    return values[::-1][:wanted], (q @ small)[:, ::-1][:, :wanted]


def _summed(fitted: DataFrame, matrix_of: Callable[[np.ndarray, int], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """By vector length, the sum over all vectors of ``matrix_of(vectors, length)``, in longs or doubles.

    Each task adds up the matrices of its own batches; their cells are then added up side by side.
    """

    cell = pa.int64() if kind == "long" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in slices(batches, 4096):
            for size, vectors, _ in by_length(batch.column("x")):
                part = matrix_of(vectors, size)
                sums[size] = sums[size] + part if size in sums else part
        for size, matrix in sums.items():
            yield pa.record_batch({"size": pa.array([size] * len(matrix), pa.int64()),
                                   "at": pa.array(range(len(matrix)), pa.int64()), "cells": pa.array(matrix.tolist(), pa.list_(cell))})

    cells = fitted.select("x").mapInArrow(run, f"size long, at long, cells array<{kind}>").select(
        "size", "at", F.posexplode("cells").alias("column", "value"))
    total = cells.groupBy("size", "at", "column").agg(F.sum("value").alias("value"))
    by_row = total.groupBy("size", "at").agg(F.sort_array(F.collect_list(F.struct("column", "value")))["value"].alias("cells"))
    out: dict[int, list] = {}
    for size, _, row in sorted(map(tuple, by_row.collect())):
        out.setdefault(size, []).append(row)
    return {size: np.array(matrix) for size, matrix in out.items()}


def _steps(column: str, scale: int, offset: int) -> Column:
    """Entries as whole numbers of steps; those beyond 2**40 steps count as that."""
    bound = F.lit(float(2**40))
    return F.transform(F.col(column).cast("array<double>"),
                       lambda c: F.floor(F.greatest(-bound, F.least(bound, c * scale))).cast("long") + offset)


def whiten(embeddings: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project every vector on the leading components and scale each to unit variance.

    Returns one row per vector and component: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.  Entries are first turned into whole
    numbers (``floor(scale * entry) + offset``).  Mean and covariance are taken
    over the distinct vectors, ``n`` of them.  ``deviation`` is the exact squared
    distance from the mean, times n squared, as a decimal.  ``explained`` is the
    component's share of all variance; ``identity_error`` the largest entry by
    which the covariance of the whitened vectors differs from the identity.

    Rows whose vector is null or holds null or non-finite entries are left out,
    and so are components without variance.  Vectors of each length have
    components of their own.  Repeated rows stay repeated.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(finite).select("vec_id", _steps("embedding", scale, offset).alias("x"))
    fitted = stored(rows.select("x").distinct(), "distinct_vectors")
    totals = _summed(fitted, lambda x, size: np.append(x.sum(0), len(x))[None], "long")
    sums, n = {k: m[0, :-1] for k, m in totals.items()}, {k: int(m[0, -1]) for k, m in totals.items()}

    def centred(x: np.ndarray, size: int) -> np.ndarray:
        whole = sums[size] // n[size]  # taken off first, so that little is lost to rounding
        return (x - whole) - (sums[size] - whole * n[size]) / n[size]

    def covariance(project: Callable[[np.ndarray, int], np.ndarray]) -> dict[int, np.ndarray]:
        products = _summed(fitted, lambda x, size: project(x, size).T @ project(x, size), "double")
        return {k: m / n[k] for k, m in products.items()}

    axes, explained = {}, {}
    for size, matrix in covariance(centred).items():
        values, vectors = leading_components(matrix, components)
        axes[size], explained[size] = vectors / np.sqrt(values), values / np.trace(matrix) if len(values) else values

    def white(x: np.ndarray, size: int) -> np.ndarray:
        return centred(x, size) @ axes[size]

    errors = {k: float(np.abs(m - np.eye(len(m))).max()) for k, m in covariance(white).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            for size, x, at in by_length(batch.column("x")):
                projected = white(x, size)
                width = projected.shape[1]
                if width:
                    yield pa.record_batch({
                        "vec_id": batch.column("vec_id").take(pa.array(np.repeat(at, width))),
                        "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                        "n": pa.array(np.full(projected.size, n[size])),
                        "deviation": pa.array(np.repeat(squared_distances(n[size], x, sums[size]), width), pa.string()),
                        "whitened": pa.array(projected.ravel()),
                        "explained": pa.array(np.tile(explained[size], len(x))),
                        "identity_error": pa.array(np.full(projected.size, errors[size]))})

    schema = "vec_id long, component int, n long, deviation string, whitened double, explained double, identity_error double"
    return rows.mapInArrow(run, schema).withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def squared_distances(n: int, x: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``sum((n * x - sums) ** 2)`` of each row in whole numbers of any size."""
    apart = n * x.astype(object) - sums.astype(object)
    return (apart * apart).sum(1).astype(str)
