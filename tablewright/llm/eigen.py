"""Largest eigenpairs of a covariance by contour integrals over slices of its spectrum.

The slices are independent, so each is a row that any task can solve.  Matrices have
a row and column per dimension, whatever the number of vectors they come from.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from tablewright.llm.packs import per_row

#: Eigenvalues in a slice, about; places on the upper half of a contour; refinements of a subspace.
SLICE, NODES, ROUNDS = 16, 8, 12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of symmetric ``a``."""
    a, n = a.copy(), len(a)
    for k in range(n - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size > 0:
            x /= size
            rest = a[k + 1 :, k + 1 :]
            p = rest @ x
            p = 2 * (p - (x @ p) * x)
            rest -= np.outer(p, x) + np.outer(x, p)
            a[k + 1 :, k] -= 2 * x * (x @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: by Sylvester's law, the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.sqrt(beside.max(initial=0))) + np.finfo(float).tiny
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def spectrum_slices(a: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals ``(low, high, eigenvalues inside)`` from the top that hold at least the ``wanted`` largest.

    They are cut where neighbouring eigenvalues lie far apart.
    """
    n, form = len(a), tridiagonal(a)
    reach = np.abs(a).sum(axis=1).max() * 1.01 + np.finfo(float).tiny
    low, high, rank = np.full(n, -reach), np.full(n, reach), np.arange(n)
    for _ in range(45):
        middle = (low + high) / 2
        up = count_above(*form, middle) > rank
        low, high = np.where(up, middle, low), np.where(up, high, middle)
    values, slices, at, top = (low + high) / 2, [], 0, reach
    while at < min(wanted, n):
        window = SLICE
        while True:
            ends = np.arange(max(at + window // 2, min(wanted, at + window)), at + 2 * window)
            ends = ends[ends < n]
            if not ends.size:
                end, cut = n, -reach
                break
            gaps = values[ends - 1] - values[ends]
            end = int(ends[gaps.argmax()])
            cut = (values[end - 1] + values[end]) / 2
            if gaps.max() > 1e-9 * reach:
                break
            window *= 2
        inside = int(np.diff(count_above(*form, np.array([top, cut])))[0])
        slices.append((float(cut), float(top), inside))
        at, top = end, cut
    return slices


def rayleigh_ritz(a: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and vectors of ``a`` within the space that the columns of ``basis`` span."""
    q, _ = np.linalg.qr(basis)
    values, turn = np.linalg.eigh(q.T @ a @ q)
    return values[::-1], (q @ turn)[:, ::-1]


def solve_slice(a: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """Eigenvectors of ``a`` with eigenvalues between ``low`` and ``high``, of which there are ``inside``.

    The integral of the resolvent along a circle round the interval, summed over a few
    places on it, projects random vectors on the wanted space; a larger space is
    taken until as many eigenvalues as counted are found to double precision.
    """
    n, centre, radius = len(a), (low + high) / 2, (high - low) / 2
    turn = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    solved = np.linalg.inv((centre + radius * turn)[:, None, None] * np.eye(n) - a)
    project = np.einsum("j,jab->ab", radius * turn / NODES, solved).real
    size, draw = inside + max(8, inside // 2), np.random.default_rng(0)
    while True:
        basis = draw.normal(size=(n, min(size, n)))
        for _ in range(ROUNDS):
            values, basis = rayleigh_ritz(a, project @ basis)
            found = basis[:, (values > low) & (values < high)]
            kept = values[(values > low) & (values < high)]
            error = np.linalg.norm(a @ found - found * kept, axis=0).max(initial=0)
            if found.shape[1] == inside and error <= 2e-15 * n * np.abs(a).max():
                return found
        if size >= n:
            return found
        size *= 2


def top_eigenpairs(spark: SparkSession, a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of symmetric ``a``, falling, and their vectors as columns.

    Raises ``ArithmeticError`` when a slice gives fewer vectors than it has eigenvalues.
    """
    slices = spectrum_slices(a, wanted)
    shared = spark.sparkContext.broadcast(a)
    solve = lambda r: [(r["inside"], solve_slice(shared.value, r["low"], r["high"], r["inside"]).tobytes())]
    rows = spark.createDataFrame(slices, "low double, high double, inside long").repartition(len(slices), "low")
    parts = [(r.inside, np.frombuffer(r.vectors).reshape(len(a), -1)) for r in per_row(rows, solve, "inside long, vectors binary").collect()]
    if any(v.shape[1] != inside for inside, v in parts):
        raise ArithmeticError("a slice of the spectrum misses eigenvectors")
    values, vectors = rayleigh_ritz(a, np.concatenate([v for _, v in parts], axis=1))
    return values[:wanted], vectors[:, :wanted]
