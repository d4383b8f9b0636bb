"""Whiten vectors: centre them, turn them to their principal components and give each variance 1."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.eigen import top_eigenpairs
from tablewright.llm.packs import MESSAGE_SCHEMA, per_dest


class Whitening(NamedTuple):
    """``sums`` over ``n`` vectors, the leading eigenvalues and eigenvectors (columns) of their covariance, and its trace."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, in whole numbers."""
        return self.n * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.apart(x) / self.n @ self.vectors / np.sqrt(self.values)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v``: the vectors without NULL, of the commonest length (of equally common ones the longest)."""
    v = F.col("v")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
    rows = rows.where(v.isNotNull() & (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull()))
    length = rows.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(v) == (length["length"] if length else 0))


def second_moments(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, n: int) -> np.ndarray:
    """Mean of the outer products of ``part(v)`` over all rows.

    Each task adds up its own rows; the sums meet row by row of the matrix.
    """

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                x = part(_matrix(batch.column(0).slice(at, 4096)))
                total += x.T @ x
        task = TaskContext.get().partitionId()
        columns = [pa.array(range(width), pa.int64()), pa.array([task] * width, pa.int64()), pa.array([r.tobytes() for r in total])]
        yield pa.RecordBatch.from_arrays(columns, names=["dest", "origin", "data"])

    def add(row: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        yield row, sum(np.frombuffer(data) for _, data in held).tobytes()

    total = np.zeros((width, width))
    for r in per_dest(rows.select("v").mapInArrow(gather, MESSAGE_SCHEMA), add, "row long, data binary").collect():
        total[r.row] = np.frombuffer(r.data)
    return total / max(n, 1)


def learn_whitening(vectors: DataFrame, id_col: str, vector_col: str, components: int = 32) -> Whitening:
    """Find the leading ``components`` of the covariance of all vectors.

    Vectors hold whole numbers, as fixed-point embeddings do, so their sums are exact
    in any order; they are centred before they are multiplied.  A component
    without variance cannot be scaled, so vectors in fewer dimensions give fewer
    components.  Vectors that are NULL, empty, hold NULL or have another length than most
    are left out.  Only a matrix of the dimensions reaches the driver.
    """
    rows = usable_vectors(vectors, id_col, vector_col)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, sums = n + batch.num_rows, sums + _matrix(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([[n, *sums.tolist()]])], names=["sums"])

    parts = rows.select("v").mapInArrow(add, "sums array<long>").select(F.posexplode("sums").alias("i", "x"))
    sums = [r.x for r in parts.groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()]
    n, sums = (sums[0], np.array(sums[1:], np.int64)) if sums else (0, np.zeros(0, np.int64))
    centred = Whitening(n, sums, np.zeros(0), np.zeros((sums.size, 0)), 0.0)
    covariance = second_moments(rows, lambda x: centred.apart(x) / n, sums.size, n)
    trace = float(np.trace(covariance))
    if not trace:
        return centred
    values, found = top_eigenpairs(vectors.sparkSession, covariance, min(components, sums.size))
    varied = values > 1e-13 * trace
    return Whitening(n, sums, values[varied], found[:, varied], trace)


def _exact_squares(x: np.ndarray) -> list[int | None]:
    """Sum of squares of each row; None beyond 64 bits."""
    if float(np.abs(x).max(initial=0)) ** 2 * x.shape[1] < 2**62:
        return (x * x).sum(axis=1).tolist()
    totals = [sum(v * v for v in row) for row in x.tolist()]
    return [t if t < 2**63 else None for t in totals]


def whiten(vectors: DataFrame, id_col: str, vector_col: str, model: Whitening) -> DataFrame:
    """Whiten each vector that :func:`learn_whitening` uses.

    Returns ``id_col, whitened`` (a number per component) and ``deviation``, the squared
    distance of ``n`` times the vector from the sum of all, exact (NULL beyond 64 bits).  Repeated and NULL
    ids are kept; an empty table gives an empty result; other columns are not carried.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                columns = [batch.column(0), pa.array(list(shared.value.project(x)), pa.list_(pa.float64())), pa.array(_exact_squares(shared.value.apart(x)), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "whitened", "deviation"])

    rows = usable_vectors(vectors, id_col, vector_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, whitened array<double>, deviation long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def identity_error(vectors: DataFrame, id_col: str, vector_col: str, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    rows, width = usable_vectors(vectors, id_col, vector_col), model.values.size
    moments = second_moments(rows, lambda x: shared.value.project(x), width, model.n)
    return float(np.abs(moments - np.eye(width)).max(initial=0))
