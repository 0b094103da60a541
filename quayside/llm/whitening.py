"""Whiten embeddings: centre them, turn them to their principal components and scale these to variance one.

Coordinates are first rounded down to a grid of ``1 / STEPS``, which makes sums exact, so every rerun and every
partitioning gives the same result. The components are those of the distinct grid points. Their scatter is
summed up in the tasks around a rounded mean; only this matrix, as large as a vector is long, reaches the driver. There

1. a Cholesky factorisation that takes the largest remaining variance first splits the covariance into
   ``L @ L.T`` and shows its rank;
2. one-sided Jacobi rotations make the columns of ``L`` orthogonal. Their squared norms are then the eigenvalues and
   their directions the components, small ones as precise as large ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import ship_package, stored
from quayside.sources.tables import read_table

STEPS = 256
COMPONENTS = 4
MOST_SWEEPS = 60
EXACT = 2.0 ** 53       # sums of whole numbers below this are exact in floating point
LONGEST = 2 ** 63 - 1


@dataclass
class Whitening:
    """What the distinct points say: their number and sums, and components (columns) with falling eigenvalues."""
    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    def apply(self, points: np.ndarray) -> np.ndarray:
        centre = np.array([s / self.n for s in self.sums])
        return (points - centre) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """``n ** 2`` times the squared distance of each point from the mean, exact; none if it needs over 64 bits."""
        bound = float(np.abs(points).max(initial=0)) * self.n + max(map(abs, self.sums), default=0)
        if bound ** 2 * points.shape[1] >= LONGEST:
            points = points.astype(object)
        gaps = points * self.n - np.array(self.sums, points.dtype)
        return [int(x) if x <= LONGEST else None for x in (gaps * gaps).sum(axis=1)]


def on_grid(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = STEPS) -> DataFrame:
    """``(vec_id, x)``: each coordinate in whole steps, rounded down.

    Rows whose vector is null or holds a null, NaN or infinite entry are left out.
    """
    usable = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return (vectors.where(F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * steps)).alias("x")))


def _points(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as rows; shorter ones go on with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of each two columns."""
    if float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < EXACT:
        rows = rows.astype(float)
        return (rows.T @ rows).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def _sums(width: int, of: Callable[[np.ndarray], np.ndarray], column: int = 0) -> Callable:
    """Add up a matrix of every batch; a task returns its cells ``(i, j, value)`` as text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = of(_points(batch.column(column).slice(start, 4096), width))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                                              pa.array([repr(x) for x in total.ravel().tolist()])], ["i", "j", "value"])
    return run


def _summed(points: DataFrame, width: int, of: Callable, kind: str, zero) -> np.ndarray:
    """The matrix over all tasks; its size depends on the length of the vectors alone."""
    cells = (points.select("x").mapInArrow(_sums(width, of), "i int, j int, value string")
             .groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect())
    out = np.full((max((c.i for c in cells), default=-1) + 1, max((c.j for c in cells), default=-1) + 1), zero,
                  object if kind != "double" else float)
    for cell in cells:
        out[cell.i, cell.j] = type(zero)(cell.value)
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite matrix; the largest remaining variance comes first."""
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * np.diag(matrix).max(initial=0)
    for _ in range(len(matrix)):
        k = int(np.argmax(np.diag(rest)))
        if rest[k, k] <= least:
            break
        column = rest[:, k] / math.sqrt(rest[k, k])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[k] = rest[:, k] = 0
    return np.array(columns).T.reshape(len(matrix), -1)


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; each step turns half as many pairs as there are columns."""
    a = factor.copy()
    n = a.shape[1]
    order = np.arange(n + n % 2)
    for _ in range(MOST_SWEEPS):
        furthest = 0.0
        for _ in range(len(order) - 1):
            pairs = np.sort(np.stack([order[: len(order) // 2], order[len(order) // 2:][::-1]]), axis=0)
            p, q = pairs[:, pairs[1] < n]
            order = np.r_[order[0], order[-1], order[1:-1]]     # the first stays, the others move on by one place
            left, right = a[:, p], a[:, q]
            alpha, beta, gamma = (left ** 2).sum(0), (right ** 2).sum(0), (left * right).sum(0)
            tilted = np.abs(gamma) > np.finfo(float).eps * np.sqrt(alpha * beta)
            if not tilted.any():
                continue
            p, q, left, right, alpha, beta, gamma = (x[..., tilted] for x in (p, q, left, right, alpha, beta, gamma))
            furthest = max(furthest, float((np.abs(gamma) / np.sqrt(alpha * beta)).max()))
            zeta = (beta - alpha) / (2 * gamma)
            tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            a[:, p], a[:, q] = cosine * left - sine * right, sine * left + cosine * right
        if furthest <= n * np.finfo(float).eps:
            break
    return a


def fit_whitening(points: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Learn the ``most`` strongest components from the column ``x`` of distinct points."""
    ship_package(points.sparkSession)
    n, width = points.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n or not width:
        return Whitening(n, [0] * width, np.zeros(0), np.zeros((width, 0)), 0.0)
    sums = [int(s) for s in _summed(points, width, lambda x: x.astype(object).sum(axis=0)[None], "decimal(38,0)", 0)[0]]
    middle = np.array([round(s / n) for s in sums], np.int64)
    products = _summed(points, width, lambda x: _products(x - middle), "decimal(38,0)", 0)
    left = [s - n * int(m) for s, m in zip(sums, middle)]
    covariance = np.array([[(n * int(products[i, j]) - left[i] * left[j]) / n ** 2 for j in range(width)] for i in range(width)])
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (turned ** 2).sum(axis=0)
    strongest = np.argsort(-eigenvalues, kind="stable")[:most]
    return Whitening(n, sums, eigenvalues[strongest], turned[:, strongest] / np.sqrt(eigenvalues[strongest]),
                     math.fsum(np.diag(covariance)))


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened points is from the identity, at most."""
    def moments(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(x)), model.apply(x)])
        return z.T @ z

    if not len(model.eigenvalues):
        return 0.0
    sums = _summed(points, len(model.sums), moments, "double", 0.0) / model.n
    means = sums[0, 1:]
    return float(np.abs(sums[1:, 1:] - np.outer(means, means) - np.eye(len(means))).max())


def _whiten(model: Whitening) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _points(batch.column(1), len(model.sums))
            z = model.apply(x)
            offsets = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.deviations(x), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(z.ravel()))], ["vec_id", "deviation", "whitened"])
    return run


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every row of ``on_grid``; ``whitened`` has a value for each component.

    ``deviation`` is as in ``Whitening.deviations``. Repeated rows give repeated results. If all points are
    equal, or there is only one, there are no components.
    """
    ship_package(points.sparkSession)
    kind = points.schema["vec_id"].dataType.simpleString()
    return points.select("vec_id", "x").mapInArrow(_whiten(model), f"vec_id {kind}, deviation long, whitened array<double>")


def whitening_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding, a row for each, with how well they fit."""
    points = on_grid(read_table(spark, tables_dir, "embeddings"))
    distinct = stored(points.select("x").distinct(), "grid-points")
    model = fit_whitening(distinct)
    explained = F.array(*[F.lit(float(e) / model.trace) for e in model.eigenvalues]).cast("array<double>")
    return (whiten(points, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(identity_error(distinct, model)).alias("identity_error")))
