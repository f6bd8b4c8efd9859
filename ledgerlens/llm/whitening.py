"""Whitening of vectors: uncorrelated components of variance one, strongest first.

Two scans add up the mean and the covariance of all vectors.  The covariance is small, and its
components come from spectral divide and conquer: the orthogonal polar factor of the shifted
matrix tells directions above the shift from those below, which splits the space in two, and
the upper part is split on until single directions remain.  The polar factor is computed by
dynamically weighted Halley steps on QR factors, without inverses.  The components are then sent
to all tasks, which project every vector on them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored, sum_vectors

ROUNDING = 1e-14


@dataclass(frozen=True)
class Whitener:
    """Mean, covariance and leading components (columns) of ``n`` vectors of whole numbers."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(1, self.n)) @ self.components / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Exact sums of (n x - S)^2; None where one exceeds a 64-bit integer."""
        apart = self.n * rows - self.sums
        fits = np.square(apart.astype(float)).sum(axis=1) < 2.0**62
        return [int(total) if fit else None for total, fit in zip(np.square(apart).sum(axis=1), fits)]


def _rows(values: pa.Array) -> np.ndarray:
    flat = np.asarray(values.flatten(), np.int64)
    return flat.reshape(len(values), len(flat) // max(1, len(values)))


def fit_whitener(vectors: DataFrame, n_components: int) -> Whitener:
    """Fit on every vector of column ``x`` (array<bigint>) that has the commonest length.

    Null and empty vectors take no part; of two lengths equally common the greater counts.
    Components without variance are left out, so fewer than ``n_components`` may result.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = defaultdict(int), {}
        for batch in batches:
            lengths = batch["size"].to_numpy()
            for size in np.unique(lengths).tolist():
                rows = _rows(batch["x"].filter(pa.array(lengths == size)))
                counts[size] += len(rows)
                sums[size] = sums.get(size, 0) + rows.sum(axis=0)
        yield pa.RecordBatch.from_pydict(
            {"size": pa.array(list(sums), pa.int32()), "n": pa.array([counts[s] for s in sums], pa.int64()),
             "sums": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))})

    sized = vectors.select("x", F.size("x").alias("size")).where("x IS NOT NULL AND size > 0")
    parts = stored(sized.mapInArrow(add_up, "size int, n long, sums array<long>"), "whitening")
    common = parts.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return Whitener(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    places = parts.where(F.col("size") == common["size"]).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
    sums = np.array([row["total"] for row in places.orderBy("pos").collect()], np.int64)
    n = common["n"]
    # Products of whole differences to the rounded mean add up without rounding errors, in any order.
    middle = np.rint(sums / n).astype(np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(middle), len(middle)))
        for batch in batches:
            apart = (_rows(batch["x"]) - middle).astype(float)
            total += apart.T @ apart
        yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()]})

    used = sized.where(F.col("size") == len(middle))
    products = sum_vectors(used.select("x").mapInArrow(multiply, "vector binary")).reshape(len(middle), -1)
    rest = (sums - n * middle) / n
    covariance = products / n - np.outer(rest, rest)
    variances, components = leading_components(covariance, n_components)
    real = variances > ROUNDING * len(middle) * np.trace(covariance)
    return Whitener(n, sums, covariance, variances[real], components[:, real])


def whiten(vectors: DataFrame, model: Whitener) -> DataFrame:
    """One row per vector and component, numbered from 1: the columns of ``vectors`` without ``x``, then
    ``component``, ``whitened``, ``deviation`` (exact sum of (n x - S)^2, null beyond 64 bits) and ``explained``.

    Vectors of another length than the model's give no rows.
    """
    explained = (model.variances / max(np.trace(model.covariance), 1e-300)).tolist()
    kind = pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())])

    @F.arrow_udf("struct<whitened:array<double>,deviation:long>")
    def project(values: pa.Array) -> pa.Array:
        rows = _rows(values)
        if not len(rows):
            return pa.array([], kind)
        return pa.StructArray.from_arrays(
            [pa.array(model.project(rows).tolist(), pa.list_(pa.float64())), pa.array(model.deviations(rows), pa.int64())], fields=list(kind))

    kept = [F.col(f"`{name}`") for name in vectors.columns if name != "x"]
    used = vectors.where(F.size("x") == len(model.sums)) if explained else vectors.limit(0)
    parts = F.arrays_zip(
        F.sequence(F.lit(1), F.lit(max(1, len(explained)))).alias("component"), F.col("found.whitened").alias("whitened"),
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"))
    return used.select(F.struct(*kept).alias("row"), project("x").alias("found")).select(
        "row", "found.deviation", F.explode(parts).alias("part")).select("row.*", "part.component", "part.whitened", "deviation", "part.explained")


def identity_error(vectors: DataFrame, model: Whitener) -> float:
    """Largest entry by which the covariance of the whitened vectors, measured over all of them, departs from one."""
    size = len(model.variances)
    if not size:
        return 0.0

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            projected = model.project(_rows(batch["x"]))
            total += np.vstack((projected.T @ projected, projected.sum(axis=0)))
        yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()]})

    used = vectors.where(F.size("x") == len(model.sums)).select("x")
    total = sum_vectors(used.mapInArrow(multiply, "vector binary")).reshape(size + 1, size) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, with unit eigenvectors as columns.

    The largest entry of each eigenvector is positive.
    """
    values, vectors = _upper_part(matrix, count, ROUNDING * max(np.abs(matrix).max(initial=0), 1e-300))
    order = np.argsort(-values, kind="stable")[:count]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs


def _upper_part(matrix: np.ndarray, count: int, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """At least the ``count`` largest eigenpairs, splitting off what lies below them."""
    size, level = len(matrix), np.trace(matrix) / len(matrix)
    if size == 1 or np.abs(matrix - level * np.eye(size)).max() <= noise:
        return np.full(size, level), np.eye(size)
    basis, rank = _split(matrix)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    for part in (basis[:, :rank], basis[:, rank:]):
        if len(values) < count:
            inner = part.T @ matrix @ part
            found, turned = _upper_part((inner + inner.T) / 2, count - len(values), noise)
            values, vectors = np.append(values, found), np.hstack((vectors, part @ turned))
    return values, vectors


def _split(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first ``rank`` columns span the eigenvectors above a shift, with that rank."""
    size = len(matrix)
    diagonal = np.sort(np.diag(matrix))
    width = np.abs(matrix - np.diag(np.diag(matrix))).sum(axis=1).max() + diagonal[-1] - diagonal[0]
    start = np.random.default_rng(size).standard_normal((size, size))
    for attempt in range(64):
        # the middle of the diagonal; moved a little when an eigenvalue lies on it or all lie on one side
        aside = (-1) ** attempt * ((attempt + 1) // 2) / 90 * width
        shift = (diagonal[(size - 1) // 2] + diagonal[size // 2]) / 2 + aside
        sign = polar_factor(matrix - shift * np.eye(size))
        projector = (sign + sign.T) / 4 + np.eye(size) / 2
        rank = int(round(np.trace(projector)))
        if 0 < rank < size and np.abs(projector @ projector - projector).max() < 1e-10:
            basis = np.linalg.qr(projector @ start[:, :rank], mode="complete")[0]
            return np.linalg.qr(np.hstack((projector @ basis[:, :rank], basis[:, rank:])))[0], rank
    raise ArithmeticError("no shift separates the spectrum")


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix by dynamically weighted Halley steps."""
    size = len(matrix)
    factor, lowest = matrix / np.linalg.norm(matrix), 1e-16
    for _ in range(12):
        square = lowest * lowest
        root = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack((np.sqrt(c) * factor, np.eye(size))))[0]
        better = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        change, factor = np.abs(better - factor).max(), better
        lowest = min(1.0, lowest * (a + b * square) / (1 + c * square))
        if change < 1e-12:
            break
    return factor
