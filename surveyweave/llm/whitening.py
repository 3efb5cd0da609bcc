"""Whitening of whole-number vectors on the main axes of their distinct values.

Spark adds up the covariance of the distinct vectors; only that matrix, as large as one vector squared,
comes to the driver. There its axes are found by spectral divide and conquer: the polar factor of the
shifted covariance gives the projector on the axes above the shift, which splits the space in two until
single axes remain. The axes then go to all tasks, which project their own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.storage import stored

COMPONENTS = 16
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix, by dynamically weighted Halley steps with QR.

    For a symmetric matrix it has the same axes and the signs of the eigenvalues.
    """
    size = len(a)
    x, low = a / np.linalg.norm(a), _EPS  # a lower bound of the singular values of x
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        one = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        two = (one - 1) ** 2 / 4
        three = one + two - 1
        q = np.linalg.qr(np.vstack((np.sqrt(three) * x, np.eye(size))))[0]
        step = two / three * x + (one - two / three) / np.sqrt(three) * q[:size] @ q[size:].T
        change, x = np.linalg.norm(step - x), step
        low = min(low * (one + two * square) / (1 + three * square), 1 - _EPS)
        if change < np.cbrt(_EPS) / 100 and 1 - low < 1e-8:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, that of the larger eigenvalues first.

    None where all eigenvalues are equal, up to rounding.
    """
    size, scale = len(a), np.linalg.norm(a)
    diagonal = np.diag(a)
    spread = np.linalg.norm(a - diagonal.mean() * np.eye(size))
    if spread <= 4 * size * _EPS * scale:
        return None
    # Eigenvalues lie on both sides of their mean. One that meets the shift itself leaves the sides
    # unclear, so the shift moves a little then.
    shifts = [np.median(diagonal), *(diagonal.mean() + spread * k / (97 * size) for k in (0, 1, -1, 2, -2, 3, -3))]
    start = np.random.default_rng(0).standard_normal((size, size))
    best, least = None, np.inf
    for shift in shifts:
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < size:
            continue
        basis = start
        for _ in range(3):
            upper, lower = basis[:, :rank], basis[:, rank:]
            basis = np.linalg.qr(np.hstack((above @ upper, lower - above @ lower)))[0]
        left, right = basis[:, :rank], basis[:, rank:]
        rest = np.linalg.norm(left.T @ a @ right)
        if rest < least:
            best, least = (left, right), rest
        if rest <= 8 * size * _EPS * scale:
            break
    return best


def main_axes(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    a = (a + a.T) / 2
    parts = _split(a) if len(a) > 1 else None
    if parts is None:
        return np.diag(a)[:count].copy(), np.eye(len(a))[:, :count]
    values, vectors = [], []
    for basis in parts:
        if count > 0:
            found, axes = main_axes(basis.T @ a @ basis, count)
            values.append(found)
            vectors.append(basis @ axes)
            count -= len(found)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(rows: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over blocks of vectors: each task adds up its own, Spark adds the tasks' sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = measure(_matrix(batch, size))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

    parts = rows.select("vector").mapInArrow(add, "part array<double>").select(F.posexplode("part"))
    sums = {r["pos"]: r["total"] for r in parts.groupBy("pos").agg(F.sum("col").alias("total")).collect()}
    return np.array([sums[k] for k in range(len(sums))])


@dataclass
class Axes:
    """Where the distinct vectors lie: ``n`` of them with the sums ``n * centre + rest`` by dimension."""

    n: int
    centre: np.ndarray  # the mean, rounded to whole numbers
    rest: np.ndarray
    values: np.ndarray  # variance on each axis, falling
    vectors: np.ndarray  # unit axes as columns
    variance: float  # of all dimensions together
    error: float | None = None  # largest entry of the whitened vectors' covariance less the identity

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of vectors on the axes, in units of the standard deviation; NaN without variance."""
        flat = self.values <= 1e-13 * self.variance
        scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1, self.values)))
        return ((x - self.centre) - self.rest / self.n) @ self.vectors / scale

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum over dimensions of ``(n * x - sum) ** 2``, exactly; null where a long can't hold it."""
        with np.errstate(over="ignore"):  # whole numbers wrap around, so a sum that fits comes out right
            off = (x - self.centre) * self.n - self.rest
            exact = (off * off).sum(axis=1)
        rough = (((x - self.centre) * float(self.n) - self.rest) ** 2).sum(axis=1)
        return pa.array(exact, mask=rough >= 2.0**63)


def fit_axes(vectors: DataFrame, count: int = COMPONENTS) -> Axes | None:
    """Main axes of the distinct vectors of the commonest length; None without any vector.

    Vectors are centred before they are multiplied, at whole numbers, so that sums are exact below 2**53
    and the same however rows are dealt to tasks.
    """
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    sizes = distinct.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return None
    size, n = common["size"], common["n"]
    fit = distinct.where(F.size("vector") == size)
    near = np.array(fit.first()["vector"], dtype=np.int64)
    sums = _total(fit, size, lambda x: (x - near).sum(axis=0).astype(float))
    centre = near + np.rint(sums / n).astype(np.int64)
    rest = sums.astype(np.int64) - n * (centre - near)

    def products(x: np.ndarray) -> np.ndarray:
        off = (x - centre).astype(float)
        return off.T @ off

    off = rest / n
    covariance = _total(fit, size, products).reshape(size, size) / n - np.outer(off, off)
    values, axes = main_axes(covariance, count)
    found = Axes(n, centre, rest, values, axes, float(np.trace(covariance)))

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = found.whiten(x)
        return white.T @ white

    error = np.abs(_total(fit, size, whitened_products).reshape(len(values), -1) / n - np.eye(len(values)))
    found.error = None if np.isnan(error).all() else float(np.nanmax(error))
    return found


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates on the main axes of all distinct vectors, one row per axis.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers without nulls. Added are ``component`` (from
    1, by falling variance), the number ``n`` of distinct vectors, ``deviation`` (squared distance from
    the mean times n squared, null beyond a long), ``whitened``, ``explained`` (share of all variance)
    and ``identity_error``. Repeated rows stay, and count once for the axes. An axis without variance has
    a null ``whitened``. Vectors of another length than the commonest, and empty ones, are left out.
    """
    schema = "vec_id {}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    schema = schema.format(vectors.schema["vec_id"].dataType.simpleString())
    result = ("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    axes = fit_axes(vectors, count)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = (axes.values / axes.variance if axes.variance else axes.values * 0).clip(0)
        for batch in batches:
            x = _matrix(batch, len(axes.centre))
            white = axes.whiten(x)
            offsets = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(np.full(len(x), axes.n)),
                    axes.deviations(x),
                    pa.ListArray.from_arrays(offsets, pa.array(white.ravel(), from_pandas=True)),
                    pa.ListArray.from_arrays(offsets, np.tile(shares, len(x))),
                    pa.array([axes.error] * len(x), pa.float64()),
                ],
                names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    if axes is None:
        rows = vectors.sparkSession.createDataFrame([], schema)
    else:
        same = vectors.where(F.size("vector") == len(axes.centre)).select("vec_id", "vector")
        rows = same.mapInArrow(project, schema)
    return rows.select(
        "*", F.posexplode(F.arrays_zip(F.col("whitened").alias("w"), F.col("explained").alias("e"))).alias("k", "own")
    ).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", F.col("own.w").alias("whitened"),
        F.col("own.e").alias("explained"), "identity_error",
    ).select(*result)
