"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Vectors hold whole numbers (``fixed_point`` makes them), so their sums are exact and
every run centres them alike, whatever their offset and however they are dealt to tasks.

1. One pass gives the number of vectors and the sum of every dimension, a second one
   the covariance of the centred vectors.  Each task adds up its own share; only
   matrices of the vectors' width squared move.
2. Components are found by spectral divide and conquer.  The polar factor of the
   covariance less a shift has the eigenvalues 1 and -1, so half of it plus one is the
   projector onto the subspace above the shift.  That splits the space in two, and each
   half is split again until its eigenvalues are equal.  Polar factors come from the
   dynamically weighted Halley iteration (QDWH), which needs only QR factorisations.
3. The fixed-size components are sent to all tasks, which project every vector.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPS = np.finfo(float).eps
SHIFTS = (0.0, 0.07, -0.07, 0.19, -0.19, 0.37, -0.37)  # in standard deviations of the eigenvalues from their mean
LARGEST = float(1 << 63)


def polar_factor(matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """The orthogonal polar factor of a symmetric matrix, and how far its eigenvalues at least are from 0.

    The distance is relative to the largest eigenvalue; at 0 there is no such factor.
    """
    x = matrix / np.linalg.norm(matrix)
    try:
        low = nearest = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:
        return x, 0.0
    if not low > 4 * EPS:
        return x, 0.0
    unit = np.eye(len(x))
    while low < 1 - 4 * EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, unit)))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[: len(x)] @ q[len(x) :].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return x, nearest


def split_space(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces with the larger and with the smaller eigenvalues; None if all are equal."""
    n = len(matrix)
    mean = np.trace(matrix) / n
    spread = np.linalg.norm(matrix - mean * np.eye(n)) / np.sqrt(n)
    best = None
    for step in SHIFTS:
        factor, distance = polar_factor(matrix - (mean + step * spread) * np.eye(n))
        above = round((n + np.trace(factor)) / 2)
        if 0 < above < n and distance > 0 and (best is None or distance > 10 * best[0]):
            best = (distance, above, factor)
            if distance > 1e-4:
                break
    if best is None:
        return None
    _, above, factor = best
    projector = (factor + np.eye(n)) / 2
    basis = np.random.default_rng(n).normal(size=(n, above))
    for _ in range(3):
        basis, _ = np.linalg.qr(projector @ basis)
    whole, _ = np.linalg.qr(basis, mode="complete")
    return whole[:, :above], whole[:, above:]


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""
    enough = 8 * EPS * np.linalg.norm(covariance)
    done, open_spaces = [], [np.eye(len(covariance))]
    while open_spaces:
        basis = open_spaces.pop()
        inner = basis.T @ covariance @ basis
        inner = (inner + inner.T) / 2
        value = np.trace(inner) / len(inner)
        flat = np.linalg.norm(inner - value * np.eye(len(inner))) <= enough
        halves = None if flat else split_space(inner)
        if halves is None:
            done += zip(np.diag(inner), basis.T, strict=True)
        else:
            open_spaces += [basis @ half for half in halves]
    done.sort(key=lambda pair: -pair[0])
    return np.array([value for value, _ in done]), np.column_stack([vector for _, vector in done])


@dataclass(frozen=True)
class Whitening:
    """How many vectors were fitted, their exact sums, and the components with their variances and shares."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """Distance from the mean, times ``n``; exact."""
        return vectors * self.n - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components; 0 for components in which the fitted vectors do not differ."""
        scale = np.zeros(len(self.variances))
        varied = self.variances > len(self.sums) * EPS * self.variances.max(initial=0)
        scale[varied] = 1 / np.sqrt(self.variances[varied])
        return self.offsets(vectors) / self.n @ (self.directions * scale)


def fixed_point(table: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``table`` with vectors in whole steps of ``1 / scale``; rows whose vector is NULL, empty or holds NULL, NaN or infinity are left out."""
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & (F.size(vector_col) > 0)
    return table.where(usable).withColumn(vector_col, F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: DataFrame, rows: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all vectors of ``row.T @ row``, for the rows that ``rows`` makes of them."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                made = rows(_matrix(batch.column(0)))
                total += made.T @ made
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(list(total))], names=["at", "sums"])

    parts = vectors.mapInArrow(share, "at long, sums array<double>")
    added = parts.groupBy("at").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect()
    out = np.zeros((width, width))
    for row in added:
        out[row["at"]] = row["sums"]
    return out


def fit_whitening(vectors: DataFrame, n_components: int) -> Whitening | None:
    """The strongest components of ``vectors``, a single column of equally long arrays of whole numbers; None without rows.

    Entries times the number of vectors must stay below 2**63.
    """
    (column,) = vectors.columns
    width = vectors.agg(F.max(F.size(column))).first()[0]
    if width is None:
        return None
    n, *sums = vectors.agg(F.count("*"), *[F.sum(F.col(column)[i]) for i in range(width)]).first()
    start = Whitening(n, np.array(sums, np.int64), np.eye(width), np.ones(width), np.ones(width))
    covariance = _products(vectors, start.project, width) / n
    variances, directions = components(covariance)
    shares = variances / (np.trace(covariance) or 1.0)
    return Whitening(n, start.sums, directions[:, :n_components], variances[:n_components], shares[:n_components])


def whiten(table: DataFrame, id_col: str, vector_col: str, n_components: int = 32) -> DataFrame:
    """One row per vector and component: id, component (from 1), n, deviation, whitened, explained, identity_error.

    ``deviation`` is the squared distance from the mean times ``n`` squared, exact, or
    NULL from 2**63 on; ``explained`` is the component's share of the variance;
    ``identity_error`` says how far the covariance of all whitened vectors is from the
    identity, at worst.  Vectors must be whole numbers without NULL, as ``fixed_point``
    makes them; those shorter than the longest are left out.  Rows that repeat an
    identifier are each returned.  Other columns are ignored.
    """
    vectors = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    vectors = vectors.where(F.size("vector") == (width or 0))
    model = fit_whitening(vectors.select("vector"), n_components)
    count = len(model.variances) if model else 0
    error = float(np.abs(_products(vectors.select("vector"), model.project, count) / model.n - np.eye(count)).max()) if model else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            offsets = model.offsets(x)
            far = (offsets.astype(float) ** 2).sum(1) >= LARGEST / 2
            squares = (np.where(far[:, None], 0, offsets) ** 2).sum(1)
            whitened = model.project(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * count, pa.int32()), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(squares, mask=far), lists], names=["id", "deviation", "row"])

    kind = vectors.schema["id"].dataType.simpleString()
    rows = vectors.mapInArrow(project, f"id {kind}, deviation long, row array<double>")
    shares = F.array(*[F.lit(float(s)) for s in model.shares]) if model else F.lit(None).cast("array<double>")
    return rows.select("id", "deviation", F.posexplode("row").alias("at", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
