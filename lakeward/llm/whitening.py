"""Whitening of embeddings by the leading components of their covariance.

The components are found by contour integration (FEAST).  For an interval of
eigenvalues, the integral of ``(z - V)^-1`` along a circle through its ends projects any
vector onto the eigenvectors inside.  A quadrature with a few complex shifts ``z``
stands for the integral, so each shift costs one solve, and a Rayleigh-Ritz step takes
the eigenvectors from the projected space.  Inertia, the number of negative pivots of
``V - bound``, says how many eigenvalues lie beyond a bound, so none can be missed.

Spark reads the vectors and adds up their covariance, and every interval is a task
of its own.  Only the covariance, which has a row and a column per dimension, is ever
in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps of the projected coordinates, which are whole numbers.
SCALE, OFFSET = 64, 1_000_000
LIMIT = float(2 ** 40)


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: ``n`` vectors with sums ``sums`` and their leading components."""

    n: int
    sums: list[int]
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # one unit eigenvector per column
    trace: float


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``x``, their vector in whole steps; without those that have none.

    Vectors that are null, empty, or hold nulls or entries that are not finite go; entries of
    ``LIMIT`` and more count as such, since their squares fit no column.  So do vectors of
    another length than most have (of equally common lengths, the greatest stays).
    """
    whole = F.transform(F.col(vector).cast("array<double>"),
                        lambda c: F.when(F.abs(c) < LIMIT, F.floor(c * SCALE).cast("long") + OFFSET))
    kept = rows.withColumn("x", whole).where((F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull()))
    lengths = kept.groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return kept if usual is None else kept.where(F.size("x") == usual["length"])


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A list column as a matrix with a row per vector."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean; the whole steps of the mean are taken off exactly."""
    return (x - sums // n) - (sums % n) / n


def _products(rows: DataFrame, column: str, size: int, centred) -> np.ndarray:
    """The sum of ``v v'`` over all vectors ``v = centred(column)``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                vectors = centred(_matrix(batch, column))
                total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.select(column).mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(cells)]).reshape(size, size)


def beyond(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``bound``.

    Elimination keeps the signs of the eigenvalues (Sylvester's law of inertia).  The
    bound moves by a rounding error where a pivot is too small to tell its sign.
    """
    size, scale = len(matrix), float(np.abs(matrix).max()) + abs(bound)
    for attempt in range(60):
        rest, positive = matrix - (bound + scale * 1e-15 * (2 ** attempt - 1)) * np.eye(size), 0
        for i in range(size):
            pivot = rest[i, i]
            if abs(pivot) <= 1e-11 * scale:
                break
            positive += pivot > 0
            rest[i + 1:, i + 1:] -= np.outer(rest[i + 1:, i], rest[i, i + 1:] / pivot)
        else:
            return int(positive)
    raise ArithmeticError(f"no bound near {bound} separates the eigenvalues")


def intervals(matrix: np.ndarray, components: int, most: int = 8) -> list[tuple[float, float, int]]:
    """Intervals ``(low, high, eigenvalues inside)`` with the ``components`` greatest eigenvalues.

    An interval is halved until it holds at most ``most`` eigenvalues, or is so narrow that
    they are equal for all purposes.
    """
    top = float(np.abs(matrix).sum(axis=0).max()) * 1.01
    found, open_ones = [], [(-top * 1e-3, top, beyond(matrix, -top * 1e-3), 0)]
    while open_ones and sum(inside for _, _, inside in found) < components:
        low, high, above_low, above_high = open_ones.pop()
        inside = above_low - above_high
        if inside <= most or high - low < 1e-9 * top:
            found += [(low, high, inside)] * (inside > 0)
            continue
        middle = (low + high) / 2
        above = beyond(matrix, middle)
        open_ones += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def eigenpairs(matrix: np.ndarray, low: float, high: float, inside: int, shifts: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high`` and their unit eigenvectors."""
    size, scale = len(matrix), np.abs(matrix).max()
    space = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(shifts)
    centre, radius = (low + high) / 2, (high - low) / 2
    best = (np.inf, np.zeros(0), space[:, :0])
    for _ in range(60):
        projected = np.zeros_like(space)
        for node, weight in zip(nodes, weights):
            # Half a circle is enough: the other half adds the complex conjugate.
            turn = np.exp(1j * np.pi * (node + 1) / 2)
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, space)
            projected += weight / 2 * (radius * turn * solved).real
        basis, sizes, _ = np.linalg.svd(projected, full_matrices=False)
        basis = basis[:, sizes > 1e-14 * sizes[0]]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turned
        # A mixture of eigenvectors from both sides may seem to lie inside, but leaves a residual.
        residuals = np.abs(matrix @ space - space * values).max(axis=0)
        residuals[np.abs(values - centre) > radius + 1e-12 * scale] = np.inf
        chosen = np.argsort(residuals, kind="stable")[:inside]
        error = residuals[chosen].max() if len(chosen) == inside else np.inf
        if error < best[0]:
            best = error, values[chosen], space[:, chosen]
        elif best[0] <= 1e-13 * scale * size:  # rounding is all that is left
            return best[1:]
    raise ArithmeticError(f"the eigenvalues between {low} and {high} did not settle")


def leading_components(spark, matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their eigenvectors; eigenvalues of zero are left out."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values, vectors = eigenpairs(matrix, row["low"], row["high"], row["inside"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values), pa.array([*vectors.T], pa.list_(pa.float64()))], ["value", "vector"])

    if not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    pieces = intervals(matrix, components)
    parts = spark.createDataFrame(pieces, "low double, high double, inside long").repartition(len(pieces), "low")
    pairs = sorted(((row.value, row.vector) for row in parts.mapInArrow(solve, "value double, vector array<double>").collect()),
                   reverse=True)
    pairs = [pair for pair in pairs[:components] if pair[0] > len(matrix) * np.finfo(float).eps * pairs[0][0]]
    return np.array([value for value, _ in pairs]), np.array([vector for _, vector in pairs]).T


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from all rows of ``usable``; None if there are none."""
    sums = [*vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()]
    if not sums:
        return None
    n, totals = sums[0][2], np.array([total for _, total, _ in sums])
    covariance = _products(vectors, "x", len(sums), lambda x: _centred(x, n, totals)) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_components(vectors.sparkSession, covariance, components)
    return Whitening(n, totals.tolist(), values, directions, float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``deviation`` and ``whitened``, one number for each component, to rows of ``usable``.

    ``deviation`` is the exact sum of ``(n * x - sums) ** 2`` over all dimensions.
    """
    n, sums = model.n, np.array(model.sums)
    scaled = model.vectors / np.sqrt(model.values)

    def squares(x: np.ndarray) -> np.ndarray:
        most = max(n * int(x.max()) - int(sums.min()), int(sums.max()) - n * int(x.min()))
        if most ** 2 * len(sums) >= 2 ** 63:
            x = x.astype(object)
        return ((x * n - sums) ** 2).sum(axis=1)

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def project(column: pa.Array) -> pa.Array:
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return pa.StructArray.from_arrays(
            [pa.array([*map(int, squares(x))], pa.decimal128(38, 0)), pa.array([*(_centred(x, n, sums) @ scaled)], pa.list_(pa.float64()))],
            ["deviation", "whitened"])

    return vectors.withColumn("_found", project("x")).select("*", "_found.*").drop("_found")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity."""
    count, *means = whitened.agg(F.count("*"), *[F.avg(F.get("whitened", i)) for i in range(components)]).first()
    covariance = _products(whitened, "whitened", components, lambda w: w - np.array(means)) / count
    return float(np.abs(covariance - np.eye(components)).max())
