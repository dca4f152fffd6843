"""Whitening of embeddings onto their leading principal components, found by contour integration (FEAST).

Vectors are whole numbers on a fixed grid, so copies collapse and sums are exact in any order. Spark finds the
distinct vectors, their means and their covariance; only the covariance, whose size the dimension bounds,
reaches the driver. There, counts of eigenvalues on either side of a border (from the inertia of the shifted
covariance) cut the spectrum into intervals. For each, an integral of complex shifted solves around the
interval projects random vectors onto its eigenvectors (Polizzi: Density-matrix-based algorithm for solving
eigenvalue problems, 2009), a small projected problem separates them, and the count tells that none is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fieldbook.llm.rows import matrix_of, unused_name, whole_vectors
from fieldbook.session import scratch_path

COMPONENTS = 16
# Eigenvalues sought in one interval, and how many more it may hold where they lie close together.
SLICE, SLACK = 8, 3
NODES = 8
ROUNDS = 200


def eigenvalues_above(matrix: np.ndarray, border: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``border``, by the inertia of its halves.

    The positive eigenvalues of a matrix are as many as those of its first block and of what elimination of
    that block leaves of the rest.
    """

    def positive(a: np.ndarray) -> int:
        half = len(a) // 2
        if not half:
            return int(a[0, 0] > 0)
        first, cross = a[:half, :half], a[:half, half:]
        return positive(first) + positive(a[half:, half:] - cross.T @ np.linalg.solve(first, cross))

    shift = border
    while True:
        try:
            return positive(matrix - shift * np.eye(len(matrix)))
        except np.linalg.LinAlgError:  # the border meets an eigenvalue of a block
            shift = np.nextafter(shift, np.inf) + 1e-15 * np.abs(matrix).max()


def _border(matrix: np.ndarray, low: float, high: float, wanted: int) -> tuple[float, int]:
    """A border between ``low`` and ``high`` with ``wanted`` eigenvalues above it, or a few more, and their count.

    Where more eigenvalues agree to a millionth of the range, the border lies below them all.
    """
    nearest = 1e-6 * (high - low)
    found = eigenvalues_above(matrix, low)
    while high - low > nearest and not wanted <= found <= wanted + SLACK:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= wanted:
            low, found = middle, above
        else:
            high = middle
    return low, found


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The eigenvectors, as columns, of the ``count`` eigenvalues between two borders."""
    dim = len(matrix)
    width = min(dim, count + max(count // 2, 8))
    basis = np.random.default_rng(width).standard_normal((dim, width))
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(0.5j * np.pi * (1 - points))  # the upper half circle; the lower one mirrors it
    exact = 4 * dim * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    for _ in range(ROUNDS):
        solved = [np.linalg.solve((centre + t) * np.eye(dim) - matrix, basis) for t in turns]
        projected = sum(w / 2 * (t * s).real for w, t, s in zip(weights, turns, solved, strict=True))
        q, _ = np.linalg.qr(projected)
        values, rotation = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ rotation
        off = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        inside = (values > low) & (values <= high) & (off <= exact)
        if inside.sum() == count:
            return basis[:, inside]
    raise RuntimeError(f"found {inside.sum()} of {count} eigenvectors between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance matrix, falling, and their eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out, so there can be fewer than ``wanted``.
    """
    top = np.abs(matrix).sum(axis=1).max(initial=0.0) * 1.001
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    least = 1e-12 * top
    wanted = min(wanted, eigenvalues_above(matrix, least))
    found, above, high = [], 0, top
    while above < wanted:
        low, count = _border(matrix, least, high, min(above + SLICE, wanted))
        found.append(eigenvectors_between(matrix, low, high, count - above))
        above, high = count, low
    q, _ = np.linalg.qr(np.hstack(found))
    values, rotation = np.linalg.eigh(q.T @ matrix @ q)
    return values[::-1][:wanted], (q @ rotation)[:, ::-1][:, :wanted]


def _covariance(vectors: DataFrame, column: str, n: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, divisor ``n``, of what ``of`` makes of the vectors: values near their mean.

    Each task sums the products of its rows; the sums of one matrix row (or of the values, row -1) then meet.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                y = of(matrix_of(batch[column]))
                total = total + np.vstack([y.sum(axis=0), y.T @ y])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total) - 1)), pa.array(list(total))], ["at", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, sums in zip(batch["at"].to_pylist(), matrix_of(batch["sums"]) if batch.num_rows else (), strict=True):
                totals[at] = totals.get(at, 0) + sums
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.list_(pa.float64()))], ["at", "sums"]
        )

    schema = "at long, sums array<double>"
    summed = vectors.select(column).mapInArrow(products, schema).repartition("at").mapInArrow(add, schema)
    rows = np.array([r.sums for r in sorted(summed.collect())]) / n
    return rows[1:] - np.outer(rows[0], rows[0])


@dataclass
class Whitening:
    """What whitening needs to know: the count and sums of the distinct vectors, and their components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean, on each component, at variance one."""
        return (self.n * x - self.sums) / self.n @ (self.directions / np.sqrt(self.values))


def fit_whitening(rows: DataFrame, column: str, components: int = COMPONENTS) -> tuple[Whitening, float]:
    """Fit on each distinct vector (array of long) once; also the greatest error of the whitened covariance.

    That error is measured on the whitened vectors: the largest absolute entry of their covariance less the
    identity. Repeated vectors count once. Without rows, or with one distinct vector only, there are no components.
    """
    spark = rows.sparkSession
    kept = scratch_path(spark, f"distinct-vectors-{uuid4().hex}")
    rows.select(column).distinct().write.parquet(kept)
    vectors = spark.read.parquet(kept)
    sums = vectors.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    found = sorted(sums.collect())
    if len({r.n for r in found}) > 1:
        raise ValueError("vectors differ in length")
    if not found:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0), 0.0
    n, total = found[0].n, np.array([r.sum for r in found])
    near = np.rint(total / n).astype(np.int64)  # whole numbers, so that products of the centred rows are exact
    covariance = _covariance(vectors, column, n, lambda x: (x - near).astype(float))
    values, directions = leading_eigenpairs(covariance, components)
    fit = Whitening(n, total, values, directions, float(np.trace(covariance)))
    if not len(values):
        return fit, 0.0
    return fit, float(np.abs(_covariance(vectors, column, n, fit.apply) - np.eye(len(values))).max())


def whiten(rows: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """``rows`` with ``whitened`` (array of double, a value for each component), or, where taken, ``_whitened``."""
    name = unused_name(rows, "whitened")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(fit.apply(matrix_of(batch[column]))) if batch.num_rows else []
            new = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, new], [*batch.schema.names, name])

    return rows.mapInArrow(apply, StructType([*rows.schema, StructField(name, ArrayType(DoubleType()))]))


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each embedding on each leading component, with the share of variance that the component explains.

    Rows whose vector is null or holds null or non-finite entries are left out; repeated rows and null ids stay.
    ``deviation`` is the squared distance from the mean times the square of ``n``, exact, or null where that
    exceeds a long. An empty table gives no rows, nor do vectors that are all equal, which have no components.
    """
    usable, x = whole_vectors("embedding", 64, 1_000_000)
    rows = embeddings.where(usable).select("vec_id", x.alias("x"))
    fit, error = fit_whitening(rows, "x", components)
    n = F.lit(fit.n).cast("long")
    gaps = F.zip_with("x", F.lit([int(s) for s in fit.sums]).cast("array<long>"), lambda x, s: n * x - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    share = F.lit([float(v / fit.trace) for v in fit.values]).cast("array<double>")
    on_components = whiten(rows.withColumn("deviation", deviation), "x", fit).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    )
    return on_components.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding of a folder on its 16 leading components."""
    return whitened_embeddings(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
