"""Unpenalised logistic regression by Newton's method (iteratively reweighted least squares), with the
gradient and Hessian of every model computed in one aggregation job per iteration.

The rows are packed once into blocks of numbers, which stay cached. In each iteration a task multiplies its blocks
as matrices, and Spark adds up the tasks' p x p sums. For cross-fitting, one model for each fold is fitted at once:
a block is read once for all models, and each leaves out the rows of its own fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 50
TOLERANCE = 1e-10


def sigmoid(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for each batch: its rows without a missing value, as the bytes of a matrix."""
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        rows = rows[~np.isnan(rows).any(axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["block"])


def _newton_sums(rows: np.ndarray, coef: np.ndarray) -> np.ndarray:
    """Each model's Hessian and, as a last column, gradient over ``rows`` of fold, outcome, 1 and features."""
    fold, y, x = rows[:, 0], rows[:, 1], rows[:, 2:]
    with np.errstate(over="ignore"):
        p = 1 / (1 + np.exp(-x @ coef.T))
    learns = fold[:, None] != np.arange(len(coef))
    weight, off = p * (1 - p) * learns, (y[:, None] - p) * learns
    return np.stack([x.T @ np.column_stack([x * w[:, None], r]) for w, r in zip(weight.T, off.T, strict=True)])


def fit_logistic(
    df: DataFrame,
    y: Column,
    features: Mapping[str, Column],
    fold: Column | None = None,
    folds: int = 1,
    max_iter: int = MAX_ITERATIONS,
    tol: float = TOLERANCE,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Coefficients (intercept first, then ``features`` in order) of P(y = 1 | x), a row for each model.

    Rows with a missing value are left out. Without ``fold`` there is one model of all rows; with it, model i of
    ``folds`` learns from the rows of all folds but i. ``start`` holds coefficients to begin with: near ones, such as
    those of all rows for models of most rows, save half of the steps.
    """
    own = F.lit(-1) if fold is None else fold
    columns = [own, y, F.lit(1), *features.values()]
    data = df.select(*[c.cast("double").alias(f"_z{i}") for i, c in enumerate(columns)]).mapInArrow(_pack, "block binary")
    data = data.persist()
    p = len(features) + 1
    coef = np.tile(np.zeros(p) if start is None else start, (folds, 1))
    for _ in range(max_iter):

        def add_up(batches: Iterator[pa.RecordBatch], coef: np.ndarray = coef) -> Iterator[pa.RecordBatch]:
            total = np.zeros((folds, p, p + 1))
            for batch in batches:
                for block in batch["block"]:
                    total += _newton_sums(np.frombuffer(block.as_buffer()).reshape(-1, p + 2), coef)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["at", "sum"])

        sums = np.zeros(folds * p * (p + 1))
        for r in data.mapInArrow(add_up, "at int, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).collect():
            sums[r["at"]] = r["sum"]
        steps = []
        for found in sums.reshape(folds, p, p + 1):
            hessian, gradient = found[:, :-1], found[:, -1]
            try:
                steps.append(np.linalg.solve(hessian, gradient))
            except np.linalg.LinAlgError:
                steps.append(np.linalg.lstsq(hessian, gradient, rcond=None)[0])
        coef = coef + np.array(steps)
        if max(np.abs(s).max() / (1.0 + np.abs(c).max()) for s, c in zip(steps, coef, strict=True)) < tol:
            break
    data.unpersist()
    return coef


def predict_logistic(beta: np.ndarray, features: Mapping[str, Column]) -> Column:
    """P(y = 1 | x) as a column expression."""
    eta = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], features.values(), strict=True):
        eta = eta + F.lit(float(b)) * c.cast("double")
    return sigmoid(eta)
