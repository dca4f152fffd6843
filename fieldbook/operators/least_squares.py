"""Ordinary least squares as aggregations.

A least-squares fit needs only the cross-products of its columns, and those are sums: Spark computes
them in one partially-aggregated pass, for one model or for one model per group at once. Only the small
p x p systems reach the driver, where they are solved; applying a fit is a column expression.

* ``simple_fit``: one predictor, entirely in SQL aggregates (``regr_*``), grouped or not.
* ``fit_linear``: several predictors by the normal equations, one fit per group from a single job.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def simple_fit(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """One-predictor least squares of ``y`` on ``x`` over complete pairs, per group of ``by``.

    Columns: ``by``, n, xbar, ybar, sxx, syy, sxy, xmin, xmax, slope, intercept, rss, sigma, slope_se,
    intercept_se, r_squared. Slope and intercept are NULL when n < 2 or x has no spread; sigma and the
    standard errors when n < 3; r_squared when y has no spread.
    """
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    both = yc.isNotNull() & xc.isNotNull() & ~F.isnan(yc) & ~F.isnan(xc)
    agg = df.where(both).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xc).alias("xbar"),
        F.avg(yc).alias("ybar"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.min(xc).alias("xmin"),
        F.max(xc).alias("xmax"),
    )
    n = F.col("n")
    ok = (n >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    fitted = agg.select(
        "*",
        slope.alias("slope"),
        F.when(ok, F.col("ybar") - slope * F.col("xbar")).alias("intercept"),
        F.when(ok, F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))).alias("rss"),
    )
    sigma = F.when(n >= 3, F.sqrt(F.col("rss") / (n - 2)))
    return fitted.select(
        "*",
        sigma.alias("sigma"),
        (sigma / F.sqrt(F.col("sxx"))).alias("slope_se"),
        (sigma * F.sqrt(F.lit(1.0) / n + F.col("xbar") * F.col("xbar") / F.col("sxx"))).alias("intercept_se"),
        F.when(ok & (F.col("syy") > 0), F.lit(1.0) - F.col("rss") / F.col("syy")).alias("r_squared"),
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: coefficients by term name ('(Intercept)' first) and classical errors."""

    terms: tuple[str, ...]
    coef: tuple[float, ...] | None
    std_error: tuple[float, ...] | None
    n: int
    rss: float | None

    def coefficient(self, term: str) -> float | None:
        return None if self.coef is None else self.coef[self.terms.index(term)]

    def error(self, term: str) -> float | None:
        return None if self.std_error is None else self.std_error[self.terms.index(term)]

    def predict(self, features: Mapping[str, Column]) -> Column:
        """The fitted value as a column expression over ``features`` (term name -> column)."""
        if self.coef is None:
            return F.lit(None).cast("double")
        acc = F.lit(self.coef[0])
        for name, b in zip(self.terms[1:], self.coef[1:]):
            acc = acc + F.lit(b) * features[name]
        return acc


def _solve(terms: tuple[str, ...], xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, min_rows: int) -> LinearFit:
    p = len(terms)
    if n < max(min_rows, p):
        return LinearFit(terms, None, None, n, None)
    scale = np.sqrt(np.clip(np.diag(xtx), 1e-300, None))
    scaled = xtx / np.outer(scale, scale)
    if np.linalg.matrix_rank(scaled, tol=1e-10) < p:
        return LinearFit(terms, None, None, n, None)
    inv = np.linalg.inv(scaled) / np.outer(scale, scale)
    beta = inv @ xty
    rss = float(max(yty - 2.0 * beta @ xty + beta @ xtx @ beta, 0.0))
    se = None
    if n > p:
        s2 = rss / (n - p)
        se = tuple(float(v) for v in np.sqrt(np.clip(np.diag(inv) * s2, 0.0, None)))
    return LinearFit(terms, tuple(float(v) for v in beta), se, n, rss)


def _cross_products(batch: pa.RecordBatch, by: Sequence[str]) -> Iterator[tuple[tuple, np.ndarray]]:
    """Z'Z of an intercept and the batch's other columns for each group of ``by``, over rows without a missing value."""
    columns = [batch[c].to_numpy(zero_copy_only=False) for c in batch.schema.names[len(by) :]]
    z = np.column_stack([np.ones(batch.num_rows), *columns])
    whole = ~np.isnan(z).any(axis=1)
    group = np.zeros(batch.num_rows, np.int64)
    for c in by:
        coded = batch[c].dictionary_encode(null_encoding="encode")
        group = group * len(coded.dictionary) + coded.indices.to_numpy()
    for g in np.unique(group[whole]):
        rows = np.flatnonzero(whole & (group == g))
        yield tuple(batch[c][int(rows[0])].as_py() for c in by), z[rows].T @ z[rows]


def linear_sums(
    df: DataFrame, y: Column, features: Mapping[str, Column], by: Sequence[str] = ()
) -> dict[tuple, tuple[np.ndarray, np.ndarray, float, int]]:
    """Cross-product sums (X'X, X'y, y'y, n) of an intercept and ``features`` per group of ``by``, from
    one aggregation job. Rows with any missing value among y and the features are left out. Sums are
    additive, so fits on unions of groups (all folds but one, say) need no further pass.

    A task multiplies its rows as matrices; Spark adds up the tasks' products."""
    columns = [*features.values(), y]
    named = df.select(*by, *[c.cast("double").alias(f"_z{i}") for i, c in enumerate(columns)])
    size = len(columns) + 1
    schema = StructType([*named.schema.fields[: len(by)]]).add("_at", "integer").add("_sum", "double")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        types: list[pa.DataType] = []
        for batch in batches:
            types = batch.schema.types
            for key, products in _cross_products(batch, by):
                totals[key] = totals.get(key, 0) + products
        for key, products in totals.items():
            keys = [pa.array([k] * size**2, t) for k, t in zip(key, types, strict=False)]
            places = pa.array(np.arange(size**2, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*keys, places, pa.array(products.ravel())], [*by, "_at", "_sum"])

    found: dict[tuple, np.ndarray] = {}
    for r in named.mapInArrow(multiply, schema).groupBy(*by, "_at").agg(F.sum("_sum").alias("_sum")).collect():
        found.setdefault(tuple(r[k] for k in by), np.zeros(size**2))[r["_at"]] = r["_sum"]
    squares = {key: z.reshape(size, size) for key, z in found.items()}
    return {key: (z[:-1, :-1], z[:-1, -1], float(z[-1, -1]), round(z[0, 0])) for key, z in squares.items()}


def solve_sums(terms: Sequence[str], sums: tuple[np.ndarray, np.ndarray, float, int], min_rows: int = 0) -> LinearFit:
    """The least-squares fit from its cross-product sums (see ``linear_sums``)."""
    xtx, xty, yty, n = sums
    return _solve(("(Intercept)",) + tuple(terms), xtx, xty, yty, n, min_rows)


def fit_linear(
    df: DataFrame,
    y: Column,
    features: Mapping[str, Column],
    by: Sequence[str] = (),
    min_rows: int = 0,
) -> dict[tuple, LinearFit]:
    """Least squares of ``y`` on an intercept and ``features``, one fit per group of ``by``.

    The cross-products of all groups come from one aggregation job; each group's p x p system is solved
    on the driver (p is the number of terms, so this is small whatever the row count). A group with fewer
    than ``min_rows`` rows, or a singular system, gets a fit with no coefficients. Keys of the result are
    tuples of the ``by`` values.
    """
    return {k: solve_sums(tuple(features), v, min_rows) for k, v in linear_sums(df, y, features, by).items()}


def fit_one(df: DataFrame, y: Column, features: Mapping[str, Column], min_rows: int = 0) -> LinearFit:
    """``fit_linear`` without groups; an empty input gives a fit with n = 0 and no coefficients."""
    fits = fit_linear(df, y, features, (), min_rows)
    return fits.get((), LinearFit(("(Intercept)",) + tuple(features), None, None, 0, None))


def fits_frame(spark, fits: Mapping[tuple, LinearFit], by: Sequence[str], by_types: Sequence[str], term: str) -> DataFrame:
    """A small table of per-group fits: the ``by`` keys, n, the coefficient of ``term`` and its error."""
    schema = ", ".join([f"`{k}` {t}" for k, t in zip(by, by_types)] + ["n bigint", "effect double", "std_error double"])
    rows = [tuple(k) + (f.n, f.coefficient(term), f.error(term)) for k, f in fits.items()]
    return spark.createDataFrame(rows, schema)
