"""Exact quantiles and row numbers of large, skewed and odd groups, against numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.operators import quantiles as q
from fieldbook.operators.ranking import global_row_number, neighbour_correlation

PROBS = [0.0, 0.25, 1 / 3, 0.5, 2 / 3, 0.75, 1.0]


@pytest.mark.parametrize("broadcast", [True, False])
def test_exact_quantiles(spark, monkeypatch, broadcast):
    """Made-up groups: many distinct values, a value with half of the rows, two rows, one row, nothing but nulls."""
    if not broadcast:
        monkeypatch.setattr(q, "BROADCAST_GROUPS", 0)
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(size=60_000), "tied": np.where(rng.random(40_000) < 0.5, 7.0, rng.normal(7, 1, 40_000)),
        "two": np.array([1.0, 4.0]), "one": np.array([3.5]), None: np.arange(9.0), "void": np.array([np.nan]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("two", None), ("void", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    found = {r["g"]: r for r in q.exact_quantiles(df, ["g"], "v", PROBS, [F.count("*").alias("rows")]).collect()}
    assert set(found) == set(groups) and found["two"]["rows"] == 3 and found["void"]["quantiles"] is None
    for g, values in groups.items():
        if g != "void":
            assert found[g]["quantiles"] == pytest.approx(np.quantile(values, PROBS).tolist(), rel=1e-12)


def test_quantiles_without_keys_or_rows(spark):
    df = spark.createDataFrame([], "v double")
    assert [tuple(r) for r in q.exact_quantiles(df, [], "v", [0.5], [F.count("*").alias("n")]).collect()] == [(0, None)]


def test_row_numbers_and_neighbours(spark):
    rng = np.random.default_rng(2)
    keys, values = rng.permutation(5000), rng.normal(size=5000).cumsum()
    df = spark.createDataFrame(list(zip(keys.tolist(), values.tolist(), strict=True)), "k long, v double").repartition(5)
    ranked = global_row_number(df, ["k"], partitions=6).withColumn("block", F.floor((F.col("i") - 1) / 700))
    assert all(r["i"] == r["k"] + 1 for r in ranked.collect())
    ordered = values[np.argsort(keys)]
    same = np.arange(4999) // 700 == np.arange(1, 5000) // 700
    expected = np.corrcoef(ordered[:-1][same], ordered[1:][same])[0, 1]
    assert neighbour_correlation(ranked, "block", "v") == pytest.approx(expected)
    assert neighbour_correlation(ranked.where("i = 1"), "block", "v") is None
