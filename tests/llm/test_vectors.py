"""Whitening and hard negatives against plain numpy, over small made-up vectors that include odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.llm import hard_negatives
from fieldbook.llm.hard_negatives import Searches, Tree, mine_hard_negatives, tile_order
from fieldbook.llm.whitening import eigenvalues_above, leading_eigenpairs, whitened_embeddings

VECTORS = "vec_id long, embedding array<float>, label int, x string, whitened string, deviation string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in clusters, with copies."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = (centres[rng.integers(0, 6, 700)] + 0.2 * rng.normal(size=(700, 8))).astype(np.float32)
    rows[600:] = rows[3]
    return rows


def table(spark, vectors):
    rows = [(i, [float(v) for v in x], i % 4, "a", "b", "c") for i, x in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [1.0] * 7 + [None], [nan] * 8, [0.5] * 7 + [-inf]]
    return spark.createDataFrame([*rows, rows[5], *((9000 + i, v, 1, "a", "b", "c") for i, v in enumerate(odd))], VECTORS)


def test_whitened_embeddings_match_a_dense_solver(spark, vectors):
    got = whitened_embeddings(table(spark, vectors), 5).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    kept = np.unique(x, axis=0)
    n, sums = len(kept), kept.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((kept - sums / n).T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert len(got) == 5 * (len(x) + 1) and set(got.n) == {n}
    once = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(once * np.sign((once * expected).sum(axis=0)), expected, atol=1e-9)
    first = got[got.component == 1].drop_duplicates("vec_id").sort_values("vec_id")
    assert first.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(sorted(set(got.explained), reverse=True), values[::-1][:5] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_whitening_without_components(spark, vectors):
    rows = table(spark, vectors)
    assert whitened_embeddings(rows.limit(0)).count() == 0
    assert whitened_embeddings(rows.where("vec_id = 5")).count() == 0  # one distinct vector, twice
    with pytest.raises(ValueError, match="length"):
        whitened_embeddings(rows.withColumn("embedding", F.slice("embedding", 1, F.col("vec_id").cast("int") % 3 + 1)))


@pytest.mark.parametrize(
    "values", [np.arange(1.0, 41), np.full(40, 3.0), np.repeat([7.0, 2.0], [3, 37]), np.repeat([5.0, 0.0], [4, 36])]
)
def test_eigenpairs_with_repeated_and_zero_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))
    matrix = turn * values @ turn.T
    assert eigenvalues_above(matrix, 4.5) == (values > 4.5).sum()
    found, vectors = leading_eigenpairs(matrix, 16)
    assert np.allclose(found, np.sort(values)[::-1][: min(16, (values > 0).sum())])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)


def brute_force(ids, labels, x, every):
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = np.lexsort([ids, -scores])
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:10], 1)]
    return sorted(tuple(map(int, f)) for f in found)


def test_tree_search_matches_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "CHILDREN", 3)
    x = np.floor(256 * vectors.astype(float)).astype(int)
    ids, labels = np.arange(len(x)), np.arange(len(x)) // 5 % 4
    tree = Tree(ids, labels, x)
    assert len(tree.boxes) > 3
    low, high = np.full(40, -200_000), np.linspace(-50_000, 600_000, 40).astype(int)
    best = np.full((40, 6, 2), -(2**60))
    tree.search(Searches(x[:40], ids[:40], labels[:40], low, high, False, 6), best, slice(0, 40))
    for i in range(40):
        scores = x @ x[i]
        fits = (labels != labels[i]) & (scores >= low[i]) & (scores <= high[i])
        expected = sorted(zip(-scores[fits], ids[fits], strict=True))[:6]
        assert [(-s, j) for s, j in best[i].tolist() if s > -(2**60)] == expected


def test_hard_negatives_match_all_pairs(spark, vectors, monkeypatch):
    # Small trees and blocks, so that searches cross several of them.
    for name, value in {"TREE_ROWS": 200, "BLOCK_ANCHORS": 20, "SEARCHES": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    x = np.floor(256 * vectors.astype(float)).astype(int)
    ids, labels = np.arange(len(x)), np.arange(len(x)) // 5 % 4
    rows = [(int(i), int(b), v.tolist()) for i, b, v in zip(ids, labels, x, strict=True)]
    odd = [(None, 1, [0] * 8), (9000, None, [0] * 8), (9100, 1, None), rows[10]]
    given = spark.createDataFrame([*rows, *odd], "id long, label long, x array<long>")
    got = mine_hard_negatives(given, every=10)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_force(ids, labels, x, 10)
    assert mine_hard_negatives(given.limit(0), every=10).count() == 0


def test_tiles_hold_every_row_once():
    x = np.random.default_rng(2).integers(0, 50, (1000, 3))
    order = tile_order(x, 10)
    assert sorted(order) == list(range(1000))
    spread = np.ptp(x[order].reshape(-1, 10, 3), axis=1).mean()
    assert spread < 0.6 * np.ptp(x.reshape(-1, 10, 3), axis=1).mean()
