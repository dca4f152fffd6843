"""Document quality by a factorisation machine over hashed words, structure statistics and metadata.

The model adds to a linear score the interactions of all pairs of features, each weighted by the product of
two short factor vectors. Written as half of (square of the sum - sum of the squares) for each factor, all
pairs together cost no more than the features themselves. The weights are fitted on a bounded sample of the
labelled documents; every whole text is then scored where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.rows import read_documents, text_bytes, unused_name, word_hashes

WORD_BUCKETS = 1024
FACTORS = 4
# At most about this many labelled documents are fitted on, chosen by a hash of their id.
TRAINING_ROWS = 10_000
ROUNDS = 300
PENALTY = 1e-5
SYMBOLS = b"#$%&*+<=>@\\^_`{|}~!"
MARKS = b".,;:?"


@dataclass
class QualityModel:
    """Weights of a fitted machine: intercept, one weight and one factor vector for each feature."""

    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray, squares: np.ndarray | None = None) -> np.ndarray:
        squares = x**2 if squares is None else squares
        pairs = ((x @ self.factors) ** 2 - squares @ self.factors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.intercept + x @ self.linear + pairs, -500, 500)))


def held_out(doc_id: str = "doc_id", folds: int = 3) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves remainder 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 1, F.lit(False))


def text_features(text: bytes, n_chars: float) -> np.ndarray:
    """Word shares by hash bucket, at length 1, then statistics of the structure, about 0 to 1 each."""
    found = np.zeros(WORD_BUCKETS + 9, np.float32)
    words = text.lower().split()
    n = max(len(words), 1)
    if words:
        block = b" ".join(words)
        blanks = np.flatnonzero(np.frombuffer(block, np.uint8) == 32)
        hashes = word_hashes(block, np.append(0, blanks + 1), np.append(blanks, len(block)))
        counts = np.bincount((hashes >> np.uint64(7)).astype(np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS)
        found[:WORD_BUCKETS] = counts / np.sqrt((counts.astype(float) ** 2).sum())
        found[-1] = (hashes[1:] == hashes[:-1]).sum() / n
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    length = max(len(text), 1)
    found[WORD_BUCKETS:-1] = (
        np.log1p(n) / 10,
        min(length / n / 20, 2),
        letters[65:91].sum() / length,
        min(5 * letters[list(SYMBOLS)].sum() / length, 2),
        letters[48:58].sum() / length,
        min(5 * letters[10] / n, 2),
        min(letters[list(MARKS)].sum() / n, 2),
        np.log1p(max(n_chars, 0)) / 12,
    )
    return found


def _inputs(docs: DataFrame) -> tuple[Column, Column]:
    """The text, and the declared length where the documents carry one (else, or if null, the text's own)."""
    own = F.coalesce(F.length("text"), F.lit(0))
    declared = F.coalesce(F.col("n_chars"), own) if "n_chars" in docs.columns else own
    return text_bytes(), declared.cast("double")


def fit_machine(x: np.ndarray, y: np.ndarray, seed: int) -> QualityModel:
    """Weights that minimise the log loss with a small penalty, by full-batch steps of Adam."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((x.shape[1] + 1, FACTORS + 1), np.float32)  # column 0: linear, last row: intercept
    squares = x**2
    weights[:-1, 1:] = rng.normal(0, 0.05, (x.shape[1], FACTORS))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, ROUNDS + 1):
        model = QualityModel(weights[-1, 0], weights[:-1, 0], weights[:-1, 1:])
        off = ((model.scores(x, squares) - y) / len(y)).astype(np.float32)
        slope = PENALTY * weights
        slope[-1, 0] = off.sum()
        slope[:-1, 0] += x.T @ off
        slope[:-1, 1:] += x.T @ (off[:, None] * (x @ model.factors)) - (squares.T @ off)[:, None] * model.factors
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(weights[-1, 0], weights[:-1, 0], weights[:-1, 1:])


def fit_quality(docs: DataFrame, labels: DataFrame, seed: int = 11) -> QualityModel | None:
    """Fit on the documents that are labelled and not held out; None if these don't show both labels.

    Of a document labelled more than once, each label counts as a row of its own. Null labels and ids are
    left out. The driver gets the features of the bounded sample, not its texts.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label")).na.drop()
    known = known.where(~held_out("id"))
    share = int(min(1.0, TRAINING_ROWS / max(known.count(), 1)) * 1_000_000)
    known = known.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000)) < share)

    @F.pandas_udf("binary")
    def features(texts: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, n).tobytes() for t, n in zip(texts, n_chars, strict=True)])

    text, n_chars = _inputs(docs)
    sample = docs.select(F.col("doc_id").alias("id"), text.alias("t"), n_chars.alias("n")).join(known, "id")
    rows = sample.select("id", "label", features("t", "n").alias("x")).toPandas().sort_values(["id", "label", "x"])
    if rows["label"].nunique() < 2:
        return None
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1)
    return fit_machine(x, rows["label"].to_numpy(np.float32), seed)


def quality_scores(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``, 0 to 1 and higher for better texts; 0.5 for all if there is no model.

    A null text is scored as an empty one. Repeated rows get equal scores. If ``docs`` has a column
    ``score``, the new one gets underscores in front.
    """
    name = unused_name(docs, "score")
    if model is None:
        return docs.withColumn(name, F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: pd.Series, n_chars: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), 512):
            rows = zip(texts[at : at + 512], n_chars[at : at + 512], strict=True)
            found.append(model.scores(np.stack([text_features(t, n) for t, n in rows]).astype(float)))
        return pd.Series(np.concatenate(found) if found else [], dtype=float)

    return docs.withColumn(name, score(*_inputs(docs)))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` scores 0.5 or more."""
    scored = quality_scores(docs, fit_quality(docs, labels))
    return scored.where(F.col(scored.columns[-1]) >= 0.5).select(*docs.columns)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, learned from the labels that are not held out."""
    docs = read_documents(spark, folder).select("doc_id", "text", "n_chars")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
