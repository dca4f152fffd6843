"""Language of documents that may mix several, by expectation-maximisation over n-gram likelihoods.

Each language has a distribution of hashed character n-grams, counted over all training documents. A text is
taken as a mixture: expectation-maximisation estimates the share of each language that makes its n-grams
likeliest. Which languages it holds is chosen by penalised likelihood: starting from the likeliest single one,
the next is added only if the likelihood gains more than the added share costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.rows import read_documents

BUCKETS = 1 << 12
ROUNDS = 12
# Neighbouring n-grams overlap, so the gain of one more language counts only in part.
GAIN_PART = 0.2
MOST_LANGUAGES = 2_000
LETTER = regex.compile(r"\p{L}")


def held_out(folds: int = 3) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves remainder 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1, F.lit(False))


def gram_counts(text: str) -> np.ndarray:
    """Counts of a text's character pairs and triples in lower case, by hash bucket."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
    triples = pairs[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    grams = np.concatenate([pairs, triples]) * np.uint64(0xFF51AFD7ED558CCD)
    return np.bincount((grams >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """Languages, their shares of the training documents, and n-gram probabilities (bucket, language)."""

    names: list[str]
    priors: np.ndarray
    grams: np.ndarray

    def _mixture(self, counts: np.ndarray, grams: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
        shares = np.full(grams.shape[1], 1 / grams.shape[1])
        for _ in range(rounds):
            shares = shares * (grams.T @ (counts / (grams @ shares))) / counts.sum()
        return shares, float(counts @ np.log(grams @ shares))

    def languages(self, text: str | None) -> dict[str, float]:
        """Languages of a text with their shares, the largest first; none for a text without letters."""
        if not text or not self.names or not LETTER.search(text):
            return {}
        counts = gram_counts(text)
        seen = np.flatnonzero(counts)
        counts, grams = counts[seen].astype(float), self.grams[seen]
        single = counts @ np.log(grams) + np.log(self.priors)
        chosen = [int(np.argmax(single))]
        shares, best = np.ones(1), float(single[chosen[0]])
        if len(self.names) > 1:
            order = np.argsort(-self._mixture(counts, grams, 2)[0], kind="stable").tolist()
            for language in (i for i in order if i != chosen[0]):
                tried = [*chosen, language]
                mixed, likelihood = self._mixture(counts, grams[:, tried])
                if GAIN_PART * (likelihood - best) <= 0.5 * np.log(counts.sum()) + np.log(len(self.names)):
                    break
                chosen, shares, best = tried, mixed, likelihood
        ranked = sorted(zip(shares.tolist(), chosen, strict=True), key=lambda x: (-x[0], x[1]))
        return {self.names[i]: min(s, 1.0) for s, i in ranked}


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of all documents that have a language and are not held out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                sums = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                sums[:-1] += gram_counts(text.as_py())
                sums[-1] += 1  # the last place counts documents
        for name, sums in totals.items():
            seen = np.flatnonzero(sums)
            columns = [pa.array([name] * len(seen)), pa.array(seen), pa.array(sums[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counted = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    packed = counted.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("grams")).orderBy("lang")
    rows = packed.limit(MOST_LANGUAGES + 1).collect()
    if len(rows) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages: is this the language column?")
    sums = np.zeros((BUCKETS + 1, len(rows)))
    for i, row in enumerate(rows):
        for bucket, n in row["grams"]:
            sums[bucket, i] = n
    grams = sums[:-1] + 0.5
    return LanguageModel([r["lang"] for r in rows], sums[-1] / max(sums[-1].sum(), 1), grams / grams.sum(axis=0))


def document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred, score (its share of the text) and languages (all, with shares).

    A text that is null or has no letter gets ``und`` and score 0. Repeated rows get equal results.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages array<struct<lang:string,share:double>>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [known.value.languages(t) or {"und": 0.0} for t in texts]
        return pd.DataFrame(
            {
                "lang_pred": [next(iter(r)) for r in rows],
                "score": [next(iter(r.values())) for r in rows],
                "languages": [[{"lang": k, "share": v} for k, v in r.items() if v] for r in rows],
            }
        )

    found = docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language mixture of every document, learned from those that are not held out."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    return document_languages(docs, fit_languages(docs))
