"""Finding benchmark items in documents, word for word or slightly changed.

Each item is compared with the document windows of its own length. The SimHash of a window's five-word
shingles is looked up in a multi-index of the items' fingerprints: if two fingerprints differ in at most
``RADIUS`` bits, then in at least one of their eight bytes they differ in at most RADIUS // 8 bits, so looking
up every byte with all its neighbours within that distance misses none. Candidates are verified by the exact
weighted similarity of their shingles (the sum of the lesser counts over the sum of the greater ones).

Windows that cannot reach the similarity, because too few of their shingles occur in any item, are passed
over first; that needs one look-up a word and leaves the passages that share text with an item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.rows import read_documents, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
# Benchmarks are broadcast; beyond this size they must be searched in parts.
MOST_ITEM_BYTES = 200_000_000


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)


def _fingerprint(shingles: np.ndarray) -> np.ndarray:
    """The eight bytes of the SimHash of shingle hashes."""
    return np.packbits(2 * _bits(shingles).sum(axis=0, dtype=np.int64) > len(shingles), bitorder="little")


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def _shingles(words: list[bytes]) -> np.ndarray:
    runs = zip(*(words[k:] for k in range(SHINGLE_WORDS)), strict=False)
    return np.array([xxhash.xxh3_64_intdigest(b" ".join(r)) for r in runs], np.uint64)


def _rough(block: bytes) -> np.ndarray:
    """Quick hashes of the shingles of single-spaced words: equal shingles have equal ones."""
    blanks = np.flatnonzero(np.frombuffer(block, np.uint8) == 32)
    words = word_hashes(block, np.append(0, blanks + 1), np.append(blanks, len(block)))
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    found = words[:n].copy()
    for t in range(1, SHINGLE_WORDS):
        found = found * np.uint64(0xD6E8FEB86659FD93) + words[t : n + t]
    return found ^ (found >> np.uint64(31))


@dataclass
class ItemIndex:
    """Benchmark items with the multi-index of their fingerprints."""

    ids: list[int]
    counts: list[Counter]
    lengths: np.ndarray
    fingerprints: np.ndarray
    rough: np.ndarray
    owners: np.ndarray
    marks: np.ndarray
    bytes_at: list[dict[int, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> ItemIndex:
        words = [(i, _words(t)) for i, t in items]
        words = [(i, w) for i, w in words if len(w) >= SHINGLE_WORDS]
        shingles = [_shingles(w) for _, w in words]
        prints = np.array([_fingerprint(s) for s in shingles], np.uint8).reshape(-1, 8)
        quick = [np.unique(_rough(b" ".join(w))) for _, w in words]
        rough = np.concatenate([*quick, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(quick)), [len(q) for q in quick])
        order = np.argsort(rough, kind="stable")
        rough, owners = rough[order], owners[order]
        marks = np.zeros(1 << 22, bool)
        marks[(rough & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        near = [0] + [sum(1 << b for b in c) for n in range(1, RADIUS // 8 + 1) for c in combinations(range(8), n)]
        at: list[dict[int, list[int]]] = [{} for _ in range(8)]
        for row, eight in enumerate(prints.tolist()):
            for part, value in enumerate(eight):
                for flip in near:
                    at[part].setdefault(value ^ flip, []).append(row)
        frozen = [{v: np.array(r) for v, r in d.items()} for d in at]
        counts = [Counter(s.tolist()) for s in shingles]
        lengths = np.array([len(s) for s in shingles], int)
        return cls([i for i, _ in words], counts, lengths, prints, rough, owners, marks, frozen)

    def near(self, fingerprint: np.ndarray) -> np.ndarray:
        """Rows of all items whose fingerprints differ from this one in at most RADIUS bits."""
        found = [d[v] for d, v in zip(self.bytes_at, fingerprint.tolist(), strict=True) if v in d]
        rows = np.unique(np.concatenate(found)) if found else np.zeros(0, int)
        return rows[np.bitwise_count(self.fingerprints[rows] ^ fingerprint).sum(axis=1) <= RADIUS]

    def matches(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """(item_id, similarity, first word, words) of the best window for each item found in the text."""
        words = _words(text)
        if len(words) < SHINGLE_WORDS or not self.ids:
            return []
        rough = _rough(b" ".join(words))
        hits = np.flatnonzero(self.marks[(rough & np.uint64((1 << 22) - 1)).astype(np.int64)])
        left, right = (np.searchsorted(self.rough, rough[hits], side) for side in ("left", "right"))
        hits, left, right = hits[right > left], left[right > left], right[right > left]
        # To be as similar as asked, sets of these sizes must share this many shingles.
        sizes = np.minimum(self.lengths, len(rough))
        needs = SIMILARITY * (sizes + self.lengths) / (1 + SIMILARITY) - 1e-9
        if len(hits) < needs.min():
            return []
        shared = np.bincount(
            np.concatenate([self.owners[a:b] for a, b in zip(left, right, strict=True)]), minlength=len(self.ids)
        )
        likely = np.flatnonzero(shared >= needs)
        if not len(likely):
            return []
        known = np.zeros(len(rough) + 1, np.int64)
        known[hits + 1] = 1
        known, shingles, best = np.cumsum(known), _shingles(words), {}
        for length in np.unique(self.lengths[likely]).tolist():
            size = min(length, len(shingles))  # a document shorter than the item is one window
            need = needs[self.lengths == length][0]
            for first in np.flatnonzero(known[size:] - known[: len(known) - size] >= need).tolist():
                window = shingles[first : first + size]
                for row in self.near(_fingerprint(window)).tolist():
                    if self.lengths[row] != length:
                        continue
                    common = (Counter(window.tolist()) & self.counts[row]).total()
                    similarity = common / (size + length - common)
                    if similarity >= SIMILARITY and similarity > best.get(row, (0.0,))[0]:
                        best[row] = (similarity, first, size + SHINGLE_WORDS - 1)
        return [(self.ids[row], *found) for row, found in sorted(best.items())]


def item_index(items: DataFrame) -> ItemIndex:
    """Index the benchmark. Null and repeated items, and those of under five words, which any text may hold,
    are left out."""
    items = items.select("item_id", "text").na.drop()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_ITEM_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; search it in parts of at most {MOST_ITEM_BYTES}")
    return ItemIndex.of(sorted((r["item_id"], r["text"]) for r in items.distinct().collect()))


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity, first_word and n_words of each benchmark item found in each document.

    An item found in several windows of a document is reported once, at the first of the best ones. Null
    and empty texts hold no items; repeated rows report theirs each.
    """
    index = docs.sparkSession.sparkContext.broadcast(item_index(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"]
            found = [(i, *m) for i, t in enumerate(texts) for m in index.value.matches(t.as_py())]
            rows = pd.DataFrame(found, columns=["at", "item_id", "similarity", "first_word", "n_words"])
            columns = [ids.take(pa.array(rows["at"], pa.int64()))]
            columns += [pa.array(rows[c], t) for c, t in zip(rows.columns[1:], (pa.int64(), pa.float64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *rows.columns[1:]])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, similarity double, first_word long, n_words long"
    )


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    index = docs.sparkSession.sparkContext.broadcast(item_index(items))

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not index.value.matches(t) for t in texts], dtype=bool)

    return docs.where(clean("text"))


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_matches(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
