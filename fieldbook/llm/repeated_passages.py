"""Removal of passages that occur more than once in a corpus, found by super-k-mer partitioning.

A window is a run of ``k`` consecutive words of one document. A word goes if it lies in a window whose word
sequence also starts anywhere else. All windows of a corpus are far larger than its text, so they do not
travel one by one: each window has a minimiser, the smallest hash among its short word runs, and the
consecutive windows that share one (a super-k-mer) travel as one packed string to the bucket of that
minimiser. Equal windows have equal minimisers, so they meet there, and sorting the windows' own text
counts them exactly.

Before any text moves, the minimisers alone are counted. A minimiser that occurs once cannot hold a repeated
window; the others are marked in a bit map of fixed size, which the tasks read to leave unique text where it
is. (A full bit map only lets more text travel.) A minimiser with a large part of all super-k-mers is spread
over several buckets. A window seen twice in one of them is decided; of each window in such a bucket, one
copy goes on, by a digest of its text, to be compared with those of the sister buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.rows import BLANKS, read_documents, row_key, text_bytes, unused_name, whole_groups, word_hashes
from fieldbook.session import checkpoint_dir

# Words of the short runs whose hashes give the minimisers.
RUN_WORDS = 8
BLOCK_BYTES = 1_000_000
FILTER_BITS = 27
SEGMENT_BITS = 19
# A minimiser is spread if it has more super-k-mers than both this number and this part of them all, so at
# most 1 / HOT_PART minimisers are.
HOT_LEAST = 20_000
HOT_PART = 1e-5


@dataclass
class SuperKmers:
    """Runs of windows of one block of texts: the text's place, first word, text bytes and minimiser."""

    doc: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    minimiser: np.ndarray
    block: bytes
    hashes: np.ndarray
    spans: np.ndarray

    def occurrences(self) -> np.ndarray:
        """How often each minimiser occurs within its super-k-mer: more than once if words recur there."""
        begins, lengths = self.spans
        if not len(lengths):
            return lengths
        offsets = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat(begins - offsets, lengths)
        same = self.hashes[places] == np.repeat(self.minimiser, lengths)
        return np.add.reduceat(same, offsets, dtype=np.int64)

    def packed(self, rows: Iterable[int]) -> list[bytes]:
        return [self.block[self.start[i] : self.end[i]] for i in rows]


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def super_kmers(texts: list[bytes], k: int) -> SuperKmers:
    """Super-k-mers of texts. Texts of fewer than ``k`` words have none."""
    words = [t.split() for t in texts]
    long = [i for i, w in enumerate(words) if len(w) >= k]
    counts = np.array([len(words[i]) for i in long], np.int64)
    block = b" ".join([b" ".join(words[i]) for i in long])
    if not long:
        none = np.zeros(0, np.int64)
        return SuperKmers(none, none, none, none, none, block, none, np.stack([none, none]))
    blanks = np.flatnonzero(np.frombuffer(block, np.uint8) == 32)
    start, end = np.append(0, blanks + 1), np.append(blanks, len(block))
    doc, first_word = np.repeat(np.arange(len(long)), counts), np.repeat(np.cumsum(counts) - counts, counts)

    run = min(RUN_WORDS, k)
    hashes = word_hashes(block, start, end)
    runs = hashes[: len(hashes) - run + 1].copy()
    for t in range(1, run):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + hashes[t : len(hashes) - run + 1 + t]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xFF51AFD7ED558CCD)
    runs ^= runs >> np.uint64(32)
    least = _slide(runs, k - run + 1)

    window = np.flatnonzero(doc[: len(doc) - k + 1] == doc[k - 1 :])
    least, at = least[window], doc[window]
    begins = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (at[1:] != at[:-1])))
    head, last = window[begins], window[np.append(begins[1:], len(window)) - 1]
    return SuperKmers(
        doc=np.array(long)[doc[head]],
        first=head - first_word[head],
        start=start[head],
        end=end[last + k - 1],
        minimiser=least[begins].view(np.int64),
        block=block,
        hashes=runs.view(np.int64),
        spans=np.stack([head, last - head + k - run + 1]),
    )


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch in blocks of some megabytes, with the place of each block's first row."""
    held, size, at = [], 0, 0
    for i, text in enumerate(batch["words"]):
        text = text.as_py()
        held.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield at, held
            held, size, at = [], 0, i + 1
    if held:
        yield at, held


def _minimiser_counts(docs: DataFrame, k: int) -> DataFrame:
    """minimiser and n, how often it occurs as one, where that is more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _blocks(batch):
                found = super_kmers(texts, k)
                columns = [pa.array(found.minimiser), pa.array(found.occurrences())]
                yield pa.RecordBatch.from_arrays(columns, ["minimiser", "n"])

    counted = docs.select(text_bytes().alias("words")).mapInArrow(count, "minimiser long, n long")
    return counted.groupBy("minimiser").agg(F.sum("n").alias("n")).where("n > 1")


def _slot(minimiser: np.ndarray) -> np.ndarray:
    return minimiser & ((1 << FILTER_BITS) - 1)


def _bit_map(repeated: DataFrame) -> np.ndarray:
    """2**FILTER_BITS bits, one set for each repeated minimiser; made in segments on the executors."""
    slot = F.col("minimiser").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))

    def segment(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << SEGMENT_BITS, np.uint8)
        bits[table["slot"].to_numpy() & ((1 << SEGMENT_BITS) - 1)] = 1
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    slots = repeated.select(slot.alias("slot"), F.shiftright(slot, SEGMENT_BITS).alias("segment")).distinct()
    bits = np.zeros((1 << (FILTER_BITS - SEGMENT_BITS), 1 << (SEGMENT_BITS - 3)), np.uint8)
    for row in slots.groupBy("segment").applyInArrow(segment, "segment long, bits binary").collect():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _repeated_in(table: pa.Table, k: int) -> Iterator[tuple]:
    """Spans of repeated windows, and the windows of spread minimisers that sister buckets must see."""
    windows, row, place = [], [], []
    for i, packed in enumerate(table["packed"]):
        packed = packed.as_py()
        cuts = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist()
        starts, ends = [0, *[c + 1 for c in cuts]], [*cuts, len(packed)][k - 1 :]
        windows += [packed[s:e] for s, e in zip(starts, ends, strict=False)]
        row += [i] * len(ends)
        place += range(len(ends))
    order = sorted(range(len(windows)), key=windows.__getitem__)
    same = np.fromiter((windows[a] == windows[b] for a, b in zip(order, order[1:], strict=False)), bool)
    order, new = np.array(order, np.int64), np.append(True, ~same)
    twice = np.zeros(len(windows), bool)
    twice[order] = ~new | np.append(~new[1:], False)

    key_a, key_b, first = (table[c].to_numpy() for c in ("key_a", "key_b", "first"))
    row, place = np.array(row), np.array(place)
    hit = np.flatnonzero(twice)
    opens = np.append(True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0))[: len(hit)]
    heads, lasts = hit[opens], hit[np.append(opens[1:], True)[: len(hit)]]
    at = row[heads]
    yield key_a[at], key_b[at], first[at] + place[heads], first[at] + place[lasts] + k, [None] * len(at), [True] * len(at)
    spread = table["spread"].to_numpy()
    if spread.any():
        sent = order[new & spread[row[order]]]
        at, digests = row[sent], [hashlib.md5(windows[w]).digest() for w in sent]
        yield key_a[at], key_b[at], first[at] + place[sent], first[at] + place[sent] + k, digests, twice[sent]


def repeated_spans(docs: DataFrame, k: int) -> DataFrame:
    """key_a, key_b, first, last: word spans (last excluded) that repeated windows cover in each document."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    repeated = _minimiser_counts(docs, k).checkpoint()
    total = repeated.agg(F.sum("n")).first()[0] or 0
    hot = max(HOT_LEAST, total * HOT_PART)
    spread = {r["minimiser"]: int(r["n"] // hot) + 1 for r in repeated.where(F.col("n") > hot).collect()}
    known = spark.sparkContext.broadcast((_bit_map(repeated), spread))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, spread = known.value
        hot = np.array(sorted(spread), np.int64)
        for batch in batches:
            keys = [batch[c].to_numpy() for c in ("key_a", "key_b")]
            for at, texts in _blocks(batch):
                found = super_kmers(texts, k)
                slot = _slot(found.minimiser)
                rows = np.flatnonzero(bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
                bucket, doc = found.minimiser[rows], found.doc[rows] + at
                is_spread = np.isin(bucket, hot)
                for i in np.flatnonzero(is_spread):
                    salt = int(keys[0][doc[i]]) % spread[int(bucket[i])]
                    bucket[i] ^= np.int64(salt << 40)
                columns = [bucket, keys[0][doc], keys[1][doc], found.first[rows], is_spread, found.packed(rows)]
                names = ["bucket", "key_a", "key_b", "first", "spread", "packed"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns[:5]] + [pa.array(columns[5], pa.binary())], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()]
        for table in whole_groups(batches, "bucket", rows=5_000):
            for columns in _repeated_in(table, k):
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["key_a", "key_b", "first", "last", "digest", "twice"])

    packed = docs.select(*row_key(docs), text_bytes().alias("words")).mapInArrow(
        pack, "bucket long, key_a long, key_b long, first long, spread boolean, packed binary"
    )
    found = (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(count, "key_a long, key_b long, first long, last long, digest binary, twice boolean")
    )
    spans = ["key_a", "key_b", "first", "last"]
    if not spread:
        return found.select(*spans)
    found = found.checkpoint()
    # At most one row for each sister bucket has the same digest.
    met = F.count("*").over(Window.partitionBy("digest"))
    across = found.where("digest is not null").withColumn("met", met).where("met > 1 and not twice")
    return found.where("digest is null").select(*spans).unionByName(across.select(*spans))


def _cut(text: bytes, spans: list[tuple[int, int]] | None) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the text without the spans; blanks between kept words stay."""
    words = text.split()
    if not spans:
        return len(words), 0, text
    gone = np.zeros(len(words) + 1, np.int64)
    for first, last in spans:
        gone[first] += 1
        gone[last] -= 1
    keep = np.cumsum(gone)[:-1] == 0
    begins, ends, at = [], [], 0
    for word in words:
        at = text.index(word, at)
        begins.append(at)
        at += len(word)
        ends.append(at)
    turns = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
    kept = [text[begins[a] : begins[b] if b < len(words) else len(text)] for a, b in turns.reshape(-1, 2).tolist()]
    return len(words), int(len(words) - keep.sum()), b"".join(kept)


def without_repeated_passages(docs: DataFrame, k: int = 35) -> DataFrame:
    """``docs`` with the words of repeated windows cut from ``text``, and the counts n_words and n_removed.

    Windows are judged on the input, not on what is left. A null text has no words and stays null; a text
    of fewer than ``k`` words stays whole. Rows that repeat an id and text repeat each other's windows,
    so they lose them all. Columns of ``docs`` named like the two counts get underscores in front of the
    new ones, not the old.
    """
    spans = repeated_spans(docs, k).groupBy("key_a", "key_b").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    names = {c: unused_name(docs, c) for c in ("key_a", "key_b", "spans", "cut", "n_words", "n_removed")}

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [
            _cut(t, None if s is None else [(x["first"], x["last"]) for x in s]) for t, s in zip(texts, spans, strict=True)
        ]
        return pd.DataFrame(
            {"n_words": [r[0] for r in rows], "n_removed": [r[1] for r in rows], "text": [r[2].decode() for r in rows]}
        )

    key_a, key_b = row_key(docs)
    keyed = docs.withColumns({names["key_a"]: key_a, names["key_b"]: key_b})
    joined = keyed.join(spans.withColumnsRenamed(names), [names["key_a"], names["key_b"]], "left")
    done = joined.withColumn(names["cut"], cut(text_bytes(), F.col(names["spans"])))
    result = F.col(names["cut"])
    return done.withColumns(
        {
            "text": F.when(F.col("text").isNotNull(), result["text"]),
            names["n_words"]: result["n_words"],
            names["n_removed"]: result["n_removed"],
        }
    ).select(*docs.columns, names["n_words"], names["n_removed"])


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and the SHA-256 of the kept words joined by blanks."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "), F.lit(" "))
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )
