"""Groups of near-duplicate documents, found by comparing 64-bit SimHash fingerprints exactly.

Every text gets a fingerprint of its word shingles. Equal fingerprints are collapsed first, so a text that
a third of the corpus copies is compared once. The distinct fingerprints are dealt into tiles by the
population counts of their eight bytes. One differing bit changes one of these counts by one, so two
fingerprints within the radius have counts that differ by no more than the radius in sum: each fingerprint
is filed under its own counts and under all counts at most half the radius away, and any such pair meets in
a tile, while tiles further apart are never compared. Within a tile, all pairs are compared with numpy's
exclusive or and bit counts. A task reports a spanning forest of the links it finds, not the links
themselves, so that a large group of near copies gives as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.rows import read_documents, row_key, text_bytes, unused_name, whole_groups
from fieldbook.operators.components import connected_components
from fieldbook.session import checkpoint_dir

HASH_SEED = 42
# Links held before a task reduces them to a spanning forest.
HELD_LINKS = 1_000_000


def simhash(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text in lower case (A-Z only); 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    shingles = zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.frombuffer(b"".join([digest(join(s), HASH_SEED) for s in shingles]), np.uint8)
    counts = np.zeros(64)
    for at in range(0, len(hashes), 1 << 19):  # a product with ones sums faster than sum(), and exactly
        bits = np.unpackbits(hashes[at : at + (1 << 19)]).reshape(-1, 64)
        counts += np.ones(len(bits), np.float32) @ bits.astype(np.float32)
    return int(np.packbits(16 * counts > len(hashes)).view(">i8")[0])


def fingerprint(shingle_words: int = 3) -> Column:
    """SimHash of the ``text`` column as a signed long; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text_bytes())


def _steps(reach: int, parts: int = 8) -> list[int]:
    """Changes of a tile number that move its population counts by at most ``reach`` in sum."""
    found = {(0,) * parts}
    for _ in range(reach):
        found |= {
            tuple(c + d * (i == k) for i, c in enumerate(x)) for x in found for k in range(parts) for d in (-1, 1)
        }
    return sorted(sum(c * 32**i for i, c in enumerate(x)) for x in found)


def _tiles(fp: Column, radius: int) -> Column:
    """Numbers of all tiles in which a fingerprint is compared. Each count takes a digit to the base 32."""
    reach = (radius + 1) // 2
    own = sum(
        (F.bit_count(F.shiftrightunsigned(fp, 8 * i).bitwiseAND(F.lit(255))).cast("long") + reach) * F.lit(32**i)
        for i in range(8)
    )
    return F.transform(F.array(*[F.lit(s).cast("long") for s in _steps(reach)]), lambda s: s + own)


def spanning_forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 joined by links a-b: the smallest node of each one's component."""
    parent = np.arange(n)
    while True:
        pa_, pb = parent[a], parent[b]
        apart = pa_ != pb
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(pa_, pb)[apart], np.minimum(pa_, pb)[apart])
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up


def forest_within(groups: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Compare all pairs of rows within each group of a sorted column; the smallest row linked to each row.

    ``near`` takes two arrays of row numbers and says which pairs are linked.
    """
    n = len(groups)
    ends = np.searchsorted(groups, groups, side="right")
    rows, step, root = np.arange(n), 1, np.arange(n)
    a, b, held = [], [], 0
    while len(rows := rows[rows + step < ends[rows]]):  # each row against the one ``step`` below it
        found = rows[near(rows, rows + step)]
        a.append(found)
        b.append(found + step)
        held += len(found)
        if held > HELD_LINKS:
            root = spanning_forest(np.concatenate(a), np.concatenate(b), n)
            a, b, held = [np.arange(n)], [root], 0
        step += 1
    return spanning_forest(np.concatenate(a), np.concatenate(b), n) if a else root


def fingerprint_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (u, v) that connect all distinct values of ``fp`` within ``radius`` bits, directly or in steps."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            fp = table["fp"].to_numpy()
            bits = fp.view(np.uint64)
            root = forest_within(table["tile"].to_numpy(), lambda a, b, x=bits: np.bitwise_count(x[a] ^ x[b]) <= radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[root[linked]])], ["u", "v"])

    return (
        fingerprints.select("fp", F.explode(_tiles(F.col("fp"), radius)).alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare, "u long, v long")
    )


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """key_a, key_b, doc_id, fp and ``group`` (a fingerprint that names the group) of each row."""
    checkpoint_dir(docs.sparkSession)
    hashed = docs.select(*row_key(docs), "doc_id", fingerprint(shingle_words).alias("fp")).checkpoint()
    links = fingerprint_links(hashed.select("fp").distinct(), radius)
    groups = connected_components(links).withColumnsRenamed({"node": "fp", "component": "group"})
    return hashed.join(groups, "fp", "left").withColumn("group", F.coalesce("group", "fp"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest doc_id that can be reached by links. Texts without words (null, empty, blank) have
    fingerprint zero and are linked like any others. Repeated rows stay, each with its group. A null
    doc_id never names a group unless no member has an id. Other columns of ``docs`` are not read.
    """
    rows = _grouped(docs, shingle_words, radius)
    # Counted per fingerprint first: a group with a third of all rows arrives as one row a task.
    smallest = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "group").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id, or lack one, the hash of the text decides; of wholly equal rows one stays.
    """
    rows = _grouped(docs, shingle_words, radius)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key_a", "key_b")).alias("first")
    kept = rows.groupBy("group").agg(first).select("first.key_a", "first.key_b")
    a, b = unused_name(docs, "key_a"), unused_name(docs, "key_b")
    key_a, key_b = row_key(docs)
    keyed = docs.withColumns({a: key_a, b: key_b})
    return (
        keyed.join(kept.withColumnsRenamed({"key_a": a, "key_b": b}), [a, b], "left_semi")
        .dropDuplicates([a, b])
        .select(*docs.columns)
    )


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, folder))
