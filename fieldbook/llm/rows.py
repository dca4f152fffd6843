"""Helpers shared by the text operators: words, row keys, vectors and streams of whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII blanks. ``bytes.split()`` cuts UTF-8 text alike.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


# Bytes of text that travel to a Python worker at a time. Spark's own limit suits short rows; with long texts
# a worker would hold tens of megabytes several times over.
BATCH_BYTES = 4_000_000


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the bytes of an Arrow batch to BATCH_BYTES, if it is higher."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(spark.conf.get(name).rstrip("b")) <= BATCH_BYTES:
        spark.conf.set(name, str(BATCH_BYTES))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder, in a session whose batches suit long texts."""
    limit_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, empty where it is null."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def row_key(docs: DataFrame) -> list[Column]:
    """Two 64-bit hashes, ``key_a`` and ``key_b``, that name a row by its id and text.

    Ids can be null or repeated, so an id alone does not name a row. Only rows that agree in both id and
    text share a key, and the operators treat such rows alike.
    """
    return [
        F.xxhash64(docs["doc_id"], docs["text"]).alias("key_a"),
        F.xxhash64(F.lit("b"), docs["text"], docs["doc_id"]).alias("key_b"),
    ]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_hashes(block: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of a block's words, given their first bytes and the bytes behind them.

    They are made from a word's first and last eight bytes and its length, so long words can share one: for
    choosing buckets, not for telling words apart.
    """
    padded = np.frombuffer(b"\0" * 8 + block + b"\0" * 8, np.uint8)
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    length = end - start
    drop = (8 * (8 - np.minimum(length, 8))).astype(np.uint64)
    head, tail = eight[start + 8] << drop, eight[end] >> drop
    mixed = (head ^ length.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + tail * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Join Arrow batches sorted by an integer ``key`` into tables that never cut a group of equal keys.

    A table has about ``rows`` rows; only a group that is larger by itself makes it longer.
    """
    held: list[pa.Table] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        if count >= rows:
            last = held[-1][key][-1].as_py()
            end = int(np.searchsorted(keys, last, side="right"))
            if end < len(keys):
                yield pa.concat_tables([*held, table.slice(0, end)])
                held, count = [], 0
                table = table.slice(end)
        held.append(table)
        count += table.num_rows
    if held:
        yield pa.concat_tables(held)


def whole_vectors(vector: str, scale: int, offset: int = 0) -> tuple[Column, Column]:
    """Whether a vector is there with finite entries only, and the vector on the grid: floor(scale * entry) + offset."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN exceeds infinity
    usable = F.coalesce(finite, F.lit(False))
    return usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A batch of vectors of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
