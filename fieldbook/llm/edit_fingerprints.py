"""Fingerprints whose likeness follows the edit distance of texts, by randomised embedding.

A walk reads a text: at each step it writes down the character it stands on, and goes on to the next one or
stays, as a random table shared by all texts says for that step and character. After an edit, two walks soon
fall into step again, so texts at a small edit distance agree at most steps (Chakraborty, Goldenberg, Koucky:
Streaming algorithms for embedding and computing edit distance, STOC 2016).

A fingerprint keeps the characters at sampled steps. Steps are sampled over the whole text for two scales, the
power of two above its length and the next one; texts whose lengths differ by up to half share a scale, at
which they are compared. Similar texts are found by bands of sampled steps, then verified on all samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.near_duplicates import forest_within
from fieldbook.llm.rows import whole_groups
from fieldbook.operators.components import connected_components
from fieldbook.session import checkpoint_alone, checkpoint_dir

SEED = 20160
SAMPLES = 128
BANDS, BAND_STEPS = 28, 6
# Fingerprints of a large band in each block.
BLOCK_ROWS = 2_000
PERIOD = 4096
LEAST_SCALE = 4
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


@cache
def _walk_table() -> np.ndarray:
    """Whether to go on, by step (mod PERIOD) and character class; class 0, the end, stays."""
    table = np.random.default_rng(SEED).integers(0, 2, (PERIOD, 256))
    table[:, 0] = 0
    return table


@cache
def _sampled_steps(scale: int) -> np.ndarray:
    """Steps sampled at a scale: a walk takes about two steps for each character."""
    return np.sort(np.random.default_rng([SEED, scale]).integers(0, 2 << scale, SAMPLES))


def embed(texts: list[str]) -> list[str]:
    """Fingerprints: the lesser scale as two hex digits, then one digit a sample for both (0: text over)."""
    lengths = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    kinds = (codes * np.uint32(2654435761) >> np.uint32(8)) % 255 + 1
    ends = np.cumsum(lengths + 1) - 1
    kinds[ends] = 0
    scales = np.array([max(int(n).bit_length(), LEAST_SCALE) for n in lengths])
    found = np.zeros((len(texts), 2 * SAMPLES), np.uint8)
    wanted: dict[int, list[tuple[int, int]]] = {}
    for scale in range(scales.min(), scales.max() + 2):
        for k, step in enumerate(_sampled_steps(scale).tolist()):
            wanted.setdefault(step, []).append((scale, k))
    table = _walk_table()
    rows, at = np.arange(len(texts)), ends - lengths
    for step in range(max(wanted) + 1):  # all texts walk side by side
        if step % 256 == 0:
            on = kinds[at] > 0
            rows, at = rows[on], at[on]
            if not len(rows):
                break
        here = kinds[at]
        for scale, k in wanted.get(step, ()):
            for second in (0, 1):
                mine = scales[rows] + second == scale
                found[rows[mine], second * SAMPLES + k] = np.where(here[mine] > 0, here[mine] % 15 + 1, 0)
        at += table[step % PERIOD][here]
    digits = HEX[found]
    return [f"{s:02x}{d.tobytes().decode()}" for s, d in zip(scales.tolist(), digits, strict=True)]


def edit_fingerprint(text: str | Column = "text") -> Column:
    """Fingerprint of a text column. Null counts as empty; equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([f for at in range(0, len(texts), 4096) for f in embed(texts[at : at + 4096].tolist())], dtype=object)

    return of(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, by row, where at least one of the texts is not over."""
    told = (a != 48) | (b != 48)
    return np.where(told.any(axis=1), ((a == b) & told).sum(axis=1) / np.maximum(told.sum(axis=1), 1), 1.0)


def fingerprint_likeness(a: str, b: str) -> Column:
    """Likeness of two fingerprint columns, 0 to 1: the share of equal samples at a common scale.

    Fingerprints without a common scale, of texts of very different length, have likeness 0.
    """

    @F.pandas_udf("double")
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer("".join(s).encode(), np.uint8).reshape(len(s), -1) for s in (left, right))
        scale_x, scale_y = (np.array([int(v[:2], 16) for v in s], int) for s in (left, right))
        found = np.zeros(len(left))
        for ahead in (-1, 0, 1):  # how much greater the second text's scale is
            rows = np.flatnonzero(scale_y - scale_x == ahead)
            u, v = (2 + SAMPLES * max(d, 0) for d in (ahead, -ahead))
            if len(rows):
                found[rows] = _agreement(x[rows, u : u + SAMPLES], y[rows, v : v + SAMPLES])
        return pd.Series(found)

    return likeness(a, b)


def _shared_bands(prints: DataFrame) -> DataFrame:
    """tile, second and fingerprint: the fingerprints to compare in each tile, at their lesser or second scale.

    A tile is a band of sampled steps that several fingerprints share, one of them at its lesser scale: two at their
    second scale also meet at their lesser one. Those of a large band are dealt into blocks, with a tile for every two
    blocks, so that any two fingerprints still meet.
    """
    steps = np.random.default_rng(SEED + 1).integers(0, SAMPLES // 2, (BANDS, BAND_STEPS))

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch["fingerprint"].to_pylist()
            x = np.frombuffer("".join(texts).encode(), np.uint8).reshape(len(texts), -1)[:, 2:].astype(np.int64)
            digits = np.where(x < 58, x - 48, x - 87)
            scales = np.array([int(t[:2], 16) for t in texts])[:, None]
            for second in (0, 1):
                values = digits[:, SAMPLES * second + steps] @ 16 ** np.arange(BAND_STEPS)
                keys = ((scales + second) * BANDS + np.arange(BANDS)) * 16**BAND_STEPS + values
                columns = [keys.ravel(), np.repeat(batch["id"].to_numpy(), BANDS), np.full(keys.size, second)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["band", "id", "second"])

    prints = prints.withColumn("id", F.xxhash64("fingerprint"))
    banded = prints.mapInArrow(bands, "band long, id long, second long")
    # Similar texts share many bands. Bands with the same members, told by their number and two hashes, count once.
    members = [F.bit_xor(F.xxhash64(F.lit(side), "id", "second")).alias(side) for side in ("a", "b")]
    met = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("second").alias("least"), *members)
    single = met.where("n > 1 and least = 0").groupBy("n", "a", "b").agg(F.min("band").alias("band"))
    shared = checkpoint_alone(single.select("band", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    own, other = F.pmod("id", "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = banded.join(shared, "band").select("band", "id", "second", own.alias("own"), other.alias("other"))
    tile = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("tile")
    return met.select(tile, "id", "second").join(prints, "id").select("tile", "second", "fingerprint")


def fingerprint_groups(prints: DataFrame, least: float = 0.7) -> DataFrame:
    """fingerprint and group of each distinct fingerprint that is linked to another one; see ``similar_texts``."""
    checkpoint_dir(prints.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            names = table["fingerprint"]
            both = np.frombuffer("".join(names.to_pylist()).encode(), np.uint8).reshape(len(table), -1)[:, 2:]
            second = table["second"].to_numpy() > 0
            x = np.where(second[:, None], both[:, SAMPLES:], both[:, :SAMPLES])

            def near(a: np.ndarray, b: np.ndarray, x: np.ndarray = x, second: np.ndarray = second) -> np.ndarray:
                found = ~(second[a] & second[b])
                found[found] = _agreement(x[a[found]], x[b[found]]) >= least
                return found

            root = forest_within(table["tile"].to_numpy(), near)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(i)).combine_chunks() for i in (linked, root[linked])], ["u", "v"]
            )

    tiles = _shared_bands(prints.select("fingerprint").distinct())
    links = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "u string, v string")
    return connected_components(checkpoint_alone(links)).withColumnsRenamed({"node": "fingerprint", "component": "group"})


def with_group(rows: DataFrame, least: float = 0.7) -> DataFrame:
    """``rows`` with the ``group`` of their fingerprint. They are read several times, so they should be checkpointed."""
    groups = fingerprint_groups(rows, least)
    return rows.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))


def similar_texts(docs: DataFrame, least: float = 0.7) -> DataFrame:
    """doc_id, fingerprint and group of each document; ``group`` is the smallest fingerprint that links reach.

    Two texts are linked if they share a band of sampled steps and their samples agree in at least the share
    ``least``. Equal fingerprints are compared once. Null ids and repeated rows stay, each with its group.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", edit_fingerprint().alias("fingerprint")).checkpoint()
    return with_group(rows, least).select("doc_id", "fingerprint", "group")
