"""Scoring of texts by an n-gram language model kept in a log-frequency Bloom filter.

The model counts words, pairs and triples of words within a text, and n-grams of bytes within words for the
spelling of unknown ones. A count is quantised to the power of two below it and stored by inserting its n-gram
once for each power up to that level; a reader probes the levels in turn until one is missing (Talbot and
Osborne, Randomised language modelling for statistical machine translation, ACL 2007).

The filter is dealt into segments by the n-grams' hashes. The number of segments follows the tokens of the
corpus and the size of each one the n-grams counted for it, so that none is left out. No task holds the whole
filter: blocks of texts send the n-grams they want to the segments, and get their levels back.

A known token's probability by itself is (count + 1/2) / (tokens + kinds / 2), where ``kinds`` is the number of
distinct tokens. An unknown one has half a sighting too, and more if it is spelled like the known words: kinds / 2
times the product of the smoothed probabilities of its bytes. Like the baseline, the model thus gives each unknown
word a share of its own, so its probabilities compare texts but do not sum to one over all possible words. The
probability after one and after two words is smoothed by that after one word less.

Beside it stands a plain baseline from exact counts. The most frequent words are looked up in a broadcast
table of bounded size; only the rest of the tokens travel to be joined with their counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.rows import read_documents, text_bytes
from fieldbook.session import checkpoint_dir

END = b"\n"  # no word holds a line break, so this token is the end of a text only
PROBES = 3
# Room for each insertion, at which one look-up in a hundred finds a missing n-gram, and the least size of a segment.
BITS_EACH, LEAST_BITS = 12, 1 << 19
# Tokens of training text for each segment of the filter, which bounds the memory of the task that builds it.
SEGMENT_TOKENS = 2_000_000
FREQUENT_WORDS = 100_000
BLOCK_BYTES = 6_000_000
# Lengths of the byte n-grams that spell unknown words. Each is smoothed by the next shorter one, which counts
# as much as SMOOTHING sightings of the context; the first by all bytes alike. N-grams of words are smoothed alike.
SPELLING = (1, 2, 4, 6)
LENGTHS = range(1, max(SPELLING) + 1)
SMOOTHING = 4.0


def held_out(folds: int = 5) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves remainder 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1, F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[tuple], list[bytes]]]:
    """Row numbers, (doc_id, held out) and texts of about BLOCK_BYTES at a time."""
    rows, ids, texts, size = [], [], [], 0
    for batch in batches:
        for row, doc_id, held, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "held", "words")), strict=True):
            rows.append(row)
            ids.append((doc_id, held))
            texts.append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield rows, ids, texts
                rows, ids, texts, size = [], [], [], 0
    if rows:
        yield rows, ids, texts


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Tokens in each text, distinct tokens, and every token's place among these."""
    lengths, places, known = [], [], _numbering()
    for text in texts:
        words = [*text.lower().split(), END]
        places.extend(map(known.__getitem__, words))
        lengths.append(len(words))
    return np.array(lengths), list(known), np.array(places)


def _numbering() -> defaultdict[bytes, int]:
    """A dictionary that numbers its keys as they are first looked up."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _word_keys(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([xxhash.xxh3_64_digest(w) for w in words]), ">i8").astype(np.int64)


def _byte_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Word number and place in the word of each byte, and by length the keys of the n-grams that end there.

    A word is read with a mark before and behind it. N-grams that would reach over its start are cut there.
    """
    block = np.frombuffer(b"".join([b"\x01%b\x02" % w for w in words]), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(block)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys, gram = {}, np.zeros(len(block), np.uint64)
    for n in LENGTHS:
        back = np.append(np.zeros(n - 1, np.uint64), block[: len(block) - n + 1])
        gram = gram | np.where(place >= n - 1, back << np.uint64(8 * (n - 1)), np.uint64(0))
        keys[n] = ((gram + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64) ^ n
    return word, place, keys


def _word_grams(own: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For pairs, then triples: the tokens that end one within their text, and its keys. ``own`` has the tokens' keys."""
    own = own.view(np.uint64)
    place = np.arange(len(own)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found, gram = [], own
    for n in (2, 3):
        mixed = (gram[:-1] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) ^ own[1:]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        gram = np.append(own[:1], mixed ^ mixed >> np.uint64(32))
        at = np.flatnonzero(place >= n - 1)
        found.append((at, gram[at].view(np.int64)))
    return found


def _texts(docs: DataFrame) -> DataFrame:
    number = F.monotonically_increasing_id().alias("row")
    return docs.select(number, F.col("doc_id").cast("long"), held_out().alias("held"), text_bytes().alias("words"))


def word_counts(docs: DataFrame) -> DataFrame:
    """key, word and n for all distinct tokens of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, texts in _blocks(batches):
            _, words, places = _tokens(texts)
            columns = [pa.array(_word_keys(words)), pa.array(words, pa.binary()), pa.array(np.bincount(places))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "word", "n"])

    found = _texts(docs).mapInArrow(count, "key long, word binary, n long")
    return found.groupBy("key", "word").agg(F.sum("n").alias("n"))


def _dealt(keys: np.ndarray, segments: int) -> Iterator[tuple[int, slice]]:
    """Segments that have some of the keys, and where these are. Keys are in order as unsigned numbers."""
    of = keys.view(np.uint64) >> np.uint64(65 - segments.bit_length())
    ends = np.searchsorted(of, np.arange(segments, dtype=np.uint64), side="right")
    for i, (start, end) in enumerate(zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True)):
        if end > start:
            yield i, slice(start, end)


def _packed(keys: np.ndarray, segments: int) -> bytes:
    """Keys of one segment, in order, cut to the 32 bits behind the segment's number: far more than the filter tells
    apart. Their differences are written byte by byte, as the upper bytes are mostly zero and compress well."""
    within = (keys.view(np.uint64) << np.uint64(segments.bit_length() - 1) >> np.uint64(32)).astype(np.uint32)
    return np.diff(within, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32)
    return steps.ravel().cumsum(dtype=np.uint32)


def _bits_of(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """Places of the keys' bits for a level in a segment of ``size`` bits."""
    mixed = (keys.astype(np.uint64) + np.uint64(level << 32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    low, step = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        place = low + np.uint64(i) * step & np.uint64(0xFFFFFFFF)
        yield (place * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def fill_segment(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The bits of a segment with room for all its n-grams; the counts of equal keys are added up."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    levels = np.frexp(np.add.reduceat(n[order].astype(float), first))[1]
    keys = keys[first]
    bits = np.zeros(max(LEAST_BITS, BITS_EACH * 8 * -(-int(levels.sum()) // 8)), np.uint8)
    for level in range(1, levels.max() + 1):
        for places in _bits_of(keys[levels >= level], level, len(bits)):
            bits[places] = 1
    return np.packbits(bits)


def levels_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level of each key in a segment, 0 if the first one is missing."""
    found, rows, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
    while len(rows) and len(bits) and level < 64:
        here = np.ones(len(rows), bool)
        for at in _bits_of(keys[rows], level, 8 * len(bits)):
            here &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        rows = rows[here]
        found[rows] = level
        level += 1
    return found


def language_filter(docs: DataFrame, words: DataFrame, segments: int) -> DataFrame:
    """segment and bits of the filter over the texts, whose ``words`` are counted. Spelling counts distinct words."""

    def rows(keys: np.ndarray, n: np.ndarray | None = None) -> pa.RecordBatch:
        order = np.argsort(keys.view(np.uint64))
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.diff(np.append(first, len(keys))) if n is None else np.add.reduceat(n[order], first)
        keys, n = keys[first], n.astype(np.uint32)
        found = [(i, _packed(keys[at], segments), n[at].tobytes()) for i, at in _dealt(keys, segments)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["segment", "keys", "n"])

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, texts in _blocks(batches):
            lengths, distinct, places = _tokens(texts)
            own = _word_keys(distinct)
            yield rows(own, np.bincount(places))
            for _, keys in _word_grams(own[places], lengths):
                if len(keys):
                    yield rows(keys)

    def of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield rows(np.concatenate(list(_byte_grams(batch["word"].to_pylist())[2].values())))

    def fill(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpacked(k) for k in table["keys"].to_pylist()])
        n = np.frombuffer(b"".join(table["n"].to_pylist()), np.uint32)
        bits = fill_segment(keys, n).tobytes()
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([bits], pa.binary())})

    schema = "segment long, keys binary, n binary"
    grams = _texts(docs).mapInArrow(of_texts, schema).unionByName(words.select("word").mapInArrow(of_words, schema))
    return grams.groupBy("segment").applyInArrow(fill, "segment long, bits binary")


@dataclass
class BlockModel:
    """The model as far as a block of texts needs it.

    ``keys`` are the block's distinct n-grams, in order as unsigned numbers, and ``levels`` theirs in the filter;
    ``tokens``, ``kinds`` and ``spelled`` are sums over all training texts.
    """

    keys: np.ndarray
    levels: np.ndarray
    tokens: int
    kinds: int
    spelled: int

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Quantised counts of n-grams: the middle of each level's range, 0 if the first level is missing."""
        levels = self.levels[np.searchsorted(self.keys.view(np.uint64), keys.view(np.uint64))]
        return np.append([0.0, 1.0], 1.44 * 2.0 ** np.arange(1, 64))[levels]

    def log_probabilities(self, words: list[bytes], places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the words before it in its text."""
        own = _word_keys(words)
        single = self.counts(own)
        seen, unknown = single + 0.5, np.flatnonzero(single == 0)
        if len(unknown):
            seen[unknown] += self.kinds / 2 * self._spelling([words[i] for i in unknown])
        chance = (seen / (self.tokens + 0.5 * (self.kinds + 1)))[places]
        shorter = single[places]
        for at, keys in _word_grams(own[places], lengths):
            # An n-gram is no more frequent than its parts, which uncovers most false finds of the filter.
            context, n = shorter[at - 1], np.zeros(len(places))
            n[at] = np.minimum(self.counts(keys), np.minimum(context, shorter[at]))
            chance[at] = np.minimum((n[at] + SMOOTHING * chance[at]) / (context + SMOOTHING), 1)
            shorter = n
        return np.log10(chance)

    def _spelling(self, words: list[bytes]) -> np.ndarray:
        """Probability of each word's bytes."""
        word, place, keys = _byte_grams(words)
        chance = np.full(len(word), 1 / 256)
        for n in SPELLING:
            whole = np.append(0, self.counts(keys[n - 1])[:-1]) if n > 1 else float(self.spelled)
            chance = np.minimum((self.counts(keys[n]) + SMOOTHING * chance) / (whole + SMOOTHING), 1)
        return np.exp(np.bincount(word[place > 0], np.log(chance[place > 0]), len(words)))


def _wanted(words: list[bytes], places: np.ndarray, lengths: np.ndarray, held: list[bool], frequent: np.ndarray) -> np.ndarray:
    """Distinct keys that a block looks up, in order as unsigned numbers.

    Only words of held-out texts can be unknown, so the others and frequent words need no spelling.
    """
    own = _word_keys(words)
    new = np.bincount(places, np.repeat(held, lengths), len(words)) > 0
    new[new] = ~np.isin(own[new], frequent)
    spelling = _byte_grams([words[i] for i in np.flatnonzero(new)])[2].values() if new.any() else []
    keys = np.concatenate([own, *[k for _, k in _word_grams(own[places], lengths)], *spelling]).view(np.uint64)
    return np.unique(keys).view(np.int64)


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and counts of the most frequent words."""
    rows = counts.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).select("key", "n").toPandas().sort_values("key")
    return rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def _levels(docs: DataFrame, bits: DataFrame, segments: int, known: Broadcast) -> DataFrame:
    """Texts and the levels of their n-grams, by ``block``.

    A row is a text if it has a ``row`` number; else its data are levels from one segment, in the keys' order.
    Texts travel along through the segments, so that a block's texts and look-ups always stem from one run.
    """
    schema = "segment long, block long, row long, doc_id long, held boolean, data binary"
    names = ["segment", "block", "row", "doc_id", "held", "data"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, texts in _blocks(batches):
            lengths, words, places = _tokens(texts)
            keys = _wanted(words, places, lengths, [held for _, held in ids], known.value[0])
            asked = [(i, rows[0], None, None, None, _packed(keys[at], segments)) for i, at in _dealt(keys, segments)]
            sent = [(row % segments, rows[0], row, *i, text) for row, i, text in zip(rows, ids, texts, strict=True)]
            types = [*[pa.int64()] * 4, pa.bool_(), pa.binary()]
            columns = zip(*asked, *sent, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def answer(rows: pa.Table, segment: pa.Table) -> pa.Table:
        own = np.frombuffer(segment["bits"][0].as_py() if segment.num_rows else b"", np.uint8)
        asked = pc.is_null(rows["row"]).to_pylist()
        data = [
            levels_in(own, _unpacked(x.as_py())).tobytes() if a else x.as_py()
            for a, x in zip(asked, rows["data"], strict=True)
        ]
        return rows.select(names[:-1]).append_column("data", pa.array(data, pa.binary()))

    asked = _texts(docs).mapInArrow(ask, schema)
    return asked.groupBy("segment").cogroup(bits.groupBy("segment")).applyInArrow(answer, schema)


def _scored_tokens(levels: DataFrame, sums: tuple[int, int, int], known: Broadcast) -> DataFrame:
    """One row for each text with its sums, and one for each of its tokens that is not a frequent word."""

    def score(block: pa.Table) -> pa.Table:
        keys, counts = known.value
        block = block.sort_by([("row", "ascending"), ("segment", "ascending")])
        n = len(block) - block["row"].null_count
        ids, doc_ids, held, texts = (block[c][:n].to_pylist() for c in ("row", "doc_id", "held", "data"))
        lengths, words, places = _tokens(texts)
        found = np.frombuffer(b"".join(block["data"][n:].to_pylist()), np.uint8)
        model = BlockModel(_wanted(words, places, lengths, held, keys), found, *sums)
        own = _word_keys(words)
        at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
        frequent = keys[at] == own if len(keys) else np.zeros(len(own), bool)
        base = np.where(frequent, np.log10(counts[at] + 0.5), 0.0) if len(keys) else np.zeros(len(own))
        row = np.repeat(np.arange(len(ids)), lengths)
        each = (model.log_probabilities(words, places, lengths), base[places], frequent[places].astype(float))
        totals = [np.bincount(row, x, len(ids)) for x in each]
        rare = np.flatnonzero(~frequent[places])
        ids, none = np.array(ids), np.zeros(len(rare))
        columns = {
            "row": np.append(ids, ids[row[rare]]),
            "doc_id": [*doc_ids, *[None] * len(rare)],
            # A text's own row looks up a key that spreads the rows and counts for nothing.
            "key": np.append(ids * 0x9E3779B1, own[places[rare]]),
            "n_tokens": np.append(lengths, np.zeros(len(rare), int)),
            "score": np.append(totals[0], none),
            "base": np.append(totals[1], none),
            "n_known": np.append(totals[2].astype(int), np.zeros(len(rare), int)),
        }
        types = {"doc_id": pa.int64()}
        return pa.table({k: pa.array(v, types.get(k)) for k, v in columns.items()})

    return levels.groupBy("block").applyInArrow(
        score, "row long, doc_id long, key long, n_tokens long, score double, base double, n_known long"
    )


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Score every text by a model of the texts that are not held out.

    Gives doc_id, held_out, n_tokens (the end counts as one), n_known (tokens that occur in training),
    train_tokens, base_score (exact word counts, each plus a half) and score (the model), both as log10. A null
    text counts as empty. Repeated rows are scored each. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    training = docs.where(~held_out())
    words = word_counts(training).checkpoint()
    # A word is spelled with a mark before and behind it.
    totals = words.agg(F.sum("n"), F.count("*"), F.sum(F.octet_length("word") + 2)).first()
    n_tokens, kinds, spelled = (int(x or 0) for x in totals)
    segments = 1 << max(n_tokens // SEGMENT_TOKENS, 4).bit_length()
    known = spark.sparkContext.broadcast(_frequent(words))
    levels = _levels(docs, language_filter(training, words, segments), segments, known)
    tokens = _scored_tokens(levels, (n_tokens, kinds, spelled), known)
    exact = words.select("key", "n")
    rare = F.col("n_tokens") == 0
    joined = tokens.join(exact, "key", "left").select(
        "row",
        "doc_id",
        "n_tokens",
        "score",
        F.when(rare, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(F.col("base")).alias("base"),
        F.when(rare, F.col("n").isNotNull().cast("long")).otherwise(F.col("n_known")).alias("n_known"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "score", "base", "n_known")]
    per_token = float(np.log10(n_tokens + 0.5 * (kinds + 1)))
    return joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums).select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * per_token).alias("base_score"),
        "score",
    )


def language_model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and baseline score of every document."""
    return language_model_scores(read_documents(spark, folder))
