"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as its single characters. Pairs of neighbours whose joined text is a piece wait on an agenda in
the order of their score, equal scores from left to right; the best pair is joined, which puts its new pairs
with both neighbours on the agenda, until none is left. No piece holds a word mark behind another character, so
texts are cut there, and the ids of a word are kept for the texts to come. The new words of a batch are merged side
by side, each with its agenda as a row of ranks; long ones have a heap of their own.

Each word that an Arrow batch adds is also encoded and decoded by the sentencepiece library, and a difference ends the
job. Since no piece crosses a cut, words that agree make texts that agree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from fieldbook.llm.rows import read_documents, unused_name

MARK = "▁"  # stands for a space
WORDS = re.compile(f"{MARK}+[^{MARK}]*")
# Words whose ids are kept, and the characters of the longest one merged side by side with others.
MOST_KEPT, LONGEST = 800_000, 48
NO_RANK = np.iinfo(np.int64).max


class PieceCoder:
    """Ids of texts, and texts of ids, by the pieces and scores of a model.

    A symbol is an id: of a piece, or of the byte that is an ASCII character without a piece. Other characters without
    one are symbols by their code point, behind all ids.
    """

    def __init__(self, model: SentencePieceProcessor):
        self.size = model.get_piece_size()
        ids = range(self.size)
        self.model = model
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("only vocabularies that spell unknown characters in bytes are supported")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("only vocabularies whose pieces end with their word are supported")
        self.ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.texts = {i: piece.encode() for piece, i in self.ids.items()}
        self.texts |= {i: bytes([byte]) for byte, i in self.bytes.items()}
        self.known: dict[str, bytes] = {}  # ids of each word, as 32-bit numbers
        self.of_character = np.arange(0x110000) + self.size
        self.of_character[:128] = [self.bytes[byte] for byte in range(128)]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        self.pairs, self.joined, self.pair_ranks = self._pairs()

    def _symbol(self, text: str) -> int | None:
        return int(self.of_character[ord(text)]) if len(text) == 1 else self.ids.get(text)

    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of all pairs of symbols that make a piece, with its id and the rank of its score."""
        order = {score: i for i, score in enumerate(sorted(set(self.ranks.values())))}
        found = []
        for piece, i in self.ids.items():
            for at in range(1, len(piece)):
                left, right = self._symbol(piece[:at]), self._symbol(piece[at:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, i, order[self.ranks[piece]]))
        keys, joined, ranks = np.array(sorted(found), np.int64).reshape(-1, 3).T
        return keys.copy(), joined.copy(), ranks.copy()

    def merged(self, text: str) -> list[int]:
        """The symbols of a text when no pair can be joined any more."""
        parts, ranks = list(text), self.ranks
        before, behind = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        agenda = [(ranks[a + b], i, i + 1, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]
        heapify(agenda)
        while agenda:
            _, i, j, joined = heappop(agenda)
            if not parts[i] or not parts[j] or len(parts[i]) + len(parts[j]) != len(joined):
                continue  # one of the two has been joined to another neighbour since
            parts[i], parts[j] = joined, ""
            behind[i] = k = behind[j]
            if k < len(parts):
                before[k] = i
                if (pair := joined + parts[k]) in ranks:
                    heappush(agenda, (ranks[pair], i, k, pair))
            if (h := before[i]) >= 0 and (pair := parts[h] + joined) in ranks:
                heappush(agenda, (ranks[pair], h, i, pair))
        return [self._symbol(part) for part in parts if part]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (or NO_RANK), and what it joins to."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NO_RANK), self.joined[at]

    def merged_side_by_side(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equal length, a row each: row numbers with their symbols, as they come to an end."""
        rows = np.arange(len(symbols))
        agenda, _ = self._look_up(symbols[:, :-1], symbols[:, 1:])
        while symbols.shape[1] > 1:
            best = agenda.argmin(axis=1)
            over = agenda[np.arange(len(rows)), best] == NO_RANK
            yield rows[over], symbols[over]
            rows, symbols, agenda, best = rows[~over], symbols[~over], agenda[~over], best[~over]
            every, width = np.arange(len(rows)), symbols.shape[1] - 1
            _, joined = self._look_up(symbols[every, best], symbols[every, best + 1])
            places = np.arange(width)
            symbols = np.take_along_axis(symbols, places + (places > best[:, None]), axis=1)
            symbols[every, best] = joined
            agenda = np.take_along_axis(agenda, places[:-1] + (places[:-1] >= best[:, None]), axis=1)
            for left in (best - 1, best):  # the new symbol's pairs with its neighbours
                some = np.flatnonzero((left >= 0) & (left < width - 1))
                at = left[some]
                agenda[some, at], _ = self._look_up(symbols[some, at], symbols[some, at + 1])
        yield rows, symbols

    def _spelled(self, symbols: Iterable[int]) -> bytes:
        """Ids of symbols: a character that is no piece is spelled in bytes."""
        found = [(s,) if s < self.size else map(self.bytes.get, chr(s - self.size).encode()) for s in symbols]
        return np.fromiter(chain.from_iterable(found), np.int32).tobytes()

    def _check(self, words: list[str]) -> None:
        """Compare the ids of words, and what they decode to, with the library's."""
        words = [w for w in words if w != MARK]
        if not words:
            return
        texts = [w[1:].replace(MARK, " ") for w in words]  # the library puts the first mark back
        ids = b"".join(map(self.known.__getitem__, words))
        found = self.model.encode(texts, num_threads=1)
        same = np.array_equal(np.frombuffer(ids, np.int32), np.fromiter(chain.from_iterable(found), np.int32))
        if not same or self.model.decode(found, num_threads=1) != texts or list(map(self.decode, found)) != texts:
            raise RuntimeError("pieces differ from the sentencepiece library's")

    def _learn(self, words: Iterable[str]) -> None:
        """Add the ids of new words to the known ones, checked against the library."""
        words = sorted(words, key=len)
        for length, some in groupby(words, len):
            if length > LONGEST:
                self.known.update((word, self._spelled(self.merged(word))) for word in some)
                continue
            some = list(some)
            codes = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32).reshape(-1, length)
            for rows, symbols in self.merged_side_by_side(self.of_character[codes]):
                ids, width = symbols.astype(np.int32).tobytes(), 4 * symbols.shape[1]
                each = [ids[at : at + width] for at in range(0, len(ids), width)]
                self.known.update(zip(map(some.__getitem__, rows.tolist()), each, strict=True))
                for i in np.flatnonzero((symbols >= self.size).any(axis=1)).tolist():
                    self.known[some[rows[i]]] = self._spelled(symbols[i].tolist())
        self._check(words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [WORDS.findall(self.model.normalize(text)) for text in texts]
        distinct = set().union(*words)
        if len(self.known) > MOST_KEPT:
            self.known.clear()
        self._learn(distinct - self.known.keys())
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, some)), np.int32) for some in words]
        for word in distinct:
            if len(word) > LONGEST:
                del self.known[word]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of plain ids: spaces for word marks, without the one that encoding puts in front."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(MARK).replace(MARK, " ")


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int) and ``decoded`` (string), or, where taken, with underscores in front.

    No begin or end ids are added. A null text counts as empty, and an empty one has no ids. The model file is
    read where this function is called and sent to the tasks. Repeated rows stay; an empty table stays empty.
    """
    ids, decoded = unused_name(docs, "piece_ids"), unused_name(docs, "decoded")
    sent = docs.sparkSession.sparkContext.broadcast(PieceCoder(SentencePieceProcessor(model_file=model_file)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = sent.value  # stays in the worker from task to task, with the parts it knows
        for batch in batches:
            texts = [t or "" for t in batch[text].to_pylist()]
            found = coder.encode(texts)
            back = [coder.decode(some.tolist()) for some in found]
            new = [pa.array(found, pa.list_(pa.int32())), pa.array(back, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, ids, decoded])

    new = [StructField(ids, ArrayType(IntegerType())), StructField(decoded, StringType())]
    return docs.mapInArrow(encode, StructType([*docs.schema, *new]))


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text decoded from them.

    The model is the merge-type one in the folder that TOKENIZER_DIR names.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    coded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
