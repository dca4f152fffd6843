"""Token counts of a byte-level BPE tokenizer, compiled to finite-state transducers.

Two deterministic transducers count the tokens of a text. The first reads character classes and marks where
the tokenizer's split rule starts a new piece. All texts of a block are cut into chunks of equal length and
read side by side; each chunk yields a map from the state before it to the state after it, and a parallel
prefix scan composes the maps, so that every chunk then knows its own first state.

The second reads the bytes of a piece and counts its merged tokens. After some bytes, what matters for those
to come is which suffixes could still grow into a token, and which token ends before each: that is the
state. A transition carries the number of tokens it adds; it is negative where a byte joins tokens together.
States are compiled when a text first reaches them and kept up to a fixed number.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.rows import read_documents

LIMIT = 512
CHUNK = 1024
BLOCK_CHARS = 2_000_000
MOST_STATES = 150_000
MOST_PIECES = 400_000
# Unpaired surrogates occur in no text: one ends each text, one stands for a special token.
END, SPECIAL = "\udfff", "\udffe"

LETTER, NUMBER, SPACE, BLANK, QUOTE, OTHER, SUFFIX, R, V, L, E, STOP, NOTHING = range(13)
FRESH, LETTERS, NUMBERS, OTHERS, SPACE_1, BLANK_1, SPACES, BLANKS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(12)
HERE, BEFORE = 1, 2


@cache
def _classes() -> np.ndarray:
    """Class of each code point for the split rule, which knows the suffixes 's 't 'm 'd 're 've 'll."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", BLANK)):
        for m in regex.finditer(pattern, every):
            a, b = ord(m[0][0]), ord(m[0][-1])
            found[a : b + 1] = kind
    for chars, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", SUFFIX), ("r", R), ("v", V), ("l", L), ("e", E)):
        found[[ord(c) for c in chars]] = kind
    found[[ord(END), ord(SPECIAL)]] = STOP
    return found


@cache
def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and marks (a piece starts HERE, or at the character BEFORE), by state and class."""
    letters = (LETTER, SUFFIX, R, V, L, E)
    begin = {NUMBER: NUMBERS, SPACE: SPACE_1, BLANK: BLANK_1, QUOTE: QUOTED, OTHER: OTHERS, STOP: FRESH}
    begin |= dict.fromkeys(letters, LETTERS)
    after_space = begin | {QUOTE: OTHERS}
    state, marks = np.zeros((12, 13), np.uint8), np.zeros((12, 13), np.uint8)
    state[:, NOTHING] = range(12)
    goes_on = {LETTERS: letters, NUMBERS: (NUMBER,), OTHERS: (QUOTE, OTHER)}
    for kind in range(NOTHING):
        for s in (FRESH, LETTERS, NUMBERS, OTHERS, BLANK_1, QUOTED):
            inside = kind in goes_on.get(s, ())
            state[s, kind], marks[s, kind] = (s, 0) if inside else (begin[kind], HERE)
        state[SPACE_1, kind], marks[SPACE_1, kind] = after_space[kind], 0
        state[SPACES, kind], marks[SPACES, kind] = after_space[kind], BEFORE
        state[BLANKS, kind], marks[BLANKS, kind] = begin[kind], BEFORE | HERE
        for s in (QUOTED_R, QUOTED_V, QUOTED_L):  # no suffix after all: a word starts behind the quote
            state[s, kind], marks[s, kind] = state[LETTERS, kind], BEFORE | marks[LETTERS, kind]
    for s in (SPACE_1, BLANK_1, SPACES, BLANKS):
        state[s, [SPACE, BLANK]], marks[s, [SPACE, BLANK]] = [SPACES, BLANKS], 0
        state[s, STOP], marks[s, STOP] = FRESH, HERE
    state[QUOTED, [QUOTE, OTHER, SUFFIX, R, V, L]] = [OTHERS, OTHERS, FRESH, QUOTED_R, QUOTED_V, QUOTED_L]
    marks[QUOTED, [QUOTE, OTHER, SUFFIX, R, V, L]] = 0
    for s, kind in ((QUOTED_R, E), (QUOTED_V, E), (QUOTED_L, L)):
        state[s, kind], marks[s, kind] = FRESH, 0
    return state, marks


def piece_starts(text: str) -> np.ndarray:
    """Where the split rule starts pieces in a text; END and SPECIAL are pieces of their own."""
    kinds = _classes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    n = len(kinds)
    rows = max(1, -(-n // CHUNK))
    padded = np.full(rows * CHUNK, NOTHING, np.uint8)
    padded[:n] = kinds
    columns = np.ascontiguousarray(padded.reshape(rows, CHUNK).T).astype(np.intp)
    state, marks = _splitter()
    flat, flat_marks = state.ravel().astype(np.intp), marks.ravel()
    maps = np.tile(np.arange(len(state)), (rows, 1))
    for i, column in enumerate(columns):
        maps = flat[maps * state.shape[1] + column[:, None]]
        if i % 16 == 15 and maps.shape[1] > 1 and (maps == maps[:, :1]).all():
            maps = maps[:, :1]  # whatever the state before a chunk, all have met in one
    maps = np.repeat(maps, len(state) // maps.shape[1], axis=1)
    reach = 1
    while reach < rows:  # each map comes to span twice as many chunks, up to the text's start
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    now = np.append(FRESH, maps[:-1, FRESH])
    found = np.empty((CHUNK, rows), np.uint8)
    for i, column in enumerate(columns):
        at = now * state.shape[1] + column
        found[i], now = flat_marks[at], flat[at]
    found = found.T.ravel()[:n]
    starts = found & HERE > 0
    starts[:-1] |= found[1:] & BEFORE > 0
    return np.flatnonzero(starts)


class PieceCounter(dict):
    """Token count of each piece, from the transducer of a vocabulary's merges."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        super().__init__({END: 0, SPECIAL: 1})
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.grows = {t[:i] for t in self.tokens for i in range(len(t))}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.states = [((b"", b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def merged(self, text: bytes) -> list[bytes]:
        """Tokens of a short text by merging pairs in the order of their rank."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:], strict=False), key=lambda p: self.ranks.get(p, 1 << 60))
            if best not in self.ranks:
                break
            i, joined = 0, []
            while i < len(parts):
                pair = i + 1 < len(parts) and (parts[i], parts[i + 1]) == best
                joined.append(parts[i] + parts[i + 1] if pair else parts[i])
                i += 1 + pair
            parts = joined
        return parts

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` can stand behind ``last`` without any merge across the two."""
        found = self.apart.get((last, token))
        if found is None:
            if len(self.apart) > 4 * MOST_STATES:
                self.apart.clear()
            found = self.merged(last + token) == ([last, token] if last else [token])
            self.apart[last, token] = found
        return found

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """The transition from a state: entries are (suffix, token that ends before it, tokens since)."""
        end = bytes([byte])
        grown = [(suffix + end, last, since) for suffix, last, since in self.states[number]]
        token, added = next((s, 1 - since) for s, last, since in grown if s in self.tokens and self._follows(last, s))
        after = tuple((s, last, since + added) for s, last, since in grown if s in self.grows) + ((b"", token, 0),)
        following = self.numbers.get(after)
        if following is None:
            following = self.numbers[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        self.steps[number][byte] = following, added
        return following, added

    def __missing__(self, piece: str) -> int:
        if len(self.states) > MOST_STATES:
            self._forget()
        state = count = 0
        for byte in piece.encode():
            state, added = self.steps[state].get(byte) or self._compile(state, byte)
            count += added
        if len(self) < MOST_PIECES and len(piece) < 40:
            self[piece] = count
        return count


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE file without a normaliser."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without normaliser and prefix space are supported")
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves in the file
        hidden = [b for b in range(256) if b not in shown]
        of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(bytes(of[c] for c in a), bytes(of[c] for c in b)) for a, b in pairs]
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.pieces: PieceCounter | None = None

    def counts(self, texts: list[str]) -> list[int]:
        if self.pieces is None:
            self.pieces = PieceCounter(self.merges)
        found, held, size = [], [], 0
        for i, text in enumerate(texts):
            held.append(self.special.sub(SPECIAL, text) + END)
            size += len(text)
            if size >= BLOCK_CHARS or i + 1 == len(texts):
                found += self._block(held)
                held, size = [], 0
        return found

    def _block(self, texts: list[str]) -> list[int]:
        block = "".join(texts)
        starts = piece_starts(block)
        cuts = starts.tolist()
        pieces = self.pieces
        counts = [pieces[block[a:b]] for a, b in zip(cuts, [*cuts[1:], len(block)], strict=True)]
        first = np.cumsum([0, *map(len, texts)])[:-1]
        return np.add.reduceat(np.array(counts, np.int64), np.searchsorted(starts, first)).tolist()


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each document; a null text counts as empty.

    The tokenizer file is read where this function is called and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(f.read()))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counter.value.counts(texts.tolist()), dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the byte-level BPE in the folder that TOKENIZER_DIR names."""
    return token_counts(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
