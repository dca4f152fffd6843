"""Merge-type SentencePiece encoding against the library, over made-up texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fieldbook.llm.piece_encoding import PieceCoder, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BITS = ["a", "th", "ing", "e", " ", "   ", "▁", "\n", "\t", "é", "é", "日本", "🎉", "①", "²", ".", "\0", "<s>", "<unk>", "<0x41>", "00"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_match_the_library(model):
    rng, coder = random.Random(3), PieceCoder(model)
    texts = ["".join(rng.choices(BITS, k=rng.randrange(50))) for _ in range(3000)]
    texts += ["", " ", " " * 3000, "a" * 5000, "日本" * 2000, "the▁ end"]
    ids = coder.encode(texts)
    assert [i.tolist() for i in ids] == model.encode(texts)
    assert all((coder.encode([t])[0] == i).all() for t, i in zip(texts[:200], ids, strict=False))
    assert [coder.decode(i.tolist()) for i in ids] == [t.replace("▁", " ") for t in texts]


def test_encode_pieces_keeps_rows_and_columns(spark, model):
    rows = [(1, "some words", "x"), (None, None, None), (2, "", "y"), (1, "some words", "x"), (3, "word " * 60_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    coded = encode_pieces(docs, MODEL)
    assert coded.columns == ["doc_id", "text", "decoded", "piece_ids", "_decoded"]
    got = [(r.doc_id, r.text, r.decoded, r.piece_ids, r._decoded) for r in coded.collect()]
    expected = [(*row, model.encode(row[1] or ""), row[1] or "") for row in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
