"""SentencePiece rounds of merges against the library. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from tremorlake.llm import piece_rounds
from tremorlake.llm.bpe import vocabulary_path

MODEL = "piece_bpe_32k.model"
ALPHABETS = ["ab the\n", "etaoinshr", "ation re", "=-_*#/ ", "0123 ,.", "日本語のはを、", "<>{}();\n\t  ",
             "éèà lesdun"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(MODEL))


@pytest.fixture(scope="module")
def pieces():
    return piece_rounds.PieceEncoder(vocabulary_path(MODEL))


def check(library, pieces, texts):
    expected = library.encode(texts, add_bos=True, add_eos=True)
    found = [np.frombuffer(c, "<u4") for c in pieces.encode(texts)]
    assert [f.tolist() for f in found] == expected
    assert [pieces.decode(f) for f in found] == [library.decode(e) for e in expected]


def test_random_texts_encode_as_in_the_library(library, pieces):
    rng = random.Random(11)
    check(library, pieces, ["".join(rng.choice(a) for _ in range(rng.randint(0, 200)))
                            for a in ALPHABETS for _ in range(300)])


def test_odd_texts_encode_as_in_the_library(library, pieces):
    texts = ["", " ", "\n", "\x00", "a\x00b", "▁▁a ▁ b", "<s> </s> <unk> <0x41>", "😀 é é ﬁ \xa0x",
             "=" * 77 + "-" * 99]
    texts += [" " * n + tail for n in (1, 2, 14, 15, 16, 17, 31, 32, 33, 100) for tail in ("", "the", "\n")]
    check(library, pieces, texts)


def test_a_very_long_word_encodes_as_in_the_library(library, pieces):
    rng = random.Random(12)
    check(library, pieces, ["".join(rng.choice("etaoinshrdlu") for _ in range(60_000)), "x" * 100_000,
                            " " * 100_000])


def test_rows_keep_their_texts(spark, library):
    texts = [None, "", "two words", "two words", "l'été  12\n", "word " * 3000]
    docs = spark.createDataFrame([(i % 5, t, "other") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    path = vocabulary_path(MODEL)
    rows = piece_rounds.encode_pieces(docs, path).collect()
    assert sorted((r["doc_id"], r["decoded"]) for r in rows) == sorted(
        (i % 5, t or "") for i, t in enumerate(texts))
    digests = piece_rounds.piece_digests(docs, path).collect()
    assert sorted(map(tuple, digests)) == sorted(
        (r["doc_id"], len(r["ids"]) // 4, hashlib.sha256(r["ids"]).hexdigest(),
         hashlib.sha256(r["decoded"].encode()).hexdigest()) for r in rows)
    assert piece_rounds.piece_digests(docs.limit(0), path).count() == 0
