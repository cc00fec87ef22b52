import os
import random

import numpy as np
import pytest
import tiktoken

from eventide.llm.bpe import SPLIT, Encoder, Prefixes, Vocabulary, decode_documents, encode_documents, read_ranks

PARTS = ["a", "b", "th", "the ", "ing", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "1", "½", "中", "!", "====", "'s", "'", "<|endoftext|>", "́", "😀", "\x00"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts(count):
    rng = random.Random(7)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(20))) for _ in range(count)]


def test_encoder_matches_library(ranks, library):
    encoder = Encoder(Vocabulary(ranks), SPLIT)
    texts = [*odd_texts(5000), "x" * 3000, " " * 500, "ab" * 2000 + " c"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text)


def test_append_and_replace_equal_a_fresh_encoding(ranks):
    vocabulary, rng = Vocabulary(ranks), random.Random(3)
    letters = lambda n: bytes(rng.choice(b"abehinrst") for _ in range(n))
    for _ in range(200):
        piece = Prefixes(vocabulary, letters(rng.randrange(1, 30)))
        piece.append(letters(rng.randrange(0, 9)))
        start = rng.randrange(len(piece.piece))
        piece.replace(start, rng.randrange(start, len(piece.piece)), letters(rng.randrange(0, 5)))
        assert piece.last == Prefixes(vocabulary, piece.piece).last
        assert piece.ids() == (vocabulary.merged(piece.piece) if piece.piece else [])


def test_round_trip_of_documents(spark, ranks, library):
    texts = [None, "", *odd_texts(60), "same text", "same text", "long " * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string").repartition(3)
    rows = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.tokens == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
        assert r.text == texts[r.doc_id]


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_documents(encode_documents(docs, ranks), ranks).collect() == []
