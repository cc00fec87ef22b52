import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import token_files
from eventide.llm.token_counts import count_tokens
from eventide.llm.token_files import BLOCK, pack, read_token_files, unpack, write_token_files
from tests.llm.test_bpe import PARTS

WORDS = ["Straße", "ÇA", "don't", "the", "<|startoftext|>", "x<|endoftext|>y", "é", "İ", "ΣΑΣ", "42nd", "\x1d", "　", "re-do", "end.\nNew"]


def texts(count=300):
    rng = random.Random(11)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(count)]
    made += [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(40))) for _ in range(count)]
    return [None, "", *made, made[5], "word " * 5000, "z" * 4000]


def vocabulary(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_library(spark, name):
    library, bodies = Tokenizer.from_str(vocabulary(name)), texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(bodies)], "doc_id long, text string, n_tokens int").repartition(4)
    got = count_tokens(docs, vocabulary(name), limit=50).collect()
    assert len(got) == len(bodies)
    for r in got:
        text = bodies[r.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (expected, len(text.encode()), expected > 50), text


def test_counts_of_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary("word_bpe_49k.json")).collect() == []


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.array([7]), np.full(BLOCK, 50000), rng.integers(0, 50257, BLOCK), np.append(rng.integers(5, 9, 300), [2**32 - 1, 0]), np.array([0, 2**32 - 1])):
        ids = ids.astype(np.uint32)
        assert (unpack(pack(ids)) == ids).all()


def test_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    library, bodies = Tokenizer.from_str(vocabulary("byte_bpe_50k.json")), texts(60)
    ids = random.Random(2).sample(range(-500, 5000), len(bodies))
    ids[7] = ids[8] = None
    docs = spark.createDataFrame(list(zip(ids, bodies)), "doc_id long, text string").repartition(4)
    got = read_token_files(write_token_files(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path)), str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, *sorted(i for i in ids if i is not None)]
    start = 0
    for r in got:
        found = np.frombuffer(r.ids, "<u4").tolist()
        if r.doc_id is not None:
            assert found == [*library.encode(bodies[ids.index(r.doc_id)] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(found), zlib.crc32(np.array(found, "<u4").tobytes()))
        start += len(found)


@pytest.mark.parametrize("alike", [False, True])
def test_texts_are_encoded_by_their_different_parts(monkeypatch, alike):
    """Each different part reaches the library once, also where texts hold odd white space; equal hashes of different parts do no harm."""
    if alike:
        monkeypatch.setattr(token_files, "hash_runs", lambda data, starts: np.zeros(len(starts), np.uint64))
    spaces = ["a \nb", "a ", " ", "  ", " \n", "x\u00a0 y", "x\u3000 y \u2009 z", "\n\n", "a\x1c b", "a\n", " b", "\u201cso\u201d \u00e0 la", "   c   d",
              " 3\u00d74 a\u00f7b don't x.\ny z!\n\nw r2d2,(a)_b <|endoftext|> <|endoftext|>.\n1"]
    library, bodies = Tokenizer.from_str(vocabulary("byte_bpe_50k.json")), [*texts(), *spaces, "same words here " * 3000]
    encoder, sent = token_files.TextEncoder(vocabulary("byte_bpe_50k.json")), []
    call = encoder._call
    monkeypatch.setattr(encoder, "_call", lambda tokenizer, some: sent.extend(some) or call(tokenizer, some))
    ids, counts = encoder.encode(pa.array(bodies), 7)
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [[*library.encode(t or "", add_special_tokens=False).ids, 7] for t in bodies]
    assert alike or sum(map(len, sent)) < 0.5 * sum(len(t or "") for t in bodies)
    assert [a.tolist() for a in encoder.encode(pa.array([], pa.string()), 7)] == [[], []]
    assert [a.tolist() for a in encoder.encode(pa.array([None, ""]), 7)] == [[7, 7], [1, 1]]


def test_files_of_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path)), str(tmp_path)).collect() == []
