import random
import re

import pytest

from eventide.llm import contamination
from eventide.llm.contamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def words(text):
    return [(m.group(), m.start(), m.end()) for m in WORD.finditer((text or "").translate(FOLD))]


def brute_force(text, items, window):
    own = [w for w, _, _ in words(text)]
    hit, ids = set(), set()
    for item, body in items:
        ws = [w for w, _, _ in words(body)]
        n = min(window, len(ws))
        for i in range(len(ws) - n + 1 if ws else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == ws[i:i + n]:
                    hit |= set(range(j, j + n))
                    ids |= {str(item)} if item is not None else set()
    return len(own), hit, sorted(ids)


@pytest.mark.parametrize("size", [500_000, 200])
def test_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(contamination, "AUTOMATON_TEXT", size)
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choice(["a", "b", "ça", "d4", "Ee"]) for _ in range(n))
    items = [(i, make(rng.randrange(3, 12))) for i in range(12)] + [(3, make(6)), (None, make(5)), (20, None), (21, " !?"), (22, "Short one"), (22, "Short one")]
    texts = [make(rng.randrange(0, 120)) for _ in range(30)]
    texts += [None, "", "--", "x, SHORT-one! y", "été " + items[0][1].replace(" ", "\n ").upper() + "!", items[1][1], items[1][1], make(4000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(3)
    got = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id]
        count, hit, ids = brute_force(text, items, 5)
        assert (r.n_words, r.n_hit, r["items"]) == (count, len(hit), ids)
        assert {k for p in r.passages for k in range(p.first_word, p.end_word)} == hit
        spans = words(text)
        assert all((p.start, p.end) == (spans[p.first_word][1], spans[p.end_word - 1][2]) for p in r.passages)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(docs, none).collect()] == [(2, 0, [])]
    assert find_benchmark_passages(docs.where("false"), none).collect() == []
