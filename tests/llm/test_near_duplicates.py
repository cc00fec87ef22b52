import random
import re

import numpy as np
import pytest

from eventide.llm import near_duplicates as nd
from eventide.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def shingles(text, size=5):
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, percent):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and y and root[i] != root[j] and 100 * len(x & y) >= percent * len(x | y):
                root = [root[j] if r == root[i] else r for r in root]
    ids = [i for i, _ in rows]
    return [(i, len(s), min((ids[k] for k in range(len(rows)) if root[k] == r and ids[k] is not None), default=None))
            for i, s, r in zip(ids, sets, root)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [" ".join(make(rng.randrange(1, 200))) for _ in range(60)]
    for length, members in ((150, 60), (400, 30), (40, 20)):
        base = make(length)
        texts += [edited(rng, base, rng.randrange(0, 6)) for _ in range(members)]
    line = " ".join(make(30))
    texts += [line + " " + " ".join(make(20)) for _ in range(40)]
    texts += [None, "", " \n ", None, "One two", "one TWO", "one", "One", "É a b c", texts[0], texts[0].upper(), " ".join(make(8000))]
    return texts


@pytest.mark.parametrize("percent", [50, 70])
def test_finds_texts_contained_in_longer_ones(spark, percent):
    rng = random.Random(8)
    rows = []
    for pair in range(1500):
        words = [f"w{rng.random()}" for _ in range(104)]
        rows += [(2 * pair, " ".join(words[:percent + 4])), (2 * pair + 1, " ".join(words))]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), percent).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


@pytest.mark.parametrize("block", [nd.BLOCK_SHINGLES, 2000])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    texts = corpus()
    rows = list(zip(random.Random(1).sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set string").repartition(4)
    for percent in (85, 80):
        got = nd.near_duplicates(docs, percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(brute_force(rows, percent))
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_null_and_repeated_ids(spark):
    a, b = "a b c d e f g", "h i j k l m"
    rows = [(None, a), (7, a), (7, b), (9, b), (None, "x y z"), (None, None), (3, None)]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got) == sorted([
        ("None", 3, "7", False), ("7", 3, "7", True), ("7", 2, "7", True), ("9", 2, "7", False), ("None", 1, "None", True), ("None", 0, "None", True), ("3", 0, "3", True)])


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_links_match_similarities():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, 900, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.permutation(base)[:rng.integers(700, 900)], rng.integers(0, 1 << 60, rng.integers(1, 60), dtype=np.uint64)])) for _ in range(80)]
    parent = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(x, sets[j]))
            if 100 * both >= 85 * (len(x) + len(sets[j]) - both):
                parent = [parent[j] if p == parent[i] else p for p in parent]
    found = list(range(len(sets)))
    for a, b in nd.similar_links(sets, 85):
        found = [found[a] if p == found[b] else p for p in found]
    same = lambda groups: {frozenset(k for k, g in enumerate(groups) if g == h) for h in groups}
    assert same(found) == same(parent) and len(same(parent)) > 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(205, 200), (200, 205), (7, 7), (300, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 205: 200}
