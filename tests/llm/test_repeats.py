import hashlib
import random
import re
from collections import Counter

from eventide.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, window):
    """Kept words by text, from counts of every window of the corpus."""
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1 for k in range(window)}
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return words, kept


def corpus(seed, vocabulary, window):
    rng = random.Random(seed)
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, long_passage = make(window), make(4 * window)
    texts = [make(rng.randrange(0, 6 * window)) for _ in range(40)]
    texts += [make(9) + "\n" + passage + "\t " + make(7), passage, passage + "  " + make(30), "  " + long_passage, make(20) + " " + long_passage]
    texts += [texts[3], texts[3], None, None, "", "   \n", make(window - 1), "ß é " * window, "word " * (3 * window), make(3000)]
    return texts


def check(spark, texts, window, shortest, ids=None):
    ids = list(range(len(texts))) if ids is None else ids
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(zip(ids, texts))], "doc_id long, text string, n_removed long")
    docs = docs.withColumn("row", docs["n_removed"]).repartition(5)
    got = {r["row"]: r for r in remove_repeats(docs, window, shortest).collect()}
    words, kept = brute_force(texts, window)
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        assert got[n]["doc_id"] == ids[n]
        assert got[n]["n_words"] == len(words[n])
        assert got[n]["n_removed"] == len(words[n]) - len(kept[n])
        assert WORD.findall(got[n]["text"] or "") == kept[n]
        if len(kept[n]) == len(words[n]):
            assert got[n]["text"] == text


def test_matches_counts_of_all_windows(spark):
    check(spark, corpus(1, ["a", "b"], 7), 7, 4)
    check(spark, corpus(2, [f"w{i}" for i in range(300)], 35), 35, 20)


def test_more_than_two_lengths(spark):
    check(spark, corpus(3, ["x", "y", "z"], 12), 12, 2)


def test_null_and_repeated_ids(spark):
    texts = corpus(4, [f"w{i}" for i in range(9)], 8)
    check(spark, texts, 8, 5, [None if i % 3 == 0 else i % 7 for i in range(len(texts))])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
