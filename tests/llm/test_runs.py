import random
import re

from eventide.llm.runs import collapse_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(words):
    """All maximal stretches by every period, smallest period first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    rows = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = brute_force(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i]["n_words"] == len(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert WORD.findall(rows[i]["collapsed"]) == [w for k, w in enumerate(words) if k not in gone]
        assert rows[i]["text"] == text
        if not runs:
            assert rows[i]["strongest"] is None
            assert rows[i]["collapsed"] == (text or "")
        else:
            best = rows[i]["strongest"]
            assert all(best["length"] * p > n * best["period"] or (best["length"] * p == n * best["period"] and (best["start"], best["period"]) <= (s, p)) for s, n, p in runs)


def test_matches_comparison_of_all_periods(spark):
    rng = random.Random(5)
    make = lambda n, kinds: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    texts = [" ".join(make(rng.randrange(60), 2)) for _ in range(80)]
    for period in [1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 65, 100]:
        for extra in (-1, 0, 1, period):
            part = make(period, 1000)
            texts.append(" ".join(make(rng.randrange(9), 1000) + (part * 6)[:4 * period + extra] + make(rng.randrange(9), 1000)))
    nested = (["a"] * 8 + make(5, 50)) * 5
    texts += [" ".join(nested * 1 + make(4, 9) + nested), " ".join(make(3000, 500)), "the end " * 700]
    check(spark, texts)


def test_odd_texts(spark):
    check(spark, [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "\ta\n a  a a\r\na a b ", "ß é " * 4, "ß é " * 7, "x y " * 3, "x y " * 3 + "x y"])


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string"), keep=["doc_id"]).collect() == []
