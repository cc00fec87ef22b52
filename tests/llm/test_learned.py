"""Quality scores, languages and the pipeline on documents made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from eventide.llm.languages import ORDER, characters, identify_languages, kneser_ney, train_languages
from eventide.llm.quality import score_quality, train_quality

SYLLABLES = {"en": ["the", "ing", "wh", "tion", "er"], "fr": ["eau", "ou", "é", "que", "ment"], "de": ["sch", "ung", "ü", "keit", "ei"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(360):
        lang = rng.choice(list(SYLLABLES))
        text = prose(rng, lang, rng.randrange(20, 200))
        rows.append((i, text if i % 3 else " ".join(f"{w}$$$ &&&" for w in text.split()), lang, "web", 0))
    return spark.createDataFrame([(a, t, l, s, len(t)) for a, t, l, s, _ in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(4)


ODD = [(1000, None), (1001, ""), (1002, "12 !!"), (1003, "the " * 30000), (1004, "the the"), (1004, "the the")]


def test_quality_of_held_out_documents(spark, docs):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality")
    model = train_quality(docs, labels.where("doc_id % 5 > 0"))
    held_out = score_quality(docs.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out]) > 0.95
    odd = score_quality(spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, score string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    nothing = train_quality(docs, labels.where("false"))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, nothing, keep=["doc_id"]).collect())


def test_languages_of_held_out_documents(spark, docs):
    models = train_languages(docs.where("doc_id % 4 > 0"))
    found = identify_languages(docs.where("doc_id % 4 = 0"), models).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.98
    assert not any(r.rejected for r in found)
    odd = {r.doc_id: r for r in identify_languages(spark.createDataFrame(ODD, "doc_id long, text string"), models).collect()}
    assert [(odd[i].lang_pred, odd[i].score, odd[i].rejected) for i in (1000, 1001, 1002)] == [("und", 0.0, True)] * 3
    assert odd[1004].lang_pred == "en"
    foreign = spark.createDataFrame([(1, "яблоко груша слива вишня " * 40)], "doc_id long, text string")
    assert identify_languages(foreign, models).first().rejected


@pytest.mark.parametrize("unknown", list(SYLLABLES))
def test_odd_texts_do_not_let_an_unknown_language_in(spark, docs, unknown):
    rng = random.Random(5)
    first, second = (v for v in SYLLABLES if v != unknown)
    # Made up for the test: a few texts of random letters with the label of a known language, and texts in two known ones.
    odd = [(3000 + i, " ".join("".join(chr(rng.randrange(0x430, 0x450)) for _ in range(6)) for _ in range(200)), lang, "web", 0) for i in range(10) for lang in (first, second)]
    models = train_languages(docs.where(f"lang != '{unknown}'").unionByName(spark.createDataFrame(odd, docs.schema)))
    found = identify_languages(docs, models).collect()
    assert np.mean([r.rejected for r in found if r.lang == unknown]) > 0.95
    assert not any(r.rejected for r in found if r.lang != unknown)
    both = [(i, prose(rng, first, 200) + " " + prose(rng, second, 150)) for i in range(20)]
    assert not any(r.rejected for r in identify_languages(spark.createDataFrame(both, "doc_id long, text string"), models).collect())


@pytest.mark.parametrize("rows", [[], [(1, "some text", None), (2, "123", "en"), (3, None, "en")]])
def test_without_labelled_texts_no_language_is_told(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(table, train_languages(table), keep=["doc_id"])
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [(i, "und", 0.0, i > 1) for i, _, _ in rows]


def test_chances_of_each_context_add_up():
    codes, _ = characters(["abracadabra", "cabbage abba"])
    counts = Counter(tuple(codes[i:i + ORDER].tolist()) for i in range(len(codes) - ORDER + 1))
    grams = np.array(list(counts), np.uint32)
    models = kneser_ney(grams, np.array(list(counts.values()), float)[:, None])
    letters = sorted({int(c) for g in grams for c in g})
    # One letter that was never seen has the rest.
    assert math.isclose(sum(np.exp(models.levels[0].chances[:, 0])) + np.exp(models.levels[0].weights[0, 0] + models.unseen), 1, rel_tol=1e-5)
    assert len(models.levels[0].grams) <= len(letters)


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    rng = random.Random(9)
    question, passage = prose(rng, "en", 30), prose(rng, "en", 60)
    base = docs.where("doc_id % 3 > 0")
    copy = base.orderBy("doc_id").first()
    added = [(2000, copy.text + " end", "en"), (2001, prose(rng, "en", 50) + " " + question, "en"), (2002, prose(rng, "en", 80) + " " + passage, "en"),
             (2003, prose(rng, "en", 90) + " " + passage, "en"), (2004, "123", "en"), (2005, None, None)]
    everything = base.unionByName(spark.createDataFrame([(i, t, l, "web", len(t or "")) for i, t, l in added], docs.schema))
    everything.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = spark.read.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {r.doc_id for r in base.collect()} | {2002, 2003}
    clean = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, table.where("doc_id in (2002, 2003)"), str(tmp_path)).collect()}
    assert [len(clean[i].text.split()) for i in (2002, 2003)] == [80, 90] and clean[2002].n_chars == len(clean[2002].text)
    empty = table.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).collect() == []


def test_one_of_each_tells_documents_with_the_same_id_apart(spark, docs):
    rng = random.Random(4)
    a, b, c = (prose(rng, "en", 100) for _ in range(3))
    # Made up for the test: repeated and missing ids.
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " end"), (3, c), (None, b + " end"), (None, "x " + prose(rng, "fr", 90))]
    rows += [(None, prose(rng, "de", 90))] * 2 + [(None, rows[-1][1] + " end"), (None, None)]
    rows.append((None, rows[8][1] + " end"))
    table = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], docs.schema)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, table, "").collect()]
    assert sorted(i for i, _ in got if i) == [1, 2, 3] and {(1, a), (2, b)} < set(got)
    assert sorted((t or "")[:20] for i, t in got if i is None) == sorted(["", rows[7][1][:20], rows[8][1][:20]])


def test_short_benchmark_texts_need_company(spark, docs, tmp_path):
    # Made up for the test.
    long, first, second = "one two three four five six seven eight nine ten eleven", "Who wrote the red book?", "Where does the river end, then?"
    spark.createDataFrame([(1, long), (2, first), (3, second), (4, "the"), (5, None), (6, "?")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["the cat and the dog", "the " * 50, f"a {first} b", f"a {first} b {second} c", f"a {long[4:]} b", None]
    table = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)], docs.schema)
    assert sorted(r.doc_id for r in corpus_pipeline.uncontaminated(spark, table, str(tmp_path)).collect()) == [0, 1, 2, 5]
