"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of character n-grams. The
models share sorted arrays of n-gram hashes, with a row of log-probabilities, one
for each language, beside every hash. A text gets the language with the lowest
cross-entropy per character. Texts that fit no language as well as known texts do
are rejected; for that, each passage counts in the language that fits it best, so
that a text in several known languages is not taken for one in an unknown language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from eventide.llm.calibration import fit_logistic, probability
from eventide.llm.components import stored
from eventide.llm.frames import with_text_columns
from eventide.llm.words import BASE, mix, slices

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
# Characters of a passage that counts in its own best language.
PASSAGE = 100
# Variance of the cross-entropy between long texts of a language, in units of the variance of one character.
VARIATION = 0.01
# A text may stray from the median of its language's known texts by this many times their interquartile range, which
# a few odd texts among them don't move. The range is taken as NARROWEST at least, for languages with a few or equal texts.
TOLERANCE, NARROWEST = 14.0, 0.3

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one 0 for each gap between words, and where each text's start.

    ORDER - 1 zeros stand before each text, so that no n-gram spans two texts.
    """
    lead = " " * (ORDER - 1)
    raw = [(lead + t.lower() + " ").encode("utf-32-le", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"".join(raw), np.uint32)
    offsets = np.cumsum([0, *(len(r) // 4 for r in raw)])
    codes = np.where(_is_letter()[codes], codes, 0)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    for k in range(ORDER - 1):
        keep[offsets[:-1] + k] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """A hash of the characters in each row."""
    hashes = np.zeros(len(rows), np.uint64)
    for k in range(rows.shape[1]):
        hashes = mix(hashes * np.uint64(BASE) + rows[:, k].astype(np.uint64) + np.uint64(1))
    return hashes


def ngram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` characters that end at each position from ``length - 1`` on."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    return _row_hashes(np.lib.stride_tricks.sliding_window_view(codes, length))


@dataclass
class Level:
    """One n-gram length: log-probabilities by n-gram, and log-weights of the next shorter length by context."""

    grams: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


@dataclass
class LanguageModels:
    """The models of all ``languages``, shortest n-grams first, and their calibration."""

    languages: list[str]
    levels: list[Level]
    unseen: float
    curve: tuple[float, float] = (0.0, 0.0)
    typical: np.ndarray = field(default_factory=lambda: np.zeros(0))
    stray: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats per character of each text in each language and with each passage in its best one, and the number of characters (0: no letter)."""
        codes, starts = characters(texts)
        total = np.zeros((len(codes), len(self.languages)), np.float32)
        open_ = np.arange(ORDER - 1, len(codes))
        for length in range(ORDER, 0, -1):
            level = self.levels[length - 1]
            hashes = ngram_hashes(codes, length)[open_ - length + 1]
            at = _find(level.grams, hashes)
            known = at >= 0
            total[open_[known]] += level.chances[at[known]]
            open_ = open_[~known]
            if length > 1:
                at = _find(level.contexts, ngram_hashes(codes, length - 1)[open_ - length + 1])
                total[open_[at >= 0]] += level.weights[at[at >= 0]]
        total[open_] += self.unseen
        # The zeros before a text are given, not predicted.
        begin = starts[:-1] + ORDER - 1
        for k in range(ORDER - 1):
            total[starts[:-1] + k] = 0
        if not len(texts):
            return np.zeros((0, len(self.languages))), np.zeros(0), np.zeros(0, np.int64)
        cuts, first = _passages(starts)
        passages = -np.add.reduceat(total, cuts, axis=0, dtype=np.float64)
        counts = starts[1:] - begin
        letters = np.add.reduceat(codes != 0, starts[:-1], dtype=np.int64)
        length = np.maximum(counts, 1)
        return np.add.reduceat(passages, first, axis=0) / length[:, None], np.add.reduceat(passages.min(1), first) / length, np.where(letters > 0, counts, 0)

    def choose(self, texts: list[str]) -> pd.DataFrame:
        """Language, lead over the second language and deviation from the language's typical cross-entropy."""
        entropy, mixed, count = self.entropies(texts)
        order = np.argsort(entropy, axis=1, kind="stable")
        best = np.take_along_axis(entropy, order[:, :1], 1)[:, 0]
        second = np.take_along_axis(entropy, order[:, 1:2], 1)[:, 0] if entropy.shape[1] > 1 else best + 1
        typical = self.typical[order[:, 0]] if len(self.typical) else np.zeros(len(best))
        return pd.DataFrame({"language": order[:, 0], "count": count, "entropy": mixed,
                             "lead": (second - best) * np.sqrt(count), "stray": _deviation(mixed - typical, count)})


def _passages(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages of all texts start, and the number of each text's first passage."""
    parts = np.maximum(np.diff(starts) // PASSAGE, 1)
    first = np.cumsum(parts) - parts
    return np.repeat(starts[:-1] - first * PASSAGE, parts) + np.arange(parts.sum()) * PASSAGE, first


def _deviation(excess: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Nats per character above the typical value, in units of what texts of ``count`` characters vary by."""
    return excess / np.sqrt(1 / np.maximum(count, 1) + VARIATION)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in sorted ``keys``, -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, -1)


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from distinct n-grams of ORDER characters (a row of codes each) and their counts (a column for each language)."""
    by_length = [(grams, counts)]
    while by_length[0][0].shape[1] > 1:
        # A shorter n-gram counts once for each character that it follows.
        longer, held = by_length[0]
        shorter, place = np.unique(longer[:, 1:], axis=0, return_inverse=True)
        continued = np.zeros((len(shorter), held.shape[1]))
        np.add.at(continued, place.ravel(), held > 0)
        by_length.insert(0, (shorter, continued))
    size = len(by_length[0][0]) + 1
    levels, below = [], np.full((1, counts.shape[1]), 1 / size)
    below_grams = np.zeros((1, 0), np.uint32)
    for codes, held in by_length:
        contexts, place = np.unique(codes[:, :-1], axis=0, return_inverse=True)
        place = place.ravel()
        total, kinds = np.zeros((len(contexts), held.shape[1])), np.zeros((len(contexts), held.shape[1]))
        np.add.at(total, place, held)
        np.add.at(kinds, place, held > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        rows = {tuple(g): i for i, g in enumerate(below_grams.tolist())}
        shorter = below[[rows[tuple(g)] for g in codes[:, 1:].tolist()]]
        chance = np.maximum(held - DISCOUNT, 0) / np.maximum(total, 1)[place] + weight[place] * shorter
        levels.append(_level(codes, chance, contexts, weight))
        below, below_grams = chance, codes
    return LanguageModels([], levels, float(np.log(1 / size)))


def _level(codes: np.ndarray, chance: np.ndarray, contexts: np.ndarray, weight: np.ndarray) -> Level:
    grams, before = _row_hashes(codes), _row_hashes(contexts)
    a, b = np.argsort(grams), np.argsort(before)
    return Level(grams[a], np.log(chance[a]).astype(np.float32), before[b], np.log(weight[b]).astype(np.float32))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = batch.to_pandas()
        for language, texts in frame.groupby("lang")["text"]:
            codes, starts = characters(texts.tolist())
            if len(codes) < ORDER:
                continue
            grams = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
            inside = np.ones(len(grams), dtype=bool)
            for k in range(1, ORDER):
                inside[starts[1:-1] - k] = False
            _, first, counts = np.unique(ngram_hashes(codes, ORDER)[inside], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(first), pa.string()), pa.array(list(grams[inside][first].astype(np.int32)), pa.list_(pa.int32())),
                                              pa.array(counts)], names=["lang", "gram", "n"])


NO_LANGUAGE = LanguageModels([], [], 0.0)


def train_languages(labelled: DataFrame, sample: int = 2000, seed: int = 7, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Learn a model for each value of ``lang``.

    About ``sample`` texts of each language, drawn at random, bound what is learned from; a
    quarter of them calibrates the scores and the limits of rejection. Rows without a language
    or a letter teach nothing; if no others are left, the models know no language.
    """
    spark = labelled.sparkSession
    known = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).where("lang is not null and text is not null")
    totals = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    drawn = known.sampleBy("lang", {k: min(1.0, sample / n) for k, n in totals.items()}, seed)
    # Languages of few texts need them all for their models.
    fit = F.col("lang").isin([k for k, n in totals.items() if n >= 40]) & (F.rand(seed) < 0.25)
    drawn = stored(spark, drawn.withColumn("fit", fit), "labelled")
    counted = drawn.where("not fit").select("lang", "text").mapInArrow(_count_ngrams, "lang string, gram array<int>, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    if not languages:
        return NO_LANGUAGE
    codes, place = np.unique(np.array(counted["gram"].tolist(), np.uint32), axis=0, return_inverse=True)
    counts = np.zeros((len(codes), len(languages)))
    counts[place.ravel(), [languages.index(v) for v in counted["lang"]]] = counted["n"]
    return _calibrated(replace(kneser_ney(codes, counts), languages=languages), drawn.where("fit"))


def _calibrated(models: LanguageModels, known: DataFrame) -> LanguageModels:
    shared = known.sparkSession.sparkContext.broadcast(models)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield shared.value.choose(frame["text"].tolist()).assign(lang=frame["lang"].to_numpy())

    rows = known.mapInPandas(measure, "language long, count long, entropy double, lead double, stray double, lang string").where("count > 0").toPandas()
    right = rows["language"].to_numpy() == np.array([models.languages.index(v) if v in models.languages else -1 for v in rows["lang"]])
    typical, stray = np.zeros(len(models.languages)), np.full(len(models.languages), np.inf)
    for k, own in rows[right].groupby("language"):
        typical[k] = np.median(own["entropy"])
        low, middle, high = np.quantile(_deviation(own["entropy"] - typical[k], own["count"]), [0.25, 0.5, 0.75])
        stray[k] = middle + TOLERANCE * max(high - low, NARROWEST)
    return replace(models, curve=fit_logistic(rows["lead"].to_numpy(float), right.astype(float)), typical=typical, stray=stray)


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``rejected`` to the columns of ``docs``.

    ``score`` is the calibrated probability that ``lang_pred`` is right. ``rejected`` marks texts
    that stray much further from their language than known texts do, and texts that are null or have
    no letter; the latter get the language ``und`` and the score 0. Ties go to the language that
    sorts first. Input columns with the names of new ones give way; an empty table stays empty.
    Models that know no language tell none apart: every text is ``und`` with the score 0, and only
    texts without a letter are rejected.
    """
    if not models.languages:
        new = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": ~F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))}
        return docs.select(*[F.col(f"`{c}`") for c in (keep or docs.columns) if c.lower() not in new], *[column.alias(name) for name, column in new.items()])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [shared.value.choose(texts[a:b].fill_null("").to_pylist()) for a, b in slices(texts)]
        rows = pd.concat(found) if found else shared.value.choose([])
        known, own = rows["count"].to_numpy() > 0, rows["language"].to_numpy()
        names = np.where(known, np.array(shared.value.languages, dtype=object)[own], UNKNOWN)
        score = np.where(known, probability(shared.value.curve[0] + shared.value.curve[1] * rows["lead"].to_numpy()), 0.0)
        rejected = ~known | (rows["stray"].to_numpy() > shared.value.stray[own])
        return [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    return with_text_columns(docs, text, fields, compute, keep)
