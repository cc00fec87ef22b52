"""Finding and collapsing runs: passages that repeat one group of words over and over.

A run is a stretch of consecutive words in which words one period apart are equal,
for at least four periods, and which no neighbouring word continues. Minimizers find
them at every scale. A scale looks for periods of more than ``w`` and up to ``2 * w``
words: it hashes all stretches of ``2 * w`` words and picks the smallest hash of any
``w`` neighbouring ones. Within a run the picks recur at a distance of exactly one
period, so two picks in a row with equal hashes give a place and a period from which
the run is extended word by word. Periods too short for this are found by comparing
all words with those a few places on.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventide.llm.frames import with_text_columns
from eventide.llm.words import Words, hash_words, slices, window_hashes

# Periods up to this many words are found by direct comparison. A power of two.
SHORT = 8
# A run has at least this many words, and this many periods.
WORDS, PERIODS = 6, 4

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
RUN_ARROW = pa.struct([(f.name, pa.int64()) for f in RUN])


def least_length(period: int) -> int:
    return max(WORDS, PERIODS * period)


def _extreme(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``span`` neighbouring values; ``span`` is a power of two."""
    width = 1
    while width < span:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def minimizer_pairs(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring minimizers with equal hashes that are more than ``width`` and at most twice as far apart."""
    hashes = window_hashes(words, 2 * width)
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    smallest = _extreme(hashes, width, np.minimum)
    # A place is picked if its hash is the smallest of any group around it.
    padded = np.zeros(len(smallest) + 2 * (width - 1), dtype=np.uint64)
    padded[width - 1:width - 1 + len(smallest)] = smallest
    picks = np.flatnonzero(_extreme(padded, width, np.maximum) == hashes)
    picks = picks[np.argsort(hashes[picks], kind="stable")]
    apart = np.diff(picks)
    pairs = (hashes[picks[1:]] == hashes[picks[:-1]]) & (apart > width) & (apart <= 2 * width)
    return picks[:-1][pairs], apart[pairs]


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading words two sequences share, compared in growing pieces."""
    done, size, end = 0, 64, min(len(left), len(right))
    while done < end:
        differ = np.flatnonzero(left[done:min(done + size, end)] != right[done:min(done + size, end)])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, size * 2
    return end


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start and period, in texts of ``sizes`` words that follow each other.

    A value that occurs nowhere else has to stand after each text and is not counted in its size.
    """
    found: dict[tuple[int, int], int] = {}  # the smallest period of a stretch comes first
    for period in range(1, min(SHORT, int(sizes.max(initial=0)) // PERIODS + 1) + 1):
        same = np.zeros(max(0, len(words) - period) + 2, dtype=bool)
        same[1:-1] = words[:-period] == words[period:]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2] + period
        for k in np.flatnonzero(ends - starts >= least_length(period)):
            found.setdefault((int(starts[k]), int(ends[k])), period)
    width = SHORT
    while len(long := np.flatnonzero(np.repeat(sizes >= PERIODS * (width + 1), sizes + 1))):
        at, apart = minimizer_pairs(words[long], width)
        at, order = long[at], np.lexsort((at, apart))
        end, period = 0, 0
        for k in order:
            if apart[k] == period and at[k] < end:
                continue  # within the run just found
            place, period = int(at[k]), int(apart[k])
            end = place + _agree(words[place:], words[place + period:]) + period
            start = place - _agree(words[:place][::-1], words[:place + period][::-1][:place])
            if end - start >= least_length(period):
                found.setdefault((start, end), period)
        width *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_words(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the marked words and the white space after each of them."""
    after = np.minimum(np.append(words.starts[1:], len(words.data)), np.repeat(words.offsets[1:], np.diff(words.first)))
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[words.starts[gone]] += 1
    change[after[gone]] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data[kept])).cast(pa.string())


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run of most periods; of equal ones the first, then that of the shortest period."""
    return max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)


def _runs_of_slice(texts: pa.Array) -> list[pa.Array]:
    words = hash_words(texts)
    sizes = np.diff(words.first)
    marks = np.random.default_rng(len(words.hashes)).integers(0, 1 << 63, len(sizes), dtype=np.uint64)
    by_text: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    places = words.first[:-1] + np.arange(len(sizes))  # of the texts among words and marks
    for start, length, period in find_runs(np.insert(words.hashes, words.first[1:], marks), sizes):
        text = int(np.searchsorted(places, start, side="right")) - 1
        by_text[text].append((start - int(places[text]), length, period))
        change[start - text + period] += 1
        change[start - text + length] -= 1
    rows = lambda runs: [dict(zip(RUN.names, run)) if run else None for run in runs]
    return [pa.array(sizes), pa.array([rows(runs) for runs in by_text], pa.list_(RUN_ARROW)),
            pa.array(rows(map(_strongest, by_text)), RUN_ARROW), without_words(words, np.cumsum(change[:-1]) > 0)]


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the runs of each text and cut every run down to its first period.

    Words are runs of bytes other than ASCII white space. Adds ``n_words``; ``runs``, an array of
    ``start`` (word number from 0), ``length`` and ``period`` in words, by start and period;
    ``strongest``, the run of most periods (null without runs); and ``collapsed``, the text without
    the words that follow the first period of any run. A cut word takes the white space after it
    along. ``keep`` names the input columns to return (all by default); those with the names of new
    ones give way. Null and wordless texts have no runs; a null text collapses to an empty one.
    Nothing is shuffled, and repeated rows are rows of their own.
    """
    fields = [StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("strongest", RUN), StructField("collapsed", StringType())]
    kinds = [pa.int64(), pa.list_(RUN_ARROW), RUN_ARROW, pa.string()]

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = [_runs_of_slice(texts[start:stop]) for start, stop in slices(texts)]
        return [pa.concat_arrays([part[k] for part in parts]) if parts else pa.array([], kind) for k, kind in enumerate(kinds)]

    return with_text_columns(docs, text, fields, compute, keep)
