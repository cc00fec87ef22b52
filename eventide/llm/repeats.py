"""Removing passages that occur more than once in a corpus.

A window of ``window`` consecutive words is repeated if its word sequence starts
at any other place, in the same document or another. The search goes by doubling
lengths: short windows are counted first, only windows whose short part is
repeated are extended to twice that length and counted again, and so on up to
``window`` words. Words covered by a window that survives every length go.

What travels is small. At the shortest length each full window sends only its
smallest sub-window hash, which equal windows choose alike. Counts are plain
sums by hash, so a passage that fills a third of the corpus combines before the
shuffle. And since nearly all extended windows are repeated, the documents get
back the hashes that occur once, not those that are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.llm.words import Words, contains, hash_words, slices


def doubling_lengths(window: int, shortest: int) -> list[int]:
    """``window`` and its halves, rounded up, until one has at most ``shortest`` words."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _running(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``span`` consecutive values, in about log2(span) passes."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _surviving(words: Words, lengths: list[int], once: list[np.ndarray]) -> np.ndarray:
    """For each position, whether a full window starts there whose parts at the lengths counted so far are repeated."""
    window = lengths[-1]
    count = max(0, len(words.hashes) - window + 1)
    alive = words.fits(window, count)
    for length, single in zip(lengths, once):
        hashes = words.windows(length)
        if length == lengths[0] < window:
            hashes = _running(hashes, window - length + 1, np.minimum)
        alive &= ~contains(hashes[:count], single)
    return alive


def _to_count(words: Words, lengths: list[int], once: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes to count at the next length."""
    length, window = lengths[len(once)], lengths[-1]
    alive = _surviving(words, lengths, once)
    hashes = words.windows(length)
    if once or length == window or not len(alive):
        at = np.flatnonzero(alive)
        return at, hashes[at]
    # A part counts if it is the smallest of any full window around it.
    span = window - length
    smallest = np.zeros(len(alive) + 2 * span, dtype=np.uint64)
    smallest[span:span + len(alive)] = np.where(alive, _running(hashes, span + 1, np.minimum), 0)
    at = np.flatnonzero(_running(smallest, span + 1, np.maximum) == hashes)
    return at, hashes[at]


def _once(batch: pa.RecordBatch, levels: int, start: int, stop: int) -> list[np.ndarray]:
    """The once-only hashes of a slice of documents by length. Each occurs in one document only, so the sets can be joined."""
    arrays = [batch.column(f"_once{k}")[start:stop] for k in range(levels)]
    return [a.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for a in arrays]


def _window_counts(rows: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """Hashes of the next length that occur once, gathered by document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("_text"), batch.column("_key").to_numpy()
            for start, stop in slices(texts):
                words = hash_words(texts[start:stop])
                at, hashes = _to_count(words, lengths, _once(batch, level, start, stop))
                hashes, some, counts = np.unique(hashes, return_index=True, return_counts=True)
                owner = keys[start:stop][np.searchsorted(words.first, at[some], side="right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(owner), pa.array(counts)], names=["_hash", "_key", "_n"])

    counted = rows.mapInArrow(run, "_hash long, _key long, _n long").groupBy("_hash").agg(F.sum("_n").alias("_n"), F.min("_key").alias("_key"))
    return counted.where("_n = 1").groupBy("_key").agg(F.collect_list("_hash").alias(f"_once{level}"))


def _cut(words: Words, covered: np.ndarray, doc: int) -> str:
    """The text of one document without its covered words and the white space after them."""
    low, high = words.first[doc], words.first[doc + 1]
    begin, end = words.offsets[doc], words.offsets[doc + 1]
    starts = np.append(words.starts[low:high], end)
    change = np.flatnonzero(np.diff(covered[low:high], prepend=False, append=False))
    keep, at = [], begin
    for gone, back in zip(change[::2], change[1::2]):
        keep.append(words.data[at:starts[gone]].tobytes())
        at = starts[back]
    keep.append(words.data[at:end].tobytes())
    return b"".join(keep).decode()


def _place_key(doc_id: str, text: str) -> Column:
    """Routes hashes back to their document. Documents that share a key do no harm: a once-only hash fits one of them only."""
    return F.when(F.col(f"`{doc_id}`").isNull(), F.xxhash64(f"`{text}`")).otherwise(F.xxhash64(f"`{doc_id}`"))


def remove_repeats(docs: DataFrame, window: int = 35, shortest: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that a repeated window covers out of ``text``.

    Returns the columns of ``docs`` with the cleaned text, plus ``n_words`` (before) and
    ``n_removed``; input columns of these names give way. A removed word takes the white
    space after it along; the rest of a text keeps its form. A null text stays null and has
    no words; texts shorter than a window stay whole. Repeated rows count as places of their
    own, so their windows are repeated. Ids may be null or repeated. An empty table gives an
    empty result.
    """
    lengths = doubling_lengths(window, shortest)
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", text.lower())]
    keyed = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"), _place_key(doc_id, text).alias("_key"))
    # The texts move once; each later step reads the same shuffle files.
    placed = keyed.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_key")
    rows = keyed.select("_text", "_key")
    for level in range(len(lengths)):
        once = _window_counts(rows, lengths, level)
        placed = placed.join(once, "_key", "left")
        rows = placed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text")
            for start, stop in slices(texts):
                words = hash_words(texts[start:stop])
                repeated = np.flatnonzero(_surviving(words, lengths, _once(batch, len(lengths), start, stop)))
                edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                edges[repeated] += 1
                edges[repeated + window] -= 1
                covered = np.cumsum(edges)[:-1] > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
                clean = texts[start:stop]
                if len(repeated):
                    clean = clean.to_pylist()
                    for doc in np.flatnonzero(removed):
                        clean[doc] = _cut(words, covered, doc)
                    clean = pa.array(clean, pa.string())
                same = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [*(same.column(c) for c in kept), clean, pa.array(np.diff(words.first)), pa.array(removed)],
                    names=[*kept, text, "n_words", "n_removed"])

    schema = StructType([*(docs.schema[c] for c in kept), StructField(text, StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return rows.mapInArrow(run, schema).select(*[c for c in docs.columns if c.lower() not in ("n_words", "n_removed")], "n_words", "n_removed")
