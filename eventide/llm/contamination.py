"""Finding passages of benchmark questions and answers in documents.

All windows of words of the benchmark form one Aho-Corasick automaton, so that a
single pass over a normalised text finds every window at once. The matches are
mapped back to character offsets of the original text. The documents stay in
their partitions. An automaton has a bounded size; a larger benchmark is dealt
over several, which take their turns on the documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Bytes of benchmark text in one automaton, which takes some hundred bytes of memory for each.
AUTOMATON_TEXT = 500_000

# Digits, letters and all bytes above ASCII form words; A-Z fold to a-z; the rest separates.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")

PASSAGE = StructType([StructField(name, LongType()) for name in ("first_word", "end_word", "start", "end")])


def item_windows(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """An automaton of every window of the items; each match gives its number of words and the ids of its items."""
    owners = defaultdict(set)
    for item, text in items:
        words = (text or "").encode().translate(NORMAL).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[b" ".join([b"", *words[i:i + window], b""]).decode("latin-1")].add(item)
    automaton = ahocorasick.Automaton()
    for key, ids in owners.items():
        automaton.add_word(key, (key.count(" ") - 1, tuple(ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan(text: str | None, automaton: ahocorasick.Automaton, found: list[tuple[int, int]], items: set[str]) -> int:
    """Add the word ranges and items that occur in a text; returns its number of words."""
    words = (text or "").encode().translate(NORMAL).split()
    if words and len(automaton):
        normal = b" ".join([b"", *words, b""])
        before, at = 0, 0
        for end, (length, ids) in automaton.iter(normal.decode("latin-1")):
            before, at = before + normal.count(b" ", at, end), end
            found.append((before - length, before))
            items.update(ids)
    return len(words)


def _passages(text: str, ranges: list[tuple[int, int]]) -> list[dict]:
    """Join overlapping and adjoining word ranges and find their character offsets in the text."""
    joined: list[list[int]] = []
    for first, end in sorted(ranges):
        if joined and first <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([first, end])
    raw = text.encode()
    spans = [m.span() for m in WORD.finditer(raw.translate(NORMAL))]
    return [{"first_word": a, "end_word": b, "start": len(raw[:spans[a][0]].decode()), "end": len(raw[:spans[b - 1][1]].decode())}
            for a, b in joined]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Mark the words of each document that lie in any occurrence of a benchmark window.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.
    Returns the columns of ``docs`` plus ``n_words``, ``passages`` (joined hit ranges: word
    numbers and character offsets), ``n_hit`` (words in them) and ``items`` (the ids, as sorted
    strings, of the items with occurring windows); input columns of these names give way. Null
    and wordless texts have no words and no hits. Items without words never match; an item with
    a null id marks words but is not listed. Repeated ids count as one item.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("id"), F.col(f"`{item_text}`").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // AUTOMATON_TEXT) or 1
    new = ("n_words", "passages", "items")
    kept = [c for c in docs.columns if c.lower() not in (*new, "n_hit")]
    schema = StructType([*(docs.schema[c] for c in kept), StructField("n_words", LongType()),
                         StructField("passages", ArrayType(PASSAGE)), StructField("items", ArrayType(StringType()))])
    found = docs.select(*[F.col(f"`{c}`") for c in kept])
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        windows = spark.sparkContext.broadcast(item_windows([tuple(r) for r in chosen.collect()], window))

        def run(batches: Iterator[pa.RecordBatch], windows=windows, earlier=block > 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, passages, ids = [], [], []
                known = batch.select(["passages", "items"]).to_pylist() if earlier else [None] * len(batch)
                for body, row in zip(batch.column(text), known):
                    body = body.as_py()
                    ranges = [(p["first_word"], p["end_word"]) for p in row["passages"]] if row else []
                    seen = set(row["items"]) if row else set()
                    counts.append(_scan(body, windows.value, ranges, seen))
                    passages.append(_passages(body, ranges) if ranges else [])
                    ids.append(sorted(seen))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(kept)], pa.array(counts, pa.int64()),
                     pa.array(passages, pa.list_(pa.struct([(f.name, pa.int64()) for f in PASSAGE]))), pa.array(ids, pa.list_(pa.string()))],
                    names=[*kept, *new])

        found = found.mapInArrow(run, schema)
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["end_word"] - p["first_word"])
    return found.withColumn("n_hit", hit)
