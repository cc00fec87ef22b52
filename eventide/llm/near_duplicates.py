"""Grouping documents whose sets of word shingles are nearly equal.

One hash function orders all shingles, and a document's sketch is its smallest
hashes. Inverted lists of these retained values bring similar documents together.
Documents with equal sets count as one from the start. Each set is listed under
the values that fewest sets share, so a line that stands in a third of the corpus
brings nobody together unless little else is in the documents. Within the groups
that the lists connect, the sketch of a pair's union estimates its similarity, and
pairs that pass are confirmed on their full sets. A pair that other links already
join needs no check, so a group of copies costs about one link a member.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components, stored
from eventide.llm.words import Words, hash_words, slices

# Retained values by which a set can be listed, at least, and the greatest chance that two similar sets share no list.
RETAINED, MISSED = 24, 1e-6
# Size of the sketches that estimate a pair's similarity, and the standard errors that an estimate may fall short.
SKETCH, ERRORS = 128, 5.0
# Shingles of a group that one task takes at once; a larger group is split into blocks that are compared pair by pair.
BLOCK_SHINGLES = 2_000_000


def listing(percent: int) -> tuple[int, int]:
    """How many values to retain of a set, and under how many of them, the rarest first, to list it.

    A pair goes unseen if as many retained values of one set as it is listed under are missing in
    the other. That is likeliest where one set contains the other: each value of the larger one
    is then missing with a chance of 1 - ``percent`` / 100.
    """
    missing = 1 - percent / 100
    if missing <= 0:
        return RETAINED, 1
    retained = max(RETAINED, math.ceil(math.log(MISSED) / math.log(missing)))
    listed, chance = retained, missing ** retained
    while listed > 1:
        chance += math.comb(retained, listed - 1) * missing ** (listed - 1) * (1 - missing) ** (retained - listed + 1)
        if chance > MISSED:
            break
        listed -= 1
    return retained, listed


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order; a text of fewer words has its whole sequence as one."""
    windows = {n: words.windows(n) for n in range(1, size + 1)}
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:]):
        n = min(high - low, size)
        sets.append(np.unique(windows[n][low:high - n + 1]) if n else np.zeros(0, np.uint64))
    return sets


def _signatures(docs: DataFrame, size: int, retained: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, stop in slices(texts):
                sets = shingle_sets(hash_words(texts[start:stop], lower=True), size)
                rows = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([
                    rows.column("id"), rows.column("place"),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s[:retained].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], names=["id", "place", "set", "n", "low"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, place long, set binary, n long, low array<long>")


def _listed(sets: DataFrame, listed: int) -> DataFrame:
    """Links of sets that stand in a common list to the list's first member."""
    values = sets.select("set", F.explode("low").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    rarest = values.join(shared, "value").groupBy("set").agg(F.array_sort(F.collect_list(F.struct("sets", "value"))).alias("shared"))
    # Values that no other set has take up the first places.
    alone = F.size("low") - F.size("shared")
    lists = rarest.join(sets, "set").select("set", F.explode(F.slice("shared", F.lit(1), F.greatest(F.lit(0), listed - alone))).alias("entry"))
    lists = lists.select("set", F.col("entry.value").alias("value"))
    return lists.join(lists.groupBy("value").agg(F.min("set").alias("head")), "value").select(F.col("set").alias("a"), F.col("head").alias("b"))


def similar_links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with a similarity of ``percent`` or more do.

    ``side`` limits the comparison to pairs of sets on different sides.
    """
    count, most = len(sets), np.uint64(0xFFFFFFFFFFFFFFFF)
    sizes = np.array([len(s) for s in sets])
    sketches = np.full((count, SKETCH), most)
    for row, s in zip(sketches, sets):
        row[:min(len(s), SKETCH)] = s[:SKETCH]
    reach = np.where(sizes > SKETCH, sketches[:, -1], most)
    values, entry = np.unique(sketches, return_inverse=True)
    entry = entry.reshape(count, SKETCH)
    order = np.argsort(entry, axis=None, kind="stable")
    owners = order // SKETCH
    first = np.searchsorted(entry.ravel()[order], np.arange(len(values) + 1))
    group, links = np.arange(count), []
    for x in range(count):
        held = entry[x, :min(sizes[x], SKETCH)]
        lengths = first[held + 1] - first[held]
        at = np.repeat(first[held] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[at], minlength=count)
        maybe = np.flatnonzero((common > 0) & (group != group[x]))
        maybe = maybe[maybe > x]
        if side is not None:
            maybe = maybe[side[maybe] != side[x]]
        # Up to the lesser reach both sketches are complete, and so is the sketch of the union.
        limit = np.minimum(reach[x], reach[maybe])
        union = np.searchsorted(sketches[x, :len(held)], limit, side="right") - common[maybe]
        union = union + np.minimum((sketches[maybe] <= limit[:, None]).sum(1), np.minimum(sizes[maybe], SKETCH))
        estimate = common[maybe] / union
        maybe = maybe[estimate >= percent / 100 - ERRORS * np.sqrt(percent / 100 * (1 - percent / 100) / union)]
        maybe = maybe[100 * np.minimum(sizes[x], sizes[maybe]) >= percent * np.maximum(sizes[x], sizes[maybe])]
        while len(maybe):
            some, maybe = maybe[:256], maybe[256:]
            members = np.concatenate([sets[y] for y in some])
            place = np.searchsorted(sets[x], members)
            place[place == sizes[x]] = 0
            shared = np.add.reduceat(sets[x][place] == members, np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            for y in some[100 * shared >= percent * (sizes[x] + sizes[some] - shared)]:
                if group[y] != group[x]:
                    links.append((x, int(y)))
                    group[group == group[y]] = group[x]
            maybe = maybe[group[maybe] != group[x]]
    return links


def _confirmed(docs: DataFrame, sets: DataFrame, grouped: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between similar sets of each group."""
    members = grouped.select(F.col("node").alias("set"), F.col("root").alias("group")).join(sets.select("set", "n", "place"), "set")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "group").withColumn("block", F.pmod(F.hash("set"), "blocks"))
    texts = docs.select("place", "text").join(members.select("place", "set", "group", "block", "blocks"), "place")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                rows = batch.slice(start, stop - start)
                found = shingle_sets(hash_words(rows.column("text"), lower=True), size)
                # Another document with the same place key isn't the one that stands for the set.
                same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() == known for s, known in zip(found, rows.column("set").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("group", "set", "block", "blocks")), pa.array([s.tobytes() for s in found], pa.binary())],
                    names=["group", "set", "block", "blocks", "shingles"]).filter(pa.array(same))

    whole = texts.mapInArrow(full_sets, "group binary, set binary, block int, blocks int, shingles binary")
    paired = whole.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set").sort_values("set", ignore_index=True)
        side = rows["block"].to_numpy()
        found = similar_links([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent, side if (side != side[0]).any() else None)
        return pd.DataFrame({"a": [rows["set"][x] for x, _ in found], "b": [rows["set"][y] for _, y in found]}, dtype=object)

    return paired.groupBy("group", F.least("block", "other"), F.greatest("block", "other")).applyInPandas(confirm, "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` hundredths or more.

    A document's set holds its distinct shingles of ``size`` words, A-Z lower-cased; with fewer
    words, the whole sequence is the one shingle. Returns a row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether that is its own). Null or wordless texts have no shingles and are linked
    with nothing. Rows that repeat an id are documents of their own; a component of null ids
    alone has a null ``component_id`` and is kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ident, body = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    docs = docs.select(ident.alias("id"), body.alias("text"), F.when(ident.isNull(), F.xxhash64(body)).otherwise(F.xxhash64(ident)).alias("place"))
    retained, listed = listing(percent)
    signatures = stored(spark, _signatures(docs, size, retained), "signatures")
    sets = signatures.where("set is not null").groupBy("set").agg(
        F.first("n").alias("n"), F.first("low").alias("low"), F.min("place").alias("place"), F.min("id").alias("id"))
    sets = stored(spark, sets, "sets")
    links = _confirmed(docs, sets, components(_listed(sets, listed)), size, percent)
    linked = components(links)
    roots = sets.join(linked.withColumnRenamed("node", "set"), "set", "left").select("set", "id", F.coalesce("root", "set").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    found = signatures.join(roots.join(smallest, "root").select("set", "component_id"), "set", "left")
    component = F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
