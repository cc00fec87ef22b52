"""Exact search for the largest inner products of integer vectors.

Vectors are sorted by descending length and packed into blocks. The longest ones
give each query a first list of results, whose last score is a bar for the rest:
a block is skipped if the product of lengths can't reach the bar. Within a block,
vectors are turned onto the main axes of the data (from a singular value
decomposition), so that the first few coordinates nearly settle the product; by
Cauchy-Schwarz the remaining coordinates add at most the product of their lengths,
and only vectors that could still reach the bar are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import stored

# Vectors in a block, and leading axes that the first look takes.
BLOCK, LEADING = 2048, 16


def integer_vectors(rows: DataFrame, scale: float, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` with floor(scale * x) of each component; rows with null or non-finite components or no vector are left out."""
    parts = F.col(f"`{vector}`").cast("array<double>")
    usable = parts.isNotNull() & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(usable).select(F.col(f"`{vec_id}`").alias("id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"))


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Main axes of all vectors as columns, by descending share of their squared lengths."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width)), pa.array(total.ravel())], names=["at", "sum"])

    sums = vectors.select("vector").mapInArrow(products, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).toPandas()
    total = np.zeros(width * width)
    total[sums["at"]] = sums["sum"]
    return np.linalg.svd(total.reshape(width, width))[0]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector, with zeros behind the shorter ones."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.repeat(np.arange(len(vectors)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _blocks(vectors: DataFrame, width: int, count: int) -> DataFrame:
    """Blocks of ``count`` vectors in all, of similar length: ``ids``, ``rows`` (64-bit floats) and the greatest length, ``reach``."""
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = vectors.withColumn("norm", norm).repartitionByRange(parts, F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
    # Full blocks matter more than many tasks.
    ordered = ordered.coalesce(max(1, count // (2 * BLOCK)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                some = batch.slice(first, BLOCK)
                rows = _matrix(some.column("vector"), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some.column("id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()], pa.binary()), pa.array([rows.tobytes()], pa.binary()),
                     pa.array([float(np.sqrt((rows ** 2).sum(1).max()))])], names=["ids", "rows", "reach"])

    return ordered.select("id", "vector").mapInArrow(run, "ids binary, rows binary, reach double")


def best_products(queries: np.ndarray, query_ids: np.ndarray, bars: np.ndarray, vectors: np.ndarray, ids: np.ndarray, axes: np.ndarray, k: int) -> pd.DataFrame:
    """For each query, up to ``k`` vectors whose products reach its bar and are the largest of the block; ties go to smaller ids."""
    turned, asked = vectors @ axes, queries @ axes
    rest = np.sqrt((turned[:, LEADING:] ** 2).sum(1))
    beyond = np.sqrt((asked[:, LEADING:] ** 2).sum(1))
    # The bound is loosened by more than rounding can take away.
    slack = 1e-6 * (1 + np.sqrt((asked ** 2).sum(1)) * np.sqrt((turned ** 2).sum(1)).max(initial=0))
    bound = asked[:, :LEADING] @ turned[:, :LEADING].T + np.outer(beyond, rest) + slack[:, None]
    possible = (bound >= bars[:, None]) & (ids[None, :] != query_ids[:, None])
    found = []
    for q in np.flatnonzero(possible.any(1)):
        at = np.flatnonzero(possible[q])
        scores = np.rint(vectors[at] @ queries[q]).astype(np.int64)
        at, scores = at[scores >= bars[q]], scores[scores >= bars[q]]
        if len(at) > k:
            least = np.partition(scores, len(at) - k)[len(at) - k]
            at, scores = at[scores >= least], scores[scores >= least]
        order = np.lexsort((ids[at], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[at[order]], "score": scores[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query, among all rows with another id.

    ``vectors`` has ``id`` (a whole number) and ``vector`` (whole numbers whose products stay
    below 2**53); ``is_query`` picks the queries. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores rank by smaller id. Shorter vectors count as filled up with zeros.
    Rows with a null id take no part. Rows that repeat a query's id are not among its results;
    repeated other rows are results of their own, and a repeated query is answered once. With fewer
    than ``k`` other rows all are returned; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("id is not null")
    width, count = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(1)), F.count("*")).first()
    queries = vectors.where(is_query).dropDuplicates(["id"])
    blocks = stored(spark, _blocks(vectors, width, count), "blocks")
    # A few of the longest blocks are enough to give every query k other rows.
    longest = blocks.orderBy(F.desc("reach"), "ids").limit(2 + 2 * k // BLOCK).collect()
    shared = spark.sparkContext.broadcast((_axes(vectors, width), [(_ids(r), _rows(r, width)) for r in longest]))

    def bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, first = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                ids, rows = _ids(row), _rows(row, width)
                found = pd.concat([best_products(rows, ids, np.full(len(ids), -np.inf), v, i, axes, k) for i, v in first])
                kth = found.groupby("query_id")["score"].agg(lambda s: s.nlargest(k).iloc[-1] if len(s) >= k else -np.inf)
                bar = kth.reindex(ids).fillna(-np.inf).to_numpy(np.float64)
                yield pa.RecordBatch.from_pylist([{"query_ids": row["ids"], "queries": row["rows"], "bars": bar.tobytes(), "least": float(bar.min()), "query_reach": row["reach"]}])

    asked = _blocks(queries, width, queries.count()).mapInArrow(bars, "query_ids binary, queries binary, bars binary, least double, query_reach double")
    # Each block of queries visits all slots, and there meets the blocks that can reach one of its bars.
    slots = max(1, count // (8 * BLOCK))
    asked = asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    placed = blocks.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    pairs = placed.join(asked, (placed["slot"] == asked["slot"]) & (F.col("reach") * F.col("query_reach") * (1 + 1e-9) >= F.col("least")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = shared.value[0]
        for batch in batches:
            for k_th in range(len(batch)):
                row = batch.slice(k_th, 1).to_pylist()[0]
                found = best_products(np.frombuffer(row["queries"]).reshape(-1, width), np.frombuffer(row["query_ids"], np.int64),
                                      np.frombuffer(row["bars"]), _rows(row, width), _ids(row), axes, k)
                yield pa.RecordBatch.from_pandas(found, RESULT, preserve_index=False)

    results = pairs.select("ids", "rows", "query_ids", "queries", "bars").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _ids(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], np.int64)


def _rows(row: dict, width: int) -> np.ndarray:
    return np.frombuffer(row["rows"]).reshape(-1, width)
