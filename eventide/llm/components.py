"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir


def stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back: later steps neither recompute them nor lose them with an executor."""
    path = work_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b`` of any one orderable type; the result has
    ``node`` and ``root``, a row for each node of a link between two different nodes.
    Each pass points the larger neighbours of every node at its smallest neighbour, then
    the node itself, until every component is a star around its smallest node; the number
    of passes grows with the logarithm of the longest chain. A node's neighbours are never
    gathered: both steps are an aggregation and a join.
    """
    spark = links.sparkSession
    pairs = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        size = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if size == before or size[0] == 0:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct())
        before = size
        both = pairs.union(pairs.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(spark, small.union(lowest).distinct(), "links")
