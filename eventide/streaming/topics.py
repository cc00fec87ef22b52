"""Running topic reports on streams: upserted per-key totals and a complete-mode top list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.topics import decode_fields, distinct_records


def upsert_stream(updates: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str = "10 seconds") -> StreamingQuery:
    """Write an update-mode aggregate as an upsert log: each batch's changed rows under its batch id."""
    def each(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    writer = updates.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """Current rows of an upsert log: for each key, the row of the latest batch."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c != "batch_id"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
            .select(*[F.col("_r")[c].alias(c) for c in cols]))


def top_pages_stream(raw: DataFrame, path: str, checkpoint: str, k: int = 5, min_clicks: int = 100,
                     available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Keep the all-time top ``k`` click pages, rewritten after every batch once ``min_clicks`` are seen.

    The per-page counts are a complete-mode aggregate (one row per page); each
    batch ranks that small table.
    """
    clicks = decode_fields(distinct_records(raw, "user-clicks"), "user-clicks").filter(F.col("j.page").isNotNull())
    counts = clicks.groupBy(F.col("j.page").alias("page")).agg(F.count(F.lit(1)).alias("clicks"))

    def each(batch: DataFrame, batch_id: int) -> None:
        seen = batch.agg(F.sum("clicks")).first()[0] or 0
        top = batch.orderBy(F.col("clicks").desc(), F.col("page").asc()).limit(k)
        if seen < min_clicks:
            top = top.limit(0)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("clicks").desc(),
                                                                            F.col("page").asc())))
        ranked.write.mode("overwrite").parquet(path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
