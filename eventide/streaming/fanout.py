"""Deliver each micro-batch of conformed feeds to a topic, a table and stamped file snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.conform import FEEDS
from eventide.sources import files
from eventide.streaming.ingest import unseen_records


def topic_records(df: DataFrame, key: str | None) -> DataFrame:
    """Rows as topic records: an optional key and the row as JSON text."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def write_snapshot(df: DataFrame, root: str, stamp: str) -> None:
    """Stamped CSV and JSON-lines copies, and a ``latest`` CSV that is replaced each time."""
    files.write_csv(df, f"{root}/snapshot={stamp}/csv")
    files.write_json_lines(df, f"{root}/snapshot={stamp}/json")
    files.write_csv(df, f"{root}/latest")


def deliver_batch(batch: DataFrame, batch_id: int, topic_root: str, table_root: str, snapshot_root: str) -> None:
    """Conform one batch's new topic records and write every feed to its three sinks.

    Every write is keyed by the batch id (a topic-file partition, a table
    partition, a snapshot stamp), so a replayed batch overwrites its own output.
    """
    batch = unseen_records(batch, batch_id, f"{table_root}/delivered_keys").persist()
    try:
        for feed, (conform, table, entity, key) in FEEDS.items():
            rows = conform(batch)
            (topic_records(rows, key).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").json(f"{topic_root}/{feed}"))
            files.append_time_partitioned(rows, f"{table_root}/{table}", f"b{batch_id:08d}", entity)
            write_snapshot(rows, f"{snapshot_root}/{feed}", f"b{batch_id:08d}")
    finally:
        batch.unpersist()


def fan_out(stream: DataFrame, topic_root: str, table_root: str, snapshot_root: str, checkpoint: str,
            available_now: bool = True, processing_time: str = "30 seconds") -> StreamingQuery:
    """Start a query that delivers every micro-batch of topic records to all sinks."""
    writer = stream.writeStream.foreachBatch(
        lambda b, i: deliver_batch(b, i, topic_root, table_root, snapshot_root)).option("checkpointLocation",
                                                                                      checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
