"""Counters that live in a stream's state, read back as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def count_anomalies(flags: DataFrame, checkpoint: str, available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Keep each sensor's number of anomalies and the time of the latest in the state at ``checkpoint``.

    ``flags`` is a stream of readings with ``is_anomaly``. A query started again on the same
    checkpoint goes on from the counts that it left.
    """
    counters = flags.groupBy("sensor_id").agg(F.sum(F.col("is_anomaly").cast("long")), F.max(F.when(F.col("is_anomaly"), F.col("timestamp"))))
    writer = counters.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counters(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counters as they stand after the latest batch: ``sensor_id``, ``anomaly_count``, ``last_anomaly``."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.sensor_id", F.col("value.sum").alias("anomaly_count"), F.col("value.max").alias("last_anomaly"))
