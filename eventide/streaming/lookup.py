"""Enrich a stream from a dimension that changes: the dimension is re-read for every micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.warehouse import country_lookup


def lookup_stream(events: DataFrame, load_countries: Callable[[], DataFrame], path: str, checkpoint: str,
                  available_now: bool = True, processing_time: str = "1 hour") -> StreamingQuery:
    """Append each batch of events, enriched with the dictionary as it stands at that batch, to ``path``.

    ``load_countries`` is called once per micro-batch, so refreshed dictionary
    files are picked up without restarting the query. Output is written per
    batch id, so a replayed batch replaces its own rows.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        enriched = country_lookup(batch, load_countries()).withColumn("batch_id", F.lit(batch_id))
        (enriched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(path))

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
