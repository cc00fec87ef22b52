"""Keep a rollup up to date from a stream: each micro-batch adds its partials under its batch id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.rollups import RollupSpec, compact, write_partials


def maintain_rollup(stream: DataFrame, spec: RollupSpec, path: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Start a query that folds every micro-batch into the rollup stored at ``path``.

    History is never rescanned: a batch only writes its own partials. The
    checkpoint records which batches are done, and a batch that is replayed
    after a failure rewrites the same batch-id partition, so it is counted once.
    After every ``compact_every`` batches the stored partials are merged into one set.
    """
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        write_partials(batch, spec, path, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, spec, path)

    writer = stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
