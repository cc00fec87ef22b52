"""Run an operator over a stream into a file sink with a checkpoint, so a restart resumes where it stopped."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def run_to_files(stream: DataFrame, operator: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                 fmt: str = "parquet", available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Apply ``operator`` to ``stream`` and append its results to files at ``path``.

    Windowed aggregates emit each window once, after the watermark passes its
    end (append mode). The file sink and the checkpoint together make the
    output exactly-once across restarts.
    """
    writer = (operator(stream).writeStream.format(fmt).outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


class LateRows(StreamingQueryListener):
    """Adds up the rows that stateful operators dropped as later than the watermark, by query id.

    Register it with ``spark.streams.addListener`` before the queries start. It counts every
    progress report as it comes, however many Spark keeps, and goes on when a query restarts.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
