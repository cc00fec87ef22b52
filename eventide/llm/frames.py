"""Running a batch function over the texts of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def with_text_columns(docs: DataFrame, text: str, fields: list[StructField],
                      compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """Append columns that ``compute`` derives from a batch of texts.

    ``keep`` names the input columns to return (all by default). An input column
    with the name of a new one gives way to it. The rows stay in their partitions:
    nothing is shuffled.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    source = "_text_to_read"
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(source))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [*kept, *(f.name for f in fields)]
            columns = [*batch.columns[:len(kept)], *compute(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:len(kept)], *fields]))
