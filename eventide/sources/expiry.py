"""Moving rows that are older than a retention period from month-partitioned tables to archives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.functions.frames import materialize
from eventide.session import use_utc
from eventide.sources.files import write_by_month
from eventide.sources.tables import read_if_there

# Partition columns of ingested fact tables, and that of archives for the instant before which rows had expired.
PARTS, EXPIRED = ("month", "batch_id"), "expired_before"


def read_fact_table(spark: SparkSession, path: str) -> DataFrame | None:
    """An ingested fact table or its archive, with months and batch ids as the text they were written as."""
    found = read_if_there(spark, path)
    if found is None:
        return None
    schema = StructType([StructField(f.name, StringType()) if f.name in PARTS else f for f in found.schema])
    return spark.read.schema(schema).parquet(path)


def expire_rows(spark: SparkSession, path: str, archive: str, before: datetime, entity: str, bloom_columns: Sequence[str] = (),
                ts_col: str = "timestamp") -> None:
    """Move the rows of the fact table at ``path`` from before the instant ``before`` to the table at ``archive``.

    Rows without a time stay. The rows are archived first; then the partitions that held them are
    rewritten without them, and no others. A run that broke off can be followed by any other: what
    is in the archive already, by batch and instant, isn't archived again. For the same reason, a
    batch that is loaded again after its rows were archived doesn't add to the archive. Batch ids
    must be plain names that a folder can have.
    """
    use_utc(spark)
    # The months since then needn't be searched.
    months = F.col("month") <= before.astimezone(timezone.utc).strftime("%Y-%m")
    expired = F.col(ts_col) < F.lit(before)
    live = read_fact_table(spark, path)
    counts = materialize(live.where(months).groupBy(*PARTS).agg(F.count_if(expired).alias("_gone"), F.count(F.lit(1)).alias("_rows")).where("_gone > 0"))
    if counts.isEmpty():
        return
    affected = live.where(months).join(F.broadcast(counts.select(*PARTS)), list(PARTS), "left_semi").select(*live.columns)

    gone = affected.where(expired).withColumn(EXPIRED, F.lit(int(before.timestamp() * 1_000_000)))
    archived = read_fact_table(spark, archive)
    if archived is not None:
        until = archived.groupBy(*PARTS).agg(F.max(EXPIRED).alias("_until"))
        gone = gone.join(F.broadcast(until), list(PARTS), "left").where(F.col("_until").isNull() | (F.unix_micros(ts_col) >= F.col("_until"))).drop("_until")
    # Stored rows are dealt out by time already, so they are filtered where they are read.
    write_by_month(gone.select(*live.columns, EXPIRED), archive, [*PARTS, EXPIRED], entity, ts_col, deal=False)
    # Dynamic overwrite replaces partitions only when all new files are complete, so it may read the same table.
    write_by_month(affected.where(~expired | F.col(ts_col).isNull()), path, PARTS, entity, ts_col, bloom_columns, deal=False)
    # It leaves a partition alone that has no rows now.
    for part in counts.where("_gone = _rows").collect():
        live.drop(*PARTS).limit(0).write.mode("overwrite").parquet(f"{path}/month={part.month}/batch_id={part.batch_id}")
