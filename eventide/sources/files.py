"""File readers and writers: CSV, delimited text, JSON lines, Parquet, external tables and fact tables.

Writers that may be re-run are idempotent: they overwrite exactly the
partitions they own (a month and batch, or the months a backfill touches),
so a retried job never duplicates rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.time import month_label
from eventide.session import use_utc


# Null marker of delimited tables (the conventional \N). With an explicit marker an unquoted
# empty field still reads as null, while a quoted empty field ("") stays an empty string.
NULL_MARKER = "\\N"
# Text is kept byte for byte: CSV writers otherwise trim leading and trailing spaces.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """CSV with a header; column types are inferred from the values when no schema is given."""
    use_utc(spark)
    reader = spark.read.options(**KEEP_SPACES).option("nullValue", NULL_MARKER).option("header", True)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Positional typed text; a field that fails its cast becomes null (quotes are honoured)."""
    use_utc(spark)
    return (spark.read.schema(schema).options(**KEEP_SPACES).option("nullValue", NULL_MARKER)
            .option("sep", sep).option("header", header)
            .option("mode", "PERMISSIVE").option("escape", '"').csv(path))


def external_table(spark: SparkSession, db: str, name: str, schema_ddl: str, location: str,
                   sep: str = ",") -> DataFrame:
    """Create the database if absent and register a table over existing delimited files (no copy).

    An empty field reads as null; a quoted empty field (``""``) reads as ``''``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    spark.sql(f"CREATE TABLE `{db}`.`{name}` ({schema_ddl}) USING csv "
              f"OPTIONS (sep '{sep}', header 'false', escape '\"', mode 'PERMISSIVE', ignoreLeadingWhiteSpace 'false', "
              f"ignoreTrailingWhiteSpace 'false', "
              f"nullValue '{NULL_MARKER.replace(chr(92), chr(92) * 2)}', emptyValue '') LOCATION '{location}'")
    return spark.table(f"`{db}`.`{name}`")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """One JSON record per line as a ``value`` text column, for decoding with ``from_json``."""
    return spark.read.text(path)


def read_partitioned_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its partition columns recovered from the folder names."""
    use_utc(spark)
    return spark.read.parquet(path)


def write_partitioned_parquet(df: DataFrame, path: str, by: str | Sequence[str]) -> None:
    """Replace the dataset at ``path`` with ``df``, one folder per partition value; large ones spread over several tasks."""
    cols = [by] if isinstance(by, str) else list(by)
    df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    df.write.mode("overwrite").options(**KEEP_SPACES).option("header", header).option("escape", '"').csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line."""
    df.write.mode("overwrite").json(path)


def write_by_month(df: DataFrame, path: str, parts: Sequence[str], entity: str, ts_col: str = "timestamp", bloom_columns: Sequence[str] = (),
                   records_per_file: int = 5_000_000, deal: bool = True) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for, sorted by time and entity within each file.

    Rows are dealt out to the files by month, time and entity, unless ``deal`` is off because they come that way.
    """
    dealt = df.repartitionByRange("month", ts_col, entity) if deal else df
    ordered = dealt.sortWithinPartitions(*parts, ts_col, entity)
    writer = (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .option("maxRecordsPerFile", records_per_file))
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.partitionBy(*parts).parquet(path)


def append_time_partitioned(df: DataFrame, path: str, batch_id: str, entity: str, ts_col: str = "timestamp",
                            bloom_columns: Sequence[str] = (), records_per_file: int = 5_000_000) -> DataFrame:
    """Add a batch to a table partitioned by month (``yyyy-MM`` of the UTC time) and batch.

    Rows are range-partitioned by (month, time, entity) and sorted within each
    file, so Parquet min/max statistics skip row groups on time filters;
    ``bloom_columns`` get Parquet bloom filters for point lookups. The batch
    owns its (month, batch_id) partitions and rewrites only those, so
    re-running a batch leaves the table unchanged. Returns the rows written
    per month.
    """
    out = df.withColumn("month", month_label(ts_col)).withColumn("batch_id", F.lit(batch_id))
    write_by_month(out, path, ["month", "batch_id"], entity, ts_col, bloom_columns, records_per_file)
    return out.groupBy("month").agg(F.count(F.lit(1)).alias("rows_written"))


def backfill(spark: SparkSession, history: DataFrame, path: str, start: datetime, end: datetime,
             staging_root: str, ts_col: str = "timestamp") -> None:
    """Load the rows of ``history`` in ``[start, end)`` into the month-partitioned table at ``path``.

    Only the months the range touches are rewritten: each keeps its rows
    outside the range and takes the new rows inside it, so a rerun replaces
    the range instead of adding to it. The rewrite is staged in a new folder
    first and then swapped in by dynamic partition overwrite, so the live
    table is never read and overwritten by the same job.
    """
    use_utc(spark)
    in_range = (F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end))
    incoming = history.filter(in_range).withColumn("month", month_label(ts_col))
    # A month of the range without new rows loses its old ones too.
    last = end - timedelta(microseconds=1)
    months = [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(start.year * 12 + start.month - 1, last.year * 12 + last.month)]
    if not months:
        return
    live = spark.read.parquet(path).filter(F.col("month").isin(months))
    kept = live.filter(~in_range | F.col(ts_col).isNull())
    staged_path = f"{staging_root}/{uuid.uuid4().hex}"
    (kept.unionByName(incoming.select(*kept.columns)).write.mode("overwrite").partitionBy("month")
     .parquet(staged_path))
    staged = spark.read.schema(kept.schema).parquet(staged_path)
    emptied = live.select("month").distinct().exceptAll(staged.select("month").distinct()).collect()
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    # Dynamic overwrite leaves a month alone that has no rows now.
    for row in emptied:
        spark.createDataFrame([], kept.drop("month").schema).write.mode("overwrite").parquet(f"{path}/month={row.month}")


def write_with_bloom(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite") -> None:
    """Parquet with bloom filters on ``columns``, so equality lookups skip row groups without the value."""
    writer = df.write.mode(mode)
    for c in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, key: str | None = None) -> None:
    """Publish rows as JSON values (optionally keyed) to a topic; needs the Kafka connector."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    (df.select(k.alias("key"), F.to_json(F.struct(*df.columns)).alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small literal dimension given as rows and a DDL schema."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register the frames as temporary views under their keyword names and run ``sql`` over them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
