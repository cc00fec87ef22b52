"""Load and export jobs: fact-table ingest, partitioned exports, CSV loads and delimited web extracts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import web
from eventide.session import DEFAULT_AS_OF, work_dir
from eventide.sources import files
from eventide.sources.expiry import expire_rows, read_fact_table
from eventide.sources.tables import read_table

# Fact tables of the ingest: sort entity and the columns that get point-lookup (bloom filter) indexes.
FACT_TABLES = {
    "web_events": ("user_id", ("user_id", "page_url")),
    "sensor_readings": ("sensor_id", ("location",)),
    "payments": ("transaction_id", ("user_id", "merchant_id")),
    "app_logs": ("request_id", ("user_id",)),
    "shop_orders": ("order_id", ("user_id",)),
}

# Declared layout of delimited web event extracts, in field order.
WEB_EXTRACT_SCHEMA = ("timestamp timestamp, user_id string, session_id string, event_type string, page_url string, "
                      "referrer string, user_agent string, ip_address string, country string, device_type string, "
                      "browser string, os string, screen_width int, screen_height int, duration bigint, "
                      "value double, inserted_at timestamp")


def ingest_fact_tables(spark: SparkSession, tables_dir: str, target_root: str, batch_id: str) -> DataFrame:
    """Append the five raw fact tables to month-partitioned tables and report rows written per month."""
    reports = []
    for name, (entity, blooms) in FACT_TABLES.items():
        files.append_time_partitioned(read_table(spark, tables_dir, name), f"{target_root}/{name}", batch_id,
                                      entity, bloom_columns=blooms)
        written = spark.read.parquet(f"{target_root}/{name}").filter(F.col("batch_id") == batch_id)
        reports.append(written.groupBy("month").agg(F.count(F.lit(1)).alias("rows_written"))
                       .select(F.lit(name).alias("table_name"), "month", "rows_written"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def run_ingest_fact_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_fact_tables(spark, tables_dir, work_dir(spark, "facts"), "initial")


INGEST_FACT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, strftime(\"timestamp\", '%Y-%m') AS month, count(*) AS rows_written "
    f"FROM {name} GROUP BY 2" for name in FACT_TABLES)


def expire_fact_tables(spark: SparkSession, root: str, archive_root: str, as_of: datetime = DEFAULT_AS_OF, keep_days: int = 14) -> None:
    """Move rows older than ``keep_days`` from the ingested fact tables under ``root`` to archives of the same names."""
    for name, (entity, blooms) in FACT_TABLES.items():
        expire_rows(spark, f"{root}/{name}", f"{archive_root}/{name}", as_of - timedelta(days=keep_days), entity, blooms)


def stored_rows_by_day(spark: SparkSession, root: str, archive_root: str) -> DataFrame:
    """Rows of each fact table and UTC day that are live, and that are archived."""
    counts = []
    for name in FACT_TABLES:
        for folder, live in ((root, 1), (archive_root, 0)):
            rows = read_fact_table(spark, f"{folder}/{name}")
            if rows is not None:
                counts.append(rows.groupBy(F.to_date("timestamp").alias("event_date")).agg(F.count(F.lit(1)).alias("n"))
                              .select(F.lit(name).alias("table_name"), "event_date", (F.col("n") * live).alias("live"), (F.col("n") * (1 - live)).alias("archived")))
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name", "event_date")
            .agg(F.sum("live").alias("live_rows"), F.sum("archived").alias("archived_rows")))


def run_fact_table_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the fact tables, apply the retention period twice, as a job that is run again would, and count what is stored where."""
    root, archive_root = work_dir(spark, "facts"), work_dir(spark, "archives")
    ingest_fact_tables(spark, tables_dir, root, "initial")
    for _ in range(2):
        expire_fact_tables(spark, root, archive_root)
    return stored_rows_by_day(spark, root, archive_root)


FACT_TABLE_EXPIRY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, \"timestamp\"::DATE AS event_date, "
    "count(*) FILTER (WHERE \"timestamp\" IS NULL OR \"timestamp\" >= TIMESTAMPTZ '2025-03-17 00:00:00+00') AS live_rows, "
    f"count(*) FILTER (WHERE \"timestamp\" < TIMESTAMPTZ '2025-03-17 00:00:00+00') AS archived_rows FROM {name} GROUP BY 2" for name in FACT_TABLES)


TRIP_PARTITIONED_EXPORT_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude,
       pickup_latitude, dropoff_longitude, dropoff_latitude, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, payment_type
FROM taxi_trips
"""


def run_trip_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a Parquet copy of the trips partitioned by payment type and read it back."""
    path = f"{work_dir(spark, 'trip_export')}/trips"
    files.write_partitioned_parquet(read_table(spark, tables_dir, "taxi_trips"), path, "payment_type")
    return files.read_partitioned_parquet(spark, path)


def web_extract_reports(spark: SparkSession, extract_path: str, out: str) -> DataFrame:
    """Read a delimited web extract by its declared schema, keep clean rows, and store four CSV reports.

    Reports (CSV without a header): value statistics per event type, active
    users, per-country statistics and top pages. Returns the first.
    """
    events = files.read_delimited(spark, extract_path, WEB_EXTRACT_SCHEMA)
    stats = web.clean_event_stats(events)
    for name, report in (("event_stats", stats), ("active_users", web.active_users(events)),
                         ("country_stats", web.clean_country_stats(events)), ("top_pages", web.top_pages(events))):
        files.write_csv(report, f"{out}/{name}", header=False)
    return stats


def history_backfill(spark: SparkSession, events: DataFrame, table_path: str, staging_root: str,
                     start: datetime = datetime(2025, 3, 1, tzinfo=timezone.utc),
                     end: datetime = datetime(2025, 3, 8, tzinfo=timezone.utc), runs: int = 2) -> DataFrame:
    """Backfill ``[start, end)`` of the event history into the month-partitioned table ``runs`` times."""
    for _ in range(runs):
        files.backfill(spark, events, table_path, start, end, staging_root)
    return spark.read.parquet(table_path).drop("month")
