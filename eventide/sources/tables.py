"""Loading the raw tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from eventide.session import use_utc

# The raw tables of the event, payment, retail, trip and churn jobs.
RAW_TABLES = (
    "web_events", "sensor_readings", "payments", "app_logs", "shop_orders", "taxi_trips",
    "raw_messages", "shoppers", "store_orders", "subscribers", "product_catalog", "country_codes",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder, with the session pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet dataset, or None if nothing has been written at ``path`` yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
