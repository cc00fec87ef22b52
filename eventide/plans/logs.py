"""Application log jobs over ``app_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import logs
from eventide.sources.tables import read_table


def run_service_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.service_error_rates(read_table(spark, tables_dir, "app_logs"))


def run_service_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.service_latency(read_table(spark, tables_dir, "app_logs"))


def run_status_code_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.status_code_share(read_table(spark, tables_dir, "app_logs"))
