"""Event-time window jobs over site events and shop orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import windows
from eventide.sources.tables import read_table


def run_windowed_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.windowed_event_counts(read_table(spark, tables_dir, "web_events"))


def run_windowed_traffic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.windowed_traffic_stats(read_table(spark, tables_dir, "web_events"))


def run_windowed_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.windowed_session_activity(read_table(spark, tables_dir, "web_events"))


def run_windowed_category_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.windowed_category_activity(read_table(spark, tables_dir, "shop_orders"),
                                              read_table(spark, tables_dir, "product_catalog"))


def run_late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.late_row_report(read_table(spark, tables_dir, "web_events"))
