"""User profile and retention jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import retention, users
from eventide.sources.tables import read_table


def run_user_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.user_overview(*(read_table(spark, tables_dir, t) for t in ("web_events", "payments", "shop_orders", "app_logs")))


def run_visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.visitor_retention(read_table(spark, tables_dir, "web_events"))
