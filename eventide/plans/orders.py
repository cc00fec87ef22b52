"""Shop order jobs over the ``shop_orders`` change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import attribution, backlog, orders
from eventide.plans.publish import publish_json
from eventide.session import work_dir
from eventide.sources.merged import merge_latest
from eventide.sources.tables import read_table


def run_latest_order_state(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Current state of each order: the changes in ``tables_dir`` merged into the orders at ``table`` (a new table by default)."""
    return merge_latest(read_table(spark, tables_dir, "shop_orders"), table or f"{work_dir(spark, 'tables')}/current_orders")


def run_category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.category_performance(read_table(spark, tables_dir, "shop_orders"))


def run_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.hourly_sales(read_table(spark, tables_dir, "shop_orders"))


def run_order_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_status_matrix(read_table(spark, tables_dir, "shop_orders"))


def run_order_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_total_audit(read_table(spark, tables_dir, "shop_orders"))


def run_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the visit that led to them; orders and revenue per referrer are published beside them."""
    attributed = publish_json(spark, attribution.order_attribution(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "web_events")),
                              "order-attribution")
    publish_json(spark, attribution.revenue_by_referrer(attributed), "referrer-revenue")
    return attributed


def merge_days(changes: DataFrame, root: str, buckets: int = 8) -> DataFrame:
    """Bring order changes into the tables under ``root``, day by day, and return the changes of all days stored there.

    ``current_orders`` holds each order's newest row, ``daily_changes`` each order's last row of
    every day. A day that runs again replaces its changes, and merging them again changes nothing.
    """
    spark, history = changes.sparkSession, f"{root}/daily_changes"
    daily = backlog.daily_changes(changes)
    daily.hint("rebalance", backlog.DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(backlog.DAY).parquet(history)
    stored = spark.read.parquet(history)
    for row in daily.select(backlog.DAY).distinct().sort(backlog.DAY).collect():
        merge_latest(stored.where(F.col(backlog.DAY) == row[0]).select(*changes.columns), f"{root}/current_orders", buckets=buckets)
    return stored


def run_order_backlog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Orders per status at the end of each day, after merging each day's changes into the tables at ``root`` (new ones by default)."""
    return backlog.order_backlog(merge_days(read_table(spark, tables_dir, "shop_orders"), root or work_dir(spark, "backlog")))
