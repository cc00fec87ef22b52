"""Rollup jobs: hourly events, daily users, hourly sensors and payment risk, plus recent-hour reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import rollups
from eventide.session import work_dir
from eventide.sources.streams import table_stream
from eventide.sources.tables import read_table
from eventide.streaming.rollups import maintain_rollup


def run_rollup_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``web_events`` into the hourly events rollup and return the finalized rollup."""
    base = work_dir(spark, "rollup_maintenance")
    query = maintain_rollup(table_stream(spark, tables_dir, "web_events"), rollups.EVENTS_HOURLY,
                            f"{base}/rollup", f"{base}/checkpoint")
    query.awaitTermination()
    return rollups.read_rollup(spark, rollups.EVENTS_HOURLY, f"{base}/rollup")


def add_to_rollup(spark: SparkSession, batch: DataFrame, spec: rollups.RollupSpec, path: str | None, batch_id: int) -> DataFrame:
    """Store a batch's partials in the rollup at ``path`` (a new one by default) and return the rollup of all its batches."""
    path = path or f"{work_dir(spark, 'rollups')}/{spec.name}"
    rollups.write_partials(batch, spec, path, batch_id)
    return rollups.read_rollup(spark, spec, path)


def run_approx_events_hourly(spark: SparkSession, tables_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Hourly events with sketches of users and sessions; ``tables_dir`` holds the batch to add to the rollup at ``path``."""
    return add_to_rollup(spark, read_table(spark, tables_dir, "web_events"), rollups.APPROX_EVENTS_HOURLY, path, batch_id)


def run_user_daily(spark: SparkSession, tables_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Daily activity of each user; ``tables_dir`` holds the batch to add to the rollup at ``path``."""
    return add_to_rollup(spark, read_table(spark, tables_dir, "web_events"), rollups.USER_DAILY, path, batch_id)


def run_sensor_hourly(spark: SparkSession, tables_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Hourly readings of each sensor; ``tables_dir`` holds the batch to add to the rollup at ``path``."""
    return add_to_rollup(spark, read_table(spark, tables_dir, "sensor_readings"), rollups.SENSOR_HOURLY, path, batch_id)


def run_transaction_risk_hourly(spark: SparkSession, tables_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Hourly payment risk by merchant category and location; ``tables_dir`` holds the batch to add to the rollup at ``path``."""
    return add_to_rollup(spark, read_table(spark, tables_dir, "payments"), rollups.TRANSACTION_RISK_HOURLY, path, batch_id)


def run_recent_events_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.recent_events_hourly(read_table(spark, tables_dir, "web_events"))


def run_recent_sensor_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.recent_sensor_hourly(read_table(spark, tables_dir, "sensor_readings"))
