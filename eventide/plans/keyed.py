"""Keyed detector and profile jobs over payments, sensor readings and site clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import keyed
from eventide.plans.publish import publish_json
from eventide.session import work_dir
from eventide.sources.streams import directory_stream
from eventide.sources.tables import read_table
from eventide.streaming.counters import count_anomalies, read_counters


def run_account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.account_profiles(read_table(spark, tables_dir, "payments"))


def run_transaction_risk_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-risk payment alerts, published as JSON records to transaction-risk-alerts."""
    return publish_json(spark, keyed.risk_alerts(read_table(spark, tables_dir, "payments")),
                        "transaction-risk-alerts")


def run_consumer_fraud_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.fraud_alerts(read_table(spark, tables_dir, "payments"))


def run_sensor_anomaly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor anomaly and rapid-change alerts, published as JSON records to sensor-anomalies."""
    return publish_json(spark, keyed.sensor_alerts(read_table(spark, tables_dir, "sensor_readings")),
                        "sensor-anomalies")


def run_sensor_state_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings' anomaly flags into counters per sensor and read these from the stream's state."""
    root = work_dir(spark, "sensor_counters")
    flags = keyed.anomaly_flags(read_table(spark, tables_dir, "sensor_readings"))
    flags.write.parquet(f"{root}/flags")
    count_anomalies(directory_stream(spark, f"{root}/flags", flags.schema), f"{root}/checkpoint").awaitTermination()
    return read_counters(spark, f"{root}/checkpoint")


def run_sensor_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.sensor_moving_average(read_table(spark, tables_dir, "sensor_readings"))


def run_trailing_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.trailing_page_views(read_table(spark, tables_dir, "web_events"))


def run_click_session_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.sessionize(read_table(spark, tables_dir, "web_events"))


def run_click_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open-session snapshot, published as a JSON record to click-insights."""
    return publish_json(spark, keyed.click_insights(read_table(spark, tables_dir, "web_events")), "click-insights")
