"""IoT sensor jobs over ``sensor_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import sensors
from eventide.sources.tables import read_table


def run_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.latest_readings(read_table(spark, tables_dir, "sensor_readings"))


def run_sensor_minute_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_minute_trends(read_table(spark, tables_dir, "sensor_readings"))


def run_sensor_anomaly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_anomaly_rates(read_table(spark, tables_dir, "sensor_readings"))


def run_sensor_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_minute_series(read_table(spark, tables_dir, "sensor_readings"))


def run_sensor_id_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_id_decode(read_table(spark, tables_dir, "sensor_readings"))


def run_sensor_deviation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_deviation_flags(read_table(spark, tables_dir, "sensor_readings"))
