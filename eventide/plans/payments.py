"""Payment jobs over ``payments``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import payments
from eventide.sources.tables import read_table


def run_hourly_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.hourly_transactions(read_table(spark, tables_dir, "payments"))


def run_fraud_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.fraud_by_category(read_table(spark, tables_dir, "payments"))


def run_transactions_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.transactions_by_location(read_table(spark, tables_dir, "payments"))


def run_fraud_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.fraud_flag_audit(read_table(spark, tables_dir, "payments"))
