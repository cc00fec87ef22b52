"""Conform topic feeds to the fact-table schemas.

Feeds carry fewer fields than the tables. Missing fields take the table's
constant defaults where it has one (referrer '', browser Chrome, os Windows,
a 1920 x 1080 screen, purchase, credit_card, fraud flag 0, metadata '{}');
every other missing measure or id stays null rather than being invented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.sensors import decode_sensor_type, unit_for_type
from eventide.operators.topics import decode_fields, distinct_records, iso_timestamp


def _null(t: str):
    return F.lit(None).cast(t)


def conform_events(raw: DataFrame) -> DataFrame:
    """Web-event records widened to the ``web_events`` schema."""
    j = decode_fields(distinct_records(raw, "web-events"), "web-events")
    return j.select(
        iso_timestamp(F.col("j.timestamp")).alias("timestamp"), F.col("j.user_id").alias("user_id"),
        _null("string").alias("session_id"), F.col("j.event_type").alias("event_type"),
        _null("string").alias("page_url"), F.lit("").alias("referrer"), _null("string").alias("user_agent"),
        _null("string").alias("ip_address"), _null("string").alias("country"), _null("string").alias("device_type"),
        F.lit("Chrome").alias("browser"), F.lit("Windows").alias("os"), F.lit(1920).alias("screen_width"),
        F.lit(1080).alias("screen_height"), _null("bigint").alias("duration"), F.col("j.value").alias("value"),
        F.col("published_at").alias("inserted_at"))


def conform_transactions(raw: DataFrame) -> DataFrame:
    """Transaction records widened to the ``payments`` schema."""
    j = decode_fields(distinct_records(raw, "transactions"), "transactions")
    return j.select(
        iso_timestamp(F.col("j.timestamp")).alias("timestamp"), F.col("j.transaction_id").alias("transaction_id"),
        F.col("j.user_id").alias("user_id"), F.col("j.account_id").alias("account_id"),
        F.coalesce(F.col("j.type"), F.lit("purchase")).alias("transaction_type"),
        F.col("j.amount").cast("decimal(18,2)").alias("amount"), F.col("j.currency").alias("currency"),
        F.coalesce(F.col("j.merchant"), F.lit("")).alias("merchant_id"), F.col("j.category").alias("merchant_category"),
        F.lit("credit_card").alias("payment_method"), F.col("j.location").alias("location"),
        _null("double").alias("latitude"), _null("double").alias("longitude"), F.col("j.status").alias("status"),
        _null("float").alias("risk_score"), F.lit(0).cast("smallint").alias("fraud_flag"))


def conform_readings(raw: DataFrame) -> DataFrame:
    """Sensor records widened to the ``sensor_readings`` schema; type and unit fall back to the id's prefix."""
    j = decode_fields(distinct_records(raw, "iot-sensors"), "iot-sensors")
    decoded = decode_sensor_type("j.sensor_id")
    return j.select(
        iso_timestamp(F.col("j.timestamp")).alias("timestamp"), F.col("j.sensor_id").alias("sensor_id"),
        F.coalesce(F.col("j.sensor_type"), decoded).alias("sensor_type"), F.col("j.location").alias("location"),
        F.col("j.value").alias("value"), F.coalesce(F.col("j.unit"), unit_for_type(decoded)).alias("unit"),
        F.when(F.col("j.alert"), F.lit("anomaly")).otherwise(F.lit("normal")).alias("status"),
        F.col("j.battery_level").cast("float").alias("battery_level"),
        F.col("j.signal_strength").cast("tinyint").alias("signal_strength"),
        _null("float").alias("temperature"), _null("float").alias("humidity"), F.lit("{}").alias("metadata"))


# Feed name -> (conform function, table the feed lands in, sort entity of that table, topic key column).
FEEDS = {
    "events": (conform_events, "web_events", "user_id", None),
    "transactions": (conform_transactions, "payments", "transaction_id", "account_id"),
    "readings": (conform_readings, "sensor_readings", "sensor_id", "sensor_id"),
}
