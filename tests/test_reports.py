"""Sensor, payment, log, order, trip and sales reports against DuckDB."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import orders, payments, sales
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT


def test_fraud_score_formula(spark):
    df = spark.createDataFrame([(600.0, True, 0.5), (100.0, False, 0.2), (501.0, False, 0.4004)],
                               "amount double, unusual boolean, base double")
    score, flag = payments.fraud_score(F.col("amount"), F.col("unusual"), F.col("base"))
    got = [tuple(r) for r in df.select(score, flag).collect()]
    assert got == [(1.0, 1), (0.2, 0), (0.7, 1)]


def test_upsert_latest_equals_recompute(spark):
    log = read_table(spark, str(DATA_ROOT / "odd"), "shop_orders")
    early = log.filter(F.col("timestamp") < "2025-03-15")
    late = log.filter(F.col("timestamp") >= "2025-03-15")
    merged = orders.upsert_latest(orders.latest_order_state(early), late)
    whole = orders.latest_order_state(log)
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))
    assert whole.count() == log.select("order_id").distinct().count()
