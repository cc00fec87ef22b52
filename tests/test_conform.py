"""Topic records widened to the fact tables' columns. The records are made up for the test."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from eventide.operators.conform import FEEDS
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT

SENT = datetime(2025, 3, 2, 12)
RECORDS = "topic string, kafka_partition int, kafka_offset bigint, message_key string, message_value string, published_at timestamp"


def conformed(spark, feed, topic, *values):
    rows = [(topic, 0, k, None, v if v is None or isinstance(v, str) else json.dumps(v), SENT) for k, v in enumerate(values)]
    rows += [rows[0], ("other-topic", 0, 0, None, "{}", SENT)]  # a repeated delivery and another topic's record
    convert, table, _, _ = FEEDS[feed]
    out = convert(spark.createDataFrame(rows, RECORDS))
    assert out.dtypes == read_table(spark, str(DATA_ROOT / "sf0.001"), table).dtypes
    return [r.asDict() for r in out.collect()]


def test_events(spark):
    got = conformed(spark, "events", "web-events", {"event_type": "click", "user_id": "u1", "value": 7, "timestamp": "2025-03-01T10:00:00.5"}, "oops", None)
    assert len(got) == 1
    given = {"timestamp": datetime(2025, 3, 1, 10, 0, 0, 500_000), "user_id": "u1", "event_type": "click", "value": 7.0, "inserted_at": SENT}
    constant = {"referrer": "", "browser": "Chrome", "os": "Windows", "screen_width": 1920, "screen_height": 1080}
    assert {k: v for k, v in got[0].items() if v is not None} == given | constant


def test_transactions(spark):
    sent = {"transaction_id": "t1", "account_id": "a1", "user_id": "u1", "amount": 12.5, "currency": "EUR", "category": "food", "status": "completed",
            "location": "Rome", "timestamp": "2025-03-01T10:00:00"}
    first, second = sorted(conformed(spark, "transactions", "transactions", sent, sent | {"transaction_id": "t2", "type": "refund", "merchant": "m9", "timestamp": "soon"}),
                           key=lambda r: r["transaction_id"])
    assert (first["transaction_type"], first["merchant_id"], first["amount"], first["merchant_category"]) == ("purchase", "", Decimal("12.50"), "food")
    assert (first["payment_method"], first["fraud_flag"], first["risk_score"], first["latitude"]) == ("credit_card", 0, None, None)
    assert (second["transaction_type"], second["merchant_id"], second["timestamp"]) == ("refund", "m9", None)


def test_readings(spark):
    sent = {"sensor_id": "HUM-7", "location": "roof", "value": 41.5, "battery_level": 80.0, "signal_strength": 4, "timestamp": "2025-03-01T10:00:00"}
    plain, alert = sorted(conformed(spark, "readings", "iot-sensors", sent, sent | {"sensor_id": "X-1", "sensor_type": "light", "unit": "lx", "alert": True}),
                          key=lambda r: r["sensor_id"])
    assert (plain["unit"], plain["status"], plain["metadata"], plain["signal_strength"], plain["battery_level"]) == ("%", "normal", "{}", 4, pytest.approx(80))
    assert (alert["sensor_type"], alert["unit"], alert["status"]) == ("light", "lx", "anomaly")
