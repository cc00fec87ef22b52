"""Topic decoders and reports against DuckDB's JSON functions, plus the dead-letter law."""

import pytest

from eventide.operators import topics
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT


def test_good_plus_dead_letters_equal_records(spark):
    raw = read_table(spark, str(DATA_ROOT / "odd"), "raw_messages")
    good, bad = topics.parse_with_dead_letter(raw)
    records = topics.distinct_records(raw, "web-events").count()
    assert good.count() + bad.count() == records
    assert bad.count() > 0
    events, dead = topics.topic_events(raw)
    assert events.count() + dead.count() == topics.distinct_records(raw).count()


def test_malformed_values_are_dead_letters(spark):
    # made-up topic records covering each malformed shape
    vals = ["oops", "", "{}", "[1]", '{"value":null}', '{"value":"x"}', '{"value": 3, "event_type": "a"}',
            '{"a":1', None, '{"value": true}']
    rows = [("web-events", 0, i, None, v, None) for i, v in enumerate(vals)]
    raw = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, message_key string, "
                                      "message_value string, published_at timestamp")
    good, bad = topics.parse_with_dead_letter(raw)
    got = {r.kafka_offset: (r.event_type, r.value) for r in good.collect()}
    assert got == {2: ("unknown", 0.0), 4: ("unknown", 0.0), 6: ("a", 3.0)}
    assert bad.count() == len(vals) - 3
