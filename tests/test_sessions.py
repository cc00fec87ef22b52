"""The session funnel and the timeline of click insights."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators import keyed, sessions
from eventide.plans import sessions as jobs
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT, assert_same, duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_matches_duckdb(spark, folder):
    tables = DATA_ROOT / folder
    assert assert_same(jobs.run_session_conversion_funnel(spark, str(tables)), duck_connection(tables), sessions.SESSION_CONVERSION_FUNNEL_SQL) == 4


def test_funnel_follows_the_order_of_steps(spark):
    at = lambda minute: datetime(2025, 3, 1, 0, minute)
    rows = [("in order", "a", 1), ("in order", "x", 2), ("in order", "b", 3), ("in order", "c", 3), ("in order", "b", 3),
            ("backwards", "b", 1), ("backwards", "a", 2), ("again", "b", 1), ("again", "a", 2), ("again", "b", 4), ("again", "c", 3),
            ("late start", "b", 1), (None, "a", 1)]
    events = spark.createDataFrame([(s, e, at(m)) for s, e, m in rows], "session_id string, event_type string, timestamp timestamp")
    got = [tuple(r) for r in sessions.session_conversion_funnel(events, ("a", "b", "c", "d", "e")).orderBy("step").collect()]
    assert got == [(1, "a", 3, 100.0, 100.0), (2, "b", 2, pytest.approx(200 / 3), pytest.approx(200 / 3)),
                   (3, "c", 1, 50.0, pytest.approx(100 / 3)), (4, "d", 0, 0.0, 0.0), (5, "e", 0, 0.0, 0.0)]


def test_snapshots_equal_click_insights_at_their_time(spark):
    clicks = read_table(spark, str(DATA_ROOT / "odd"), "web_events").filter("timestamp < '2025-03-04'")
    edge = clicks.filter("timestamp is not null").limit(60).withColumn("timestamp", F.date_trunc("hour", "timestamp"))
    clicks = clicks.unionByName(edge)
    rows = {r.snapshot_time: r for r in sessions.click_insight_timeline(clicks).collect()}
    times = sorted(rows)
    for time in [times[0], times[-1], *times[3::len(times) // 8]]:
        want = keyed.click_insights(clicks, time.replace(tzinfo=timezone.utc)).first()
        assert tuple(rows[time])[1:3] == tuple(want)[:2]
        assert rows[time].avg_session_duration_seconds == pytest.approx(want.avg_session_duration_seconds)
        assert rows[time].top_pages_last_hour == want.top_pages_last_hour
    assert keyed.click_insights(clicks, (times[-1] + timedelta(minutes=5)).replace(tzinfo=timezone.utc)).first().total_sessions == 0


def test_published_timeline_equals_the_batch_form(spark):
    tables = str(DATA_ROOT / "sf0.001")
    got = jobs.run_click_insight_timeline(spark, tables)
    want = sessions.click_insight_timeline(read_table(spark, tables, "web_events"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
