"""Keyed detectors against DuckDB window SQL, plus chunking invariance on tiny chunks."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import keyed
from eventide.plans import keyed as jobs
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT, assert_same, duck_connection, spark_rows

CASES = [
    (jobs.run_account_profiles, keyed.ACCOUNT_PROFILES_SQL),
    (jobs.run_consumer_fraud_monitor, keyed.FRAUD_ALERTS_SQL),
    (jobs.run_sensor_anomaly_stream, keyed.SENSOR_ALERTS_SQL),
    (jobs.run_sensor_moving_average, keyed.SENSOR_MOVING_AVERAGE_SQL),
    (jobs.run_trailing_page_views, keyed.TRAILING_PAGE_VIEWS_SQL),
    (jobs.run_click_session_stream, keyed.SESSIONIZE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, folder):
    tables = DATA_ROOT / folder
    assert assert_same(job(spark, str(tables)), duck_connection(tables), sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_alerts_match_duckdb(spark, folder):
    """High-risk alerts may legitimately be absent; the result must still match row for row."""
    tables = DATA_ROOT / folder
    assert_same(jobs.run_transaction_risk_stream(spark, str(tables)), duck_connection(tables), keyed.RISK_ALERTS_SQL)


def test_risk_rules_on_planted_payments(spark):
    """Made-up payments for one account: every rule fires on the last one."""
    from datetime import datetime, timedelta, timezone
    from decimal import Decimal
    t0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(f"t{i:02d}", "acct", t0 + timedelta(minutes=i), Decimal("10.00"), f"loc{i % 7}", "", "completed")
            for i in range(12)]
    rows.append(("t99", "acct", t0 + timedelta(minutes=20), Decimal("500.00"), "loc9", "m1", "failed"))
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, timestamp timestamp, "
                                     "amount decimal(18,2), location string, merchant_id string, status string")
    alerts = {r.transaction_id: r for r in keyed.risk_alerts(df).collect()}
    assert alerts["t99"].risk_score == 90
    assert list(alerts["t99"].risk_factors) == ["unusual_amount", "multiple_locations", "high_frequency",
                                                "failed_transaction"]


def test_small_chunks_give_same_result(spark):
    """Splitting keys into chunks of a few rows must not change any value."""
    txns = read_table(spark, str(DATA_ROOT / "sf0.01"), "payments")
    whole = spark_rows(keyed.fraud_alerts(txns))
    chunked = spark_rows(keyed.fraud_alerts(txns, chunk_rows=7))
    assert sorted(map(str, whole)) == sorted(map(str, chunked))
    readings = read_table(spark, str(DATA_ROOT / "sf0.01"), "sensor_readings")
    a = spark_rows(keyed.sensor_alerts(readings))
    b = spark_rows(keyed.sensor_alerts(readings, chunk_rows=25))
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_page_views_at_both_ends_of_the_hour(spark):
    """Made-up views: one exactly an hour old still counts, one a microsecond older does not, and equal times see each other."""
    from datetime import datetime, timedelta, timezone
    t = datetime(2025, 3, 1, 12, 20, tzinfo=timezone.utc)
    hour, tick = timedelta(hours=1), timedelta(microseconds=1)
    rows = [(page, at, name) for page in ("/a", None) for name, at in
            [("older", t - hour - tick), ("edge", t - hour), ("now", t), ("also now", t), ("later", t + tick)]]
    got = keyed.trailing_page_views(spark.createDataFrame(rows, "page_url string, timestamp timestamp, session_id string"))
    expected = {"older": 1, "edge": 2, "now": 3, "also now": 3, "later": 3}
    assert sorted((r.session_id, r.views_last_hour) for r in got.collect()) == sorted([*expected.items()] * 2)


def test_click_insights_by_brute_force(spark):
    """Open sessions at as_of, checked against a plain Python sessionization."""
    from datetime import datetime, timedelta, timezone
    events = read_table(spark, str(DATA_ROOT / "sf0.01"), "web_events")
    as_of = datetime(2025, 3, 15, 12, 0, tzinfo=timezone.utc)
    got = keyed.click_insights(events, as_of=as_of).collect()[0]
    as_of = as_of.replace(tzinfo=None)
    rows = (events.filter(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull())
            .select("session_id", "timestamp", "page_url").collect())
    by_id = {}
    for r in rows:
        if r.timestamp <= as_of:
            by_id.setdefault(r.session_id, []).append(r.timestamp)
    open_ = []
    for ts in by_id.values():
        ts.sort()
        start = ts[0]
        for a, b in zip(ts, ts[1:]):
            if b - a > timedelta(minutes=30):
                start = b
        if as_of - ts[-1] <= timedelta(minutes=30):
            open_.append((start, ts[-1]))
    assert got.total_sessions == len(open_)
    assert got.active_sessions == sum(1 for _, e in open_ if (as_of - e).total_seconds() < 300)
    want_avg = sum((e - s).total_seconds() for s, e in open_) / len(open_) if open_ else 0.0
    assert abs(got.avg_session_duration_seconds - want_avg) < 1e-6
    counts = {}
    for r in rows:
        if as_of - timedelta(hours=1) <= r.timestamp <= as_of and r.page_url is not None:
            counts[r.page_url] = counts.get(r.page_url, 0) + 1
    want_top = [p for p, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]]
    assert list(got.top_pages_last_hour) == want_top
