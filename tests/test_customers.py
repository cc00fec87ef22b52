"""Order attribution, order backlog and visitor retention."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators import attribution, backlog, orders, retention
from eventide.plans import orders as order_jobs
from eventide.plans import users as user_jobs
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT, assert_frames_close, assert_same, duck_connection, spark_rows

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(order_jobs.run_order_attribution, attribution.ORDER_ATTRIBUTION_SQL),
                                     (order_jobs.run_order_backlog, backlog.ORDER_BACKLOG_SQL),
                                     (user_jobs.run_visitor_retention, retention.VISITOR_RETENTION_SQL)],
                         ids=["order_attribution", "order_backlog", "visitor_retention"])
def test_matches_duckdb(spark, job, sql, folder):
    tables = DATA_ROOT / folder
    assert assert_same(job(spark, str(tables)), duck_connection(tables), sql) > 0


def test_last_visit_carries_over_slices(spark):
    """Cutting the users' histories into slices of a few rows changes nothing."""
    tables = str(DATA_ROOT / "sf0.01")
    log, events = read_table(spark, tables, "shop_orders"), read_table(spark, tables, "web_events")
    assert_frames_close(attribution.order_attribution(log, events, most_rows=3), attribution.order_attribution(log, events))


def test_credited_visit(spark):
    """Made-up visits and orders: ties, a visit at the order's instant, later visits and anonymous buyers."""
    def at(minutes):
        return T0 + timedelta(minutes=minutes)

    events = spark.createDataFrame(
        [("a", at(0), "old"), ("a", at(5), "news"), ("a", at(5), "mail"), ("a", at(9), "late"), ("", at(1), "x"), (None, at(1), "x"), ("b", at(9), "late")],
        "user_id string, timestamp timestamp, referrer string")
    log = spark.createDataFrame(
        [("o1", "a", at(5), 10), ("o1", "a", at(20), 99), ("o2", "b", at(5), 20), ("o3", "", at(5), 30), ("o4", None, at(5), 40)],
        "order_id string, user_id string, timestamp timestamp, total_amount int").withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    found = {r.order_id: (int(r.total_amount), r.referrer) for r in attribution.order_attribution(log, events).collect()}
    assert found == {"o1": (10, "mail"), "o2": (20, None), "o3": (30, None), "o4": (40, None)}
    assert attribution.order_attribution(log.limit(0), events).count() == 0


def test_backlog_days_run_again_and_out_of_order(spark, tmp_path):
    log = read_table(spark, str(DATA_ROOT / "sf0.001"), "shop_orders")
    late = F.col("timestamp") >= F.lit(T0 + timedelta(days=14))
    early, root = log.where(~late), str(tmp_path)
    for part in (log.where(late), early, early):
        changes = order_jobs.merge_days(part, root)
    assert_frames_close(backlog.order_backlog(changes), backlog.order_backlog(backlog.daily_changes(log)))
    current = spark.read.parquet(f"{root}/current_orders").select(*log.columns)
    assert sorted(map(str, spark_rows(current))) == sorted(map(str, spark_rows(orders.latest_order_state(log))))


def test_retention_of_empty_table(spark):
    events = read_table(spark, str(DATA_ROOT / "sf0.001"), "web_events")
    assert retention.visitor_retention(events.limit(0)).count() == 0
