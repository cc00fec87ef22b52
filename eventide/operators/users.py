"""Profiles of users across site events, payments, orders and application logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.orders import latest_order_state

COUNTS = ("events", "sessions", "payments", "flagged_payments", "orders", "failed_requests")


def _by_user(rows: DataFrame, seen: bool = True, **aggregates: Column) -> DataFrame:
    times = {"first_seen": F.min("timestamp"), "last_seen": F.max("timestamp")} if seen else {}
    return rows.filter("user_id <> ''").groupBy("user_id").agg(*[a.alias(name) for name, a in (aggregates | times).items()])


def user_overview(events: DataFrame, payments: DataFrame, orders: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per user id, neither null nor empty, that any of the four tables knows.

    Each table is summed up by user first, so what is joined is a few numbers per user and
    table. An order counts for the user of its newest row.
    """
    current = latest_order_state(orders.filter("order_id IS NOT NULL"), columns=["user_id", "total_amount"])
    parts = [
        _by_user(events, events=F.count(F.lit(1)), sessions=F.count_distinct("session_id")),
        _by_user(payments, payments=F.count_distinct("transaction_id"), flagged_payments=F.count_distinct(F.when(F.col("fraud_flag") == 1, F.col("transaction_id")))),
        _by_user(orders),
        _by_user(current, seen=False, orders=F.count("order_id"), order_revenue=F.sum("total_amount")),
        _by_user(logs, failed_requests=F.count_distinct(F.when(F.col("log_level") == "ERROR", F.col("request_id")))),
    ]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    revenue = F.coalesce(F.sum("order_revenue"), F.lit(0)).cast("decimal(28,2)")
    profile = both.groupBy("user_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], revenue.alias("order_revenue"),
                                          F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return profile.select("user_id", *COUNTS[:5], "order_revenue", "failed_requests", "first_seen", "last_seen")


USER_OVERVIEW_SQL = """
WITH u AS (SELECT user_id, "timestamp" AS t FROM web_events UNION ALL SELECT user_id, "timestamp" FROM payments
           UNION ALL SELECT user_id, "timestamp" FROM shop_orders UNION ALL SELECT user_id, "timestamp" FROM app_logs),
s AS (SELECT user_id, min(t) AS first_seen, max(t) AS last_seen FROM u WHERE user_id <> '' GROUP BY 1),
e AS (SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions FROM web_events GROUP BY 1),
p AS (SELECT user_id, count(DISTINCT transaction_id) AS payments,
             count(DISTINCT transaction_id) FILTER (WHERE fraud_flag = 1) AS flagged_payments FROM payments GROUP BY 1),
c AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC) AS rn FROM shop_orders WHERE order_id IS NOT NULL),
o AS (SELECT user_id, count(*) AS orders, sum(total_amount) AS order_revenue FROM c WHERE rn = 1 GROUP BY 1),
l AS (SELECT user_id, count(DISTINCT request_id) FILTER (WHERE log_level = 'ERROR') AS failed_requests FROM app_logs GROUP BY 1)
SELECT s.user_id, coalesce(events, 0) AS events, coalesce(sessions, 0) AS sessions, coalesce(payments, 0) AS payments,
       coalesce(flagged_payments, 0) AS flagged_payments, coalesce(orders, 0) AS orders, coalesce(order_revenue, 0) AS order_revenue,
       coalesce(failed_requests, 0) AS failed_requests, first_seen, last_seen
FROM s LEFT JOIN e USING (user_id) LEFT JOIN p USING (user_id) LEFT JOIN o USING (user_id) LEFT JOIN l USING (user_id)
"""
