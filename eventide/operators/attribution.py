"""Crediting orders to the site visits that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.frames import materialize, running_agg_by_time


def order_attribution(orders: DataFrame, events: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Each order with the time and referrer of the buyer's last site event before it.

    An order is placed by its earliest row. An event at the same instant as the order counts; of
    several events at one instant, the least referrer does. Orders without an earlier event, or
    without a user id, keep a null visit.

    Orders and visits of a user stand in one sequence of time, in which a running maximum carries
    the last visit forward. Long sequences, such as a crawler's, are cut into slices of at most
    about ``most_rows`` rows, so no user's history has to fit into one task.
    """
    columns = ["order_id", "user_id", "timestamp", "total_amount"]
    placed = (orders.select(*columns).groupBy("order_id").agg(F.min_by(F.struct("user_id", "timestamp", "total_amount"), "timestamp").alias("_first"))
              .select("order_id", "_first.*"))
    visits = (events.where("user_id <> '' AND timestamp IS NOT NULL")
              .groupBy("user_id", "timestamp").agg(F.min("referrer").alias("referrer"))
              .select("user_id", "timestamp", F.struct("timestamp", "referrer").alias("_visit")))
    known = placed.where("user_id <> ''").withColumn("_order", F.lit(True))
    both = materialize(known.unionByName(visits, allowMissingColumns=True))
    credited = running_agg_by_time(both, ["user_id"], "timestamp", {"_last": (F.col("_visit"), "max")}, most_rows=most_rows).where("_order")
    anonymous = placed.where("coalesce(user_id, '') = ''")
    return credited.unionByName(anonymous, allowMissingColumns=True).select(
        "order_id", "user_id", F.col("timestamp").alias("placed_at"), "total_amount",
        F.col("_last.timestamp").alias("visited_at"), F.col("_last.referrer").alias("referrer"))


ORDER_ATTRIBUTION_SQL = """
WITH p AS (SELECT order_id, user_id, "timestamp" AS placed_at, total_amount FROM shop_orders
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp") = 1),
v AS (SELECT user_id, "timestamp" AS visited_at, min(referrer) AS referrer FROM web_events
      WHERE user_id <> '' AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT order_id, p.user_id, placed_at, total_amount, visited_at, referrer
FROM p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.placed_at >= v.visited_at
"""


def revenue_by_referrer(attributed: DataFrame) -> DataFrame:
    """Orders and revenue that each referrer brought; a null referrer stands for orders without a visit."""
    return attributed.groupBy("referrer").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
