"""Shop order reports over the ``shop_orders`` change log.

Each status change of an order adds a row, so reports first collapse the log
to the current state of each order: the row with the greatest timestamp.
``max_by`` over a struct of the needed columns does this in one aggregation with
map-side partial results; no per-order sort is needed.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import DAY, hour_of
from eventide.session import DEFAULT_AS_OF


def latest_order_state(orders: DataFrame, key: str = "order_id", version: str = "timestamp",
                       columns: list[str] | None = None) -> DataFrame:
    """One row per order: the row with the greatest timestamp (exact repeats collapse).

    ``columns`` limits the carried fields (key and version always included), so
    reports that need a few fields do not read the others from storage.
    """
    cols = orders.columns if columns is None else [c for c in orders.columns
                                                   if c in set(columns) | {key, version}]
    return (orders.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
            .select(*[F.col("_r")[c].alias(c) for c in cols]))


LATEST_ORDER_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC) AS rn FROM shop_orders)
WHERE rn = 1
"""


def upsert_latest(current: DataFrame, updates: DataFrame, key: str = "order_id",
                  version: str = "timestamp") -> DataFrame:
    """Merge a batch of changes into a current-state table: newest version per key wins."""
    return latest_order_state(current.unionByName(updates), key, version)


def recent_orders(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY,
                  columns: list[str] | None = None) -> DataFrame:
    """Current state of the orders whose current row lies in the lookback.

    An order's newest row is in the lookback exactly when any of its rows is,
    and then that newest row is itself in the lookback; so the time filter can
    run first, where it reaches the Parquet scan, before collapsing the log.
    """
    return latest_order_state(orders.filter(F.col("timestamp") >= F.lit(as_of - span)), columns=columns)


_CURRENT = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC) AS rn FROM shop_orders)
  WHERE rn = 1 AND "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR)
"""


def category_performance(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY) -> DataFrame:
    """Orders, quantity, revenue, mean order value and distinct customers per category."""
    return (recent_orders(orders, as_of, span, ["category", "quantity", "total_amount", "user_id"])
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("total_quantity"),
                 F.sum("total_amount").alias("total_revenue"), F.avg("total_amount").alias("avg_order_value"),
                 F.count_distinct("user_id").alias("unique_customers"))
            .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_last()))


CATEGORY_PERFORMANCE_SQL = _CURRENT + """
SELECT category, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
       round(avg(total_amount), 6) AS avg_order_value, count(DISTINCT user_id) AS unique_customers
FROM cur GROUP BY 1 ORDER BY total_revenue DESC, category
"""


def hourly_sales(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY, k: int = 24) -> DataFrame:
    """Orders, revenue, mean order value and distinct customers per hour, newest first."""
    return (recent_orders(orders, as_of, span, ["total_amount", "user_id"])
            .groupBy(hour_of("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"),
                 F.avg("total_amount").alias("avg_order_value"),
                 F.count_distinct("user_id").alias("unique_customers"))
            .orderBy(F.col("hour").desc())
            .limit(k))


HOURLY_SALES_SQL = _CURRENT + """
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS orders, sum(total_amount) AS revenue,
       round(avg(total_amount), 6) AS avg_order_value, count(DISTINCT user_id) AS unique_customers
FROM cur GROUP BY 1 ORDER BY 1 DESC LIMIT 24
"""


def order_status_matrix(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY) -> DataFrame:
    """Order counts and revenue per (order status, fulfilment status)."""
    return (recent_orders(orders, as_of, span, ["order_status", "fulfillment_status", "total_amount"])
            .groupBy("order_status", "fulfillment_status")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_revenue"),
                 F.avg("total_amount").alias("avg_order_value"))
            .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last(),
                     F.col("fulfillment_status").asc_nulls_last()))


ORDER_STATUS_MATRIX_SQL = _CURRENT + """
SELECT order_status, fulfillment_status, count(*) AS order_count, sum(total_amount) AS total_revenue,
       round(avg(total_amount), 6) AS avg_order_value
FROM cur GROUP BY 1, 2 ORDER BY order_count DESC, order_status, fulfillment_status
"""


def order_totals(orders: DataFrame, tax_rate: Decimal = Decimal("0.08")) -> DataFrame:
    """Add ``expected_tax`` and ``expected_total`` recomputed from the order's figures.

    Tax is charged on one unit after discount; both are rounded half up on
    exact decimals.
    """
    tax = F.round((F.col("unit_price") - F.col("discount_amount")) * F.lit(tax_rate), 2).cast("decimal(10,2)")
    total = F.round(F.col("unit_price") * F.col("quantity") - F.col("discount_amount") + tax
                    + F.col("shipping_amount"), 2).cast("decimal(18,2)")
    return orders.withColumn("expected_tax", tax).withColumn("expected_total", total)


def order_total_audit(orders: DataFrame) -> DataFrame:
    """Current orders whose stored tax or total differs from the recomputed figures."""
    checked = order_totals(latest_order_state(orders, columns=[
        "quantity", "unit_price", "discount_amount", "shipping_amount", "tax_amount", "total_amount"]))
    bad = ~F.col("tax_amount").eqNullSafe(F.col("expected_tax")) | ~F.col("total_amount").eqNullSafe(
        F.col("expected_total"))
    return checked.filter(bad).select("order_id", "quantity", "unit_price", "discount_amount", "shipping_amount",
                                      "tax_amount", "expected_tax", "total_amount", "expected_total")


ORDER_TOTAL_AUDIT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC) AS rn FROM shop_orders)
  WHERE rn = 1),
e AS (SELECT *, round((unit_price - discount_amount) * 0.08, 2)::DECIMAL(10,2) AS expected_tax FROM cur),
t AS (SELECT *, round(unit_price * quantity - discount_amount + expected_tax + shipping_amount, 2)::DECIMAL(18,2)
                AS expected_total FROM e)
SELECT order_id, quantity, unit_price, discount_amount, shipping_amount, tax_amount, expected_tax,
       total_amount, expected_total
FROM t WHERE tax_amount IS DISTINCT FROM expected_tax OR total_amount IS DISTINCT FROM expected_total
"""
