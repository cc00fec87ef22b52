"""Retail sales reports over the ``store_orders`` extract, one row per order line.

Sums and means of ``total_amount`` skip nulls; exact repeats count as lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.bands import below_cutoffs, right_closed_band
from eventide.functions.frames import running_sum_by_time
from eventide.session import DEFAULT_AS_OF

# Customer age groups: upper cut-offs (exclusive) and labels; the last label takes the rest, null included.
AGE_CUTOFFS = (25, 35, 45, 55)
AGE_LABELS = ("18-24", "25-34", "35-44", "45-54", "55+")
# Revenue bands of an order line, right-closed: (0,50] Low, (50,200] Medium, (200,500] High, above Premium.
REVENUE_EDGES = (0, 50, 200, 500)
REVENUE_LABELS = ("Low", "Medium", "High", "Premium")


def sales_by_category(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("category")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_revenue"),
                 F.avg("total_amount").alias("avg_order_value"))
            .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_last()))


SALES_BY_CATEGORY_SQL = """
SELECT category, count(*) AS order_count, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value
FROM store_orders GROUP BY 1 ORDER BY total_revenue DESC, category
"""


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    return (sales.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last())
            .limit(k))


TOP_PRODUCTS_SQL = """
SELECT product_name, count(*) AS order_count, sum(total_amount) AS total_revenue
FROM store_orders GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, product_name LIMIT 10
"""


def sales_by_month_of_year(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_revenue"))
            .orderBy(F.col("month").asc_nulls_last()))


SALES_BY_MONTH_OF_YEAR_SQL = """
SELECT CAST(month(order_date) AS INTEGER) AS month, count(*) AS order_count, sum(total_amount) AS total_revenue
FROM store_orders GROUP BY 1 ORDER BY 1
"""


def spend_by_age_group(sales: DataFrame) -> DataFrame:
    """Order lines (``customer_count``, as the source names it) and mean spend per age group."""
    group = below_cutoffs(F.col("customer_age"), AGE_CUTOFFS, AGE_LABELS)
    return (sales.groupBy(group.alias("age_group"))
            .agg(F.count(F.lit(1)).alias("customer_count"), F.avg("total_amount").alias("avg_spend"))
            .orderBy(F.col("avg_spend").desc_nulls_last(), F.col("age_group").asc()))


SPEND_BY_AGE_GROUP_SQL = """
SELECT CASE WHEN customer_age < 25 THEN '18-24' WHEN customer_age < 35 THEN '25-34' WHEN customer_age < 45 THEN '35-44'
            WHEN customer_age < 55 THEN '45-54' ELSE '55+' END AS age_group,
       count(*) AS customer_count, avg(total_amount) AS avg_spend
FROM store_orders GROUP BY 1 ORDER BY avg_spend DESC NULLS LAST, age_group
"""


def customer_metrics(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: orders, spend, mean order value, last order, distinct products and recency in days."""
    return (sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spend"),
                 F.avg("total_amount").alias("avg_order_value"), F.max("order_date").alias("last_order_date"),
                 F.count_distinct("product_name").alias("unique_products"))
            .withColumn("days_since_last_order",
                        F.datediff(F.lit(as_of.date()), F.to_date("last_order_date"))))


def value_segment(total_spend, total_orders, days_idle):
    """First match: High Value, Medium Value, At Risk (idle over 90 days), else Low Value."""
    return (F.when((total_spend > 1000) & (total_orders > 5), F.lit("High Value"))
            .when((total_spend > 500) & (total_orders > 3), F.lit("Medium Value"))
            .when(days_idle > 90, F.lit("At Risk"))
            .otherwise(F.lit("Low Value")))


def customer_segments(sales: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = customer_metrics(sales, as_of)
    return m.withColumn("segment", value_segment(F.col("total_spend"), F.col("total_orders"),
                                                 F.col("days_since_last_order")))


CUSTOMER_SEGMENTS_SQL = """
WITH m AS (
  SELECT customer_id, count(*) AS total_orders, coalesce(sum(total_amount), 0) AS total_spend,
         avg(total_amount) AS avg_order_value, max(order_date) AS last_order_date,
         count(DISTINCT product_name) AS unique_products,
         (DATE '2025-03-31' - CAST(max(order_date) AS DATE))::INTEGER AS days_since_last_order
  FROM store_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN total_spend > 1000 AND total_orders > 5 THEN 'High Value'
               WHEN total_spend > 500 AND total_orders > 3 THEN 'Medium Value'
               WHEN days_since_last_order > 90 THEN 'At Risk' ELSE 'Low Value' END AS segment
FROM m
"""


def segment_distribution(segments: DataFrame) -> DataFrame:
    return (segments.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customer_count"), F.avg("total_spend").alias("avg_spend"),
                 F.avg("total_orders").alias("avg_orders"))
            .orderBy(F.col("customer_count").desc(), F.col("segment").asc()))


SEGMENT_DISTRIBUTION_SQL = "WITH s AS (" + CUSTOMER_SEGMENTS_SQL + """)
SELECT segment, count(*) AS customer_count, avg(total_spend) AS avg_spend, avg(total_orders) AS avg_orders
FROM s GROUP BY 1 ORDER BY customer_count DESC, segment
"""


def monthly_customer_sales(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("customer_id").isNotNull())
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"), "customer_id")
            .agg(F.sum("total_amount").alias("total_revenue"), F.sum("quantity").alias("total_quantity"),
                 F.count("order_id").alias("order_count")))


MONTHLY_CUSTOMER_SALES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, customer_id, sum(total_amount) AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity, count(order_id) AS order_count
FROM store_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""


def product_performance(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("product_id")
            .agg(F.sum("quantity").alias("total_quantity_sold"), F.sum("total_amount").alias("total_revenue"),
                 F.count("order_id").alias("order_count")))


PRODUCT_PERFORMANCE_SQL = """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity_sold, sum(total_amount) AS total_revenue,
       count(order_id) AS order_count
FROM store_orders GROUP BY 1
"""


def customer_lifetime(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.sum("total_amount").alias("total_spent"), F.avg("total_amount").alias("avg_order_value"),
                 F.count("total_amount").alias("order_count"), F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order")))


CUSTOMER_LIFETIME_SQL = """
SELECT customer_id, sum(total_amount) AS total_spent, avg(total_amount) AS avg_order_value,
       count(total_amount) AS order_count, min(order_date) AS first_order, max(order_date) AS last_order
FROM store_orders WHERE customer_id IS NOT NULL GROUP BY 1
"""


def top_orders_per_category(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest order lines per category.

    ``row_number`` with a ``rank <= n`` filter is planned with a group limit
    that keeps only ``n`` rows per category in each task before the shuffle,
    so a dominant category costs no more than a small one.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_amount").desc_nulls_last(),
                                               F.col("order_id").asc_nulls_last())
    return (sales.select("category", "order_id", "product_name", "total_amount",
                         F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= n))


TOP_ORDERS_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT category, order_id, product_name, total_amount,
         CAST(row_number() OVER (PARTITION BY category ORDER BY total_amount DESC NULLS LAST, order_id NULLS LAST)
              AS INTEGER) AS rank
  FROM store_orders) WHERE rank <= 3
"""


def running_total_by_category(sales: DataFrame) -> DataFrame:
    """Running revenue per category in order-date order; rows of one instant share a total."""
    base = sales.select("category", "order_id", "order_date", "total_amount")
    return running_sum_by_time(base, ["category"], "order_date", F.col("total_amount"), "running_total")


RUNNING_TOTAL_BY_CATEGORY_SQL = """
SELECT category, order_id, order_date, total_amount,
       sum(total_amount) OVER (PARTITION BY category ORDER BY order_date
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM store_orders
"""


def revenue_category(total_amount):
    return right_closed_band(total_amount, REVENUE_EDGES, REVENUE_LABELS, open_top=True)


def sales_enrichment(sales: DataFrame) -> DataFrame:
    """Calendar parts and a revenue band per sales line."""
    return sales.select("order_id", "order_date", "total_amount",
                        F.date_format("order_date", "yyyy-MM").alias("order_month"),
                        F.year("order_date").alias("order_year"), F.quarter("order_date").alias("order_quarter"),
                        revenue_category(F.col("total_amount")).alias("revenue_category"))


SALES_ENRICHMENT_SQL = """
SELECT order_id, order_date, total_amount, strftime(order_date, '%Y-%m') AS order_month,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       CASE WHEN total_amount > 0 AND total_amount <= 50 THEN 'Low' WHEN total_amount > 50 AND total_amount <= 200
            THEN 'Medium' WHEN total_amount > 200 AND total_amount <= 500 THEN 'High'
            WHEN total_amount > 500 THEN 'Premium' END AS revenue_category
FROM store_orders
"""


def line_total(quantity="quantity", unit_price="unit_price", discount="discount"):
    """``quantity * unit_price * (1 - discount)``, a null discount meaning none."""
    return F.col(quantity) * F.col(unit_price) * (F.lit(1.0) - F.coalesce(F.col(discount), F.lit(0.0)))


def sales_line_total_audit(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines whose stored total is missing or differs from the recomputed one."""
    t = sales.withColumn("expected_total", F.round(line_total(), 2))
    bad = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - F.col("expected_total")) > tolerance)
    return t.filter(bad).select("order_id", "quantity", "unit_price", "discount", "total_amount", "expected_total")


SALES_LINE_TOTAL_AUDIT_SQL = """
WITH t AS (SELECT *, round(quantity * unit_price * (1 - coalesce(discount, 0)), 2) AS expected_total
           FROM store_orders)
SELECT order_id, quantity, unit_price, discount, total_amount, expected_total FROM t
WHERE total_amount IS NULL OR abs(total_amount - expected_total) > 0.005
"""
