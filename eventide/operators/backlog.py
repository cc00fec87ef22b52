"""Orders in each status at the end of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.frames import materialize
from eventide.functions.joins import null_safe_join

DAY = "snapshot_date"


def daily_changes(orders: DataFrame) -> DataFrame:
    """The last row of each order on each UTC day that changed it, with the day as ``snapshot_date``."""
    dated = orders.where("timestamp IS NOT NULL").withColumn(DAY, F.to_date("timestamp"))
    return dated.groupBy("order_id", DAY).agg(F.max_by(F.struct(*orders.columns), "timestamp").alias("_r")).select(DAY, "_r.*")


def order_backlog(changes: DataFrame) -> DataFrame:
    """Orders and their amount per status at the end of each day of ``daily_changes``.

    A change adds its order to one status and takes it from the status it had before. Summed by
    day, these steps give every day's stock in one pass, without a count of all orders per day.
    """
    before = Window.partitionBy("order_id").orderBy(DAY)
    state = F.struct("order_status", "total_amount")
    moves = changes.select(DAY, state.alias("now"), F.lag(state).over(before).alias("was"))
    steps = moves.select(DAY, F.explode(F.array(F.struct("now.*", F.lit(1).alias("sign")), F.struct("was.*", F.lit(-1).alias("sign")))).alias("_s"), "was")
    steps = steps.where("_s.sign = 1 OR was IS NOT NULL").select(DAY, "_s.*")
    # From here on there is at most one row for each day and status.
    daily = materialize(steps.groupBy(DAY, "order_status").agg(F.sum("sign").alias("orders"), F.sum(F.col("total_amount") * F.col("sign")).alias("total_amount")))
    days = daily.agg(F.collect_set(DAY)).scalar()
    grid = daily.select("order_status").distinct().withColumn("_days", days).select(F.explode("_days").alias(DAY), "order_status")
    so_far = Window.partitionBy("order_status").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    stock = null_safe_join(grid, daily, [DAY, "order_status"]).select(
        DAY, "order_status", F.sum("orders").over(so_far).alias("orders"), F.sum("total_amount").over(so_far).cast("decimal(28,2)").alias("total_amount"))
    return stock.where("orders > 0")


ORDER_BACKLOG_SQL = """
WITH d AS (SELECT DISTINCT "timestamp"::DATE AS snapshot_date FROM shop_orders),
c AS (SELECT snapshot_date, order_status, total_amount FROM d JOIN shop_orders ON "timestamp"::DATE <= snapshot_date
      QUALIFY row_number() OVER (PARTITION BY snapshot_date, order_id ORDER BY "timestamp" DESC) = 1)
SELECT snapshot_date, order_status, count(*) AS orders, sum(total_amount) AS total_amount FROM c GROUP BY 1, 2
"""
