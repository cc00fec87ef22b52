"""Event-time window aggregates that run unchanged on batch and streaming DataFrames.

Windows are tumbling, half-open and aligned to the epoch. Every operator sets
a watermark, a no-op in batch; on a stream it bounds the state and lets
append mode emit each window once, after it closes. Exact distinct counts use
``count_distinct`` in batch and the size of a per-window set on a stream,
where distinct aggregates are not supported.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.frames import running_agg_by_time
from eventide.functions.joins import dimension_join


def distinct_count(df: DataFrame, col: str) -> Column:
    """Exact distinct non-null count that also works in a streaming aggregation."""
    return F.size(F.collect_set(col)) if df.isStreaming else F.count_distinct(col)


def _windowed(df: DataFrame, ts: str, width: str, watermark: str, keys: list[str], aggs: list[Column]) -> DataFrame:
    src = df.filter(F.col(ts).isNotNull()).withWatermark(ts, watermark)
    return (src.groupBy(F.window(ts, width).alias("w"), *keys).agg(*aggs)
            .withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end")).drop("w"))


def windowed_event_counts(events: DataFrame, width: str = "30 seconds", watermark: str = "10 seconds") -> DataFrame:
    """Event counts per event type in tumbling event-time windows."""
    out = _windowed(events, "timestamp", width, watermark, ["event_type"], [F.count(F.lit(1)).alias("event_count")])
    return out.select("window_start", "window_end", "event_type", "event_count")


def _window_sql(seconds: int, col: str = '"timestamp"') -> str:
    us = seconds * 1_000_000
    return f"make_timestamp((epoch_us({col}) // {us}) * {us})"


WINDOWED_EVENT_COUNTS_SQL = f"""
SELECT {_window_sql(30)} AS window_start, {_window_sql(30)} + INTERVAL 30 SECOND AS window_end, event_type,
       count(*) AS event_count
FROM web_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""


def windowed_traffic_stats(events: DataFrame, width: str = "1 minute", watermark: str = "10 seconds") -> DataFrame:
    """Per window: events, distinct users, mean and maximum value."""
    out = _windowed(events, "timestamp", width, watermark, [],
                    [F.count(F.lit(1)).alias("total_events"), distinct_count(events, "user_id").alias("unique_users"),
                     F.avg("value").alias("avg_value"), F.max("value").alias("max_value")])
    return out.select("window_start", "window_end", F.col("total_events"),
                      F.col("unique_users").cast("bigint").alias("unique_users"), "avg_value", "max_value")


WINDOWED_TRAFFIC_STATS_SQL = f"""
SELECT {_window_sql(60)} AS window_start, {_window_sql(60)} + INTERVAL 60 SECOND AS window_end,
       count(*) AS total_events, count(DISTINCT user_id) AS unique_users, avg(value) AS avg_value,
       max(value) AS max_value
FROM web_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def windowed_session_activity(events: DataFrame, width: str = "2 minutes",
                              watermark: str = "10 seconds") -> DataFrame:
    """Per fixed window and session: events, distinct event types and total value."""
    out = _windowed(events, "timestamp", width, watermark, ["session_id"],
                    [F.count(F.lit(1)).alias("events_in_session"),
                     distinct_count(events, "event_type").alias("unique_event_types"),
                     F.sum("value").alias("total_value")])
    return out.select("window_start", "window_end", "session_id", "events_in_session",
                      F.col("unique_event_types").cast("bigint").alias("unique_event_types"), "total_value")


WINDOWED_SESSION_ACTIVITY_SQL = f"""
SELECT {_window_sql(120)} AS window_start, {_window_sql(120)} + INTERVAL 120 SECOND AS window_end, session_id,
       count(*) AS events_in_session, count(DISTINCT event_type) AS unique_event_types, sum(value) AS total_value
FROM web_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""


def windowed_category_activity(orders: DataFrame, products: DataFrame, width: str = "1 minute",
                               watermark: str = "10 seconds") -> DataFrame:
    """Orders joined to the catalog (inner, on product_id), per window, catalog category and order status.

    The catalog is the static side of a stream-static join; it is broadcast
    only after its size is checked (see ``dimension_join``).
    """
    catalog = products.select("product_id", F.col("category").alias("_category"), F.col("price").alias("_price"))
    joined = dimension_join(orders.drop("category"), catalog, "product_id", "inner")
    out = _windowed(joined, "timestamp", width, watermark, ["_category", "order_status"],
                    [F.count(F.lit(1)).alias("event_count"),
                     F.sum(F.col("total_amount").cast("double")).alias("total_value"),
                     F.avg("_price").alias("avg_price")])
    return out.select("window_start", "window_end", F.col("_category").alias("category"), "order_status",
                      "event_count", "total_value", "avg_price")


WINDOWED_CATEGORY_ACTIVITY_SQL = f"""
SELECT {_window_sql(60, 'o."timestamp"')} AS window_start,
       {_window_sql(60, 'o."timestamp"')} + INTERVAL 60 SECOND AS window_end, p.category, o.order_status,
       count(*) AS event_count, sum(o.total_amount::DOUBLE) AS total_value, avg(p.price) AS avg_price
FROM shop_orders o JOIN product_catalog p ON o.product_id = p.product_id
WHERE o."timestamp" IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def late_row_report(events: DataFrame, delay: timedelta = timedelta(seconds=10),
                    slice_width: timedelta = timedelta(minutes=10)) -> DataFrame:
    """How many rows a watermark of ``delay`` would discard, per UTC arrival date.

    Rows are taken in arrival order (``inserted_at``). A row is late when its
    event time is more than ``delay`` behind the greatest event time of rows
    that arrived strictly earlier. That running maximum is computed per arrival
    slice plus the maxima of earlier slices, so the work spreads over many tasks.
    """
    base = events.filter(F.col("timestamp").isNotNull()).select("timestamp", "inserted_at")
    seen = running_agg_by_time(base, [], "inserted_at", {"_seen_max": (F.col("timestamp"), "max")},
                               strict=True, slice_width=slice_width)
    lateness = F.col("_seen_max").cast("double") - F.col("timestamp").cast("double")
    late = F.col("timestamp") < F.col("_seen_max") - F.lit(delay)
    return (seen.groupBy(F.to_date("inserted_at").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("arrived_rows"), F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, lateness)).alias("max_lateness_seconds"))
            .orderBy("arrival_date"))


LATE_ROW_REPORT_SQL = """
WITH r AS (SELECT "timestamp", inserted_at,
                  max("timestamp") OVER (ORDER BY inserted_at RANGE BETWEEN UNBOUNDED PRECEDING
                                         AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
           FROM web_events WHERE "timestamp" IS NOT NULL),
l AS (SELECT *, "timestamp" < seen - INTERVAL 10 SECOND AS late FROM r)
SELECT CAST(inserted_at AS DATE) AS arrival_date, count(*) AS arrived_rows, count(*) FILTER (WHERE late) AS late_rows,
       max(CASE WHEN late THEN epoch(seen) - epoch("timestamp") END) AS max_lateness_seconds
FROM l GROUP BY 1 ORDER BY 1
"""


def enrich_stream(events: DataFrame, products: DataFrame) -> DataFrame:
    """Events (batch or stream) inner-joined to the product dimension on product_id.

    Gives timestamp, user_id, event_type, product_name, category, price and value.
    """
    dim = products.select("product_id", "product_name", "category", "price")
    return dimension_join(events, dim, "product_id", "inner").select(
        "timestamp", "user_id", "event_type", "product_name", "category", "price", "value")
