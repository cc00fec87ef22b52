"""Event-time window streams that need more than one aggregation step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.topics import RECORD_KEY, decode_fields, iso_timestamp

# Different actions that a session's counts have room for.
MOST_ACTIONS = 10_000


def order_window_stream(raw: DataFrame, width: str = "5 minutes", close_after: str = "30 seconds",
                        k: int = 5) -> DataFrame:
    """Orders-topic records in tumbling event-time windows, each emitted once when it closes.

    A window closes ``close_after`` of event time after its end; later rows are
    dropped by the watermark. Two chained aggregations keep state small: per
    (window, product) partials first, then per window the totals, the distinct
    customers (union of the per-product sets) and the top ``k`` products by
    summed quantity.
    """
    o = decode_fields(raw.filter(F.col("topic") == "orders"), "orders")
    o = o.withColumn("event_time", iso_timestamp(F.col("j.timestamp"))).filter(F.col("event_time").isNotNull())
    # One watermark per stream: repeated deliveries carry the same event time, so they are dropped within it.
    o = o.withWatermark("event_time", close_after).dropDuplicatesWithinWatermark(list(RECORD_KEY))
    per_product = (o
                   .groupBy(F.window("event_time", width).alias("w"), F.col("j.product_name").alias("product_name"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("j.total_amount").alias("amount"),
                        F.count("j.total_amount").alias("n_amount"), F.collect_set("j.customer_id").alias("customers"),
                        F.sum("j.quantity").alias("q")))
    ranked = F.struct(F.coalesce(-F.col("q"), F.lit(None)).alias("neg_q"), F.col("product_name"))
    per_window = (per_product.groupBy(F.window("w", width).alias("win"))
                  .agg(F.sum("n").alias("order_count"), F.sum("amount").alias("total_amount"),
                       F.sum("n_amount").alias("_n_amount"),
                       F.size(F.array_distinct(F.flatten(F.collect_list("customers")))).alias("unique_customers"),
                       F.collect_list(F.when(F.col("product_name").isNotNull(), ranked)).alias("_ranked")))
    top = F.slice(F.array_sort(F.filter("_ranked", lambda e: e.isNotNull()),
                               lambda a, b: F.when(F.coalesce(a["neg_q"], F.lit(float("inf")))
                                                   < F.coalesce(b["neg_q"], F.lit(float("inf"))), F.lit(-1))
                               .when(F.coalesce(a["neg_q"], F.lit(float("inf")))
                                     > F.coalesce(b["neg_q"], F.lit(float("inf"))), F.lit(1))
                               .when(a["product_name"] < b["product_name"], F.lit(-1))
                               .when(a["product_name"] > b["product_name"], F.lit(1)).otherwise(F.lit(0))), 1, k)
    return per_window.select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"),
                             "order_count", "total_amount",
                             (F.col("total_amount") / F.col("_n_amount")).alias("avg_amount"),
                             F.col("unique_customers").cast("bigint").alias("unique_customers"),
                             F.transform(top, lambda e: e["product_name"]).alias("top_products"))


def publish_windows(windows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str = "10 seconds") -> StreamingQuery:
    """Append each closed window as one JSON record to ``path`` (the offline form of a results topic)."""
    writer = (windows.select(F.to_json(F.struct(*windows.columns)).alias("value")).writeStream.format("text")
              .outputMode("append").option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def session_stream(clicks: DataFrame, watermark: str = "10 minutes", gap_minutes: int = 30) -> DataFrame:
    """Sessions of a click stream: each is emitted once, when the watermark is past its last click plus the gap.

    The columns are those of ``operators.keyed.sessionize``. Clicks may arrive up to ``watermark``
    out of order. Of an open session, the state holds the different pages and a count for each
    action, exact for thousands of different actions, but no clicks.
    """
    session = F.session_window("timestamp", f"{gap_minutes} minutes")
    actions = F.expr(f"approx_top_k(event_type, {MOST_ACTIONS}, {MOST_ACTIONS})")
    sessions = (clicks.where("timestamp IS NOT NULL AND session_id IS NOT NULL").withWatermark("timestamp", watermark).groupBy("session_id", session)
                .agg(F.min("timestamp").alias("start_time"), F.max("timestamp").alias("last_activity"), F.count(F.lit(1)).alias("page_views"),
                     F.size(F.collect_set("page_url")).cast("bigint").alias("unique_pages"), actions.alias("_actions")))
    counted = F.map_from_entries(F.filter("_actions", lambda action: action["item"].isNotNull()))
    return sessions.select("session_id", "start_time", "last_activity", "page_views", "unique_pages", counted.alias("action_counts"))
