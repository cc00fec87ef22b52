"""Publish windows of orders once each, when they close in the order of arrival."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.frames import running_agg_by_time
from eventide.operators.topics import order_records, order_window_totals
from eventide.plans.publish import JSON_TIME
from eventide.sources.tables import read_if_there
from eventide.streaming.ingest import unseen_records

WINDOW = timedelta(minutes=5)
CLOSES_AFTER = timedelta(seconds=30)
WINDOW_COLUMNS = ("window_start timestamp, window_end timestamp, order_count bigint, total_amount double, avg_amount double, "
                  "unique_customers bigint, top_products array<string>")


def on_time(orders: DataFrame) -> DataFrame:
    """Orders that no earlier arrival shows to be late.

    An order is late if a record published strictly before it has an event time beyond the
    closing of the order's window.
    """
    seen = running_agg_by_time(orders, [], "published_at", {"_seen": (F.when(F.col("published_at").isNotNull(), F.col("_t")), "max")}, strict=True)
    closes = F.window("_t", f"{WINDOW.total_seconds():.0f} seconds")["end"] + F.lit(CLOSES_AFTER)
    return seen.withColumn("_closes", closes).filter("published_at IS NULL OR _seen IS NULL OR _seen <= _closes").drop("_seen", "_closes")


def _progress(spark: SparkSession, root: str, before: int) -> tuple[int, int]:
    """Microseconds up to which event time had come, and the latest publication, before a batch."""
    steps = read_if_there(spark, f"{root}/progress")
    last = None if steps is None else steps.filter(F.col("batch_id") < before).orderBy(F.desc("batch_id")).first()
    return (last["reached"], last["published"]) if last else (-(1 << 62), -(1 << 62))


def publish_closed(spark: SparkSession, root: str, batch_id: int, ended: bool = False) -> None:
    """Publish the windows that the stored orders have closed since the batch before; all open ones if the feed has ``ended``.

    A window is published when a record beyond its closing has arrived and a later one too, so
    that records published at the same instant as the first are all there. Orders of windows that
    are published already aren't read again.
    """
    reached, published = _progress(spark, root, batch_id)
    room = int((WINDOW + CLOSES_AFTER).total_seconds() * 1_000_000)
    recent = spark.read.parquet(f"{root}/orders").filter((F.col("batch_id") <= batch_id) & (F.unix_micros("_t") >= max(reached - room, -(1 << 62))))
    latest = recent.agg(F.max(F.unix_micros("published_at"))).first()[0]
    published = max(published, latest if latest is not None else published)
    now = recent.filter(F.unix_micros("published_at") < published).agg(F.max(F.unix_micros("_t"))).first()[0]
    now = max(reached, now if now is not None else reached)
    closes = F.unix_micros("window_end") + int(CLOSES_AFTER.total_seconds() * 1_000_000)
    windows = order_window_totals(on_time(recent)).filter(closes >= reached)
    windows = windows if ended else windows.filter(closes < now)
    windows.write.mode("overwrite").options(**JSON_TIME).json(f"{root}/order-aggregations/batch_id={batch_id}")
    step = spark.createDataFrame([(batch_id, now, published)], "batch_id long, reached long, published long")
    step.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/progress")


def publish_order_windows(records: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                          processing_time: str = "10 seconds") -> StreamingQuery:
    """Publish each window of the orders topic as one JSON record under ``root``/order-aggregations, when it closes.

    Records have to arrive in the order in which they were published; how they are split into
    batches changes nothing. Every batch writes only files of its own id, so a replay or a restart
    publishes no window twice. When a feed ends, `publish_closed` publishes what is still open.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        orders = order_records(unseen_records(batch.filter("topic = 'orders'"), batch_id, f"{root}/delivered_keys"))
        (orders.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/orders"))
        publish_closed(batch.sparkSession, root, batch_id)

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def published_windows(spark: SparkSession, root: str) -> DataFrame:
    """All windows published so far."""
    columns = [c.split()[0] for c in WINDOW_COLUMNS.split(", ")]
    return spark.read.schema(WINDOW_COLUMNS).options(**JSON_TIME).json(f"{root}/order-aggregations").select(*columns)
