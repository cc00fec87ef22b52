"""Decoding and reports over topic records (``raw_messages``).

A record is one (topic, kafka_partition, kafka_offset); a second delivery of
the same record is dropped. Values are UTF-8 JSON text. Decoding stays apart
from transport, so the same code runs over a live topic stream, a file stream
or a batch table with the columns topic, kafka_partition, kafka_offset,
message_key, message_value and published_at.

JSON is decoded JVM-side with ``from_json``: ``json_object_keys`` tells a JSON
object from anything else, and a corrupt-record column catches fields of the
wrong type, so malformed records can be routed to a dead-letter output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import DEFAULT_AS_OF

RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")

# Fields carried by each topic's JSON value, with their types.
TOPIC_SCHEMAS = {
    "user-clicks": "user_id string, session_id string, page string, action string, element string, "
                   "ip_address string, user_agent string, referrer string, country string, device_type string, "
                   "event_type string, timestamp string",
    "iot-sensors": "sensor_id string, location string, sensor_type string, value double, unit string, "
                   "alert boolean, battery_level double, signal_strength int, event_type string, timestamp string",
    "transactions": "transaction_id string, account_id string, user_id string, type string, amount double, "
                    "currency string, merchant string, category string, description string, status string, "
                    "location string, event_type string, timestamp string",
    "orders": "order_id string, customer_id string, product_id int, product_name string, category string, "
              "quantity bigint, unit_price double, total_amount double, customer_email string, "
              "customer_city string, customer_country string, order_status string, payment_method string, "
              "event_type string, timestamp string",
    "web-events": "event_type string, user_id string, value double, timestamp string",
}

_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def distinct_records(raw: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per record of ``topic`` (all topics when None); repeated deliveries are dropped.

    On a stream too, a record counts however late it comes: there is no watermark, and the
    stream's state holds the key of every record. Long-lived streams can keep these keys on disk
    instead, with `eventide.streaming.ingest`, or in the RocksDB state store.
    """
    src = raw if topic is None else raw.filter(F.col("topic") == topic)
    return src.dropDuplicates(list(RECORD_KEY))


def is_json_object(value: Column) -> Column:
    """True when the text is a JSON object (``{}`` included); false for null, garbage and arrays."""
    return F.coalesce(F.json_object_keys(value).isNotNull(), F.lit(False))


def decode_fields(records: DataFrame, topic: str, alias: str = "j") -> DataFrame:
    """Records whose value is a JSON object, with the topic's fields parsed into struct ``alias``."""
    return (records.filter(is_json_object(F.col("message_value")))
            .withColumn(alias, F.from_json("message_value", TOPIC_SCHEMAS[topic])))


def iso_timestamp(text: Column) -> Column:
    """An ISO-8601 local date-time (with or without a fraction) read as UTC; null otherwise."""
    return F.when(text.rlike(_ISO_LOCAL), F.try_to_timestamp(text))


def classify_web_events(records: DataFrame, default_type: str) -> DataFrame:
    """Add ``_error`` (null for good records) and the decoded fields of web-event records.

    Malformed: a null value, text that is not a JSON object, or a ``value``
    that is neither a number nor null. Good records get ``event_type``
    (``default_type`` when absent or null), ``user_id``, ``value`` (0 when
    absent or null) and ``event_time``.
    """
    parsed = F.from_json("message_value", "event_type string, user_id string, value double, timestamp string, "
                                          "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})
    j = records.withColumn("_j", parsed)
    error = (F.when(F.col("message_value").isNull(), F.lit("null value"))
             .when(~is_json_object(F.col("message_value")), F.lit("not a JSON object"))
             .when(F.col("_j._corrupt").isNotNull(), F.lit("value is not a number")))
    return j.select("*", error.alias("_error"),
                    F.coalesce(F.col("_j.event_type"), F.lit(default_type)).alias("event_type"),
                    F.col("_j.user_id").alias("user_id"),
                    F.coalesce(F.col("_j.value"), F.lit(0.0)).alias("value"),
                    F.col("_j.timestamp").alias("timestamp_text"),
                    F.try_to_timestamp(F.col("_j.timestamp")).alias("event_time")).drop("_j")


def parse_events(raw: DataFrame, default_type: str = "unknown", topic: str = "web-events") -> DataFrame:
    """Good web-event records of the topic, decoded with defaults."""
    return classify_web_events(distinct_records(raw, topic), default_type).filter(F.col("_error").isNull()) \
        .drop("_error")


def parse_with_dead_letter(raw: DataFrame, processed_at: datetime | Column | None = None,
                           default_type: str = "unknown", topic: str = "web-events") -> tuple[DataFrame, DataFrame]:
    """Split web-event records into ``(good, dead_letters)``.

    Good rows keep ``original_key`` and ``processed_at``; dead letters are
    ``(error, raw_message, processed_at)``. Together they hold every record once.
    """
    when = F.current_timestamp() if processed_at is None else (
        processed_at if isinstance(processed_at, Column) else F.lit(processed_at))
    c = classify_web_events(distinct_records(raw, topic), default_type).withColumn("processed_at", when)
    good = (c.filter(F.col("_error").isNull())
            .select("topic", "kafka_partition", "kafka_offset", F.col("message_key").alias("original_key"),
                    "published_at", "event_type", "user_id", "value", "event_time", "processed_at"))
    bad = c.filter(F.col("_error").isNotNull()).select(F.col("_error").alias("error"),
                                                       F.col("message_value").alias("raw_message"), "processed_at")
    return good, bad


_GOOD_WEB = """
WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM raw_messages WHERE topic = 'web-events'),
g AS (SELECT *, message_value->>'$.event_type' AS et, TRY_CAST(message_value->>'$.value' AS DOUBLE) AS v,
             message_value->>'$.timestamp' AS ts
      FROM r WHERE message_value IS NOT NULL AND CASE WHEN json_valid(message_value) THEN json_type(message_value) = 'OBJECT' ELSE false END
        AND coalesce(CASE WHEN json_valid(message_value) THEN json_type(message_value, '$.value') END, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
"""


def event_value_totals(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per event type over good web-event records with a timestamp and event type: count and value totals."""
    good = parse_events(raw, default_type="")
    kept = good.filter((F.col("timestamp_text").isNotNull()) & (F.col("timestamp_text") != "")
                       & (F.col("event_type") != ""))
    return (kept.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("total_value"))
            .select("event_type", "count", "total_value",
                    (F.col("total_value") / F.col("count")).alias("avg_value"),
                    F.lit(as_of).alias("processed_at")))


JSON_EVENT_TOTALS_SQL = _GOOD_WEB + """
SELECT coalesce(et, '') AS event_type, count(*) AS count, sum(coalesce(v, 0)) AS total_value,
       sum(coalesce(v, 0)) / count(*) AS avg_value, TIMESTAMPTZ '2025-03-31 00:00:00+00' AS processed_at
FROM g WHERE ts IS NOT NULL AND ts <> '' AND coalesce(et, '') <> '' GROUP BY 1
"""


def _tumbling(df: DataFrame, ts_col: str, width: str, keys: list[str], aggs: list[Column]) -> DataFrame:
    return (df.groupBy(F.window(ts_col, width).alias("w"), *keys).agg(*aggs)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").drop("w"))


def fixed_window_totals(raw: DataFrame, width: str = "60 seconds") -> DataFrame:
    """Good web-event records in tumbling windows of publish time: count, total and mean value."""
    good, _ = parse_with_dead_letter(raw)
    out = _tumbling(good, "published_at", width, ["event_type"],
                    [F.count(F.lit(1)).alias("window_count"), F.sum("value").alias("total_value")])
    return out.withColumn("avg_value", F.col("total_value") / F.col("window_count"))


def _window_sql(seconds: int) -> str:
    return f"make_timestamp((epoch_us(published_at) // {seconds * 1_000_000}) * {seconds * 1_000_000})"


DEAD_LETTER_WINDOW_TOTALS_SQL = _GOOD_WEB + f"""
SELECT {_window_sql(60)} AS window_start, {_window_sql(60)} + INTERVAL 60 SECOND AS window_end,
       coalesce(et, 'unknown') AS event_type, count(*) AS window_count, sum(coalesce(v, 0)) AS total_value,
       sum(coalesce(v, 0)) / count(*) AS avg_value
FROM g GROUP BY 1, 2, 3
"""


def processing_time_totals(raw: DataFrame, arrival_col: str = "published_at", width: str = "30 seconds") -> DataFrame:
    """Good web-event records in tumbling windows of arrival time: count, total and mean value.

    Live, the arrival column is ``current_timestamp()`` at ingestion; stored
    records use their publish time.
    """
    good = parse_events(raw)
    out = _tumbling(good, arrival_col, width, ["event_type"],
                    [F.count(F.lit(1)).alias("count"), F.sum("value").alias("total_value")])
    return out.withColumn("avg_value", F.col("total_value") / F.col("count"))


PROCESSING_TIME_TOTALS_SQL = _GOOD_WEB + f"""
SELECT {_window_sql(30)} AS window_start, {_window_sql(30)} + INTERVAL 30 SECOND AS window_end,
       coalesce(et, 'unknown') AS event_type, count(*) AS count, sum(coalesce(v, 0)) AS total_value,
       sum(coalesce(v, 0)) / count(*) AS avg_value
FROM g GROUP BY 1, 2, 3
"""


def interval_value_stats(raw: DataFrame, arrival_col: str = "published_at", width: str = "60 seconds") -> DataFrame:
    """Per arrival interval and event type: count and value total, mean, minimum and maximum."""
    good = parse_events(raw)
    out = _tumbling(good, arrival_col, width, ["event_type"],
                    [F.count(F.lit(1)).alias("count"), F.sum("value").alias("total_value"),
                     F.min("value").alias("min_value"), F.max("value").alias("max_value")])
    return out.select("window_start", "window_end", "event_type", "count", "total_value",
                      (F.col("total_value") / F.col("count")).alias("avg_value"), "min_value", "max_value")


INTERVAL_VALUE_STATS_SQL = _GOOD_WEB + f"""
SELECT {_window_sql(60)} AS window_start, {_window_sql(60)} + INTERVAL 60 SECOND AS window_end,
       coalesce(et, 'unknown') AS event_type, count(*) AS count, sum(coalesce(v, 0)) AS total_value,
       sum(coalesce(v, 0)) / count(*) AS avg_value, min(coalesce(v, 0)) AS min_value, max(coalesce(v, 0)) AS max_value
FROM g GROUP BY 1, 2, 3
"""


def topic_health(raw: DataFrame) -> DataFrame:
    """Per topic: records whose value is a JSON object (processed) and the rest (failed)."""
    ok = is_json_object(F.col("message_value"))
    return (distinct_records(raw).groupBy("topic")
            .agg(F.count_if(ok).alias("records_processed"), F.count_if(~ok).alias("records_failed")))


TOPIC_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM raw_messages)
SELECT topic,
       count(*) FILTER (WHERE coalesce(CASE WHEN json_valid(message_value) THEN json_type(message_value) = 'OBJECT' ELSE false END, false))
         AS records_processed,
       count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(message_value) THEN json_type(message_value) = 'OBJECT' ELSE false END, false))
         AS records_failed
FROM r GROUP BY 1
"""

_OBJ = """
WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM raw_messages WHERE topic = '{topic}'),
o AS (SELECT * FROM r WHERE CASE WHEN json_valid(message_value) THEN json_type(message_value) = 'OBJECT' ELSE false END)
"""


def customer_running_spend(raw: DataFrame) -> DataFrame:
    """Per customer on the orders topic: orders so far and their total spend."""
    o = decode_fields(distinct_records(raw, "orders"), "orders").filter(F.col("j.customer_id").isNotNull())
    return (o.groupBy(F.col("j.customer_id").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("j.total_amount").alias("total_spend")))


CUSTOMER_RUNNING_SPEND_SQL = _OBJ.format(topic="orders") + """
SELECT message_value->>'$.customer_id' AS customer_id, count(*) AS orders,
       sum(TRY_CAST(message_value->>'$.total_amount' AS DOUBLE)) AS total_spend
FROM o WHERE message_value->>'$.customer_id' IS NOT NULL GROUP BY 1
"""


def pending_order_confirmations(raw: DataFrame) -> DataFrame:
    """Orders-topic records with ``order_status = 'pending'``, picked out for confirmation."""
    o = decode_fields(distinct_records(raw, "orders"), "orders").filter(F.col("j.order_status") == "pending")
    return o.select("j.order_id", "j.customer_id", "j.customer_email", "j.total_amount", "j.timestamp")


PENDING_ORDER_CONFIRMATIONS_SQL = _OBJ.format(topic="orders") + """
SELECT message_value->>'$.order_id' AS order_id, message_value->>'$.customer_id' AS customer_id,
       message_value->>'$.customer_email' AS customer_email,
       TRY_CAST(message_value->>'$.total_amount' AS DOUBLE) AS total_amount,
       message_value->>'$.timestamp' AS "timestamp"
FROM o WHERE message_value->>'$.order_status' = 'pending'
"""


def running_top_pages(raw: DataFrame, k: int = 5, min_clicks: int = 100) -> DataFrame:
    """The ``k`` most clicked pages of the click topic, once ``min_clicks`` clicks have been seen.

    The click total is one scalar aggregate; the top ``k`` is a distributed
    top-k over the per-page counts, ranked on at most ``k`` rows.
    """
    clicks = decode_fields(distinct_records(raw, "user-clicks"), "user-clicks").filter(F.col("j.page").isNotNull())
    counts = clicks.groupBy(F.col("j.page").alias("page")).agg(F.count(F.lit(1)).alias("clicks"))
    seen = counts.agg(F.sum("clicks")).first()[0] or 0
    top = counts.orderBy(F.col("clicks").desc(), F.col("page").asc()).limit(k if seen >= min_clicks else 0)
    rank = F.row_number().over(Window.orderBy(F.col("clicks").desc(), F.col("page").asc()))
    return top.select("page", "clicks", rank.alias("rank"))


RUNNING_TOP_PAGES_SQL = _OBJ.format(topic="user-clicks") + """,
c AS (SELECT message_value->>'$.page' AS page, count(*) AS clicks FROM o
      WHERE message_value->>'$.page' IS NOT NULL GROUP BY 1)
SELECT page, clicks, CAST(row_number() OVER (ORDER BY clicks DESC, page) AS INTEGER) AS rank
FROM c WHERE (SELECT sum(clicks) FROM c) >= 100 ORDER BY clicks DESC, page LIMIT 5
"""


def clicks_by_session(raw: DataFrame) -> DataFrame:
    """Clicks per user and session of the click topic, batch or stream ('' is a user)."""
    clicks = decode_fields(distinct_records(raw, "user-clicks"), "user-clicks").filter(F.col("j.user_id").isNotNull())
    return clicks.groupBy(F.col("j.user_id").alias("user_id"), F.col("j.session_id").alias("session_id")).agg(F.count(F.lit(1)).alias("clicks"))


def active_users(sessions: DataFrame) -> DataFrame:
    """Distinct sessions and clicks per user, from `clicks_by_session`."""
    return sessions.groupBy("user_id").agg(F.count("session_id").alias("sessions"), F.sum("clicks").alias("clicks"))


def running_active_users(raw: DataFrame) -> DataFrame:
    """Distinct sessions and clicks per user of the click topic.

    A stream keeps `clicks_by_session` up to date, which `active_users` then sums up.
    """
    return active_users(clicks_by_session(raw))


RUNNING_ACTIVE_USERS_SQL = _OBJ.format(topic="user-clicks") + """
SELECT message_value->>'$.user_id' AS user_id, count(DISTINCT message_value->>'$.session_id') AS sessions,
       count(*) AS clicks
FROM o WHERE message_value->>'$.user_id' IS NOT NULL GROUP BY 1
"""


def decimal_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, always with a digit after the point.

    Spark writes large and small doubles in exponent form (1.0E7); those are
    expanded through a decimal and trimmed of trailing zeros instead.
    """
    plain = value.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(value.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(plain.contains("E"), expanded).otherwise(plain)


def sensor_alert_messages(raw: DataFrame) -> DataFrame:
    """Readable messages for sensor records flagged as alerts."""
    s = decode_fields(distinct_records(raw, "iot-sensors"), "iot-sensors").filter(F.col("j.alert"))
    message = F.concat(F.lit("ALERT: "), F.col("j.sensor_id"), F.lit(" at "), F.col("j.location"), F.lit(" - "),
                       F.col("j.sensor_type"), F.lit(": "), decimal_text(F.col("j.value")), F.lit(" "),
                       F.col("j.unit"))
    return s.select("j.sensor_id", "j.timestamp", message.alias("message"))


SENSOR_ALERT_MESSAGES_SQL = _OBJ.format(topic="iot-sensors") + """
SELECT message_value->>'$.sensor_id' AS sensor_id, message_value->>'$.timestamp' AS "timestamp",
       'ALERT: ' || (message_value->>'$.sensor_id') || ' at ' || (message_value->>'$.location') || ' - '
       || (message_value->>'$.sensor_type') || ': ' || CAST(TRY_CAST(message_value->>'$.value' AS DOUBLE) AS VARCHAR)
       || ' ' || (message_value->>'$.unit') AS message
FROM o WHERE TRY_CAST(message_value->>'$.alert' AS BOOLEAN)
"""


def order_records(records: DataFrame) -> DataFrame:
    """Orders-topic records with readable values and times: the fields as struct ``j``, the event time as ``_t``."""
    o = decode_fields(records.filter(F.col("topic") == "orders"), "orders")
    return o.withColumn("_t", iso_timestamp(F.col("j.timestamp"))).filter(F.col("_t").isNotNull())


def order_windows(raw: DataFrame, width: str = "5 minutes", k: int = 5) -> DataFrame:
    """Orders-topic records in tumbling event-time windows: totals, distinct customers and top products."""
    return order_window_totals(order_records(distinct_records(raw, "orders")), width, k)


def order_window_totals(orders: DataFrame, width: str = "5 minutes", k: int = 5) -> DataFrame:
    """Totals of decoded order records (see `order_records`) by window.

    Top products rank product names by summed quantity per window. They are a
    second, smaller aggregation by (window, product) cut to ``k`` per window
    with a row-number limit, then joined to the window totals.
    """
    o = orders.withColumn("_w", F.window("_t", width))
    totals = (o.groupBy("_w").agg(F.count(F.lit(1)).alias("order_count"), F.sum("j.total_amount").alias("total_amount"),
                                   F.count("j.total_amount").alias("_n_amount"),
                                   F.count_distinct("j.customer_id").alias("unique_customers")))
    per_product = (o.filter(F.col("j.product_name").isNotNull())
                   .groupBy("_w", F.col("j.product_name").alias("product_name"))
                   .agg(F.sum("j.quantity").alias("q")))
    rank = F.row_number().over(Window.partitionBy("_w").orderBy(F.col("q").desc_nulls_last(), F.col("product_name")))
    top = (per_product.withColumn("_r", rank).filter(F.col("_r") <= k).groupBy("_w")
           .agg(F.transform(F.sort_array(F.collect_list(F.struct("_r", "product_name"))),
                            lambda e: e["product_name"]).alias("top_products")))
    return (totals.join(top, "_w", "left")
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "order_count",
                    "total_amount", (F.col("total_amount") / F.col("_n_amount")).alias("avg_amount"),
                    "unique_customers",
                    F.coalesce("top_products", F.array().cast("array<string>")).alias("top_products")))


ORDER_WINDOW_STREAM_SQL = _OBJ.format(topic="orders") + f""",
t AS (SELECT *, TRY_CAST(message_value->>'$.timestamp' AS TIMESTAMP) AS et FROM o
      WHERE regexp_matches(message_value->>'$.timestamp', '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?$')),
w AS (SELECT *, make_timestamp((epoch_us(et) // 300000000) * 300000000) AS ws FROM t),
tot AS (SELECT ws, count(*) AS order_count, sum(TRY_CAST(message_value->>'$.total_amount' AS DOUBLE)) AS total_amount,
               count(TRY_CAST(message_value->>'$.total_amount' AS DOUBLE)) AS n_amount,
               count(DISTINCT message_value->>'$.customer_id') AS unique_customers FROM w GROUP BY ws),
pp AS (SELECT ws, message_value->>'$.product_name' AS product_name,
              sum(TRY_CAST(message_value->>'$.quantity' AS BIGINT)) AS q
       FROM w WHERE message_value->>'$.product_name' IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY q DESC NULLS LAST, product_name) AS rn FROM pp),
tp AS (SELECT ws, list(product_name ORDER BY rn) AS top_products FROM rk WHERE rn <= 5 GROUP BY ws)
SELECT tot.ws AS window_start, tot.ws + INTERVAL 5 MINUTE AS window_end, order_count, total_amount,
       total_amount / n_amount AS avg_amount, unique_customers, coalesce(top_products, []) AS top_products
FROM tot LEFT JOIN tp USING (ws)
"""


# The records that arrive before their window closes, 30 seconds of event time after its end.
ORDER_WINDOW_PUBLICATION_SQL = ORDER_WINDOW_STREAM_SQL.replace("raw_messages", "order_feed").replace("w AS (SELECT *, make", """s AS (
  SELECT *, max(CASE WHEN published_at IS NOT NULL THEN et END) OVER (ORDER BY published_at RANGE BETWEEN UNBOUNDED PRECEDING
                                                                      AND INTERVAL 1 MICROSECOND PRECEDING) AS seen FROM t),
w AS (SELECT *, make""").replace("FROM t),\ntot", """FROM s
      WHERE published_at IS NULL OR seen IS NULL OR epoch_us(seen) <= (epoch_us(et) // 300000000) * 300000000 + 330000000),
tot""")


def topic_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode records of every topic into ``(events, dead_letters)``.

    A record is good when its value is a JSON object with a non-empty
    ``event_type`` and an ISO-8601 local date-time ``timestamp``. Keys that are
    empty become null; the payload is kept unchanged for per-topic decoding.
    """
    r = distinct_records(raw)
    j = F.from_json("message_value", "event_type string, user_id string, timestamp string")
    d = r.withColumn("_j", j).withColumn("_t", iso_timestamp(F.col("_j.timestamp")))
    error = (F.when(F.col("message_value").isNull(), F.lit("null value"))
             .when(~is_json_object(F.col("message_value")), F.lit("not a JSON object"))
             .when(F.col("_j.event_type").isNull() | (F.col("_j.event_type") == ""), F.lit("missing event_type"))
             .when(F.col("_t").isNull(), F.lit("bad timestamp")))
    d = d.withColumn("_error", error)
    events = d.filter(F.col("_error").isNull()).select(
        "topic", "kafka_partition", "kafka_offset",
        F.when(F.col("message_key") != "", F.col("message_key")).alias("message_key"),
        F.col("_j.event_type").alias("event_type"), F.col("_t").alias("event_time"),
        F.col("_j.user_id").alias("user_id"), F.col("message_value").alias("payload"))
    dead = d.filter(F.col("_error").isNotNull()).select(
        F.col("_error").alias("error"), F.col("message_value").alias("raw_message"),
        F.current_timestamp().alias("processed_at"))
    return events, dead


def typed_topic(events: DataFrame, topic: str) -> DataFrame:
    """Good events of one topic with that topic's fields as typed columns."""
    fields = F.from_json("payload", TOPIC_SCHEMAS[topic])
    return events.filter(F.col("topic") == topic).select("kafka_partition", "kafka_offset", "message_key",
                                                         "event_time", fields.alias("f")).select("*", "f.*").drop("f")


TOPIC_EVENT_INGEST_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM raw_messages),
o AS (SELECT * FROM r WHERE CASE WHEN json_valid(message_value) THEN json_type(message_value) = 'OBJECT' ELSE false END),
p AS (SELECT *, message_value->>'$.event_type' AS et, message_value->>'$.timestamp' AS ts FROM o)
SELECT topic, kafka_partition, kafka_offset, nullif(message_key, '') AS message_key, et AS event_type,
       TRY_CAST(ts AS TIMESTAMP) AS event_time, message_value->>'$.user_id' AS user_id, message_value AS payload
FROM p WHERE et IS NOT NULL AND et <> ''
  AND regexp_matches(ts, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?$')
"""
