"""Site traffic reports over ``web_events``.

Every report is one aggregation that Spark plans as partial (map-side) plus
final aggregation, so a hot key such as a crawler user only costs its
partial rows. Distinct counts are exact; the ``approx_*`` variants use
mergeable sketches for very large histories. Ordered reports end their sort
with the group keys so that limits are deterministic.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.scalar import conversion_rate
from eventide.functions.time import DAY, HOUR, hour_of, lookback, minute_of, pct
from eventide.session import DEFAULT_AS_OF


def clean_events(events: DataFrame, keys: tuple[str, ...] = ("timestamp", "event_type", "user_id")) -> DataFrame:
    """Rows whose key fields are all non-null; ``''`` counts as present."""
    return events.dropna(subset=list(keys))


def drop_blank_keys(events: DataFrame, keys: tuple[str, ...] = ("timestamp", "event_type")) -> DataFrame:
    """Rows whose key fields are neither null nor ``''``."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull() & (F.col(k).cast("string") != F.lit(""))
        cond = c if cond is None else cond & c
    return events.filter(cond)


def page_views_by_minute(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = HOUR,
                         k: int = 20) -> DataFrame:
    """Most viewed pages per minute over the last hour, with distinct users."""
    return (lookback(events, span, as_of)
            .groupBy(minute_of("timestamp").alias("minute"), "page_url")
            .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("user_id").alias("unique_users"))
            .orderBy(F.col("minute").desc(), F.col("page_views").desc(), F.col("page_url").asc_nulls_last())
            .limit(k))


PAGE_VIEWS_BY_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, page_url, count(*) AS page_views,
       count(DISTINCT user_id) AS unique_users
FROM web_events WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY 1, 2 ORDER BY minute DESC, page_views DESC, page_url LIMIT 20
"""


def traffic_by_country(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY,
                       k: int = 10) -> DataFrame:
    """Top countries by events over the lookback, with users, sessions and mean duration."""
    return (lookback(events, span, as_of)
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_distinct("user_id").alias("unique_users"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.avg("duration").alias("avg_duration"))
            .orderBy(F.col("total_events").desc(), F.col("country").asc_nulls_last())
            .limit(k))


TRAFFIC_BY_COUNTRY_SQL = """
SELECT country, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS sessions, avg(duration) AS avg_duration
FROM web_events WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY country ORDER BY total_events DESC, country NULLS LAST LIMIT 10
"""


def event_type_share(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY) -> DataFrame:
    """Events, users and share of all events per event type over the lookback.

    The grand total is summed over the few aggregated rows with an empty
    window, which saves a second scan of the events.
    """
    agg = (lookback(events, span, as_of).groupBy("event_type")
           .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("unique_users")))
    return (agg.withColumn("percentage", pct(F.col("events"), F.sum("events").over(Window.partitionBy())))
            .orderBy(F.col("events").desc(), F.col("event_type").asc_nulls_last()))


EVENT_TYPE_SHARE_SQL = """
WITH w AS (SELECT * FROM web_events
           WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR)
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       round(100.0 * count(*) / (SELECT count(*) FROM w), 2)::DOUBLE AS percentage
FROM w GROUP BY event_type ORDER BY events DESC, event_type NULLS LAST
"""


def device_browser_stats(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY,
                         k: int = 15) -> DataFrame:
    """Top device and browser combinations by events, with users and mean duration."""
    return (lookback(events, span, as_of).groupBy("device_type", "browser")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("unique_users"),
                 F.avg("duration").alias("avg_duration"))
            .orderBy(F.col("events").desc(), F.col("device_type").asc_nulls_last(),
                     F.col("browser").asc_nulls_last())
            .limit(k))


DEVICE_BROWSER_STATS_SQL = """
SELECT device_type, browser, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       avg(duration) AS avg_duration
FROM web_events WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1, 2 ORDER BY events DESC, device_type, browser LIMIT 15
"""


def traffic_totals(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY) -> DataFrame:
    """One-row summary over the lookback; a global aggregate, so one row even for no input."""
    return (lookback(events, span, as_of)
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_distinct("user_id").alias("unique_users"),
                 F.count_distinct("session_id").alias("unique_sessions"),
                 F.avg("duration").alias("avg_duration"),
                 F.sum("value").alias("total_value")))


TRAFFIC_TOTALS_SQL = """
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, avg(duration) AS avg_duration, sum(value) AS total_value
FROM web_events WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
"""


def segment_duration_quantiles(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY,
                               min_events: int = 10, k: int = 20) -> DataFrame:
    """Duration mean, median and 95th percentile for busy segments.

    ``percentile`` is exact and interpolates at ``p * (n - 1)``; its partial
    state is a value -> count map, so it merges map-side and stays bounded by
    the distinct durations of a group.
    """
    keys = ["event_type", "country", "device_type"]
    agg = (lookback(events, span, as_of).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("unique_users"),
                F.avg("duration").alias("avg_duration"),
                F.percentile(F.col("duration"), F.array(F.lit(0.5), F.lit(0.95))).alias("_q"))
           .filter(F.col("events") > min_events))
    return (agg.select(*keys, "events", "unique_users", "avg_duration",
                       F.col("_q")[0].alias("median_duration"), F.col("_q")[1].alias("p95_duration"))
            .orderBy(F.col("events").desc(), *[F.col(c).asc_nulls_last() for c in keys])
            .limit(k))


SEGMENT_DURATION_QUANTILES_SQL = """
SELECT event_type, country, device_type, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       avg(duration) AS avg_duration, quantile_cont(duration, 0.5) AS median_duration,
       quantile_cont(duration, 0.95) AS p95_duration
FROM web_events WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1, 2, 3 HAVING count(*) > 10
ORDER BY events DESC, event_type, country, device_type LIMIT 20
"""


def hourly_traffic(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY) -> DataFrame:
    """Events and distinct users per UTC hour over the lookback."""
    return (lookback(events, span, as_of).groupBy(hour_of("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("unique_users"))
            .orderBy("hour"))


HOURLY_TRAFFIC_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS events, count(DISTINCT user_id) AS unique_users
FROM web_events WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
"""


def event_type_summary(events: DataFrame) -> DataFrame:
    """Per event type over all events: counts, distinct users and value statistics."""
    return (events.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("total_events"), F.count_distinct("user_id").alias("unique_users"),
                 F.avg("value").alias("avg_value"), F.max("value").alias("max_value"),
                 F.min("value").alias("min_value"))
            .orderBy(F.col("total_events").desc(), F.col("event_type").asc_nulls_last()))


EVENT_TYPE_SUMMARY_SQL = """
SELECT event_type, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
FROM web_events GROUP BY event_type ORDER BY total_events DESC, event_type
"""


def daily_activity(events: DataFrame) -> DataFrame:
    """Daily events, distinct users and distinct sessions; null times form a null date."""
    return (events.groupBy(F.to_date("timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("daily_events"), F.count_distinct("user_id").alias("daily_users"),
                 F.count_distinct("session_id").alias("daily_sessions"))
            .orderBy(F.col("event_date").asc_nulls_last()))


DAILY_ACTIVITY_SQL = """
SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS daily_events,
       count(DISTINCT user_id) AS daily_users, count(DISTINCT session_id) AS daily_sessions
FROM web_events GROUP BY 1 ORDER BY 1
"""


def country_engagement(events: DataFrame, k: int = 10) -> DataFrame:
    """Top countries by events over all events, with distinct users and mean value."""
    return (events.groupBy("country")
            .agg(F.count(F.lit(1)).alias("total_events"), F.count_distinct("user_id").alias("unique_users"),
                 F.avg("value").alias("avg_engagement"))
            .orderBy(F.col("total_events").desc(), F.col("country").asc_nulls_last())
            .limit(k))


COUNTRY_ENGAGEMENT_SQL = """
SELECT country, count(*) AS total_events, count(DISTINCT user_id) AS unique_users, avg(value) AS avg_engagement
FROM web_events GROUP BY country ORDER BY total_events DESC, country LIMIT 10
"""


def page_popularity(events: DataFrame, k: int = 20) -> DataFrame:
    """Top pages by page views (``event_type = 'page_view'``), with distinct visitors."""
    return (events.filter(F.col("event_type") == "page_view").groupBy("page_url")
            .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("user_id").alias("unique_visitors"),
                 F.avg("value").alias("avg_engagement"))
            .orderBy(F.col("page_views").desc(), F.col("page_url").asc_nulls_last())
            .limit(k))


PAGE_POPULARITY_SQL = """
SELECT page_url, count(*) AS page_views, count(DISTINCT user_id) AS unique_visitors, avg(value) AS avg_engagement
FROM web_events WHERE event_type = 'page_view'
GROUP BY page_url ORDER BY page_views DESC, page_url LIMIT 20
"""


def heavy_users(events: DataFrame, min_events: int = 10, k: int = 100) -> DataFrame:
    """The most active users with more than ``min_events`` events."""
    return (events.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_events"), F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("page_url").alias("pages_visited"), F.sum("value").alias("total_value"))
            .filter(F.col("total_events") > min_events)
            .orderBy(F.col("total_events").desc(), F.col("user_id").asc())
            .limit(k))


HEAVY_USERS_SQL = """
SELECT user_id, count(*) AS total_events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT page_url) AS pages_visited, sum(value) AS total_value
FROM web_events WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 10 ORDER BY total_events DESC, user_id LIMIT 100
"""


def hour_of_day_activity(events: DataFrame) -> DataFrame:
    """Events and distinct users by UTC hour of day, all days merged."""
    return (events.filter(F.col("timestamp").isNotNull())
            .groupBy(F.hour("timestamp").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("events_count"), F.count_distinct("user_id").alias("unique_users"))
            .orderBy("hour_of_day"))


HOUR_OF_DAY_ACTIVITY_SQL = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*) AS events_count,
       count(DISTINCT user_id) AS unique_users
FROM web_events WHERE "timestamp" IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def session_summary(events: DataFrame, k: int = 50) -> DataFrame:
    """The largest sessions: events, distinct pages, first and last event and total value."""
    return (events.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("events_per_session"),
                 F.count_distinct("page_url").alias("pages_per_session"),
                 F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
                 F.sum("value").alias("session_value"))
            .orderBy(F.col("events_per_session").desc(), F.col("session_id").asc_nulls_last())
            .limit(k))


SESSION_SUMMARY_SQL = """
SELECT session_id, count(*) AS events_per_session, count(DISTINCT page_url) AS pages_per_session,
       min("timestamp") AS session_start, max("timestamp") AS session_end, sum(value) AS session_value
FROM web_events GROUP BY session_id ORDER BY events_per_session DESC, session_id LIMIT 50
"""


def clean_event_stats(events: DataFrame) -> DataFrame:
    """Per event type over clean events: count and value total, mean and extremes."""
    return (clean_events(events).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("total_events"), F.sum("value").alias("total_value"),
                 F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .orderBy(F.col("total_events").desc(), F.col("event_type").asc()))


CLEAN_EVENT_STATS_SQL = """
SELECT event_type, count(*) AS total_events, sum(value) AS total_value, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM web_events WHERE "timestamp" IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
GROUP BY event_type ORDER BY total_events DESC, event_type
"""


def active_users(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Users with more than ``min_events`` clean events (``session_count`` is the event count)."""
    return (clean_events(events).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("session_count"), F.count_distinct("session_id").alias("unique_sessions"),
                 F.sum("value").alias("total_value"))
            .filter(F.col("session_count") > min_events))


ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS session_count, count(DISTINCT session_id) AS unique_sessions, sum(value) AS total_value
FROM web_events WHERE "timestamp" IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 5
"""


def clean_country_stats(events: DataFrame) -> DataFrame:
    """Per country over clean events, no limit."""
    return (clean_events(events).groupBy("country")
            .agg(F.count(F.lit(1)).alias("total_events"), F.count_distinct("user_id").alias("unique_users"),
                 F.avg("value").alias("avg_value"))
            .orderBy(F.col("total_events").desc(), F.col("country").asc_nulls_last()))


CLEAN_COUNTRY_STATS_SQL = """
SELECT country, count(*) AS total_events, count(DISTINCT user_id) AS unique_users, avg(value) AS avg_value
FROM web_events WHERE "timestamp" IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
GROUP BY country ORDER BY total_events DESC, country
"""


def top_pages(events: DataFrame, k: int = 10) -> DataFrame:
    """Top pages over clean events of every type."""
    return (clean_events(events).groupBy("page_url")
            .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("user_id").alias("unique_visitors"),
                 F.avg("value").alias("avg_engagement"))
            .orderBy(F.col("page_views").desc(), F.col("page_url").asc_nulls_last())
            .limit(k))


TOP_PAGES_SQL = """
SELECT page_url, count(*) AS page_views, count(DISTINCT user_id) AS unique_visitors, avg(value) AS avg_engagement
FROM web_events WHERE "timestamp" IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
GROUP BY page_url ORDER BY page_views DESC, page_url LIMIT 10
"""


def page_conversion_rates(events: DataFrame, conversion_event: str = "purchase") -> DataFrame:
    """Purchase conversion rate per page over all events."""
    agg = (events.groupBy("page_url")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("event_type") == conversion_event).alias("conversions")))
    return agg.withColumn("conversion_rate", conversion_rate(F.col("events"), F.col("conversions")))


PAGE_CONVERSION_RATES_SQL = """
SELECT page_url, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS conversions,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE event_type = 'purchase')::DOUBLE / count(*) * 100
            ELSE 0 END AS conversion_rate
FROM web_events GROUP BY page_url
"""


def distinct_estimate(col: str, lg_k: int = 14):
    """Distinct non-null count from a mergeable HyperLogLog sketch (relative error about 1.04 / 2^(lg_k/2)).

    Values get a one-character prefix because the sketch skips empty strings,
    and '' is a value of its own here.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col(col).cast("string")), lg_k))


def approx_traffic_by_country(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Traffic by country over the whole history with HyperLogLog distinct estimates.

    With ``lg_k`` 14 the standard error is about 0.8%, far inside a 5% bound,
    and each partial sketch is a compact binary buffer of a few kilobytes.
    """
    return (events.groupBy("country")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 distinct_estimate("user_id", lg_k).alias("approx_users"),
                 distinct_estimate("session_id", lg_k).alias("approx_sessions"))
            .orderBy(F.col("total_events").desc(), F.col("country").asc_nulls_last()))


def approx_duration_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per event type and device with a bounded-memory sketch.

    ``percentile_approx`` with accuracy 10000 has a rank error of at most
    1/10000 of the group size.
    """
    return (events.filter(F.col("duration").isNotNull()).groupBy("event_type", "device_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy).alias("_q"))
            .select("event_type", "device_type", "events",
                    F.col("_q")[0].cast("double").alias("p50_duration"),
                    F.col("_q")[1].cast("double").alias("p95_duration"),
                    F.col("_q")[2].cast("double").alias("p99_duration")))
