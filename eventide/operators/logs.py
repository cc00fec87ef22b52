"""Application log reports over ``app_logs``.

Log levels compare as exact text: only ``ERROR`` and ``WARN`` count, so
variants such as ``error`` or ``ERROR `` stay visible as data problems instead
of being folded in silently.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import HOUR, lookback, pct
from eventide.session import DEFAULT_AS_OF


def service_error_rates(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = 2 * HOUR,
                        k: int = 15) -> DataFrame:
    """Error and warning counts and rates per application and service, worst first."""
    agg = (lookback(logs, span, as_of).groupBy("application", "service")
           .agg(F.count(F.lit(1)).alias("total_logs"),
                F.count_if(F.col("log_level") == "ERROR").alias("error_count"),
                F.count_if(F.col("log_level") == "WARN").alias("warn_count")))
    return (agg.select("application", "service", "total_logs", "error_count", "warn_count",
                       pct(F.col("error_count"), F.col("total_logs")).alias("error_percentage"),
                       pct(F.col("warn_count"), F.col("total_logs")).alias("warn_percentage"))
            .orderBy(F.col("error_percentage").desc(), F.col("application").asc_nulls_last(),
                     F.col("service").asc_nulls_last())
            .limit(k))


SERVICE_ERROR_RATES_SQL = """
SELECT application, service, count(*) AS total_logs,
       count(*) FILTER (WHERE log_level = 'ERROR') AS error_count,
       count(*) FILTER (WHERE log_level = 'WARN') AS warn_count,
       round(100.0 * count(*) FILTER (WHERE log_level = 'ERROR') / count(*), 2)::DOUBLE AS error_percentage,
       round(100.0 * count(*) FILTER (WHERE log_level = 'WARN') / count(*), 2)::DOUBLE AS warn_percentage
FROM app_logs WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 2 HOUR
GROUP BY 1, 2 ORDER BY error_percentage DESC, application, service LIMIT 15
"""


def service_latency(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = 2 * HOUR,
                    k: int = 10) -> DataFrame:
    """Latency mean, exact median and tail percentiles and maximum per service, slowest first.

    ``duration_ms = 0`` means "not measured" and is left out.
    """
    agg = (lookback(logs, span, as_of).filter(F.col("duration_ms") > 0).groupBy("application", "service")
           .agg(F.count(F.lit(1)).alias("request_count"), F.avg("duration_ms").alias("avg_duration"),
                F.percentile("duration_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("_q"),
                F.max("duration_ms").alias("max_duration")))
    return (agg.select("application", "service", "request_count", "avg_duration",
                       F.col("_q")[0].alias("median_duration"), F.col("_q")[1].alias("p95_duration"),
                       F.col("_q")[2].alias("p99_duration"), "max_duration")
            .orderBy(F.col("avg_duration").desc(), F.col("application").asc_nulls_last(),
                     F.col("service").asc_nulls_last())
            .limit(k))


SERVICE_LATENCY_SQL = """
SELECT application, service, count(*) AS request_count, avg(duration_ms) AS avg_duration,
       quantile_cont(duration_ms, 0.5) AS median_duration, quantile_cont(duration_ms, 0.95) AS p95_duration,
       quantile_cont(duration_ms, 0.99) AS p99_duration, max(duration_ms) AS max_duration
FROM app_logs WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 2 HOUR AND duration_ms > 0
GROUP BY 1, 2 ORDER BY avg_duration DESC, application, service LIMIT 10
"""


def status_code_share(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = 2 * HOUR) -> DataFrame:
    """Count and share of each known status code (0 means unknown and is left out of both)."""
    agg = (lookback(logs, span, as_of).filter(F.col("status_code") > 0).groupBy("status_code")
           .agg(F.count(F.lit(1)).alias("count")))
    return (agg.withColumn("percentage", pct(F.col("count"), F.sum("count").over(Window.partitionBy())))
            .orderBy(F.col("count").desc(), F.col("status_code").asc()))


STATUS_CODE_SHARE_SQL = """
WITH w AS (SELECT status_code FROM app_logs
           WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 2 HOUR AND status_code > 0)
SELECT status_code, count(*) AS count, round(100.0 * count(*) / (SELECT count(*) FROM w), 2)::DOUBLE AS percentage
FROM w GROUP BY 1 ORDER BY count DESC, status_code
"""
