"""Scalar column functions that reports and dashboards share."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def conversion_rate(events_count: Column, conversions_count: Column) -> Column:
    """``conversions / events * 100`` when events > 0, else 0 (unrounded double)."""
    return (F.when(events_count > 0, conversions_count.cast("double") / events_count.cast("double") * 100.0)
            .otherwise(F.lit(0.0)))


def detect_anomaly(current: Column, historical_avg: Column, threshold: Column | float) -> Column:
    """1 when ``|current - historical_avg| > threshold``, else 0 (null averages give 0)."""
    limit = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(F.abs(current - historical_avg) > limit, F.lit(1)).otherwise(F.lit(0))


def register_sql_functions(spark: SparkSession) -> None:
    """Expose both functions to SQL as temporary SQL functions (no Python UDF involved)."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION conversion_rate(events_count BIGINT, conversions_count BIGINT) "
        "RETURNS DOUBLE RETURN CASE WHEN events_count > 0 "
        "THEN CAST(conversions_count AS DOUBLE) / CAST(events_count AS DOUBLE) * 100.0 ELSE 0.0 END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION detect_anomaly(current DOUBLE, historical_avg DOUBLE, "
        "threshold DOUBLE) RETURNS INT RETURN CASE WHEN abs(current - historical_avg) > threshold "
        "THEN 1 ELSE 0 END"
    )


def not_nan(col: Column) -> Column:
    """True for a value that is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def clean_double(col: Column) -> Column:
    """The value as a double, with NaN turned into null so aggregates skip it."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col.cast("double"))
