"""Time filters and buckets. All buckets are UTC and aligned to the epoch."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import DEFAULT_AS_OF

HOUR = timedelta(hours=1)
DAY = timedelta(hours=24)


def lookback(df: DataFrame, span: timedelta, as_of: datetime = DEFAULT_AS_OF,
             ts_col: str = "timestamp") -> DataFrame:
    """Rows with ``ts >= as_of - span``; inclusive, no upper bound, null times out.

    The bound is a literal, so the comparison reaches the Parquet scan as a
    pushed filter and row groups outside the range are skipped. Of a table that
    is partitioned by ``month`` (``yyyy-MM`` of the time in UTC, as fact tables
    are ingested), only the months since the bound are read.
    """
    start = as_of - span
    rows = df.filter(F.col(ts_col) >= F.lit(start))
    if dict(df.dtypes).get("month") != "string":
        return rows
    return rows.filter(F.col("month") >= start.astimezone(timezone.utc).strftime("%Y-%m"))


def minute_of(col: str | Column = "timestamp") -> Column:
    return F.date_trunc("minute", F.col(col) if isinstance(col, str) else col)


def hour_of(col: str | Column = "timestamp") -> Column:
    return F.date_trunc("hour", F.col(col) if isinstance(col, str) else col)


def month_label(col: str | Column = "timestamp") -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def pct(part: Column, whole: Column) -> Column:
    """``round(100 * part / whole, 2)`` as a double; null when whole is 0."""
    return F.round(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), 2)
