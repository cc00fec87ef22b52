"""Taxi trip reports and audits over ``taxi_trips`` (dirty rows included)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.bands import below_cutoffs

FARE_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")

# Distance bands in miles: upper cut-offs and labels; the last label takes everything else.
DISTANCE_CUTOFFS = (2, 5, 10)
DISTANCE_LABELS = ("Short (< 2 miles)", "Medium (2-5 miles)", "Long (5-10 miles)", "Very Long (>10 miles)")


def trip_stats(trips: DataFrame) -> DataFrame:
    """One-row summary of all trips."""
    return trips.agg(F.count(F.lit(1)).alias("record_count"), F.avg("trip_distance").alias("avg_distance"),
                     F.avg("fare_amount").alias("avg_fare"), F.avg("tip_amount").alias("avg_tip"),
                     F.max("trip_distance").alias("max_distance"), F.min("trip_distance").alias("min_distance"))


TRIP_STATS_SQL = """
SELECT count(*) AS record_count, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
       avg(tip_amount) AS avg_tip, max(trip_distance) AS max_distance, min(trip_distance) AS min_distance
FROM taxi_trips
"""


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trip count and mean fare per UTC pickup hour."""
    return (trips.groupBy(F.hour("tpep_pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare"))
            .orderBy(F.col("pickup_hour").asc_nulls_last()))


TRIPS_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM taxi_trips GROUP BY 1 ORDER BY 1
"""


def trips_by_payment(trips: DataFrame) -> DataFrame:
    """Trip count, mean fare and mean tip per payment type."""
    return (trips.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare"),
                 F.avg("tip_amount").alias("avg_tip"))
            .orderBy(F.col("trip_count").desc(), F.col("payment_type").asc_nulls_last()))


TRIPS_BY_PAYMENT_SQL = """
SELECT payment_type, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip
FROM taxi_trips GROUP BY 1 ORDER BY trip_count DESC, payment_type
"""


def trips_by_distance_band(trips: DataFrame) -> DataFrame:
    """Trip count and mean fare per distance band (null distances fall in the last band)."""
    band = below_cutoffs(F.col("trip_distance"), DISTANCE_CUTOFFS, DISTANCE_LABELS)
    return (trips.groupBy(band.alias("distance_band"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare"))
            .orderBy(F.col("avg_fare").desc(), F.col("distance_band").asc()))


TRIPS_BY_DISTANCE_BAND_SQL = """
SELECT CASE WHEN trip_distance < 2 THEN 'Short (< 2 miles)' WHEN trip_distance < 5 THEN 'Medium (2-5 miles)'
            WHEN trip_distance < 10 THEN 'Long (5-10 miles)' ELSE 'Very Long (>10 miles)' END AS distance_band,
       count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM taxi_trips GROUP BY 1 ORDER BY avg_fare DESC, distance_band
"""


def trip_total(parts=FARE_PARTS):
    """Trip total recomputed from its fare components."""
    expr = F.col(parts[0])
    for p in parts[1:]:
        expr = expr + F.col(p)
    return expr


def trip_total_audit(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per vendor: trips, trips whose stored total differs from the components, and both sums."""
    t = trips.withColumn("_expected", trip_total())
    return (t.groupBy("VendorID")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.abs(F.col("total_amount") - F.col("_expected")) > tolerance).alias("mismatched_trips"),
                 F.sum("total_amount").alias("stored_total"), F.sum("_expected").alias("expected_total")))


TRIP_TOTAL_AUDIT_SQL = """
WITH t AS (SELECT *, fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS e
           FROM taxi_trips)
SELECT VendorID, count(*) AS trips, count(*) FILTER (WHERE abs(total_amount - e) > 0.005) AS mismatched_trips,
       sum(total_amount) AS stored_total, sum(e) AS expected_total
FROM t GROUP BY 1
"""


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins between a column's minimum and maximum, non-empty bins only.

    Bin ``i`` holds ``[min + (i-1)w, min + iw)``; the maximum goes to the last
    bin, and a constant column puts everything in bin 1. The range is one
    small global aggregate; the binning itself is a plain grouped count.
    """
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    schema = "column_name string, bin int, bin_start double, bin_end double, count bigint"
    if lo is None or (isinstance(lo, float) and (math.isnan(lo) or math.isnan(hi))):
        return df.sparkSession.createDataFrame([], schema)
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    v = F.col(column).cast("double")
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    return (df.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(column).alias("column_name"), "bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"), "count"))


def trip_histograms(trips: DataFrame, bins: int = 50) -> DataFrame:
    """Fifty-bin histograms of trip distance and of fare amount."""
    return histogram(trips, "trip_distance", bins).unionByName(histogram(trips, "fare_amount", bins))


TRIP_HISTOGRAMS_SQL = """
WITH r AS (SELECT 'trip_distance' AS column_name, trip_distance AS v FROM taxi_trips WHERE trip_distance IS NOT NULL
           UNION ALL SELECT 'fare_amount', fare_amount FROM taxi_trips WHERE fare_amount IS NOT NULL),
s AS (SELECT column_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM r GROUP BY 1),
b AS (SELECT r.column_name, s.lo, s.w,
             CASE WHEN s.w = 0 THEN 1 ELSE least(floor((r.v - s.lo) / s.w) + 1, 50) END::INTEGER AS bin
      FROM r JOIN s USING (column_name))
SELECT column_name, bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end, count(*) AS count
FROM b GROUP BY column_name, bin, lo, w
"""


# Numeric columns of the trip records, in table order.
TRIP_NUMERIC_COLUMNS = ("VendorID", "passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude",
                        "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax",
                        "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount")

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, "
    f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM taxi_trips" for c in TRIP_NUMERIC_COLUMNS)


def describe_columns(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric column, as typed columns.

    One aggregation computes all statistics; the single result row is then
    turned into one row per column with ``stack``.
    """
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType,
                                          T.DoubleType, T.FloatType, T.DecimalType))]
    aggs = []
    for i, c in enumerate(numeric):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(numeric))
    return wide.selectExpr(
        f"stack({len(numeric)}, {parts}) AS (column_name, count, mean, stddev, min_value, max_value)")
