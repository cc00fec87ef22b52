"""IoT sensor reports over ``sensor_readings``.

Values that are null or NaN are measurement gaps: statistics skip them (NaN
is turned into null before aggregating), while row counts still include them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.frames import trailing_sums
from eventide.functions.scalar import clean_double, detect_anomaly, not_nan
from eventide.functions.time import DAY, HOUR, lookback, minute_of, pct
from eventide.session import DEFAULT_AS_OF

SENSOR_KEYS = ("sensor_id", "sensor_type", "location")


def latest_readings(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = HOUR) -> DataFrame:
    """Newest reading per sensor over the lookback, every field taken from one row.

    A single ``min_by`` over a composite key picks the row in one pass with
    map-side partial aggregation: greatest timestamp, then greater value
    (null and NaN lowest), then greater battery level, then status ascending.
    """
    valid = not_nan(F.col("value"))
    rank_key = F.struct(
        (-F.unix_micros("timestamp")).alias("t"),
        F.when(valid, F.lit(0)).otherwise(F.lit(1)).alias("v_missing"),
        F.when(valid, -F.col("value")).otherwise(F.lit(0.0)).alias("v"),
        F.when(F.col("battery_level").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("b_missing"),
        F.coalesce(-F.col("battery_level"), F.lit(0.0)).alias("b"),
        F.col("status").alias("s"),
    )
    row = F.struct(F.col("value").alias("latest_value"), "unit", "status", "battery_level",
                   F.col("timestamp").alias("last_reading"))
    return (lookback(readings, span, as_of).groupBy(*SENSOR_KEYS)
            .agg(F.min_by(row, rank_key).alias("r"))
            .select(*SENSOR_KEYS, "r.latest_value", "r.unit", "r.status", "r.battery_level", "r.last_reading")
            .orderBy(F.col("sensor_id").asc_nulls_last(), F.col("sensor_type").asc_nulls_last(),
                     F.col("location").asc_nulls_last()))


LATEST_READINGS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, sensor_type, location ORDER BY "timestamp" DESC,
           CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
           CASE WHEN value IS NULL OR isnan(value) THEN NULL ELSE value END DESC NULLS LAST,
           battery_level DESC NULLS LAST, status) AS rn
  FROM sensor_readings WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 1 HOUR)
SELECT sensor_id, sensor_type, location, value AS latest_value, unit, status, battery_level,
       "timestamp" AS last_reading
FROM r WHERE rn = 1 ORDER BY sensor_id, sensor_type, location
"""


def sensor_minute_trends(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = 2 * HOUR,
                         k: int = 30) -> DataFrame:
    """Per-minute value statistics per sensor, newest rows first."""
    return (lookback(readings, span, as_of).filter(not_nan(F.col("value")))
            .groupBy(minute_of("timestamp").alias("minute"), "sensor_id", "sensor_type")
            .agg(F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.stddev_pop("value").alias("stddev_value"))
            .orderBy(F.col("minute").desc(), F.col("sensor_id").asc_nulls_last(),
                     F.col("sensor_type").asc_nulls_last())
            .limit(k))


SENSOR_MINUTE_TRENDS_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, sensor_id, sensor_type, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value, stddev_pop(value) AS stddev_value
FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 2 HOUR AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2, 3 ORDER BY minute DESC, sensor_id, sensor_type LIMIT 30
"""


def sensor_anomaly_rates(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY) -> DataFrame:
    """Anomaly counts and rates per sensor over the lookback, sensors with any anomaly."""
    v = clean_double(F.col("value"))
    return (lookback(readings, span, as_of).groupBy(*SENSOR_KEYS)
            .agg(F.count(F.lit(1)).alias("total_readings"),
                 F.count_if(F.col("status") == "anomaly").alias("anomaly_count"),
                 F.avg(v).alias("avg_value"), F.stddev_pop(v).alias("stddev_value"))
            .filter(F.col("anomaly_count") > 0)
            .select(*SENSOR_KEYS, "total_readings", "anomaly_count",
                    pct(F.col("anomaly_count"), F.col("total_readings")).alias("anomaly_percentage"),
                    "avg_value", "stddev_value")
            .orderBy(F.col("anomaly_percentage").desc(), *[F.col(c).asc_nulls_last() for c in SENSOR_KEYS]))


SENSOR_ANOMALY_RATES_SQL = """
SELECT sensor_id, sensor_type, location, count(*) AS total_readings,
       count(*) FILTER (WHERE status = 'anomaly') AS anomaly_count,
       round(100.0 * count(*) FILTER (WHERE status = 'anomaly') / count(*), 2)::DOUBLE AS anomaly_percentage,
       avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS avg_value,
       stddev_pop(CASE WHEN isnan(value) THEN NULL ELSE value END) AS stddev_value
FROM sensor_readings WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE status = 'anomaly') > 0
ORDER BY anomaly_percentage DESC, sensor_id, sensor_type, location
"""


def sensor_minute_series(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = HOUR) -> DataFrame:
    """Mean and maximum value per minute across all sensors (units mixed as stored)."""
    return (lookback(readings, span, as_of).filter(not_nan(F.col("value")))
            .groupBy(minute_of("timestamp").alias("minute"))
            .agg(F.avg("value").alias("avg_value"), F.max("value").alias("max_value"))
            .orderBy("minute"))


SENSOR_MINUTE_SERIES_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, avg(value) AS avg_value, max(value) AS max_value
FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 1 HOUR AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1 ORDER BY 1
"""


def decode_sensor_type(sensor_id: str = "sensor_id"):
    """Lower-cased text before the first ``-`` of a sensor id."""
    return F.lower(F.substring_index(F.col(sensor_id), "-", 1))


def unit_for_type(decoded_type):
    """Unit of a decoded sensor type: temp, hum and press have their own, anything else is vibration."""
    return (F.when(decoded_type == "temp", F.lit("°C"))
            .when(decoded_type == "hum", F.lit("%"))
            .when(decoded_type == "press", F.lit("hPa"))
            .otherwise(F.lit("m/s²")))


def sensor_id_decode(readings: DataFrame) -> DataFrame:
    """Decoded type and unit per distinct sensor id, with rows whose stored unit disagrees."""
    decoded = readings.select("sensor_id", "unit", decode_sensor_type().alias("decoded_type"))
    decoded = decoded.withColumn("decoded_unit", unit_for_type(F.col("decoded_type")))
    return (decoded.groupBy("sensor_id", "decoded_type", "decoded_unit")
            .agg(F.count_if(~F.col("unit").eqNullSafe(F.col("decoded_unit"))).alias("unit_mismatch_rows")))


SENSOR_ID_DECODE_SQL = """
WITH d AS (SELECT sensor_id, unit, lower(split_part(sensor_id, '-', 1)) AS decoded_type FROM sensor_readings),
u AS (SELECT *, CASE decoded_type WHEN 'temp' THEN '°C' WHEN 'hum' THEN '%' WHEN 'press' THEN 'hPa'
                     ELSE 'm/s²' END AS decoded_unit FROM d)
SELECT sensor_id, decoded_type, decoded_unit,
       count(*) FILTER (WHERE unit IS DISTINCT FROM decoded_unit) AS unit_mismatch_rows
FROM u GROUP BY 1, 2, 3
"""


def sensor_deviation_flags(readings: DataFrame, threshold: float = 10.0, span: timedelta = DAY) -> DataFrame:
    """Flag readings that depart from the sensor's mean over the preceding day.

    The history is ``[t - span, t)``: the reading itself and others at the
    same instant are excluded. Work grows with a sensor's readings, not with
    their square, and a busy sensor is spread over many tasks.
    """
    base = readings.filter(F.col("timestamp").isNotNull() & not_nan(F.col("value"))).select(
        "sensor_id", "timestamp", "value")
    out = trailing_sums(base, ["sensor_id"], "timestamp", span, {"_sum": F.col("value"), "_readings": F.lit(1)})
    out = out.withColumn("historical_avg", F.col("_sum") / F.col("_readings"))
    return out.select("sensor_id", "timestamp", "value", "historical_avg",
                      detect_anomaly(F.col("value"), F.col("historical_avg"), threshold).alias("is_anomaly"))


SENSOR_DEVIATION_FLAGS_SQL = """
WITH r AS (SELECT sensor_id, "timestamp", value FROM sensor_readings
           WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))
SELECT a.sensor_id, a."timestamp", a.value, h.historical_avg,
       CASE WHEN h.historical_avg IS NOT NULL AND abs(a.value - h.historical_avg) > 10 THEN 1 ELSE 0 END::INTEGER
         AS is_anomaly
FROM r a LEFT JOIN LATERAL (
  SELECT avg(b.value) AS historical_avg FROM r b
  WHERE b.sensor_id = a.sensor_id AND b."timestamp" >= a."timestamp" - INTERVAL 24 HOUR
    AND b."timestamp" < a."timestamp") h ON TRUE
"""
