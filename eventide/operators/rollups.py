"""Incrementally maintained rollups: mergeable partial aggregates plus a finalizing merge.

A rollup is declared as group keys and measures. ``partials`` turns one batch
of rows into partial aggregates: sums, counts, extremes, the (n, mean, M2)
triple of a variance, and for exact distinct counts a table of the distinct
(key, member) pairs of the batch (never an array collected per group), or a
HyperLogLog sketch when approximate counts are enough. ``merge`` combines any
set of partials into partials of the same form and ``finalize`` into the rollup,
so however the input is split into batches the result equals one aggregation
over all rows.

Partials are stored per batch id; writing a batch again replaces its partials,
so replays change nothing. ``compact`` merges the stored partials into one set
and records the batches that it covers, so that reads stay short however many
batches there were, and a covered batch that is replayed is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.joins import null_safe_join
from eventide.functions.scalar import clean_double
from eventide.functions.time import hour_of
from eventide.session import DEFAULT_AS_OF
from eventide.sources.tables import read_if_there

BATCH = "batch_id"


@dataclass(frozen=True)
class Measure:
    """One output column: ``kind`` is count, sum, min, max, mean, stddev_pop, distinct or sketch."""
    name: str
    kind: str
    expr: Callable[[], Column] | None = None
    cast: str | None = None


@dataclass(frozen=True)
class RollupSpec:
    name: str
    keys: dict[str, Callable[[], Column]]
    measures: Sequence[Measure]
    where: Callable[[], Column] | None = None
    sketch_lg_k: int = 14
    key_names: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "key_names", tuple(self.keys))


def _keyed(df: DataFrame, spec: RollupSpec) -> DataFrame:
    src = df if spec.where is None else df.filter(spec.where())
    return src.select(*[fn().alias(k) for k, fn in spec.keys.items()],
                      *[m.expr().alias(f"_in_{m.name}") for m in spec.measures if m.expr is not None])


def partials(df: DataFrame, spec: RollupSpec, batch_id: int = 0) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Partial aggregates of one batch: ``(measures, {distinct measure: member pairs})``."""
    keyed = _keyed(df, spec)
    keys = list(spec.key_names)
    aggs: list[Column] = []
    members: dict[str, DataFrame] = {}
    for m in spec.measures:
        v = F.col(f"_in_{m.name}")
        if m.kind == "count":
            aggs.append(F.count(F.lit(1)).alias(f"{m.name}__n"))
        elif m.kind == "sum":
            aggs.append(F.sum(v).alias(f"{m.name}__s"))
        elif m.kind in ("min", "max"):
            aggs.append((F.min(v) if m.kind == "min" else F.max(v)).alias(f"{m.name}__{m.kind}"))
        elif m.kind == "mean":
            aggs += [F.sum(v).alias(f"{m.name}__s"), F.count(v).alias(f"{m.name}__n")]
        elif m.kind == "stddev_pop":
            aggs.append(F.struct(F.count(v).cast("double").alias("n"), F.coalesce(F.avg(v), F.lit(0.0)).alias("mean"),
                                 F.coalesce(F.var_pop(v) * F.count(v), F.lit(0.0)).alias("m2")).alias(f"{m.name}__v"))
        elif m.kind == "sketch":
            # The sketch ignores empty strings, so every value gets a one-character prefix: '' is a value too.
            tagged = F.concat(F.lit("#"), v.cast("string"))
            aggs.append(F.hll_sketch_agg(tagged, spec.sketch_lg_k).alias(f"{m.name}__hll"))
        elif m.kind == "distinct":
            members[m.name] = (keyed.filter(v.isNotNull()).select(*keys, v.alias("member")).distinct()
                               .withColumn(BATCH, F.lit(batch_id)))
        else:
            raise ValueError(f"unknown measure kind {m.kind}")
    measures = keyed.groupBy(*keys).agg(*aggs).withColumn(BATCH, F.lit(batch_id))
    return measures, members


def _joined_spread(a: Column, b: Column) -> Column:
    """The (n, mean, M2) triple of two sets of values together."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    share = F.when(n > 0, b["n"] / n).otherwise(F.lit(0.0))
    return F.struct(n.alias("n"), (a["mean"] + apart * share).alias("mean"), (a["m2"] + b["m2"] + apart * apart * a["n"] * share).alias("m2"))


def _merged(m: Measure) -> list[Column]:
    """Aggregates that merge one measure's partial columns into columns of the same names."""
    if m.kind == "count":
        return [F.sum(f"{m.name}__n").alias(f"{m.name}__n")]
    if m.kind == "sum":
        return [F.sum(f"{m.name}__s").alias(f"{m.name}__s")]
    if m.kind in ("min", "max"):
        return [(F.min if m.kind == "min" else F.max)(f"{m.name}__{m.kind}").alias(f"{m.name}__{m.kind}")]
    if m.kind == "mean":
        return [F.sum(f"{m.name}__{c}").alias(f"{m.name}__{c}") for c in ("s", "n")]
    if m.kind == "stddev_pop":
        # One triple for each batch since the last compaction.
        none = F.struct(*[F.lit(0.0).alias(c) for c in ("n", "mean", "m2")])
        return [F.reduce(F.collect_list(f"{m.name}__v"), none, _joined_spread).alias(f"{m.name}__v")]
    return [F.hll_union_agg(f"{m.name}__hll", True).alias(f"{m.name}__hll")] if m.kind == "sketch" else []


def merge(measures: DataFrame, members: dict[str, DataFrame], spec: RollupSpec) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Combine partials of any number of batches into one set of partials."""
    keys = list(spec.key_names)
    aggs = [column for m in spec.measures for column in _merged(m)]
    merged = measures.groupBy(*keys).agg(*aggs) if aggs else measures.select(*keys).distinct()
    return merged, {name: pairs.select(*keys, "member").distinct() for name, pairs in members.items()}


def _result(m: Measure) -> Column:
    """A measure's finished value from its merged partial columns."""
    if m.kind == "mean":
        return F.col(f"{m.name}__s") / F.col(f"{m.name}__n")
    if m.kind == "stddev_pop":
        v = F.col(f"{m.name}__v")
        return F.when(v["n"] > 0, F.sqrt(F.greatest(v["m2"] / v["n"], F.lit(0.0))))
    if m.kind == "sketch":
        return F.hll_sketch_estimate(f"{m.name}__hll")
    if m.kind == "distinct":
        return F.coalesce(F.col(f"{m.name}__d"), F.lit(0))
    return F.col(f"{m.name}__" + {"count": "n", "sum": "s"}.get(m.kind, m.kind))


def finalize(measures: DataFrame, members: dict[str, DataFrame], spec: RollupSpec) -> DataFrame:
    """Merge partials of any number of batches into the finished rollup."""
    keys = list(spec.key_names)
    merged, members = merge(measures, members, spec)
    for name, pairs in members.items():
        merged = null_safe_join(merged, pairs.groupBy(*keys).agg(F.count("member").alias(f"{name}__d")), keys)
    return merged.select(*keys, *[(_result(m).cast(m.cast) if m.cast else _result(m)).alias(m.name) for m in spec.measures])


def rollup(df: DataFrame, spec: RollupSpec) -> DataFrame:
    """The finished rollup of one batch holding all rows."""
    measures, members = partials(df, spec)
    return finalize(measures, members, spec)


def _compacted(spark: SparkSession, path: str) -> tuple[int, list[tuple[int, int]]]:
    """Number of the latest compaction (0: none yet) and the ranges of batch ids that it covers."""
    rows = read_if_there(spark, f"{path}/compactions")
    found = [] if rows is None else rows.collect()
    latest = max((r.compaction for r in found), default=0)
    return latest, sorted((r.first, r.last) for r in found if r.compaction == latest)


def _covered(ranges: list[tuple[int, int]]) -> Column:
    return reduce(or_, (F.col(BATCH).between(*r) for r in ranges), F.lit(False))


def write_partials(df: DataFrame, spec: RollupSpec, path: str, batch_id: int) -> None:
    """Store one batch's partials under ``path``, replacing any earlier write of the same batch id.

    A batch that a compaction already covers is left as it is. One writer at a time.
    """
    if any(first <= batch_id <= last for first, last in _compacted(df.sparkSession, path)[1]):
        return
    measures, members = partials(df, spec, batch_id)
    (measures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(f"{path}/measures"))
    for name, pairs in members.items():
        (pairs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(f"{path}/members_{name}"))


def _stored(spark: SparkSession, spec: RollupSpec, path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The latest compaction's partials with those of the batches since."""
    latest, ranges = _compacted(spark, path)

    def read(name: str) -> DataFrame:
        batches = spark.read.parquet(f"{path}/{name}")
        if not latest:
            return batches.drop(BATCH)
        return batches.where(~_covered(ranges)).drop(BATCH).unionByName(spark.read.parquet(f"{path}/compacted_{latest}/{name}"))

    return read("measures"), {m.name: read(f"members_{m.name}") for m in spec.measures if m.kind == "distinct"}


def compact(spark: SparkSession, spec: RollupSpec, path: str) -> None:
    """Merge all stored partials into one set and record which batches it covers.

    The record is written last: a compaction that was cut short has no effect and is done
    anew. The partials it replaces are no longer read; they can be expired by age.
    """
    latest, ranges = _compacted(spark, path)
    new = spark.read.parquet(f"{path}/measures").where(~_covered(ranges)).select(BATCH).distinct().collect()
    if not new:
        return
    joined: list[list[int]] = []
    for first, last in sorted([*ranges, *((r[0], r[0]) for r in new)]):
        if joined and first <= joined[-1][1] + 1:
            joined[-1][1] = max(last, joined[-1][1])
        else:
            joined.append([first, last])
    measures, members = merge(*_stored(spark, spec, path), spec)
    measures.write.mode("overwrite").parquet(f"{path}/compacted_{latest + 1}/measures")
    for name, pairs in members.items():
        pairs.write.mode("overwrite").parquet(f"{path}/compacted_{latest + 1}/members_{name}")
    record = spark.createDataFrame([(latest + 1, first, last) for first, last in joined], "compaction int, first long, last long")
    record.coalesce(1).write.mode("append").parquet(f"{path}/compactions")


def read_rollup(spark: SparkSession, spec: RollupSpec, path: str) -> DataFrame:
    """Finalize the rollup from the stored partials of all batches."""
    return finalize(*_stored(spark, spec, path), spec)


def _hour() -> Column:
    return hour_of("timestamp")


def _ts_present() -> Column:
    return F.col("timestamp").isNotNull()


EVENTS_HOURLY = RollupSpec(
    name="events_hourly",
    keys={"hour": _hour, "event_type": lambda: F.col("event_type"), "country": lambda: F.col("country")},
    measures=(Measure("events_count", "count"),
              Measure("unique_users", "distinct", lambda: F.col("user_id"), "bigint"),
              Measure("unique_sessions", "distinct", lambda: F.col("session_id"), "bigint"),
              Measure("avg_duration", "mean", lambda: F.col("duration").cast("double")),
              Measure("total_value", "sum", lambda: F.col("value"))),
    where=_ts_present,
)

EVENTS_HOURLY_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, event_type, country, count(*) AS events_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       avg(duration) AS avg_duration, sum(value) AS total_value
FROM web_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

APPROX_EVENTS_HOURLY = RollupSpec(
    name="approx_events_hourly",
    keys=EVENTS_HOURLY.keys,
    measures=(Measure("events_count", "count"),
              Measure("approx_users", "sketch", lambda: F.col("user_id"), "bigint"),
              Measure("approx_sessions", "sketch", lambda: F.col("session_id"), "bigint"),
              Measure("total_value", "sum", lambda: F.col("value"))),
    where=_ts_present,
)

USER_DAILY = RollupSpec(
    name="user_daily",
    keys={"event_date": lambda: F.to_date("timestamp"), "user_id": lambda: F.col("user_id")},
    measures=(Measure("total_events", "count"),
              Measure("sessions_count", "distinct", lambda: F.col("session_id"), "bigint"),
              Measure("total_duration", "sum", lambda: F.col("duration")),
              Measure("total_value", "sum", lambda: F.col("value")),
              Measure("first_event", "min", lambda: F.col("timestamp")),
              Measure("last_event", "max", lambda: F.col("timestamp"))),
    where=lambda: F.col("timestamp").isNotNull() & F.col("user_id").isNotNull(),
)

USER_DAILY_SQL = """
SELECT CAST("timestamp" AS DATE) AS event_date, user_id, count(*) AS total_events,
       count(DISTINCT session_id) AS sessions_count, sum(duration)::BIGINT AS total_duration, sum(value) AS total_value,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM web_events WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
"""

SENSOR_HOURLY = RollupSpec(
    name="sensor_hourly",
    keys={"hour": _hour, "sensor_id": lambda: F.col("sensor_id"), "sensor_type": lambda: F.col("sensor_type"),
          "location": lambda: F.col("location")},
    measures=(Measure("readings_count", "count"),
              Measure("avg_value", "mean", lambda: clean_double(F.col("value"))),
              Measure("min_value", "min", lambda: clean_double(F.col("value"))),
              Measure("max_value", "max", lambda: clean_double(F.col("value"))),
              Measure("stddev_value", "stddev_pop", lambda: clean_double(F.col("value"))),
              Measure("avg_battery_level", "mean", lambda: F.col("battery_level").cast("double")),
              Measure("avg_signal_strength", "mean", lambda: F.col("signal_strength").cast("double"))),
)

SENSOR_HOURLY_SQL = """
WITH r AS (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM sensor_readings)
SELECT date_trunc('hour', "timestamp") AS hour, sensor_id, sensor_type, location, count(*) AS readings_count,
       avg(v) AS avg_value, min(v) AS min_value, max(v) AS max_value, stddev_pop(v) AS stddev_value,
       avg(battery_level::DOUBLE) AS avg_battery_level, avg(signal_strength::DOUBLE) AS avg_signal_strength
FROM r GROUP BY 1, 2, 3, 4
"""

TRANSACTION_RISK_HOURLY = RollupSpec(
    name="transaction_risk_hourly",
    keys={"hour": _hour, "merchant_category": lambda: F.col("merchant_category"),
          "location": lambda: F.col("location")},
    measures=(Measure("transaction_count", "count"),
              Measure("total_amount", "sum", lambda: F.col("amount"), "decimal(28,2)"),
              Measure("avg_amount", "mean", lambda: F.col("amount"), "decimal(22,6)"),
              Measure("avg_risk_score", "mean", lambda: F.col("risk_score").cast("double")),
              Measure("fraud_count", "sum", lambda: F.col("fraud_flag").cast("bigint")),
              Measure("unique_users", "distinct", lambda: F.col("user_id"), "bigint")),
)

TRANSACTION_RISK_HOURLY_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, merchant_category, location, count(*) AS transaction_count,
       sum(amount) AS total_amount, round(avg(amount), 6) AS avg_amount, avg(risk_score::DOUBLE) AS avg_risk_score,
       sum(fraud_flag)::BIGINT AS fraud_count, count(DISTINCT user_id) AS unique_users
FROM payments GROUP BY 1, 2, 3
"""


def recent_events_hourly(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = timedelta(hours=24),
                         k: int = 20) -> DataFrame:
    """The newest rows of the hourly events rollup within the lookback, avg_duration to 2 places.

    Hours at or after ``as_of - span`` only contain rows from the start of that
    hour on, so the scan is cut there before aggregating.
    """
    start = as_of - span
    hour_floor = start.replace(minute=0, second=0, microsecond=0)
    r = rollup(events.filter(F.col("timestamp") >= F.lit(hour_floor)), EVENTS_HOURLY)
    return (r.filter(F.col("hour") >= F.lit(start))
            .select("hour", "event_type", "country", "events_count", "unique_users", "unique_sessions",
                    F.round("avg_duration", 2).alias("avg_duration"))
            .orderBy(F.col("hour").desc(), F.col("events_count").desc(), F.col("event_type").asc_nulls_last(),
                     F.col("country").asc_nulls_last())
            .limit(k))


RECENT_EVENTS_HOURLY_SQL = "WITH r AS (" + EVENTS_HOURLY_SQL + """)
SELECT hour, event_type, country, events_count, unique_users, unique_sessions, round(avg_duration, 2) AS avg_duration
FROM r WHERE hour >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
ORDER BY hour DESC, events_count DESC, event_type, country LIMIT 20
"""


def recent_sensor_hourly(readings: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         span: timedelta = timedelta(hours=12), k: int = 15) -> DataFrame:
    """Recent rows of the sensor rollup by type and location (sensor_id dropped without regrouping)."""
    start = as_of - span
    hour_floor = start.replace(minute=0, second=0, microsecond=0)
    r = rollup(readings.filter(F.col("timestamp") >= F.lit(hour_floor)), SENSOR_HOURLY)
    return (r.filter(F.col("hour") >= F.lit(start))
            .orderBy(F.col("hour").desc(), F.col("sensor_type").asc_nulls_last(), F.col("location").asc_nulls_last(),
                     F.col("sensor_id").asc_nulls_last())
            .limit(k)
            .select("hour", "sensor_type", "location", "readings_count", F.round("avg_value", 2).alias("avg_value"),
                    F.round("min_value", 2).alias("min_value"), F.round("max_value", 2).alias("max_value"),
                    F.round("avg_battery_level", 1).alias("avg_battery_level")))


RECENT_SENSOR_HOURLY_SQL = "WITH r AS (" + SENSOR_HOURLY_SQL + """)
SELECT hour, sensor_type, location, readings_count, round(avg_value, 2) AS avg_value, round(min_value, 2) AS min_value,
       round(max_value, 2) AS max_value, round(avg_battery_level, 1) AS avg_battery_level
FROM r WHERE hour >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 12 HOUR
ORDER BY hour DESC, sensor_type, location, sensor_id LIMIT 15
"""
