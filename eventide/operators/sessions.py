"""Reports on the course of site sessions: a step-by-step funnel and insights over time.

Both work on small summaries of the clicks that combine before the shuffle, so a
session that holds a large share of all clicks is never gathered in one row or task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.frames import materialize
from eventide.operators.rollups import Measure, RollupSpec, rollup

FUNNEL_STEPS = ("page_view", "click", "form_submit", "purchase")


def session_conversion_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions that get from each step to the next, in time order.

    A session reaches a step with an event of its type at or after the moment it reached the
    step before; taking the earliest such event each time finds a way through if there is one.
    One row per step: ``sessions``, ``step_rate`` (per cent of the step before) and
    ``overall_rate`` (per cent of the first step); rates are 0 where nothing came before.
    """
    events = events.filter(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull()).select("session_id", "event_type", "timestamp")
    reached, rows = None, []
    for step, event_type in enumerate(steps, 1):
        hits = events.filter(F.col("event_type") == event_type).drop("event_type")
        if reached is not None:
            hits = hits.join(reached, "session_id").filter(F.col("timestamp") >= F.col("reached_at"))
        reached = materialize(hits.groupBy("session_id").agg(F.min("timestamp").alias("reached_at")))
        rows.append(reached.agg(F.count(F.lit(1)).alias("sessions"), F.lit(step).alias("step"), F.lit(event_type).alias("event_type")))
    counts = rows[0]
    for row in rows[1:]:
        counts = counts.unionByName(row)
    # One row per step, so a single task is enough.
    by_step = Window.orderBy("step")
    rate = lambda of: F.coalesce(F.try_divide(100.0 * F.col("sessions"), of), F.lit(0.0))
    return counts.select("step", "event_type", "sessions",
                         rate(F.coalesce(F.lag("sessions").over(by_step), "sessions")).alias("step_rate"),
                         rate(F.first("sessions").over(by_step)).alias("overall_rate"))


SESSION_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT session_id, event_type, "timestamp" AS t FROM web_events WHERE "timestamp" IS NOT NULL AND session_id IS NOT NULL),
s1 AS (SELECT session_id, min(t) AS t FROM e WHERE event_type = 'page_view' GROUP BY 1),
s2 AS (SELECT session_id, min(e.t) AS t FROM e JOIN s1 USING (session_id) WHERE event_type = 'click' AND e.t >= s1.t GROUP BY 1),
s3 AS (SELECT session_id, min(e.t) AS t FROM e JOIN s2 USING (session_id) WHERE event_type = 'form_submit' AND e.t >= s2.t GROUP BY 1),
s4 AS (SELECT session_id, min(e.t) AS t FROM e JOIN s3 USING (session_id) WHERE event_type = 'purchase' AND e.t >= s3.t GROUP BY 1),
c AS (SELECT 1 AS step, 'page_view' AS event_type, (SELECT count(*) FROM s1) AS sessions
      UNION ALL SELECT 2, 'click', (SELECT count(*) FROM s2) UNION ALL SELECT 3, 'form_submit', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4))
SELECT step, event_type, sessions,
       coalesce(100.0 * sessions / nullif(coalesce(lag(sessions) OVER (ORDER BY step), sessions), 0), 0)::DOUBLE AS step_rate,
       coalesce(100.0 * sessions / nullif(first(sessions) OVER (ORDER BY step), 0), 0)::DOUBLE AS overall_rate
FROM c
"""


def click_cells(every: timedelta = timedelta(minutes=5)) -> tuple[RollupSpec, RollupSpec]:
    """Rollups of clicks by the first snapshot that sees them: per session its first and last click, per page its clicks.

    ``on_time`` counts the clicks at the very instant of the snapshot.
    """
    micros = int(every.total_seconds() * 1_000_000)
    cell = lambda: F.timestamp_micros(F.ceil(F.unix_micros("timestamp") / F.lit(micros)) * F.lit(micros))
    where = lambda: F.col("timestamp").isNotNull() & F.col("session_id").isNotNull()
    sessions = RollupSpec("session_cells", {"session_id": lambda: F.col("session_id"), "cell": cell},
                          (Measure("first_click", "min", lambda: F.col("timestamp")), Measure("last_click", "max", lambda: F.col("timestamp"))), where)
    pages = RollupSpec("page_cells", {"page_url": lambda: F.col("page_url"), "cell": cell},
                       (Measure("clicks", "count"), Measure("on_time", "sum", lambda: (F.col("timestamp") == cell()).cast("bigint"))),
                       lambda: where() & F.col("page_url").isNotNull())
    return sessions, pages


def insight_timeline(session_cells: DataFrame, page_cells: DataFrame, every: timedelta = timedelta(minutes=5),
                     gap: timedelta = timedelta(minutes=30), active: timedelta = timedelta(seconds=300),
                     top_span: timedelta = timedelta(hours=1), k: int = 5) -> DataFrame:
    """Open sessions and the busiest pages at every multiple of ``every`` at which a session is open.

    Takes the finished rollups of `click_cells` with the same ``every``, which may be no longer
    than ``gap`` and has to divide ``top_span``. A session's last click before a snapshot stands for
    it there, so each session counts once however many clicks it has.
    """
    if every > gap or top_span % every:
        raise ValueError("snapshots have to be at most gap apart and divide top_span")
    at = F.col("cell")
    own = Window.partitionBy("session_id").orderBy("cell")
    started = F.when(F.col("_before").isNull() | (F.col("first_click") > F.col("_before") + F.lit(gap)), F.col("first_click"))
    last_seen = F.least(F.col("last_click") + F.lit(gap), F.col("_next") - F.lit(timedelta(microseconds=1)))
    sessions = (session_cells.withColumns({"_before": F.lag("last_click").over(own), "_next": F.lead("cell").over(own)}).withColumn("_started", started)
                .withColumn("started", F.max("_started").over(own.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("snapshot_time", F.explode(F.sequence(at, last_seen, F.lit(every)))))
    seconds = lambda a, b: (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1e6)
    summary = sessions.groupBy("snapshot_time").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(seconds("snapshot_time", "last_click") < active.total_seconds()).alias("active_sessions"),
        F.avg(seconds("last_click", "started")).alias("avg_session_duration_seconds"))
    # A cell's clicks count for a span of snapshots; those at the very instant also for the next one.
    seen = page_cells.select("page_url", F.col("clicks").alias("n"), F.explode(F.sequence(at, at + F.lit(top_span - every), F.lit(every))).alias("snapshot_time"))
    edge = page_cells.filter("on_time > 0").select("page_url", F.col("on_time").alias("n"), (at + F.lit(top_span)).alias("snapshot_time"))
    views = seen.unionByName(edge).groupBy("snapshot_time", "page_url").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("snapshot_time").orderBy(F.desc("n"), "page_url"))
    top = (views.withColumn("_rank", rank).filter(F.col("_rank") <= k).groupBy("snapshot_time")
           .agg(F.transform(F.sort_array(F.collect_list(F.struct("_rank", "page_url"))), lambda e: e["page_url"]).alias("top_pages_last_hour")))
    return summary.join(top, "snapshot_time", "left").select(
        "snapshot_time", "total_sessions", "active_sessions", "avg_session_duration_seconds",
        F.coalesce("top_pages_last_hour", F.array().cast("array<string>")).alias("top_pages_last_hour"))


def click_insight_timeline(clicks: DataFrame, every: timedelta = timedelta(minutes=5)) -> DataFrame:
    """`insight_timeline` of a table of clicks."""
    sessions, pages = click_cells(every)
    return insight_timeline(rollup(clicks, sessions), rollup(clicks, pages), every)
