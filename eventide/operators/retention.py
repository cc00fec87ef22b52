"""How many visitors come back in the weeks after their first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.frames import materialize


def visitor_retention(events: DataFrame) -> DataFrame:
    """Users of each weekly cohort who are active in each week since, and their share in per cent.

    A user belongs to the week, from Monday in UTC, of their first event. Every week with any
    event counts, also for cohorts of which nobody came. Events are reduced to one row for each
    user and week before anything else, so a busy user weighs no more than others.
    """
    week = F.date_trunc("week", "timestamp").cast("date")
    active = events.where("user_id <> '' AND timestamp IS NOT NULL").select("user_id", week.alias("week")).distinct()
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    # From here on there is at most one row for each pair of weeks.
    counts = materialize(cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users")))
    weeks = counts.agg(F.collect_set("week")).scalar()
    sizes = counts.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users")).withColumn("_weeks", weeks)
    grid = sizes.select("cohort_week", "cohort_users", F.explode("_weeks").alias("week")).where("week >= cohort_week")
    users = F.coalesce("active_users", F.lit(0))
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"), "cohort_users",
        users.alias("active_users"), (users * 100.0 / F.col("cohort_users")).cast("double").alias("retention_rate"))


VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', "timestamp")::DATE AS week FROM web_events
           WHERE user_id <> '' AND "timestamp" IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1),
w AS (SELECT DISTINCT week FROM a),
k AS (SELECT cohort_week, week, count(*) AS active_users FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT n.cohort_week, ((w.week - n.cohort_week) // 7)::INTEGER AS week_number, cohort_users,
       coalesce(active_users, 0) AS active_users, 100.0 * coalesce(active_users, 0) / cohort_users AS retention_rate
FROM n JOIN w ON w.week >= n.cohort_week LEFT JOIN k ON k.cohort_week = n.cohort_week AND k.week = w.week
"""
