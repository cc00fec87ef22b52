"""Jobs on the course of site sessions over ``web_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import sessions
from eventide.operators.rollups import read_rollup
from eventide.plans.publish import publish_json
from eventide.session import work_dir
from eventide.sources.streams import table_stream
from eventide.sources.tables import read_table
from eventide.streaming.rollups import maintain_rollup


def run_session_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_conversion_funnel(read_table(spark, tables_dir, "web_events"))


def run_click_insight_timeline(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream new clicks into the two rollups under ``root`` and publish the snapshots as JSON records to click-insights.

    A later run with the same ``root`` takes up where this one stopped; clicks that come late
    still count in the snapshots of their time.
    """
    root = root or work_dir(spark, "click_insights")
    cells = sessions.click_cells()
    for spec in cells:
        stream = table_stream(spark, tables_dir, "web_events")
        maintain_rollup(stream, spec, f"{root}/{spec.name}", f"{root}/checkpoints/{spec.name}").awaitTermination()
    timeline = sessions.insight_timeline(*(read_rollup(spark, spec, f"{root}/{spec.name}") for spec in cells))
    return publish_json(spark, timeline, "click-insights")
