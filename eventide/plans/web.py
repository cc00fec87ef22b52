"""Site traffic jobs: read ``web_events`` (and the country dictionary) from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import web
from eventide.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_events")


def run_page_views_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.page_views_by_minute(_events(spark, tables_dir))


def run_traffic_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.traffic_by_country(_events(spark, tables_dir))


def run_event_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.event_type_share(_events(spark, tables_dir))


def run_device_browser_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.device_browser_stats(_events(spark, tables_dir))


def run_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.traffic_totals(_events(spark, tables_dir))


def run_segment_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.segment_duration_quantiles(_events(spark, tables_dir))


def run_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.hourly_traffic(_events(spark, tables_dir))


def run_event_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.event_type_summary(_events(spark, tables_dir))


def run_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.daily_activity(_events(spark, tables_dir))


def run_country_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.country_engagement(_events(spark, tables_dir))


def run_page_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.page_popularity(_events(spark, tables_dir))


def run_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.heavy_users(_events(spark, tables_dir))


def run_hour_of_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.hour_of_day_activity(_events(spark, tables_dir))


def run_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.session_summary(_events(spark, tables_dir))


def run_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.active_users(_events(spark, tables_dir))


def run_clean_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.clean_country_stats(_events(spark, tables_dir))


def run_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.top_pages(_events(spark, tables_dir))


def run_page_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.page_conversion_rates(_events(spark, tables_dir))


def run_approx_traffic_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.approx_traffic_by_country(_events(spark, tables_dir))


def run_approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.approx_duration_quantiles(_events(spark, tables_dir))
