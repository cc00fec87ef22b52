"""Site traffic reports against DuckDB over the sf0.01 tables and the odd-rows tables."""

import pytest

from eventide.operators import web
from eventide.plans import web as jobs
from tests.oracle import DATA_ROOT, assert_same, duck_connection

CASES = [
    (jobs.run_page_views_by_minute, web.PAGE_VIEWS_BY_MINUTE_SQL, True),
    (jobs.run_traffic_by_country, web.TRAFFIC_BY_COUNTRY_SQL, True),
    (jobs.run_event_type_share, web.EVENT_TYPE_SHARE_SQL, False),
    (jobs.run_device_browser_stats, web.DEVICE_BROWSER_STATS_SQL, True),
    (jobs.run_traffic_totals, web.TRAFFIC_TOTALS_SQL, True),
    (jobs.run_segment_duration_quantiles, web.SEGMENT_DURATION_QUANTILES_SQL, True),
    (jobs.run_hourly_traffic, web.HOURLY_TRAFFIC_SQL, True),
    (jobs.run_event_type_summary, web.EVENT_TYPE_SUMMARY_SQL, True),
    (jobs.run_daily_activity, web.DAILY_ACTIVITY_SQL, True),
    (jobs.run_country_engagement, web.COUNTRY_ENGAGEMENT_SQL, True),
    (jobs.run_page_popularity, web.PAGE_POPULARITY_SQL, True),
    (jobs.run_heavy_users, web.HEAVY_USERS_SQL, True),
    (jobs.run_hour_of_day_activity, web.HOUR_OF_DAY_ACTIVITY_SQL, True),
    (jobs.run_session_summary, web.SESSION_SUMMARY_SQL, True),
    (jobs.run_active_users, web.ACTIVE_USERS_SQL, False),
    (jobs.run_clean_country_stats, web.CLEAN_COUNTRY_STATS_SQL, True),
    (jobs.run_top_pages, web.TOP_PAGES_SQL, True),
    (jobs.run_page_conversion_rates, web.PAGE_CONVERSION_RATES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, ordered, folder):
    tables = DATA_ROOT / folder
    assert_same(job(spark, str(tables)), duck_connection(tables), sql, ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_traffic_within_five_percent(spark, folder):
    tables = DATA_ROOT / folder
    got = {r.country: r for r in jobs.run_approx_traffic_by_country(spark, str(tables)).collect()}
    exact = duck_connection(tables).execute(
        "SELECT country, count(*), count(DISTINCT user_id), count(DISTINCT session_id) FROM web_events "
        "GROUP BY country").fetchall()
    assert len(got) == len(exact)
    for country, n, users, sessions in exact:
        r = got[country]
        assert r.total_events == n
        assert abs(r.approx_users - users) <= 0.05 * users
        assert abs(r.approx_sessions - sessions) <= 0.05 * sessions


def test_approx_quantiles_rank_error(spark):
    tables = DATA_ROOT / "sf0.01"
    got = jobs.run_approx_duration_quantiles(spark, str(tables)).collect()
    con = duck_connection(tables)
    for r in got:
        durations = sorted(d for (d,) in con.execute(
            "SELECT duration FROM web_events WHERE duration IS NOT NULL AND event_type IS NOT DISTINCT FROM ? "
            "AND device_type IS NOT DISTINCT FROM ?", [r.event_type, r.device_type]).fetchall())
        n = len(durations)
        assert r.events == n
        for p, est in ((0.5, r.p50_duration), (0.95, r.p95_duration), (0.99, r.p99_duration)):
            ranks = [i for i, d in enumerate(durations, 1) if d == est]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
