"""Event-time windows and the late-row report against DuckDB."""

import pytest

from eventide.operators import windows
from eventide.plans import windows as jobs
from tests.oracle import DATA_ROOT, assert_same, duck_connection

CASES = [
    (jobs.run_windowed_event_counts, windows.WINDOWED_EVENT_COUNTS_SQL),
    (jobs.run_windowed_traffic_stats, windows.WINDOWED_TRAFFIC_STATS_SQL),
    (jobs.run_windowed_session_activity, windows.WINDOWED_SESSION_ACTIVITY_SQL),
    (jobs.run_windowed_category_activity, windows.WINDOWED_CATEGORY_ACTIVITY_SQL),
    (jobs.run_late_row_report, windows.LATE_ROW_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, folder):
    tables = DATA_ROOT / folder
    assert assert_same(job(spark, str(tables)), duck_connection(tables), sql) > 0
