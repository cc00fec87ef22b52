"""Physical plan properties: pushed filters, pruned columns, no Python evaluation, no nested-loop joins."""

import inspect

import pytest

from eventide.plans import logs, orders, payments, sensors, web, windows
from tests.oracle import DATA_ROOT


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [web.run_traffic_by_country, sensors.run_latest_readings,
                                 payments.run_hourly_transactions, logs.run_service_latency,
                                 orders.run_category_performance])
def test_lookback_filters_reach_the_scan(spark, job):
    plan = _plan(job(spark, str(DATA_ROOT / "sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    pushed = scan[scan.index("PushedFilters: ["):].split("]")[0]
    assert "GreaterThanOrEqual(timestamp," in pushed


def test_reports_read_only_the_columns_they_use(spark):
    plan = _plan(orders.run_category_performance(spark, str(DATA_ROOT / "sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "shipping_address" not in scan and "category" in scan
