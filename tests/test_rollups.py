"""Rollups: oracle match, batch-split and replay invariance, and sketch accuracy."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import rollups
from eventide.plans import rollups as jobs
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT, assert_same, duck_connection

CASES = [
    (jobs.run_rollup_maintenance, rollups.EVENTS_HOURLY_SQL),
    (jobs.run_user_daily, rollups.USER_DAILY_SQL),
    (jobs.run_sensor_hourly, rollups.SENSOR_HOURLY_SQL),
    (jobs.run_transaction_risk_hourly, rollups.TRANSACTION_RISK_HOURLY_SQL),
    (jobs.run_recent_events_hourly, rollups.RECENT_EVENTS_HOURLY_SQL),
    (jobs.run_recent_sensor_hourly, rollups.RECENT_SENSOR_HOURLY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, folder):
    tables = DATA_ROOT / folder
    assert assert_same(job(spark, str(tables)), duck_connection(tables), sql) > 0


@pytest.mark.parametrize("spec,table,sql", [
    (rollups.EVENTS_HOURLY, "web_events", rollups.EVENTS_HOURLY_SQL),
    (rollups.SENSOR_HOURLY, "sensor_readings", rollups.SENSOR_HOURLY_SQL),
    (rollups.TRANSACTION_RISK_HOURLY, "payments", rollups.TRANSACTION_RISK_HOURLY_SQL),
])
def test_any_batch_split_with_replay_gives_full_aggregation(spark, tmp_path, spec, table, sql):
    tables = DATA_ROOT / "odd"
    df = read_table(spark, str(tables), table).withColumn("_part", F.abs(F.hash(*table_columns(spark, tables, table))) % 3)
    path = str(tmp_path / spec.name)
    for batch_id in range(3):
        rollups.write_partials(df.filter(F.col("_part") == batch_id).drop("_part"), spec, path, batch_id)
    # replaying batch 1 must not change the rollup
    rollups.write_partials(df.filter(F.col("_part") == 1).drop("_part"), spec, path, 1)
    assert_same(rollups.read_rollup(spark, spec, path), duck_connection(tables), sql)


@pytest.mark.parametrize("spec,table,sql", [
    (rollups.USER_DAILY, "web_events", rollups.USER_DAILY_SQL),
    (rollups.SENSOR_HOURLY, "sensor_readings", rollups.SENSOR_HOURLY_SQL),
    (rollups.TRANSACTION_RISK_HOURLY, "payments", rollups.TRANSACTION_RISK_HOURLY_SQL),
])
def test_compaction_changes_nothing(spark, tmp_path, spec, table, sql):
    tables = DATA_ROOT / "odd"
    df = read_table(spark, str(tables), table)
    parts = [df.filter(F.pmod(F.hash(*df.columns), F.lit(4)) == k) for k in range(4)]
    path = str(tmp_path / spec.name)
    for batch_id in (0, 2):
        rollups.write_partials(parts[batch_id], spec, path, batch_id)
    rollups.compact(spark, spec, path)
    rollups.compact(spark, spec, path)
    for batch_id in (1, 2, 3):  # 2 is covered already
        rollups.write_partials(parts[batch_id], spec, path, batch_id)
    assert_same(rollups.read_rollup(spark, spec, path), duck_connection(tables), sql)
    rollups.compact(spark, spec, path)
    rollups.write_partials(parts[3], spec, path, 3)
    assert_same(rollups.read_rollup(spark, spec, path), duck_connection(tables), sql)
    records = {tuple(r) for r in spark.read.parquet(f"{path}/compactions").collect()}
    assert records == {(1, 0, 0), (1, 2, 2), (2, 0, 3)}


def test_jobs_add_batches_to_one_rollup(spark, tmp_path):
    path = str(tmp_path / "users")
    jobs.run_user_daily(spark, str(DATA_ROOT / "sf0.001"), path, 1)
    both = jobs.run_user_daily(spark, str(DATA_ROOT / "odd"), path, 2)
    rows = [read_table(spark, str(DATA_ROOT / d), "web_events") for d in ("sf0.001", "odd")]
    want = rollups.rollup(rows[0].unionByName(rows[1]), rollups.USER_DAILY)
    assert both.count() == want.count()
    assert both.agg(F.sum("total_events"), F.sum("sessions_count")).first() == want.agg(F.sum("total_events"), F.sum("sessions_count")).first()


def table_columns(spark, tables, table):
    return read_table(spark, str(tables), table).columns


def test_sketch_counts_within_five_percent(spark):
    tables = DATA_ROOT / "sf0.01"
    got = {(r.hour, r.event_type, r.country): r for r in jobs.run_approx_events_hourly(spark, str(tables)).collect()}
    want = duck_connection(tables).execute(rollups.EVENTS_HOURLY_SQL).fetchall()
    assert len(want) == len(got)
    for hour, et, country, n, users, sessions, _, value in want:
        r = got[(hour.replace(tzinfo=None), et, country)]
        assert r.events_count == n
        assert abs(r.approx_users - users) <= 0.05 * users
        assert abs(r.approx_sessions - sessions) <= 0.05 * sessions
