"""Retention periods of fact tables: nothing is lost or archived twice, whatever runs before or breaks off."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.plans import io
from eventide.sources import expiry
from eventide.sources.files import append_time_partitioned
from tests.oracle import DATA_ROOT, assert_same, duck_connection

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, folder):
    tables = DATA_ROOT / folder
    assert assert_same(io.run_fact_table_expiry(spark, str(tables)), duck_connection(tables), io.FACT_TABLE_EXPIRY_SQL) > 0


@pytest.fixture
def stored(spark, tmp_path):
    """A made-up table of 90 days in two batches, with repeated rows and rows without a time."""
    rows = [(T0 + timedelta(days=d), f"u{d % 3}", d) for d in range(90) for _ in range(1 + d % 2)] + [(None, "u0", -1)] * 2
    for batch, odd in (("001", 0), ("002", 1)):
        part = spark.createDataFrame([r for r in rows if r[2] % 2 == odd], "timestamp timestamp, user_id string, n int")
        append_time_partitioned(part, str(tmp_path / "live"), batch, "user_id")
    return rows, str(tmp_path / "live"), str(tmp_path / "archive")


def contents(spark, path):
    found = expiry.read_fact_table(spark, path)
    return [] if found is None else sorted(r.n for r in found.collect())


def check(spark, stored, day):
    rows, live, archive = stored
    assert contents(spark, live) == sorted(n for t, _, n in rows if t is None or n >= day)
    assert contents(spark, archive) == sorted(n for t, _, n in rows if t is not None and n < day)


def files_of(path, month):
    return {f.name for f in (path / f"month={month}").rglob("*.parquet")}


def test_expiry_in_steps(spark, stored, tmp_path):
    _, live, archive = stored
    march = files_of(tmp_path / "live", "2025-03")
    for day in (10, 10, 40, 5, 45):
        expiry.expire_rows(spark, live, archive, T0 + timedelta(days=day), "user_id")
        check(spark, stored, max(day, {5: 40}.get(day, 0)))
    assert files_of(tmp_path / "live", "2025-03") == march


def test_stored_rows_are_not_dealt_out_again(spark, stored, monkeypatch):
    """Moving rows takes no shuffle of whole rows: they are stored by time already."""
    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", None)
    _, live, archive = stored
    expiry.expire_rows(spark, live, archive, T0 + timedelta(days=35), "user_id")
    check(spark, stored, 35)


def test_run_that_broke_off_after_archiving(spark, stored, monkeypatch):
    _, live, archive = stored
    write, written = expiry.write_by_month, []

    def fail_second(*args, **kwargs):
        if written:
            raise OSError("made up for the test")
        written.append(write(*args, **kwargs))

    monkeypatch.setattr(expiry, "write_by_month", fail_second)
    with pytest.raises(OSError):
        expiry.expire_rows(spark, live, archive, T0 + timedelta(days=35), "user_id")
    monkeypatch.undo()
    assert len(contents(spark, archive)) + len(contents(spark, live)) > len(stored[0])
    expiry.expire_rows(spark, live, archive, T0 + timedelta(days=50), "user_id")
    check(spark, stored, 50)


def test_late_batch_is_archived_too(spark, stored):
    rows, live, archive = stored
    expiry.expire_rows(spark, live, archive, T0 + timedelta(days=20), "user_id")
    late = [(T0 + timedelta(days=3), "u9", 3)]
    append_time_partitioned(spark.createDataFrame(late, "timestamp timestamp, user_id string, n int"), live, "003", "user_id")
    expiry.expire_rows(spark, live, archive, T0 + timedelta(days=20), "user_id")
    check(spark, (rows + late, live, archive), 20)
    assert expiry.read_fact_table(spark, archive).where(F.col("batch_id") == "003").count() == 1
