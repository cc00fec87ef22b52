"""Frames over sliced keys, with slices small enough that busy hours are cut, against plain Python."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventide.functions.frames import equal_slices, number_rows, running_agg_by_time, trailing_sums

START = datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def rows():
    """One key has most rows within one hour; keys can be null, and instants repeat."""
    rng = random.Random(3)
    busy = [("busy", START + timedelta(hours=5, seconds=rng.randrange(3000)), rng.uniform(-5, 5)) for _ in range(1500)]
    rest = [(rng.choice(["a", "b", "busy", None]), START + timedelta(minutes=rng.randrange(6000)), rng.uniform(-1e6, 1e6)) for _ in range(500)]
    return busy + rest


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "k string, t timestamp, v double").repartition(5)


def test_busy_hours_are_cut_into_slices_of_about_equal_size(table):
    sliced = equal_slices(table.withColumn("at", F.unix_micros("t")), ["k"], "at", most_rows=200)
    sizes = [r["count"] for r in sliced.groupBy("k", "_wide", "_part").count().where("k = 'busy'").collect()]
    assert sum(sizes) > 1500 and max(sizes) < 100
    assert sliced.count() == table.count()


def test_running_values(table, rows):
    out = running_agg_by_time(table, ["k"], "t", {"total": (F.col("v"), "sum"), "top": (F.col("v"), "max")}, most_rows=200)
    strict = running_agg_by_time(table, ["k"], "t", {"total": (F.col("v"), "sum")}, strict=True, backwards=True, most_rows=200)
    for r in out.collect()[::7]:
        seen = [v for k, t, v in rows if k == r.k and t <= r.t]
        assert r.total == pytest.approx(sum(seen), abs=1e-6) and r.top == max(seen)
    for r in strict.collect()[::7]:
        later = [v for k, t, v in rows if k == r.k and t > r.t]
        assert (r.total is None) == (not later) and (not later or r.total == pytest.approx(sum(later), abs=1e-6))


def test_trailing_sums(table, rows):
    out = trailing_sums(table, ["k"], "t", timedelta(hours=24), {"total": F.col("v"), "n": F.lit(1)}, most_rows=200).collect()
    assert len(out) == len(rows)
    for r in out[::5]:
        seen = [v for k, t, v in rows if k == r.k and r.t - timedelta(hours=24) <= t < r.t]
        assert r.n == (len(seen) or None)
        assert not seen or r.total == pytest.approx(sum(seen), abs=1e-6)


def test_numbers_within_busy_keys(table, rows):
    numbered = number_rows(table, ["k"], ("t", "v"), "t", most_rows=200).collect()
    for key in {k for k, _, _ in rows}:
        own = sorted((r for r in numbered if r.k == key), key=lambda r: r._idx)
        assert [r._idx for r in own] == list(range(len(own)))
        assert [(r.t, r.v) for r in own] == sorted((t, v) for k, t, v in rows if k == key)
