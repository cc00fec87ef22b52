"""Quality, profiling and warehouse jobs: DuckDB where SQL states the result, pandas otherwise."""

import math

import pytest

from eventide.operators import trips
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT


def _pandas(spark, folder, name):
    return read_table(spark, str(DATA_ROOT / folder), name).toPandas()


def test_histogram_by_brute_force(spark):
    pdf = _pandas(spark, "odd", "taxi_trips")
    got = {(r.column_name, r.bin): r["count"] for r in trips.trip_histograms(
        read_table(spark, str(DATA_ROOT / "odd"), "taxi_trips")).collect()}
    for col in ("trip_distance", "fare_amount"):
        s = pdf[col].dropna()
        lo, hi = s.min(), s.max()
        w = (hi - lo) / 50
        want = {}
        for v in s:
            b = 1 if w == 0 else min(int((v - lo) // w) + 1, 50)
            want[b] = want.get(b, 0) + 1
        assert {b: n for (c, b), n in got.items() if c == col} == want
