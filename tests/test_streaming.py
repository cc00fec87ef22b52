"""Structured Streaming runs: windows over time-ordered files with a restart, and rollup maintenance."""

import time

from pyspark.sql import functions as F

from eventide.operators import windows
from tests.oracle import  spark_rows


def _write_time_ordered_files(df, folder, parts):
    """Split rows by time into ``parts`` files, written in time order (one folder each)."""
    lo, hi = df.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (hi - lo) / parts
    for i in range(parts):
        a, b = lo + step * i, lo + step * (i + 1)
        chunk = df.filter((F.col("timestamp") >= a) & ((F.col("timestamp") < b) if i < parts - 1 else F.lit(True)))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def test_session_gap_is_exact(spark):
    """Made-up clicks: one exactly at the gap continues the session, one a microsecond later doesn't."""
    from eventide.operators import keyed
    from eventide.streaming.windows import session_stream
    times = [("a", "12:00:00"), ("a", "12:30:00"), ("b", "12:00:00"), ("b", "12:30:00.000001"), ("c", "12:00:00")]
    clicks = spark.createDataFrame([(s, f"2025-03-01 {t}", None, None if s == "c" else "click") for s, t in times],
                                   "session_id string, timestamp string, page_url string, event_type string").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    got = session_stream(clicks)
    assert sorted((r.session_id, r.page_views) for r in got.collect()) == [("a", 2), ("b", 1), ("b", 1), ("c", 1)]
    assert sorted(map(str, spark_rows(got))) == sorted(map(str, spark_rows(keyed.sessionize(clicks))))


def keyed_profiles(txns):
    """Batch account profiles with risk scores, in the columns of the profile stream."""
    from eventide.operators import keyed
    return keyed.risk_scores(keyed.account_history(txns))
