"""Small helpers: inline tables, SQL over views, stream-static enrichment, SQL functions and bloom writes."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventide.functions.scalar import conversion_rate, detect_anomaly, register_sql_functions
from eventide.functions.time import lookback
from eventide.operators.windows import enrich_stream
from eventide.sources import files


def test_inline_table_and_sql_over_views(spark):
    # made-up product rows for the test
    products = files.inline_table(spark, [("P1", "Lamp", "Home", 20.0), ("P2", "Desk", "Home", 150.0)],
                                  "product_id string, product_name string, category string, price double")
    events = spark.createDataFrame([(datetime(2025, 3, 1), "u1", "purchase", "P1", 20.0),
                                    (datetime(2025, 3, 1), "u2", "view", "P9", 0.0)],
                                   "timestamp timestamp, user_id string, event_type string, product_id string, "
                                   "value double")
    joined = enrich_stream(events, products).collect()
    assert [(r.user_id, r.product_name, r.price) for r in joined] == [("u1", "Lamp", 20.0)]
    out = files.sql_over_views(spark, "SELECT category, count(*) AS n FROM p GROUP BY category", p=products).collect()
    assert [(r.category, r.n) for r in out] == [("Home", 2)]


def test_scalar_functions_in_dataframes_and_sql(spark):
    df = spark.createDataFrame([(10, 3, 5.0, 1.0), (0, 0, 1.0, None)], "e long, c long, cur double, hist double")
    rows = df.select(conversion_rate(F.col("e"), F.col("c")).alias("r"),
                     detect_anomaly(F.col("cur"), F.col("hist"), 2.0).alias("a")).collect()
    assert [(r.r, r.a) for r in rows] == [(30.0, 1), (0.0, 0)]
    register_sql_functions(spark)
    assert spark.sql("SELECT conversion_rate(4, 1) AS r, detect_anomaly(5.0, 1.0, 10.0) AS a").first() == (25.0, 0)


def test_bloom_write_round_trip(spark, tmp_path):
    df = spark.range(1000).withColumn("user_id", F.concat(F.lit("u"), F.col("id").cast("string")))
    files.write_with_bloom(df, str(tmp_path / "b"), ["user_id"])
    assert spark.read.parquet(str(tmp_path / "b")).filter(F.col("user_id") == "u42").count() == 1


def test_look_back_over_an_ingested_table_reads_only_its_months(spark, tmp_path):
    days = [datetime(2025, month, day, tzinfo=timezone.utc) for month in (1, 2, 3) for day in (1, 20)]
    rows = spark.createDataFrame([(d, "u") for d in days], "timestamp timestamp, user_id string")
    files.append_time_partitioned(rows, str(tmp_path), "b1", "user_id")
    recent = lookback(spark.read.parquet(str(tmp_path)), timedelta(days=30), datetime(2025, 3, 10, tzinfo=timezone.utc))
    assert recent.count() == 3
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and ">= 2025-02)" in plan
