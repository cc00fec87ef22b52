"""Round trips of the file sources and sinks, ingest idempotence and backfill reruns."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventide.plans import io
from eventide.sources import files
from eventide.sources.tables import read_table
from tests.oracle import DATA_ROOT, spark_rows


def _multiset(df):
    return sorted(map(str, spark_rows(df)))


def test_ingest_round_trip_and_rerun(spark, tmp_path):
    tables = str(DATA_ROOT / "odd")
    target = str(tmp_path / "facts")
    first = {(r.table_name, r.month): r.rows_written for r in io.ingest_fact_tables(spark, tables, target, "b1").collect()}
    again = {(r.table_name, r.month): r.rows_written for r in io.ingest_fact_tables(spark, tables, target, "b1").collect()}
    assert first == again
    for name in io.FACT_TABLES:
        src = read_table(spark, tables, name)
        back = spark.read.parquet(f"{target}/{name}").drop("month", "batch_id")
        assert back.schema == src.schema
        assert _multiset(back) == _multiset(src)
        assert sum(n for (t, _), n in first.items() if t == name) == src.count()


def test_partitioned_export_round_trip(spark):
    tables = str(DATA_ROOT / "odd")
    back = io.run_trip_partitioned_export(spark, tables)
    src = read_table(spark, tables, "taxi_trips")
    assert back.columns[-1] == "payment_type"
    assert _multiset(back.select(*src.columns)) == _multiset(src)
    plan = back.filter(F.col("payment_type") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(payment_type" in plan


def test_delimited_read_nulls_bad_casts(spark, tmp_path):
    path = tmp_path / "x.csv"
    # made-up delimited lines: a bad integer, a quoted comma, an empty field
    path.write_text('1,"a, b",2.5\nx,plain,\n3,"say ""hi""",7\n')
    rows = files.read_delimited(spark, str(path), "n int, s string, v double").collect()
    assert [tuple(r) for r in rows] == [(1, "a, b", 2.5), (None, "plain", None), (3, 'say "hi"', 7.0)]


def test_backfill_reruns_replace_the_range(spark, tmp_path):
    tables = str(DATA_ROOT / "odd")
    start, end = datetime(2025, 3, 1, tzinfo=timezone.utc), datetime(2025, 3, 8, tzinfo=timezone.utc)
    events = read_table(spark, tables, "web_events")
    outside = events.filter(F.col("timestamp").isNotNull()
                            & ~((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))))
    target = str(tmp_path / "events")
    outside.withColumn("month", F.date_format("timestamp", "yyyy-MM")).write.partitionBy("month").parquet(target)
    result = io.history_backfill(spark, events, target, str(tmp_path / "staging"), start, end, runs=2)
    assert _multiset(result.select(*events.columns)) == _multiset(events.filter(F.col("timestamp").isNotNull()))


def test_large_partition_value_is_written_by_several_tasks(spark, tmp_path):
    from eventide.sources.files import write_partitioned_parquet

    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        write_partitioned_parquet(spark.range(0, 200_000, 1, 8).selectExpr("id", "'card' as kind"), str(tmp_path / "out"), "kind")
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "out" / "kind=card").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "out")).distinct().count() == 200_000
