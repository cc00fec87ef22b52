"""Jobs that run again, late or in several batches neither lose nor repeat rows."""

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from eventide.operators import keyed
from eventide.sources import files

SMALL = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def test_fraud_run_starts_with_the_sixth_payment(spark):
    def alerts(amounts):
        start = datetime(2025, 3, 1, tzinfo=timezone.utc)
        rows = [(f"t{i}", "a", start + timedelta(minutes=i), Decimal(x)) for i, x in enumerate(amounts)]
        txns = spark.createDataFrame(rows, "transaction_id string, account_id string, timestamp timestamp, amount decimal(18,2)")
        return [(r.transaction_id, r.reason) for r in keyed.fraud_alerts(txns).collect()]

    assert alerts(["500"] * 6) == [("t5", "High frequency")]
    assert alerts(["400"] * 9) == []
    assert alerts(["1", "3000.01"]) == [("t1", "Large amount")]


def test_backfill_empties_months_without_new_rows(spark, tmp_path):
    day = lambda month, n: datetime(2025, month, n, 12, tzinfo=timezone.utc)
    old = spark.createDataFrame([(day(1, 5), 1), (day(2, 5), 2), (day(3, 5), 3), (day(4, 5), 4)], "timestamp timestamp, n int")
    path = str(tmp_path / "table")
    old.withColumn("month", F.date_format("timestamp", "yyyy-MM")).write.partitionBy("month").parquet(path)
    new = spark.createDataFrame([(day(3, 6), 30)], "timestamp timestamp, n int")
    for _ in range(2):
        files.backfill(spark, new, path, day(2, 1), day(4, 1), str(tmp_path / "staging"))
        assert sorted(r.n for r in spark.read.parquet(path).collect()) == [1, 4, 30]
