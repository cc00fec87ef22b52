"""Payment reports and audits over ``payments``.

Money stays an exact decimal: sums widen to decimal(28,2) and means are
decimal(22,6), rounded half up. Currencies are summed as stored.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import DAY, hour_of, lookback, pct
from eventide.session import DEFAULT_AS_OF


def hourly_transactions(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY,
                        k: int = 24) -> DataFrame:
    """Hourly payment counts, amounts, distinct users and fraud counts, newest hours first."""
    return (lookback(txns, span, as_of).groupBy(hour_of("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_value"),
                 F.avg("amount").alias("avg_value"), F.count_distinct("user_id").alias("unique_users"),
                 F.sum("fraud_flag").cast("bigint").alias("fraud_count"))
            .orderBy(F.col("hour").desc())
            .limit(k))


HOURLY_TRANSACTIONS_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS transaction_count, sum(amount) AS total_value,
       round(avg(amount), 6) AS avg_value, count(DISTINCT user_id) AS unique_users,
       sum(fraud_flag)::BIGINT AS fraud_count
FROM payments WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1 DESC LIMIT 24
"""


def fraud_by_category(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY) -> DataFrame:
    """Fraud counts and rates, mean risk score and amount per merchant category."""
    agg = (lookback(txns, span, as_of).groupBy("merchant_category")
           .agg(F.count(F.lit(1)).alias("total_transactions"),
                F.sum("fraud_flag").cast("bigint").alias("fraud_count"),
                F.avg(F.col("risk_score").cast("double")).alias("avg_risk_score"),
                F.sum("amount").alias("total_amount")))
    return (agg.select("merchant_category", "total_transactions", "fraud_count",
                       pct(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_percentage"),
                       "avg_risk_score", "total_amount")
            .orderBy(F.col("fraud_percentage").desc(), F.col("merchant_category").asc_nulls_last()))


FRAUD_BY_CATEGORY_SQL = """
SELECT merchant_category, count(*) AS total_transactions, sum(fraud_flag)::BIGINT AS fraud_count,
       round(100.0 * sum(fraud_flag) / count(*), 2)::DOUBLE AS fraud_percentage,
       avg(risk_score::DOUBLE) AS avg_risk_score, sum(amount) AS total_amount
FROM payments WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY fraud_percentage DESC, merchant_category
"""


def transactions_by_location(txns: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = DAY,
                             k: int = 10) -> DataFrame:
    """Top payment locations by count, with amounts, users and mean risk."""
    return (lookback(txns, span, as_of).groupBy("location")
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("avg_amount"), F.count_distinct("user_id").alias("unique_users"),
                 F.avg(F.col("risk_score").cast("double")).alias("avg_risk_score"))
            .orderBy(F.col("transaction_count").desc(), F.col("location").asc_nulls_last())
            .limit(k))


TRANSACTIONS_BY_LOCATION_SQL = """
SELECT location, count(*) AS transaction_count, sum(amount) AS total_amount, round(avg(amount), 6) AS avg_amount,
       count(DISTINCT user_id) AS unique_users, avg(risk_score::DOUBLE) AS avg_risk_score
FROM payments WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY transaction_count DESC, location LIMIT 10
"""


def expected_fraud_flag(risk_score: str = "risk_score", cutoff: float = 0.7):
    """1 when the stored risk score (a float widened to double) exceeds the cut-off."""
    return F.when(F.col(risk_score).cast("double") > F.lit(cutoff), F.lit(1)).otherwise(F.lit(0))


def fraud_flag_audit(txns: DataFrame, cutoff: float = 0.7) -> DataFrame:
    """Per merchant category: flagged payments, payments the score says to flag, and disagreements."""
    expected = expected_fraud_flag(cutoff=cutoff)
    return (txns.groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("fraud_flag") == 1).alias("flagged"),
                 F.count_if(expected == 1).alias("expected_flagged"),
                 F.count_if(~F.col("fraud_flag").cast("int").eqNullSafe(expected)).alias("disagreements")))


FRAUD_FLAG_AUDIT_SQL = """
SELECT merchant_category, count(*) AS transactions, count(*) FILTER (WHERE fraud_flag = 1) AS flagged,
       count(*) FILTER (WHERE risk_score::DOUBLE > 0.7) AS expected_flagged,
       count(*) FILTER (WHERE fraud_flag IS DISTINCT FROM (CASE WHEN risk_score::DOUBLE > 0.7 THEN 1 ELSE 0 END))
         AS disagreements
FROM payments GROUP BY 1
"""


def fraud_score(amount, unusual, base, large_amount: float = 500.0):
    """Risk score of a payment: base, plus 0.3 over ``large_amount``, plus 0.4 when unusual, capped at 1.

    Returns ``(score, flag)``: the score stored to 3 places and the flag of the
    unrounded score above 0.7.
    """
    raw = F.least(base + F.when(amount > F.lit(large_amount), F.lit(0.3)).otherwise(F.lit(0.0))
                  + F.when(unusual, F.lit(0.4)).otherwise(F.lit(0.0)), F.lit(1.0))
    return F.round(raw, 3), F.when(raw > F.lit(0.7), F.lit(1)).otherwise(F.lit(0))
