"""Per-key detectors and profiles: the batch form of the keyed stream operators.

Each operator orders a key's rows by event time (then a tie-breaker) and
evaluates bounded look-backs: the last N payments of an account, the last 20
readings of a sensor, the views of a page in the last hour. Results equal what
the keyed stream produces when the table is read as a stream in time order.

Rows are positioned and windowed with the helpers of
``eventide.functions.frames``, which split every key into chunks or time
slices, so one busy account or sensor never lands in a single task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.frames import IDX, chunked_rows_window, materialize, number_rows, running_agg, running_agg_by_time
from eventide.functions.scalar import not_nan
from eventide.session import DEFAULT_AS_OF

_ACCOUNT = ["account_id"]
_PAY_ORDER = ("timestamp", "transaction_id")


def _first_seen(numbered: DataFrame, keys: list[str], value: str, name: str, valid=None) -> DataFrame:
    """The position of the first row of each distinct (key, value), as ``name``; ``valid`` filters values.

    A grouped minimum (partial aggregation keeps a hot pair cheap); joining it
    back on (key, value) flags first occurrences.
    """
    src = numbered if valid is None else numbered.filter(valid)
    return src.groupBy(*keys, value).agg(F.min(IDX).alias(name))


def account_history(txns: DataFrame, recent: int = 50, chunk_rows: int = 1_000_000) -> DataFrame:
    """Per payment: position, recent mean amount, distinct locations and merchants so far, time five back.

    Adds ``total_transactions`` (position + 1), ``avg_amount`` (this payment
    and up to ``recent - 1`` before it), ``distinct_locations``,
    ``distinct_merchants`` (non-empty ids) and ``_ts_back5`` (the timestamp of
    the payment five positions earlier, for the frequency test).
    """
    cols = ["transaction_id", "account_id", "timestamp", "amount", "location", "merchant_id", "status"]
    numbered = number_rows(txns.select(*cols), _ACCOUNT, _PAY_ORDER, "timestamp")
    windowed = chunked_rows_window(
        numbered, _ACCOUNT, recent - 1,
        lambda w: [F.avg(F.col("amount").cast("double")).over(w.rowsBetween(-(recent - 1), 0)).alias("avg_amount"),
                   F.lag("timestamp", 5).over(w).alias("_ts_back5")],
        chunk_rows)
    first_loc = _first_seen(windowed, _ACCOUNT, "location", "_first_loc")
    first_merchant = _first_seen(windowed, _ACCOUNT, "merchant_id", "_first_merchant",
                                 F.col("merchant_id").isNotNull() & (F.col("merchant_id") != ""))
    flagged = materialize(
        windowed.join(first_loc, [*_ACCOUNT, "location"], "left")
        .join(first_merchant, [*_ACCOUNT, "merchant_id"], "left")
        .withColumn("_new_loc", (F.col(IDX) == F.col("_first_loc")).cast("int"))
        .withColumn("_new_merchant", F.coalesce((F.col(IDX) == F.col("_first_merchant")).cast("int"), F.lit(0)))
        .drop("_first_loc", "_first_merchant"))
    out = running_agg(flagged, _ACCOUNT, {
        "distinct_locations": (F.col("_new_loc"), "sum"),
        "distinct_merchants": (F.col("_new_merchant"), "sum"),
    }, chunk_rows)
    return (out.withColumn("total_transactions", F.col(IDX) + 1)
            .withColumn("distinct_locations", F.col("distinct_locations").cast("bigint"))
            .withColumn("distinct_merchants", F.col("distinct_merchants").cast("bigint"))
            .drop("_new_loc", "_new_merchant"))


def account_profiles(txns: DataFrame) -> DataFrame:
    """Running profile per account at each payment."""
    return account_history(txns).select("transaction_id", "account_id", "timestamp", "total_transactions",
                                        "avg_amount", "distinct_locations", "distinct_merchants")


ACCOUNT_PROFILES_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY "timestamp", transaction_id) AS pos
           FROM payments),
f AS (SELECT *,
        CASE WHEN pos = min(pos) OVER (PARTITION BY account_id, location) THEN 1 ELSE 0 END AS new_loc,
        CASE WHEN merchant_id <> '' AND pos = min(pos) OVER (PARTITION BY account_id, merchant_id) THEN 1 ELSE 0 END
          AS new_merchant
      FROM o)
SELECT transaction_id, account_id, "timestamp", pos AS total_transactions,
       avg(amount::DOUBLE) OVER (PARTITION BY account_id ORDER BY pos ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
         AS avg_amount,
       sum(new_loc) OVER (PARTITION BY account_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS distinct_locations,
       sum(new_merchant) OVER (PARTITION BY account_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS distinct_merchants
FROM f
"""


def risk_scores(history: DataFrame, span: timedelta = timedelta(hours=1)) -> DataFrame:
    """Add ``risk_score`` and ``risk_factors`` (names of the fired rules, in rule order).

    Rules: 30 when amount > 3 x the recent mean; 20 when more than 5 distinct
    locations so far; 25 when more than 5 of the last 10 payments are later
    than t - 1 h (in time order: the payment five back is); 15 when failed.
    """
    amount = F.col("amount").cast("double")
    rules = [
        ("unusual_amount", 30, amount > F.lit(3.0) * F.col("avg_amount")),
        ("multiple_locations", 20, F.col("distinct_locations") > 5),
        ("high_frequency", 25, F.coalesce(F.col("_ts_back5") > F.col("timestamp") - F.lit(span), F.lit(False))),
        ("failed_transaction", 15, F.col("status") == "failed"),
    ]
    score = sum((F.when(cond, F.lit(points)).otherwise(F.lit(0)) for _, points, cond in rules), F.lit(0))
    factors = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, _, cond in rules]))
    return history.withColumn("risk_score", score.cast("int")).withColumn("risk_factors", factors)


def risk_alerts(txns: DataFrame, threshold: int = 50) -> DataFrame:
    """Payments whose risk score exceeds the threshold, with the factors that fired."""
    scored = risk_scores(account_history(txns))
    return (scored.filter(F.col("risk_score") > threshold)
            .select("transaction_id", "account_id", "amount", "risk_score", "risk_factors", "timestamp",
                    F.lit("high_risk_transaction").alias("alert_type")))


RISK_ALERTS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY "timestamp", transaction_id) AS pos
           FROM payments),
f AS (SELECT *, CASE WHEN pos = min(pos) OVER (PARTITION BY account_id, location) THEN 1 ELSE 0 END AS new_loc FROM o),
h AS (SELECT *,
        avg(amount::DOUBLE) OVER (PARTITION BY account_id ORDER BY pos ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a,
        sum(new_loc) OVER (PARTITION BY account_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS locs,
        lag("timestamp", 5) OVER (PARTITION BY account_id ORDER BY pos) AS back5
      FROM f),
r AS (SELECT *, amount::DOUBLE > 3 * a AS r1, locs > 5 AS r2,
             coalesce(back5 > "timestamp" - INTERVAL 1 HOUR, false) AS r3, status = 'failed' AS r4 FROM h)
SELECT transaction_id, account_id, amount,
       (CASE WHEN r1 THEN 30 ELSE 0 END + CASE WHEN r2 THEN 20 ELSE 0 END + CASE WHEN r3 THEN 25 ELSE 0 END
        + CASE WHEN r4 THEN 15 ELSE 0 END)::INTEGER AS risk_score,
       list_filter([CASE WHEN r1 THEN 'unusual_amount' END, CASE WHEN r2 THEN 'multiple_locations' END,
                    CASE WHEN r3 THEN 'high_frequency' END, CASE WHEN r4 THEN 'failed_transaction' END],
                   lambda x: x IS NOT NULL) AS risk_factors,
       "timestamp", 'high_risk_transaction' AS alert_type
FROM r WHERE (CASE WHEN r1 THEN 30 ELSE 0 END + CASE WHEN r2 THEN 20 ELSE 0 END + CASE WHEN r3 THEN 25 ELSE 0 END
              + CASE WHEN r4 THEN 15 ELSE 0 END) > 50
"""


def fraud_alerts(txns: DataFrame, large: float = 3000.0, run: int = 5, run_total: float = 2000.0,
                 chunk_rows: int = 1_000_000) -> DataFrame:
    """'Large amount' above ``large``; otherwise 'High frequency' when this payment ends a run of
    ``run`` payments summing to more than ``run_total`` and ``run`` payments came before it."""
    numbered = number_rows(txns.select("transaction_id", "account_id", "timestamp", "amount"), _ACCOUNT,
                           _PAY_ORDER, "timestamp")
    windowed = chunked_rows_window(
        numbered, _ACCOUNT, run - 1,
        lambda w: F.sum("amount").over(w.rowsBetween(-(run - 1), 0)).alias("_run_total"), chunk_rows, reused=False)
    reason = (F.when(F.col("amount") > F.lit(large), F.lit("Large amount"))
              .when((F.col(IDX) >= run) & (F.col("_run_total") > F.lit(run_total)), F.lit("High frequency")))
    return (windowed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("transaction_id", "account_id", "amount", "reason", "timestamp"))


FRAUD_ALERTS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY "timestamp", transaction_id) AS pos,
                  sum(amount) OVER (PARTITION BY account_id ORDER BY "timestamp", transaction_id
                                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS run_total
           FROM payments),
r AS (SELECT *, CASE WHEN amount > 3000 THEN 'Large amount'
                     WHEN pos >= 6 AND run_total > 2000 THEN 'High frequency' END AS reason FROM o)
SELECT transaction_id, account_id, amount, reason, "timestamp" FROM r WHERE reason IS NOT NULL
"""

_SENSOR = ["sensor_id"]


def _valid_readings(readings: DataFrame) -> DataFrame:
    return (readings.filter(F.col("timestamp").isNotNull() & not_nan(F.col("value")))
            .select("sensor_id", "location", "sensor_type", "timestamp", "value"))


def _with_recent_readings(readings: DataFrame, n: int, chunk_rows: int) -> DataFrame:
    """Each reading with count, mean and spread of it and up to ``n - 1`` before it, and the value before it."""
    numbered = number_rows(_valid_readings(readings), _SENSOR, ("timestamp", "value"), "timestamp")
    def frame(w):
        return w.rowsBetween(-(n - 1), 0)

    return chunked_rows_window(
        numbered, _SENSOR, n - 1,
        lambda w: [F.count("value").over(frame(w)).alias("_n"), F.avg("value").over(frame(w)).alias("_mean"),
                   F.stddev_samp("value").over(frame(w)).alias("_sd"),
                   F.lag("value", 1).over(w).alias("_prev")],
        chunk_rows)


def _is_anomaly(min_n: int, z: float) -> Column:
    return (F.col("_n") >= min_n) & (F.col("_sd") > 0) & (F.abs(F.col("value") - F.col("_mean")) > F.lit(z) * F.col("_sd"))


def anomaly_flags(readings: DataFrame, n: int = 20, min_n: int = 10, z: float = 3.0, chunk_rows: int = 1_000_000) -> DataFrame:
    """Whether each reading is a ``statistical_anomaly`` in the sense of `sensor_alerts`."""
    return _with_recent_readings(readings, n, chunk_rows).select("sensor_id", "timestamp", _is_anomaly(min_n, z).alias("is_anomaly"))


def sensor_alerts(readings: DataFrame, n: int = 20, min_n: int = 10, z: float = 3.0,
                  jump: float = 10.0, chunk_rows: int = 1_000_000) -> DataFrame:
    """Statistical anomalies against the last ``n`` readings and rapid changes between neighbours.

    A ``statistical_anomaly`` needs at least ``min_n`` values in the window and
    a positive sample standard deviation s, and fires when |value - mean| > z s.
    A ``rapid_change`` fires when |value - previous value| > ``jump``. A reading
    may raise both.
    """
    windowed = _with_recent_readings(readings, n, chunk_rows)
    dev = F.abs(F.col("value") - F.col("_mean"))
    stat = (windowed.filter(_is_anomaly(min_n, z))
            .select("sensor_id", "location", "sensor_type", F.lit("statistical_anomaly").alias("alert_type"),
                    "timestamp", "value", F.col("_mean").alias("baseline_mean"), F.col("_sd").alias("baseline_std"),
                    (dev / F.col("_sd")).alias("deviation"), F.lit(None).cast("double").alias("previous_value")))
    rapid = (windowed.filter(F.abs(F.col("value") - F.col("_prev")) > jump)
             .select("sensor_id", "location", "sensor_type", F.lit("rapid_change").alias("alert_type"),
                     "timestamp", "value", F.lit(None).cast("double").alias("baseline_mean"),
                     F.lit(None).cast("double").alias("baseline_std"), F.lit(None).cast("double").alias("deviation"),
                     F.col("_prev").alias("previous_value")))
    return stat.unionByName(rapid)


SENSOR_ALERTS_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
w AS (SELECT *,
        count(value) OVER f AS n, avg(value) OVER f AS m, stddev_samp(value) OVER f AS s,
        lag(value) OVER (PARTITION BY sensor_id ORDER BY "timestamp", value) AS prev
      FROM r WINDOW f AS (PARTITION BY sensor_id ORDER BY "timestamp", value ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT sensor_id, location, sensor_type, 'statistical_anomaly' AS alert_type, "timestamp", value,
       m AS baseline_mean, s AS baseline_std, abs(value - m) / s AS deviation, NULL::DOUBLE AS previous_value
FROM w WHERE n >= 10 AND s > 0 AND abs(value - m) > 3 * s
UNION ALL
SELECT sensor_id, location, sensor_type, 'rapid_change', "timestamp", value, NULL, NULL, NULL, prev
FROM w WHERE abs(value - prev) > 10
"""


SENSOR_STATE_COUNTERS_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
w AS (SELECT *, count(value) OVER f AS n, avg(value) OVER f AS m, stddev_samp(value) OVER f AS s
      FROM r WINDOW f AS (PARTITION BY sensor_id ORDER BY "timestamp", value ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
a AS (SELECT *, n >= 10 AND s > 0 AND abs(value - m) > 3 * s AS anomaly FROM w)
SELECT sensor_id, count(*) FILTER (WHERE anomaly) AS anomaly_count, max("timestamp") FILTER (WHERE anomaly) AS last_anomaly
FROM a GROUP BY sensor_id
"""


def sensor_moving_average(readings: DataFrame, n: int = 10, min_n: int = 3,
                          chunk_rows: int = 1_000_000) -> DataFrame:
    """Mean of each reading and up to ``n - 1`` before it, from the sensor's ``min_n``-th reading on."""
    numbered = number_rows(_valid_readings(readings), _SENSOR, ("timestamp", "value"), "timestamp")
    windowed = chunked_rows_window(
        numbered, _SENSOR, n - 1,
        lambda w: F.avg("value").over(w.rowsBetween(-(n - 1), 0)).alias("moving_average"), chunk_rows,
        reused=False)
    return windowed.filter(F.col(IDX) >= min_n - 1).select("sensor_id", "timestamp", "value", "moving_average")


SENSOR_MOVING_AVERAGE_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE "timestamp" IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
w AS (SELECT sensor_id, "timestamp", value,
             row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp", value) AS pos,
             avg(value) OVER (PARTITION BY sensor_id ORDER BY "timestamp", value
                              ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS moving_average
      FROM r)
SELECT sensor_id, "timestamp", value, moving_average FROM w WHERE pos >= 3
"""


def trailing_page_views(events: DataFrame, span: timedelta = timedelta(hours=1), most_rows: int = 1_000_000) -> DataFrame:
    """At each page event, that page's events in ``[t - span, t]`` (both ends, same-instant rows included).

    An event adds one to its page's running total when it happens and takes it away once it is
    older than ``span``, so the work grows with a page's events, not with their square.
    """
    own = (events.filter(F.col("timestamp").isNotNull()).select("page_url", "timestamp", "session_id")
           .withColumns({"_step": F.lit(1), "_own": F.lit(True)}))
    expired = own.withColumns({"timestamp": F.col("timestamp") + F.lit(span + timedelta(microseconds=1)),
                               "_step": F.lit(-1), "_own": F.lit(False)})
    return (running_agg_by_time(own.unionByName(expired), ["page_url"], "timestamp", {"views_last_hour": (F.col("_step"), "sum")},
                                most_rows=most_rows)
            .filter("_own").drop("_step", "_own"))


TRAILING_PAGE_VIEWS_SQL = """
SELECT page_url, "timestamp", session_id,
       count(*) OVER (PARTITION BY page_url ORDER BY "timestamp"
                      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS views_last_hour
FROM web_events WHERE "timestamp" IS NOT NULL
"""


def assign_sessions(clicks: DataFrame, gap: timedelta = timedelta(minutes=30), key: str = "session_id",
                    chunk_rows: int = 1_000_000) -> DataFrame:
    """Add ``session_start``: the first click of the session each click belongs to.

    Within a key, clicks in time order form one session until the gap to the
    next click is strictly more than ``gap``.
    """
    base = clicks.filter(F.col("timestamp").isNotNull() & F.col(key).isNotNull())
    numbered = number_rows(base, [key], ("timestamp",), "timestamp")
    with_prev = chunked_rows_window(numbered, [key], 1,
                                    lambda w: F.lag("timestamp", 1).over(w).alias("_prev_ts"), chunk_rows)
    starts = F.when(F.col("_prev_ts").isNull() | (F.col("timestamp") > F.col("_prev_ts") + F.lit(gap)),
                    F.col("timestamp"))
    return (running_agg(with_prev.withColumn("_start", starts), [key], {"session_start": (F.col("_start"), "max")},
                        chunk_rows)
            .drop("_prev_ts", "_start", IDX))


def sessionize(clicks: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """One row per session: span, clicks, distinct pages and a count per action.

    Per-session statistics and per-(session, action) counts are two ordinary
    aggregations; the action map is built from the small second one, so no
    session's clicks are ever collected into one row.
    """
    s = materialize(assign_sessions(clicks.select("session_id", "timestamp", "page_url", "event_type"), gap))
    stats = (s.groupBy("session_id", "session_start")
             .agg(F.max("timestamp").alias("last_activity"), F.count(F.lit(1)).alias("page_views"),
                  F.count_distinct("page_url").alias("unique_pages")))
    actions = (s.filter(F.col("event_type").isNotNull()).groupBy("session_id", "session_start", "event_type")
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy("session_id", "session_start")
               .agg(F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("action_counts")))
    return (stats.join(actions, ["session_id", "session_start"], "left")
            .select("session_id", F.col("session_start").alias("start_time"), "last_activity", "page_views",
                    "unique_pages",
                    F.coalesce("action_counts", F.create_map().cast("map<string,bigint>")).alias("action_counts")))


SESSIONIZE_SQL = """
WITH c AS (SELECT * FROM web_events WHERE "timestamp" IS NOT NULL AND session_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag("timestamp") OVER (PARTITION BY session_id ORDER BY "timestamp") IS NULL
                       OR "timestamp" > lag("timestamp") OVER (PARTITION BY session_id ORDER BY "timestamp")
                                        + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s FROM c),
n AS (SELECT *, sum(new_s) OVER (PARTITION BY session_id ORDER BY "timestamp", new_s DESC
                                 ROWS UNBOUNDED PRECEDING) AS sno FROM g),
a AS (SELECT session_id, sno, event_type, count(*) AS k FROM n WHERE event_type IS NOT NULL GROUP BY ALL),
m AS (SELECT session_id, sno, map_from_entries(list((event_type, k))) AS action_counts FROM a GROUP BY ALL)
SELECT n.session_id, min("timestamp") AS start_time, max("timestamp") AS last_activity, count(*) AS page_views,
       count(DISTINCT page_url) AS unique_pages, coalesce(any_value(m.action_counts), MAP {}) AS action_counts
FROM n LEFT JOIN m USING (session_id, sno) GROUP BY n.session_id, n.sno
"""


def click_insights(clicks: DataFrame, as_of: datetime = DEFAULT_AS_OF, gap: timedelta = timedelta(minutes=30),
                   active: timedelta = timedelta(seconds=300), top_span: timedelta = timedelta(hours=1),
                   k: int = 5) -> DataFrame:
    """Snapshot at ``as_of`` of open sessions and the busiest pages of the last hour.

    A session is open when its last click is at most ``gap`` before ``as_of``;
    only session ids with a click in that interval can have one, so the
    session history is built for those ids alone.
    """
    upto = clicks.filter(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull()
                         & (F.col("timestamp") <= F.lit(as_of)))
    recent_ids = upto.filter(F.col("timestamp") >= F.lit(as_of - gap)).select("session_id").distinct()
    sessions = (assign_sessions(upto.select("session_id", "timestamp").join(recent_ids, "session_id", "left_semi"),
                                gap)
                .groupBy("session_id", "session_start").agg(F.max("timestamp").alias("last_click"))
                .filter(F.col("last_click") >= F.lit(as_of - gap)))
    idle = F.lit(as_of).cast("double") - F.col("last_click").cast("double")
    duration = F.col("last_click").cast("double") - F.col("session_start").cast("double")
    summary = sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(idle < F.lit(active.total_seconds())).alias("active_sessions"),
        F.coalesce(F.avg(duration), F.lit(0.0)).alias("avg_session_duration_seconds"))
    # The top pages are at most k rows: a distributed top-k whose result is used as a literal array.
    top = [r.page_url for r in upto.filter((F.col("timestamp") >= F.lit(as_of - top_span))
                                             & F.col("page_url").isNotNull())
           .groupBy("page_url").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("page_url").asc()).limit(k).collect()]
    return summary.select("total_sessions", "active_sessions", "avg_session_duration_seconds",
                          F.array(*[F.lit(p) for p in top]).cast("array<string>").alias("top_pages_last_hour"))
