"""Keyed state for detectors on streams: each key keeps only the last few values it needs.

``applyInPandasWithState`` hands each key's new rows of a micro-batch to a
pandas function together with that key's state: the last ``n - 1`` values,
the number of rows seen, and detector counters. Rows are sorted by event time
within the batch, so the result equals the batch form when each key's rows
arrive in time order across micro-batches (as from a time-ordered feed).
State is checkpointed with the query, so a restart resumes with it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_STATE = "values array<double>, seen long, anomalies long, last_anomaly timestamp"


def _history(state: GroupState) -> tuple[list[float], int, int, object]:
    if state.exists:
        values, seen, anomalies, last = state.get
        return list(values or []), int(seen), int(anomalies), last
    return [], 0, 0, None


def _batch(pdfs: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    return pd.concat(list(pdfs), ignore_index=True).sort_values(order, kind="mergesort").reset_index(drop=True)


_ORDERED_STATE = ("values array<double>, seen long, anomalies long, last_anomaly timestamp, "
                  "pending array<string>")


def _load_history(stored: tuple) -> tuple:
    values, seen, anomalies, last = stored
    return list(values or []), int(seen), int(anomalies), last


def _ordered_by_watermark(process, order: list[str], ts_col: str = "timestamp", initial: tuple = ([], 0, 0, None),
                          load=None):
    """Wrap a per-key step so that rows are processed in event-time order even if batches arrive out of order.

    New rows wait in the key's state (as JSON text) until the watermark passes
    them; only then can no earlier row still arrive, so they are handed to
    ``process(key, rows_in_order, history) -> (output, history)``. An
    event-time timeout at the earliest waiting row flushes the key when the
    watermark moves on, even if the key gets no new rows.
    """
    def step(key, pdfs, state: GroupState):
        if state.exists:
            stored = tuple(state.get)
            history = (load or _load_history)(stored[:-1])
            waiting = [json.loads(p) for p in (stored[-1] or [])]
        else:
            history, waiting = initial, []
        frames = [] if state.hasTimedOut else [p for p in pdfs if len(p)]
        rows = pd.concat([pd.DataFrame(waiting)] + frames, ignore_index=True) if waiting or frames else None
        if rows is None or rows.empty:
            yield pd.DataFrame()
            return
        rows[ts_col] = pd.to_datetime(rows[ts_col])
        watermark = pd.Timestamp(state.getCurrentWatermarkMs(), unit="ms")
        ready = rows[rows[ts_col] < watermark].sort_values(order, kind="mergesort").reset_index(drop=True)
        held = rows[rows[ts_col] >= watermark]
        out, history = process(key, ready, history) if len(ready) else (pd.DataFrame(), history)
        pending = held.assign(**{ts_col: held[ts_col].map(lambda t: t.isoformat())}).to_dict("records")
        state.update((*history, [json.dumps(r, default=str) for r in pending]))
        if len(held):
            state.setTimeoutTimestamp(int(held[ts_col].min().timestamp() * 1000) + 1)
        yield out

    return step


def moving_average_stream(readings: DataFrame, n: int = 10, min_n: int = 3) -> DataFrame:
    """Streaming form of the moving average: per sensor, the mean of each value and up to n - 1 before it."""
    def step(key, pdfs, state: GroupState):
        values, seen, anomalies, last = _history(state)
        new = _batch(pdfs, ["timestamp", "value"])
        allv = np.array(values + new["value"].tolist(), dtype=float)
        means = pd.Series(allv).rolling(n, min_periods=1).mean().to_numpy()[len(values):]
        pos = seen + np.arange(len(new))
        out = new.assign(moving_average=means)[pos >= min_n - 1]
        state.update((allv[-(n - 1):].tolist(), seen + len(new), anomalies, last))
        yield out[["sensor_id", "timestamp", "value", "moving_average"]]

    src = readings.filter(F.col("timestamp").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")) \
        .select("sensor_id", "timestamp", "value")
    return src.groupBy("sensor_id").applyInPandasWithState(
        step, "sensor_id string, timestamp timestamp, value double, moving_average double", _STATE, "append",
        GroupStateTimeout.NoTimeout)


def sensor_alert_stream(readings: DataFrame, n: int = 20, min_n: int = 10, z: float = 3.0,
                        jump: float = 10.0) -> DataFrame:
    """Streaming form of the z-score and rapid-change alerts; state also counts anomalies per sensor."""
    schema = ("sensor_id string, location string, sensor_type string, alert_type string, timestamp timestamp, "
              "value double, baseline_mean double, baseline_std double, deviation double, previous_value double")

    def step(key, pdfs, state: GroupState):
        values, seen, anomalies, last = _history(state)
        new = _batch(pdfs, ["timestamp", "value"])
        allv = pd.Series(values + new["value"].tolist(), dtype=float)
        roll = allv.rolling(n, min_periods=1)
        mean = roll.mean().to_numpy()[len(values):]
        sd = roll.std(ddof=1).to_numpy()[len(values):]
        count = roll.count().to_numpy()[len(values):]
        prev = allv.shift(1).to_numpy()[len(values):]
        v = new["value"].to_numpy()
        dev = np.abs(v - mean)
        with np.errstate(invalid="ignore", divide="ignore"):
            stat = (count >= min_n) & (sd > 0) & (dev > z * sd)
            rapid = np.abs(v - prev) > jump
        base = new[["sensor_id", "location", "sensor_type", "timestamp", "value"]]
        s = base[stat].assign(alert_type="statistical_anomaly", baseline_mean=mean[stat], baseline_std=sd[stat],
                              deviation=(dev / sd)[stat], previous_value=np.nan)
        r = base[rapid].assign(alert_type="rapid_change", baseline_mean=np.nan, baseline_std=np.nan,
                               deviation=np.nan, previous_value=prev[rapid])
        flagged = new["timestamp"][stat]
        state.update((allv.to_numpy()[-(n - 1):].tolist(), seen + len(new), anomalies + int(stat.sum()),
                      flagged.max() if len(flagged) else last))
        yield pd.concat([s, r], ignore_index=True)[schema_cols]

    schema_cols = [c.split()[0] for c in schema.split(", ")]
    src = readings.filter(F.col("timestamp").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")) \
        .select("sensor_id", "location", "sensor_type", "timestamp", "value")
    return src.groupBy("sensor_id").applyInPandasWithState(step, schema, _STATE, "append",
                                                           GroupStateTimeout.NoTimeout)


def fraud_alert_stream(txns: DataFrame, large: float = 3000.0, run: int = 5, run_total: float = 2000.0) -> DataFrame:
    """Streaming form of the fraud monitor; state is the payment count and the last ``run - 1`` amounts."""
    def step(key, pdfs, state: GroupState):
        values, seen, anomalies, last = _history(state)
        new = _batch(pdfs, ["timestamp", "transaction_id"])
        amounts = new["amount"].astype(float)
        allv = pd.Series(values + amounts.tolist(), dtype=float)
        sums = (allv * 100).round().rolling(run, min_periods=1).sum().to_numpy()[len(values):]  # whole cents
        pos = seen + np.arange(len(new))
        reason = np.where(amounts > large, "Large amount",
                          np.where((pos >= run) & (sums > round(run_total * 100)), "High frequency", None))
        out = new.assign(reason=reason)
        state.update((allv.to_numpy()[-(run - 1):].tolist(), seen + len(new), anomalies, last))
        yield out[out["reason"].notna()][["transaction_id", "account_id", "amount", "reason", "timestamp"]]

    src = txns.select("transaction_id", "account_id", F.col("amount").cast("double").alias("amount"), "timestamp")
    return src.groupBy("account_id").applyInPandasWithState(
        step, "transaction_id string, account_id string, amount double, reason string, timestamp timestamp",
        _STATE, "append", GroupStateTimeout.NoTimeout)


_ACCOUNT_STATE = "amounts array<double>, times array<timestamp>, seen long, locations array<string>, " \
                 "merchants array<string>"
PROFILE_SCHEMA = ("transaction_id string, account_id string, timestamp timestamp, amount double, status string, "
                  "total_transactions bigint, avg_amount double, distinct_locations bigint, distinct_merchants bigint, "
                  "risk_score int, risk_factors array<string>")


def _profile_process(recent: int, span: pd.Timedelta):
    """Per-key step of the account profiles: rows in time order plus the stored history in, profiles out."""
    cols = [c.split()[0] for c in PROFILE_SCHEMA.split(", ")]

    def process(key, rows, history):
        amounts, times, seen, locs, merchants = history
        allv = pd.Series(amounts + rows["amount"].astype(float).tolist(), dtype=float)
        avg = allv.rolling(recent, min_periods=1).mean().to_numpy()[len(amounts):]
        allt = pd.Series([pd.Timestamp(t) for t in times] + [pd.Timestamp(t) for t in rows["timestamp"]])
        back5 = allt.shift(5).to_numpy()[len(times):]
        known_l, known_m = set(locs), set(merchants)
        new_l = (~rows["location"].isin(known_l) & ~rows["location"].duplicated()).astype(int)
        merch = rows["merchant_id"].where(rows["merchant_id"] != "")
        new_m = (merch.notna() & ~merch.isin(known_m) & ~merch.duplicated()).astype(int)
        out = rows.assign(total_transactions=seen + np.arange(1, len(rows) + 1),
                          avg_amount=avg, distinct_locations=len(known_l) + new_l.cumsum(),
                          distinct_merchants=len(known_m) + new_m.cumsum())
        ts = pd.to_datetime(out["timestamp"])
        rules = [("unusual_amount", 30, out["amount"].astype(float) > 3 * out["avg_amount"]),
                 ("multiple_locations", 20, out["distinct_locations"] > 5),
                 ("high_frequency", 25, pd.Series(pd.to_datetime(back5) > (ts - span).to_numpy(), index=out.index)),
                 ("failed_transaction", 15, out["status"] == "failed")]
        out["risk_score"] = sum(np.where(cond, pts, 0) for _, pts, cond in rules)
        out["risk_factors"] = [[name for name, _, cond in rules if cond.iloc[i]] for i in range(len(out))]
        history = (allv.to_numpy()[-(recent - 1):].tolist(), list(allt.iloc[-5:]), seen + len(rows),
                   sorted(known_l | set(rows["location"].dropna())), sorted(known_m | set(merch.dropna())))
        return out[cols], history

    return process


def _load_profile(stored: tuple) -> tuple:
    amounts, times, seen, locs, merchants = stored
    return list(amounts or []), list(times or []), int(seen), list(locs or []), list(merchants or [])


def _profile_source(txns: DataFrame) -> DataFrame:
    return txns.select("transaction_id", "account_id", "timestamp", F.col("amount").cast("double").alias("amount"),
                       "location", "merchant_id", "status")


def account_profile_stream(txns: DataFrame, recent: int = 50, span_minutes: int = 60) -> DataFrame:
    """Streaming account profiles with risk scores: state is the last amounts and times and the places seen.

    Per payment: count so far, mean of the last ``recent`` amounts, distinct
    locations and non-empty merchants so far, and the risk rules of the batch
    form (unusual amount, many locations, high frequency, failed payment).
    """
    process = _profile_process(recent, pd.Timedelta(minutes=span_minutes))

    def step(key, pdfs, state: GroupState):
        history = _load_profile(tuple(state.get)) if state.exists else ([], [], 0, [], [])
        out, history = process(key, _batch(pdfs, ["timestamp", "transaction_id"]), history)
        state.update(history)
        yield out

    return _profile_source(txns).groupBy("account_id").applyInPandasWithState(
        step, PROFILE_SCHEMA, _ACCOUNT_STATE, "append", GroupStateTimeout.NoTimeout)


def ordered_account_profile_stream(txns: DataFrame, watermark: str = "10 minutes", recent: int = 50,
                                   span_minutes: int = 60) -> DataFrame:
    """Account profiles that tolerate payments arriving up to ``watermark`` out of order."""
    step = _ordered_by_watermark(_profile_process(recent, pd.Timedelta(minutes=span_minutes)),
                                 ["timestamp", "transaction_id"], initial=([], [], 0, [], []), load=_load_profile)
    src = _profile_source(txns).withWatermark("timestamp", watermark)
    return src.groupBy("account_id").applyInPandasWithState(
        step, PROFILE_SCHEMA, _ACCOUNT_STATE + ", pending array<string>", "append",
        GroupStateTimeout.EventTimeTimeout)


def risk_alert_stream(txns: DataFrame, threshold: int = 50) -> DataFrame:
    """High-risk payments of the account profile stream."""
    return (account_profile_stream(txns).filter(F.col("risk_score") > threshold)
            .select("transaction_id", "account_id", "amount", "risk_score", "risk_factors", "timestamp",
                    F.lit("high_risk_transaction").alias("alert_type")))


def ordered_moving_average_stream(readings: DataFrame, watermark: str = "10 minutes", n: int = 10,
                                  min_n: int = 3) -> DataFrame:
    """Moving averages that tolerate readings arriving up to ``watermark`` out of order."""
    cols = ["sensor_id", "timestamp", "value", "moving_average"]

    def process(key, rows, history):
        values, seen, anomalies, last = history
        allv = np.array(values + rows["value"].tolist(), dtype=float)
        means = pd.Series(allv).rolling(n, min_periods=1).mean().to_numpy()[len(values):]
        pos = seen + np.arange(len(rows))
        out = rows.assign(moving_average=means)[pos >= min_n - 1][cols]
        return out, (allv[-(n - 1):].tolist(), seen + len(rows), anomalies, last)

    src = (readings.filter(F.col("timestamp").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
           .select("sensor_id", "timestamp", "value").withWatermark("timestamp", watermark))
    return src.groupBy("sensor_id").applyInPandasWithState(
        _ordered_by_watermark(process, ["timestamp", "value"]),
        "sensor_id string, timestamp timestamp, value double, moving_average double", _ORDERED_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def ordered_fraud_alert_stream(txns: DataFrame, watermark: str = "10 minutes", large: float = 3000.0, run: int = 5,
                               run_total: float = 2000.0) -> DataFrame:
    """Fraud alerts that tolerate payments arriving up to ``watermark`` out of order."""
    cols = ["transaction_id", "account_id", "amount", "reason", "timestamp"]

    def process(key, rows, history):
        values, seen, anomalies, last = history
        amounts = rows["amount"].astype(float)
        allv = pd.Series(values + amounts.tolist(), dtype=float)
        sums = (allv * 100).round().rolling(run, min_periods=1).sum().to_numpy()[len(values):]  # whole cents
        pos = seen + np.arange(len(rows))
        reason = np.where(amounts > large, "Large amount",
                          np.where((pos >= run) & (sums > round(run_total * 100)), "High frequency", None))
        out = rows.assign(reason=reason)
        out = out[out["reason"].notna()][cols]
        return out, (allv.to_numpy()[-(run - 1):].tolist(), seen + len(rows), anomalies, last)

    src = (txns.select("transaction_id", "account_id", F.col("amount").cast("double").alias("amount"), "timestamp")
           .withWatermark("timestamp", watermark))
    return src.groupBy("account_id").applyInPandasWithState(
        _ordered_by_watermark(process, ["timestamp", "transaction_id"]),
        "transaction_id string, account_id string, amount double, reason string, timestamp timestamp",
        _ORDERED_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def ordered_sensor_alert_stream(readings: DataFrame, watermark: str = "10 minutes", n: int = 20, min_n: int = 10,
                                z: float = 3.0, jump: float = 10.0) -> DataFrame:
    """Z-score and rapid-change alerts that tolerate readings arriving up to ``watermark`` out of order."""
    schema = ("sensor_id string, location string, sensor_type string, alert_type string, timestamp timestamp, "
              "value double, baseline_mean double, baseline_std double, deviation double, previous_value double")
    cols = [c.split()[0] for c in schema.split(", ")]

    def process(key, rows, history):
        values, seen, anomalies, last = history
        allv = pd.Series(values + rows["value"].tolist(), dtype=float)
        roll = allv.rolling(n, min_periods=1)
        mean = roll.mean().to_numpy()[len(values):]
        sd = roll.std(ddof=1).to_numpy()[len(values):]
        count = roll.count().to_numpy()[len(values):]
        prev = allv.shift(1).to_numpy()[len(values):]
        v = rows["value"].to_numpy()
        dev = np.abs(v - mean)
        with np.errstate(invalid="ignore", divide="ignore"):
            stat = (count >= min_n) & (sd > 0) & (dev > z * sd)
            rapid = np.abs(v - prev) > jump
        base = rows[["sensor_id", "location", "sensor_type", "timestamp", "value"]]
        st = base[stat].assign(alert_type="statistical_anomaly", baseline_mean=mean[stat], baseline_std=sd[stat],
                               deviation=(dev / sd)[stat], previous_value=np.nan)
        rc = base[rapid].assign(alert_type="rapid_change", baseline_mean=np.nan, baseline_std=np.nan,
                                deviation=np.nan, previous_value=prev[rapid])
        flagged = rows["timestamp"][stat]
        history = (allv.to_numpy()[-(n - 1):].tolist(), seen + len(rows), anomalies + int(stat.sum()),
                   flagged.max() if len(flagged) else last)
        return pd.concat([st, rc], ignore_index=True)[cols], history

    src = (readings.filter(F.col("timestamp").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
           .select("sensor_id", "location", "sensor_type", "timestamp", "value").withWatermark("timestamp", watermark))
    return src.groupBy("sensor_id").applyInPandasWithState(
        _ordered_by_watermark(process, ["timestamp", "value"]), schema, _ORDERED_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
