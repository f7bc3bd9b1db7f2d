"""Churn detection over sliding event-time windows per sender.

The same transforms serve batch and streaming: ``churn_windows`` is a
``groupBy(sender, window(...))`` aggregate, which Structured Streaming runs
as stateful aggregation under a watermark, and ``churn_signals`` /
``churn_alerts`` are per-row projections of its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import event_time, percent
from ledgerlens.rules import CHURN, CHURN_SIGNALS, ChurnRule

SIGNAL_COLUMNS = ("low_frequency", "low_avg_amount", "cash_out_only", "low_or_zero_balance")


def with_event_time(tx: DataFrame) -> DataFrame:
    return tx.withColumn("event_time", event_time("step"))


def window_aggregates(rule: ChurnRule = CHURN) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("window_txn_count"),
        F.avg("amount").alias("window_avg_amount"),
        F.count_if(F.col("type") == "CASH_OUT").alias("cash_out_count"),
        F.count_if(F.col("type") == "PAYMENT").alias("payment_count"),
        F.count_if(F.col("type") == "DEBIT").alias("debit_count"),
        F.count_if(F.col("newbalanceOrig") <= F.lit(rule.low_balance_at_most)).alias("low_balance_count"),
    ]


def churn_windows(tx: DataFrame, rule: ChurnRule = CHURN, watermark: bool = False) -> DataFrame:
    """Per sender and sliding window (epoch-aligned, half-open): row count,
    mean amount and counts of cash-outs, payments, debits and low balances.

    Rows without a step have no event time and fall in no window. Each other
    row is in ``window / slide`` windows. With ``watermark`` the event-time
    watermark is declared first, as a stream needs to close windows.
    """
    timed = with_event_time(tx).filter(F.col("event_time").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_time", rule.watermark)
    return (
        timed.groupBy(F.col("nameOrig"), F.window("event_time", rule.window, rule.slide).alias("window"))
        .agg(*window_aggregates(rule))
        .select(
            F.col("nameOrig").alias("customerId"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "window_txn_count",
            "window_avg_amount",
            "cash_out_count",
            "payment_count",
            "debit_count",
            "low_balance_count",
        )
    )


def signal_columns(rule: ChurnRule = CHURN) -> dict[str, Column]:
    return {
        "low_frequency": F.col("window_txn_count") < F.lit(rule.low_frequency_below),
        "low_avg_amount": F.col("window_avg_amount") < F.lit(rule.low_avg_amount_below),
        "cash_out_only": (F.col("cash_out_count") == F.col("window_txn_count"))
        & (F.col("payment_count") == 0)
        & (F.col("debit_count") == 0),
        "low_or_zero_balance": F.col("low_balance_count") >= F.lit(rule.low_balance_min_rows),
    }


def signal_count() -> Column:
    """Number of true signals; null when any signal is null (a window whose
    amounts are all null), so such a window never alerts."""
    total = None
    for c in SIGNAL_COLUMNS:
        term = F.col(c).cast("int")
        total = term if total is None else total + term
    return total


def churn_signals(windows: DataFrame, rule: ChurnRule = CHURN) -> DataFrame:
    sig = signal_columns(rule)
    return windows.select(
        "customerId", "window_start", *[sig[c].alias(c) for c in SIGNAL_COLUMNS]
    ).withColumn("signal_count", signal_count())


def churn_alerts(windows: DataFrame, rule: ChurnRule = CHURN) -> DataFrame:
    """Windows where at least ``min_signals`` signals hold, with the labels of
    the true signals joined by ``", "`` in their fixed order."""
    sig = signal_columns(rule)
    labelled = windows.select("customerId", "window_start", "window_end", *[sig[c].alias(c) for c in SIGNAL_COLUMNS])
    labels = [F.when(F.col(c), F.lit(label)) for c, label in zip(SIGNAL_COLUMNS, CHURN_SIGNALS)]
    return (
        labelled.withColumn("signal_count", signal_count())
        .filter(F.col("signal_count") >= rule.min_signals)
        .select(
            "customerId",
            "window_start",
            "window_end",
            F.concat_ws(", ", *labels).alias("signals"),
            "signal_count",
        )
    )


def alert_outcomes(tx: DataFrame, now: int, silent_steps: int = 72, rule: ChurnRule = CHURN) -> DataFrame:
    """Per combination of signals, how many sender windows were followed by
    ``silent_steps`` steps without a row of the sender.

    All windows count, alerting or not, except those whose outcome is still
    open. A window's outcome hangs on the sender's next active step after its
    last one, which is looked up in the sender's distinct steps.
    """
    timed = with_event_time(tx).filter(F.col("event_time").isNotNull() & F.col("nameOrig").isNotNull())
    sender = F.col("nameOrig").alias("customerId")
    windows = timed.groupBy(sender, F.window("event_time", rule.window, rule.slide)).agg(*window_aggregates(rule), F.max("step").alias("last"))
    signals = [c.alias(name) for name, c in signal_columns(rule).items()]
    judged = windows.filter(F.col("last") + silent_steps < now).select("customerId", "last", *signals).withColumn("signal_count", signal_count())
    active = timed.select(sender, F.col("step").alias("last")).distinct()
    following = active.withColumn("next", F.lead("last").over(Window.partitionBy("customerId").orderBy("last")))
    settled = judged.filter(F.col("signal_count").isNotNull()).join(following, ["customerId", "last"])
    labels = [F.when(F.col(c), F.lit(label)) for c, label in zip(SIGNAL_COLUMNS, CHURN_SIGNALS)]
    silent = F.col("next").isNull() | (F.col("next") > F.col("last") + silent_steps)
    counts = settled.groupBy(F.concat_ws(", ", *labels).alias("signals"), "signal_count").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(silent).alias("silent_windows")
    )
    return counts.withColumn("silent_pct", percent(F.col("silent_windows"), F.col("windows")))


def churn_alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per signal combination: windows, distinct accounts and the span
    of window starts."""
    return (
        alerts.groupBy("signals")
        .agg(
            F.max("signal_count").alias("signal_count"),
            F.count(F.lit(1)).alias("alert_windows"),
            F.count_distinct("customerId").alias("accounts"),
            F.min("window_start").alias("first_window_start"),
            F.max("window_start").alias("last_window_start"),
        )
        .select("signals", "signal_count", "alert_windows", "accounts", "first_window_start", "last_window_start")
    )


def churn_customer_alerts(alerts: DataFrame) -> DataFrame:
    """Per alerted account: distinct alerted windows, first and last."""
    return (
        alerts.filter(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(
            F.count_distinct("window_start").alias("alert_windows"),
            F.min("window_start").alias("first_alert"),
            F.max("window_start").alias("last_alert"),
            F.max("signal_count").alias("max_signal_count"),
        )
    )


# Reference SQL (DuckDB) over a view named txn_ledger. Each row at step s
# falls in the windows starting at 12 * floor(s / 12) and 12 hours earlier.

CHURN_WINDOWS_SQL = """
WITH w AS (
  SELECT t.*, (12 * (floor(step / 12) - k)) AS ws
  FROM txn_ledger t, (VALUES (0), (1)) AS ks(k)
  WHERE step IS NOT NULL
)
SELECT nameOrig AS customerId,
       to_timestamp(CAST(ws AS BIGINT) * 3600) AS window_start,
       to_timestamp(CAST(ws + 24 AS BIGINT) * 3600) AS window_end,
       count(*) AS window_txn_count, avg(amount) AS window_avg_amount,
       count(*) FILTER (WHERE type = 'CASH_OUT') AS cash_out_count,
       count(*) FILTER (WHERE type = 'PAYMENT') AS payment_count,
       count(*) FILTER (WHERE type = 'DEBIT') AS debit_count,
       count(*) FILTER (WHERE newbalanceOrig <= 500) AS low_balance_count
FROM w GROUP BY nameOrig, ws
"""

CHURN_SIGNALS_SQL = """
WITH s AS (
  SELECT customerId, window_start, window_end,
         window_txn_count < 2 AS low_frequency,
         window_avg_amount < 20.0 AS low_avg_amount,
         (cash_out_count = window_txn_count AND payment_count = 0 AND debit_count = 0) AS cash_out_only,
         low_balance_count >= 2 AS low_or_zero_balance
  FROM (""" + CHURN_WINDOWS_SQL + """)
)
SELECT customerId, window_start, low_frequency, low_avg_amount, cash_out_only, low_or_zero_balance,
       CAST(low_frequency AS INTEGER) + CAST(low_avg_amount AS INTEGER) + CAST(cash_out_only AS INTEGER)
         + CAST(low_or_zero_balance AS INTEGER) AS signal_count
FROM s
"""

CHURN_ALERTS_SQL = """
WITH s AS (""" + CHURN_SIGNALS_SQL.replace(
    "SELECT customerId, window_start, low_frequency", "SELECT customerId, window_start, window_end, low_frequency", 1
) + """)
SELECT customerId, window_start, window_end,
       concat_ws(', ', CASE WHEN low_frequency THEN 'LOW_FREQUENCY' END,
                       CASE WHEN low_avg_amount THEN 'LOW_AVG_AMOUNT' END,
                       CASE WHEN cash_out_only THEN 'CASH_OUT_ONLY' END,
                       CASE WHEN low_or_zero_balance THEN 'LOW_OR_ZERO_BALANCE' END) AS signals,
       signal_count
FROM s WHERE signal_count >= 2
"""

CHURN_ALERT_SUMMARY_SQL = """
SELECT signals, max(signal_count) AS signal_count, count(*) AS alert_windows, count(DISTINCT customerId) AS accounts,
       min(window_start) AS first_window_start, max(window_start) AS last_window_start
FROM (""" + CHURN_ALERTS_SQL + """) GROUP BY signals
"""

CHURN_CUSTOMER_ALERTS_SQL = """
SELECT customerId, count(DISTINCT window_start) AS alert_windows, min(window_start) AS first_alert,
       max(window_start) AS last_alert, max(signal_count) AS max_signal_count
FROM (""" + CHURN_ALERTS_SQL + """) WHERE customerId IS NOT NULL GROUP BY customerId
"""

CHURN_ALERT_OUTCOMES_SQL = """
WITH now AS (SELECT max(step) AS m FROM txn_ledger),
w AS (
  SELECT s.*, (SELECT max(t.step) FROM txn_ledger t WHERE t.nameOrig = s.customerId
               AND t.step * 3600 >= epoch(s.window_start) AND t.step * 3600 < epoch(s.window_start) + 86400) AS last
  FROM (""" + CHURN_SIGNALS_SQL + """) s WHERE customerId IS NOT NULL AND signal_count IS NOT NULL
),
o AS (
  SELECT concat_ws(', ', CASE WHEN low_frequency THEN 'LOW_FREQUENCY' END,
                         CASE WHEN low_avg_amount THEN 'LOW_AVG_AMOUNT' END,
                         CASE WHEN cash_out_only THEN 'CASH_OUT_ONLY' END,
                         CASE WHEN low_or_zero_balance THEN 'LOW_OR_ZERO_BALANCE' END) AS signals,
         signal_count,
         NOT EXISTS (SELECT 1 FROM txn_ledger t WHERE t.nameOrig = w.customerId AND t.step BETWEEN w.last + 1 AND w.last + 72) AS silent
  FROM w, now WHERE w.last + 72 < now.m
)
SELECT signals, signal_count, count(*) AS windows, count(*) FILTER (WHERE silent) AS silent_windows,
       count(*) FILTER (WHERE silent) / count(*) * 100::DOUBLE AS silent_pct
FROM o GROUP BY signals, signal_count
"""
