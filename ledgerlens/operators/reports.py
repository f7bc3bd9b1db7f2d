"""Ledger reports: the "now" of the data, the trailing window, and the
compliance, hourly, customer-fraud and dormancy summaries.

"Now" is always the latest step in the data, never the wall clock. It is
computed once and inlined as a literal, so step-range filters reach the
Parquet scan (row-group statistics) and prune ``step=`` folders of landed
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import dormancy_severity, percent
from ledgerlens.rules import COMPLIANCE, DORMANCY, ComplianceRule, DormancyRule
from ledgerlens.schema import LEDGER_COLUMNS

NO_DATA_MESSAGE = "the ledger has no data: no transaction carries a step"


class EmptyLedgerError(ValueError):
    """Raised when a job needs "now" but no transaction carries a step."""


def latest_step(tx: DataFrame) -> int:
    """``max(step)`` over every row, whatever the sender or type."""
    row = tx.agg(F.max("step").alias("max_step")).first()
    if row is None or row["max_step"] is None:
        raise EmptyLedgerError(NO_DATA_MESSAGE)
    return int(row["max_step"])


def latest_step_frame(tx: DataFrame) -> DataFrame:
    """One row, ``max_step``; running it fails with a clear error when no
    transaction carries a step (an empty or all-null ledger)."""
    m = F.max("step")
    return tx.agg(
        F.when(m.isNull(), F.raise_error(F.lit(NO_DATA_MESSAGE))).otherwise(m).cast("int").alias("max_step")
    )


def in_trailing_window(now: int, steps: int) -> Column:
    return F.col("step").between(F.lit(now - steps + 1), F.lit(now))


def trailing_window(tx: DataFrame, steps: int = COMPLIANCE.window_steps, now: int | None = None) -> DataFrame:
    """Rows of the last ``steps`` steps counted back from the latest step."""
    now = latest_step(tx) if now is None else now
    return tx.filter(in_trailing_window(now, steps))


def customer_accounts(tx: DataFrame, prefix: str = DORMANCY.prefix) -> DataFrame:
    """Rows sent from customer accounts: ``nameOrig`` starts with ``prefix``,
    case-sensitive and untrimmed. Pushed to the scan as a prefix filter."""
    return tx.filter(F.col("nameOrig").startswith(prefix))


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transaction_volume"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
    ]


def compliance_summary(tx: DataFrame, rule: ComplianceRule = COMPLIANCE, now: int | None = None) -> DataFrame:
    """Per type over the trailing window: volume, amount, labelled frauds, the
    fraud percentage and the window bounds, ordered by type."""
    now = latest_step(tx) if now is None else now
    start = now - rule.window_steps + 1
    return (
        tx.filter(in_trailing_window(now, rule.window_steps))
        .groupBy("type")
        .agg(*_measures())
        .select(
            "type",
            "transaction_volume",
            "total_amount",
            "fraud_count",
            percent(F.col("fraud_count"), F.col("transaction_volume")).alias("fraud_rate"),
            F.lit(start).cast("int").alias("window_start_step"),
            F.lit(now).cast("int").alias("window_end_step"),
        )
        .orderBy("type")
    )


def daily_summary(tx: DataFrame) -> DataFrame:
    """Per (type, step): rows, amount sum and labelled frauds. The grain is the
    hourly step despite the historical name."""
    return tx.groupBy("type", "step").agg(*_measures())


def summary_head(summary: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` summary rows by step, then type (nulls first), ranked.

    ``orderBy().limit()`` plans as a distributed top-k; the rank is numbered
    over those ``k`` rows only.
    """
    order = [F.col("step").asc_nulls_first(), F.col("type").asc_nulls_first()]
    return ranked_top(summary.orderBy(*order).limit(k), order).select(
        "rank", "type", "step", "transaction_volume", "total_amount", "fraud_count"
    )


def ranked_top(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of a top-k result 1..k in ``order``.

    ``top`` is already cut to k rows by ``orderBy().limit(k)``, so this
    window sees k rows in total, never the whole table.
    """
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def customer_fraud_summary(tx: DataFrame) -> DataFrame:
    """Per sending account over all history, zero-fraud senders included."""
    return (
        tx.groupBy("nameOrig")
        .agg(*_measures())
        .select(
            F.col("nameOrig").alias("customerId"),
            F.col("transaction_volume").alias("transaction_count"),
            "total_amount",
            "fraud_count",
            percent(F.col("fraud_count"), F.col("transaction_volume")).alias("fraud_rate"),
        )
    )


def dormancy_report(tx: DataFrame, rule: DormancyRule = DORMANCY, now: int | None = None) -> DataFrame:
    """Customer accounts with at least ``min_txns`` sendings whose last sending
    is more than ``idle_steps`` before now, graded by severity.

    "Now" is taken over every sender before the prefix filter; receiving
    money is not activity.
    """
    now = latest_step(tx) if now is None else now
    gap = F.lit(now) - F.col("last_active_step")
    return (
        customer_accounts(tx, rule.prefix)
        .groupBy("nameOrig")
        .agg(F.max("step").alias("last_active_step"), F.count(F.lit(1)).alias("transaction_count"))
        .withColumn("inactivity_steps", gap.cast("int"))
        .filter((F.col("transaction_count") >= rule.min_txns) & (F.col("inactivity_steps") > rule.idle_steps))
        .select(
            F.col("nameOrig").alias("customerId"),
            F.col("last_active_step").cast("int").alias("last_active_step"),
            "transaction_count",
            "inactivity_steps",
            dormancy_severity(F.col("inactivity_steps"), rule).alias("severity"),
            F.lit(now).cast("int").alias("max_dataset_step"),
        )
        .orderBy(F.col("inactivity_steps").desc(), F.col("customerId").asc())
    )


def ledger_rows(tx: DataFrame) -> DataFrame:
    return tx.select(*LEDGER_COLUMNS)


# Reference SQL (DuckDB dialect) over a view named txn_ledger, one statement
# per report; tests compare the Spark results with them.

LATEST_STEP_SQL = "SELECT CAST(max(step) AS INTEGER) AS max_step FROM txn_ledger"

TRAILING_WINDOW_SQL = """
SELECT * FROM txn_ledger
WHERE step BETWEEN (SELECT max(step) FROM txn_ledger) - 167 AND (SELECT max(step) FROM txn_ledger)
"""

CUSTOMER_ACCOUNTS_SQL = "SELECT * FROM txn_ledger WHERE starts_with(nameOrig, 'C')"

EVENT_TIME_SQL = "SELECT *, to_timestamp(CAST(step AS BIGINT) * 3600) AS event_time FROM txn_ledger"

COMPLIANCE_SUMMARY_SQL = """
WITH now AS (SELECT max(step) AS m FROM txn_ledger)
SELECT type,
       count(*) AS transaction_volume,
       sum(amount) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) / count(*) * CAST(100 AS DOUBLE) AS fraud_rate,
       CAST(any_value(now.m) - 167 AS INTEGER) AS window_start_step,
       CAST(any_value(now.m) AS INTEGER) AS window_end_step
FROM txn_ledger, now
WHERE step BETWEEN now.m - 167 AND now.m
GROUP BY type
ORDER BY type NULLS FIRST
"""

DAILY_SUMMARY_SQL = """
SELECT type, step, count(*) AS transaction_volume, sum(amount) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_count
FROM txn_ledger GROUP BY type, step
"""

SUMMARY_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY step NULLS FIRST, type NULLS FIRST) AS INTEGER) AS rank,
       type, step, transaction_volume, total_amount, fraud_count
FROM (""" + DAILY_SUMMARY_SQL + """)
ORDER BY step NULLS FIRST, type NULLS FIRST
LIMIT 10
"""

CUSTOMER_FRAUD_SUMMARY_SQL = """
SELECT nameOrig AS customerId, count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) / count(*) * CAST(100 AS DOUBLE) AS fraud_rate
FROM txn_ledger GROUP BY nameOrig
"""

DORMANCY_REPORT_SQL = """
WITH now AS (SELECT max(step) AS m FROM txn_ledger),
per AS (
  SELECT nameOrig, max(step) AS last_active_step, count(*) AS transaction_count
  FROM txn_ledger WHERE starts_with(nameOrig, 'C') GROUP BY nameOrig
)
SELECT nameOrig AS customerId, CAST(last_active_step AS INTEGER) AS last_active_step, transaction_count,
       CAST(now.m - last_active_step AS INTEGER) AS inactivity_steps,
       CASE WHEN now.m - last_active_step <= 120 THEN 'Dormant' ELSE 'Severely Dormant' END AS severity,
       CAST(now.m AS INTEGER) AS max_dataset_step
FROM per, now
WHERE transaction_count >= 5 AND now.m - last_active_step > 72
ORDER BY inactivity_steps DESC, customerId
"""
