"""Batch churn jobs over the ledger of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import churn
from ledgerlens.operators.reports import latest_step
from ledgerlens.plans.reports import ledger


def churn_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and sliding window (epoch-aligned, half-open): row count, mean amount and counts
    of cash-outs, payments, debits and low balances."""
    return churn.churn_windows(ledger(spark, data_dir))


def churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four churn signals and their count on every sender window."""
    return churn.churn_signals(churn.churn_windows(ledger(spark, data_dir)))


def churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where at least ``min_signals`` signals hold, with the labels of the true signals
    joined by ``", "`` in their fixed order."""
    return churn.churn_alerts(churn.churn_windows(ledger(spark, data_dir)))


def churn_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per signal combination: windows, distinct accounts and the span of window starts."""
    return churn.churn_alert_summary(churn_alerts(spark, data_dir))


def churn_customer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerted account: distinct alerted windows, first and last."""
    return churn.churn_customer_alerts(churn_alerts(spark, data_dir))


def churn_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each combination of churn signals was followed by three silent days."""
    tx = ledger(spark, data_dir)
    return churn.alert_outcomes(tx, latest_step(tx))
