"""Fraud, insight, data-quality and board jobs over the ledger of a data
folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import boards, bursts, churn, fraud, insights, quality, scoring
from ledgerlens.operators.reports import latest_step
from ledgerlens.plans.outputs import output_root
from ledgerlens.plans.reports import ledger
from ledgerlens.sources.sinks import write_snapshot
from ledgerlens.sources.tables import read_parquet_table


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the rule flags; the labels play no part."""
    return fraud.fraud_flags(ledger(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows as alert messages keyed by sender."""
    return fraud.alert_messages(ledger(spark, data_dir))


def fraud_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: flagged rows, their amount, and how many carry the label."""
    return fraud.fraud_board(ledger(spark, data_dir))


def fraud_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the rule against the labels, per type."""
    return fraud.fraud_rule_confusion(ledger(spark, data_dir))


def mule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers of flagged transfers that send a cash-out within ``horizon`` steps afterwards."""
    return fraud.mule_candidates(ledger(spark, data_dir))


def receiver_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers that take money from many first-time senders in a short stretch, a money-mule
    network signal."""
    return fraud.receiver_fan_in(ledger(spark, data_dir))


def calendar_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """True daily totals per type (24 steps a day)."""
    return insights.calendar_day_summary(ledger(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per UTC clock hour over all days."""
    return insights.hourly_profile(ledger(spark, data_dir))


def type_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (day, type), per day and overall, from one ROLLUP."""
    return insights.type_day_rollup(ledger(spark, data_dir))


def customer_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sender with a count per transaction type; any other or a null type counts as
    ``other_type``."""
    return insights.customer_type_mix(ledger(spark, data_dir))


def fraud_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.fraud_amount_bands(ledger(spark, data_dir))


def new_senders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders by the day of their first transaction, with a running total."""
    return insights.new_senders_per_day(ledger(spark, data_dir))


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: rows, first and last step, the longest gap between consecutive transactions and
    the number of gaps over ``long_gap``."""
    return insights.activity_gaps(ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows more than ``sigmas`` population standard deviations above their sender's mean amount,
    for senders with at least ``min_rows`` rows."""
    return insights.amount_outliers(ledger(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` receivers that took in the most money."""
    return insights.top_destinations(ledger(spark, data_dir))


def top_senders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, the ``k`` senders who sent the most money with it."""
    return insights.top_senders_by_type(ledger(spark, data_dir))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of sending: (sender, step) pairs whose amount is at least ``ratio`` times the
    sender's typical hourly amount over the previous ``lookback`` steps, typical meaning the mean
    over the hours in which it sent anything; senders silent over that stretch are not judged."""
    return insights.sender_velocity(ledger(spark, data_dir))


def ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and rejected rows to separate outputs; return the rejects."""
    clean, rejected = quality.split_rejects(ledger(spark, data_dir))
    out = output_root(spark)
    write_snapshot(clean, f"{out}/ledger_clean")
    write_snapshot(rejected, f"{out}/ledger_rejects")
    return spark.read.parquet(f"{out}/ledger_rejects")


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values, from a single aggregate whose one row
    is unpivoted into 11 rows."""
    return quality.ledger_quality_report(ledger(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once (nulls equal), with their copy count."""
    return quality.duplicate_rows(ledger(spark, data_dir))


def balance_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sender balance after disagrees with before and amount."""
    return quality.balance_errors(ledger(spark, data_dir))


def churn_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lifetime-value tier: senders, those with a recent churn alert, their share and amount."""
    tx = ledger(spark, data_dir)
    now = latest_step(tx)
    alerts = churn.churn_alerts(churn.churn_windows(tx))
    return boards.churn_value_at_risk(scoring.sender_scores(tx, now=now), alerts, now)


def risk_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per (risk tier, dormancy severity), accounts in only one report kept."""
    return boards.risk_board_from_scores(scoring.sender_scores(ledger(spark, data_dir)))


def risk_clv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders by risk tier and lifetime-value tier, senders without a risk score kept."""
    return boards.risk_clv_matrix_from_scores(scoring.sender_scores(ledger(spark, data_dir)))


def dormant_top_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty dormant customer accounts with the highest lifetime value, ranked."""
    return boards.dormant_top_value_from_scores(scoring.sender_scores(ledger(spark, data_dir)))


def structuring_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders who stay under the fraud rule's limit by splitting money into smaller rows."""
    return bursts.structuring_senders(ledger(spark, data_dir))


def stream_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud stream's batches by hour of processing."""
    return bursts.stream_metrics_rollup(read_parquet_table(spark, data_dir, "streaming_metrics"))
