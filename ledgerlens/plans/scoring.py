"""Scoring jobs: risk (with the hourly summary), lifetime value and the
factor and top-k views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import reports, scoring
from ledgerlens.plans.outputs import DATABASE, output_root
from ledgerlens.plans.reports import ledger
from ledgerlens.sources.sinks import write_snapshot
from ledgerlens.sources.tables import point_table_at, read_history, register_table

CLV_DDL = (
    "customerId STRING, transaction_volume_score DOUBLE, transaction_frequency_score DOUBLE, "
    "product_diversity_score DOUBLE, recency_score DOUBLE, clv_score DOUBLE, clv_tier STRING"
)


def run_risk_job(spark: SparkSession, history: DataFrame, out_dir: str) -> DataFrame:
    """Score risk over the trailing window and write ``risk_scores``; the same
    run writes the hourly ``daily_summary``. Returns the written scores."""
    now = reports.latest_step(history)
    write_snapshot(scoring.risk_scores(history, now=now), f"{out_dir}/risk_scores")
    write_snapshot(reports.daily_summary(history), f"{out_dir}/daily_summary")
    return spark.read.parquet(f"{out_dir}/risk_scores")


def run_clv_job(spark: SparkSession, history: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Score lifetime value, overwrite the ``clv_scores`` output, register the
    external table ``table`` over it if absent, and read the table back."""
    now = reports.latest_step(history)
    path = f"{out_dir}/clv_scores"
    write_snapshot(scoring.clv_scores(history, now=now), path)
    register_table(spark, table, path, CLV_DDL)
    # A table left by an earlier deployment may point elsewhere: re-point it.
    point_table_at(spark, table, path)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four raw factors per sender active in the trailing window."""
    return scoring.risk_factors(ledger(spark, data_dir))


def clv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals per sender over all history. Distinct types are counted as stored, so case
    or spacing variants count separately."""
    return scoring.clv_metrics(ledger(spark, data_dir))


def factor_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of the maxima that normalise the risk and lifetime factors."""
    tx = ledger(spark, data_dir)
    return scoring.factor_maxima(scoring.risk_factors(tx), scoring.clv_metrics(tx))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_history(spark, f"{data_dir.rstrip('/')}/txn_ledger.parquet")
    return run_risk_job(spark, history, output_root(spark))


def clv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_history(spark, f"{data_dir.rstrip('/')}/txn_ledger.parquet")
    return run_clv_job(spark, history, output_root(spark), f"{DATABASE}.customer_clv")


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten senders with the highest risk scores, ranked."""
    return scoring.top_risk(scoring.risk_scores(ledger(spark, data_dir)))


def top_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten senders with the highest lifetime-value scores, ranked."""
    return scoring.top_clv(scoring.clv_scores(ledger(spark, data_dir)))


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sender's risk in each past week, with the tier it came from."""
    return scoring.risk_history(ledger(spark, data_dir))
