"""All batch reports in one run, published as tables with the ledger."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import reports, scoring
from ledgerlens.plans.outputs import DATABASE, output_root
from ledgerlens.sources.sinks import write_snapshot
from ledgerlens.sources.tables import read_ledger, table_path
from ledgerlens.sources.warehouse import open_warehouse, publish_tables


def run_warehouse_job(spark: SparkSession, ledger_path: str, root: str) -> None:
    """Write the six reports over the ledger at ``ledger_path`` and publish
    them, with the ledger itself, as the tables of the warehouse ``root``.

    The ledger is published where it lies rather than copied. Each run writes
    to a folder of its own, and its tables replace the earlier ones all at once.
    """
    tx = read_ledger(spark, ledger_path)
    now = reports.latest_step(tx)
    written = {
        "risk_scores": scoring.risk_scores(tx, now=now),
        "daily_summary": reports.daily_summary(tx),
        "customer_clv": scoring.clv_scores(tx, now=now),
        "compliance_summary": reports.compliance_summary(tx, now=now),
        "customer_fraud_summary": reports.customer_fraud_summary(tx),
        "dormancy_report": reports.dormancy_report(tx, now=now),
    }
    folder = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    for name, report in written.items():
        write_snapshot(report, f"{folder}/{name}")
    publish_tables(spark, root, {"transactions": ledger_path} | {name: f"{folder}/{name}" for name in written})


def table_sizes(spark: SparkSession, root: str, database: str) -> DataFrame:
    """(table_name, row_count) of the warehouse's tables, read by name."""
    names = open_warehouse(spark, root, database)
    counts = [spark.table(f"{database}.{n}").agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    return reduce(DataFrame.union, counts)


def report_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger and its reports, then count their rows as a session that has only the warehouse folder."""
    root = output_root(spark)
    run_warehouse_job(spark, table_path(data_dir, "txn_ledger"), root)
    return table_sizes(spark, root, f"{DATABASE}_{root[-12:]}")


REPORT_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in {
        "transactions": "SELECT * FROM txn_ledger",
        "risk_scores": scoring.RISK_SCORES_SQL,
        "daily_summary": reports.DAILY_SUMMARY_SQL,
        "customer_clv": scoring.CLV_SCORES_SQL,
        "compliance_summary": reports.COMPLIANCE_SUMMARY_SQL,
        "customer_fraud_summary": reports.CUSTOMER_FRAUD_SUMMARY_SQL,
        "dormancy_report": reports.DORMANCY_REPORT_SQL,
    }.items()
)
