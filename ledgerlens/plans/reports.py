"""Report jobs over the ledger table of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import event_time as event_time_col
from ledgerlens.operators import reports
from ledgerlens.plans.outputs import output_root
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.sinks import export_csv, write_snapshot
from ledgerlens.sources.tables import read_ledger, read_table, table_path


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(data_dir, "txn_ledger"))


def latest_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row, ``max_step``; running it fails with a clear error when no transaction carries a
    step (an empty or all-null ledger)."""
    return reports.latest_step_frame(ledger(spark, data_dir))


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the last ``steps`` steps counted back from the latest step."""
    return reports.trailing_window(ledger(spark, data_dir))


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sent from customer accounts: ``nameOrig`` starts with ``prefix``, case-sensitive and
    untrimmed. Pushed to the scan as a prefix filter."""
    return reports.customer_accounts(ledger(spark, data_dir))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger(spark, data_dir).select(*LEDGER_COLUMNS, event_time_col("step").alias("event_time"))


# The modes of the reports entry point.
REPORT_MODES = ("compliance", "customer_fraud", "dormancy")


def run_reports(spark: SparkSession, mode: str, table: str, out_dir: str) -> DataFrame:
    """Run one report mode over the ledger catalog table and overwrite its
    Parquet output (dormancy also exports one headed CSV file). Returns the
    written report, in the report's order."""
    tx = read_table(spark, table)
    out = out_dir.rstrip("/")
    if mode == "compliance":
        path = f"{out}/compliance_summary"
        write_snapshot(reports.compliance_summary(tx), path)
        return spark.read.parquet(path).orderBy("type")
    if mode == "customer_fraud":
        path = f"{out}/customer_fraud_summary"
        write_snapshot(reports.customer_fraud_summary(tx), path)
        return spark.read.parquet(path)
    if mode == "dormancy":
        path = f"{out}/dormancy_report"
        report = reports.dormancy_report(tx)
        write_snapshot(report, path)
        written = spark.read.parquet(path).orderBy(F.col("inactivity_steps").desc(), F.col("customerId").asc())
        export_csv(written, f"{out}/dormancy_report_csv")
        return written
    raise ValueError(f"unknown report mode {mode!r}; expected one of {', '.join(REPORT_MODES)}")


def ledger_table(spark: SparkSession, data_dir: str) -> str:
    """Name the data folder's ledger in the session catalog (a temporary
    view), so report modes read it by table name as they do in production."""
    name = "ledger_" + hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    ledger(spark, data_dir).createOrReplaceTempView(name)
    return name


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reports(spark, "compliance", ledger_table(spark, data_dir), output_root(spark))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the hourly summary output and return it."""
    path = f"{output_root(spark)}/daily_summary"
    write_snapshot(reports.daily_summary(ledger(spark, data_dir)), path)
    return spark.read.parquet(path)


def summary_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``k`` summary rows by step, then type (nulls first), ranked."""
    return reports.summary_head(reports.daily_summary(ledger(spark, data_dir)))


def customer_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reports(spark, "customer_fraud", ledger_table(spark, data_dir), output_root(spark))


def dormancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reports(spark, "dormancy", ledger_table(spark, data_dir), output_root(spark))
