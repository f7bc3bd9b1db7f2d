"""Jobs over the topic, CSV-export and profile tables of a data folder:
envelope encoding and decoding, quarantines, CSV ingest and replay,
profile reduction and the customer-level views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import churn, customers, scoring
from ledgerlens.plans.outputs import DATABASE, output_root
from ledgerlens.plans.reports import ledger
from ledgerlens.session import work_dir
from ledgerlens.sources import csv_lines, envelope, profiles
from ledgerlens.sources.sinks import write_snapshot
from ledgerlens.sources.tables import read_parquet_table
from ledgerlens.sources.topics import RAW_TOPIC, Topic, publish_transactions, read_topic


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "txn_messages")


def csv_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "txn_csv_lines")


def profile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "customer_profiles")


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``value`` per row: the descriptor plus the row's 11 fields as ``payload`` (null fields omitted)."""
    return envelope.encode_envelope(ledger(spark, data_dir))


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 ledger columns of each message's payload (plus ``keep`` columns of the message), one
    row per message."""
    return envelope.decode_envelope(messages(spark, data_dir))


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable messages to the quarantine output; return them."""
    path = f"{output_root(spark)}/decode_rejects"
    write_snapshot(envelope.decode_rejects(messages(spark, data_dir)), path)
    return spark.read.parquet(path)


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that the topic's payloads carry, expected or not."""
    return envelope.payload_drift(messages(spark, data_dir))


def message_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values sent more than once: copies, where the earliest copy sits (earliest timestamp, then
    lowest partition, then lowest offset) and the span of timestamps. Nulls never repeat."""
    return envelope.message_duplicates(messages(spark, data_dir))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the CSV exports; rejected lines go to quarantine."""
    lines = csv_export_lines(spark, data_dir)
    write_snapshot(csv_lines.csv_rejects(lines), f"{output_root(spark)}/csv_rejects")
    return csv_lines.csv_ingest(lines)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with the reason, one row per line number."""
    return csv_lines.csv_rejects(csv_export_lines(spark, data_dir))


def transaction_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every accepted CSV line as an unkeyed envelope message to the
    raw topic, quarantine the rejected lines, and return the published
    messages."""
    lines = csv_export_lines(spark, data_dir)
    write_snapshot(csv_lines.csv_rejects(lines), f"{output_root(spark)}/replay_rejects")
    topic = Topic(RAW_TOPIC, folder=work_dir(spark, "replay"))
    publish_transactions(csv_lines.csv_ingest(lines), topic)
    return read_topic(spark, topic).select("key", F.col("value").cast("string").alias("value"))


def profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest profiles as a catalog table bucketed by customerId;
    return the table."""
    table = f"{DATABASE}.profile_latest"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    latest = profiles.profile_latest(profile_documents(spark, data_dir))
    profiles.write_profile_table(latest, table, f"{output_root(spark)}/profile_latest")
    return spark.table(table)


def profile_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that cannot identify an account or are repeated exports."""
    path = f"{output_root(spark)}/profile_rejects"
    write_snapshot(profiles.profile_rejects(profile_documents(spark, data_dir)), path)
    return spark.read.parquet(path)


def _customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = ledger(spark, data_dir)
    return customers.customer_360_from_scores(
        profiles.profile_latest(profile_documents(spark, data_dir)),
        scoring.sender_scores(tx),
        churn.churn_alerts(churn.churn_windows(tx)),
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_360(spark, data_dir)


def segment_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_risk_summary(_customer_360(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in exactly one of: normalised profile ids, customer senders."""
    ids = profile_documents(spark, data_dir).select(profiles.normalized_id().alias("customerId"))
    return customers.profile_coverage(ids, ledger(spark, data_dir))


# Reference SQL (DuckDB) for the replay: the envelope of every accepted line.
TRANSACTION_REPLAY_SQL = (
    "SELECT CAST(NULL AS BLOB) AS key, value FROM ("
    + envelope.ENVELOPE_ENCODE_SQL.replace("FROM txn_ledger", "FROM (" + csv_lines.CSV_INGEST_SQL + ")")
    + ")"
)


def run_publish_job(spark: SparkSession, csv_path: str, topic: Topic, rejects_path: str) -> None:
    """Publish the good rows of CSV export files; lines that can't be read
    go to ``rejects_path`` with the reason."""
    accepted, rejected = csv_lines.read_csv_files(spark, csv_path)
    write_snapshot(rejected, rejects_path)
    publish_transactions(accepted, topic)
