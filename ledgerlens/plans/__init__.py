"""Runnable jobs. Each takes a ``SparkSession`` and the folder holding the
input tables (``txn_ledger.parquet``, ``txn_messages.parquet``,
``txn_csv_lines.parquet``, ``customer_profiles.parquet``) and returns the
job's result as a DataFrame."""
