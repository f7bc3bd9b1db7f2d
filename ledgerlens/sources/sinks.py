"""Output sinks: report snapshots, single-file CSV exports and batch logs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a report in full with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a report as one headed CSV part file.

    Only for reports whose size is bounded by the number of accounts that
    match a rule (such as dormancy); the single file is written by one task.
    """
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``.

    Replaying a batch after a failure rewrites the same folder instead of
    appending a second copy, so the log holds each batch once.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``append_batch`` has written to ``path``, with the columns of
    ``schema``; no rows when no batch has had any to write."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.parquet(path).to(empty.schema)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
