"""Streams that land the raw topic as ledger rows, and the per-step flag
counts kept as streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import fraud_flag
from ledgerlens.rules import FRAUD, FraudRule
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.landing import MAX_RECORDS_PER_FILE
from ledgerlens.sources.sinks import write_snapshot
from ledgerlens.streaming.common import Trigger, decoded

LANDING_TRIGGER = Trigger(processing_time="1 minute")


def start_raw_landing(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = LANDING_TRIGGER,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> StreamingQuery:
    """Archive every message, decoded, as Parquet partitioned by ``step``.

    The file sink commits each micro-batch's files in its metadata log
    together with the source offsets in the checkpoint, so after a restart
    every message is landed exactly once, and readers of ``path`` see only
    committed files.
    """
    writer = (
        decoded(messages)
        .select(*LEDGER_COLUMNS)
        .writeStream.queryName("raw_landing")
        .format("parquet")
        .partitionBy("step")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def start_dedup_landing(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = LANDING_TRIGGER,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> StreamingQuery:
    """Land each distinct message value once, however far apart its retried
    copies arrive; all null values count as one message.

    De-duplication state is keyed by the SHA-256 of the value bytes (32
    bytes per message rather than the message itself) and lives in the
    checkpoint, so a copy arriving after a restart is still dropped.
    """
    keyed = messages.withColumn("_key", F.coalesce(F.sha2(F.col("value"), 256), F.lit("null-value")))
    unique = keyed.dropDuplicates(["_key"])
    writer = (
        decoded(unique)
        .select(*LEDGER_COLUMNS)
        .writeStream.queryName("dedup_landing")
        .format("parquet")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def flagged_step_counts(rows: DataFrame, rule: FraudRule = FRAUD) -> DataFrame:
    """Per non-null step: messages, rows the fraud rule flags, their amount."""
    flagged = fraud_flag(rule)
    return (
        rows.filter(F.col("step").isNotNull())
        .groupBy("step")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(flagged).alias("flagged"),
            F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0.0)).alias("flagged_amount"),
        )
    )


def start_flagged_step_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = LANDING_TRIGGER,
    rule: FraudRule = FRAUD,
) -> StreamingQuery:
    """Keep per-step message and flag counts as streaming state, with no
    watermark so no row is ever dropped as late; each micro-batch rewrites
    the snapshot at ``path`` with the complete, up-to-date table (one row
    per hour of history)."""
    counts = flagged_step_counts(decoded(messages), rule)
    writer = (
        counts.writeStream.queryName("flagged_step_stream")
        .outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_snapshot(df, path))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()
