"""The fraud stream: stateless rule evaluation per micro-batch.

Every micro-batch is decoded once and persisted; flagged rows are published
as alerts keyed by sender, and one metrics row (messages, flagged rows,
flagged percentage) is appended to a Parquet log. Empty micro-batches are
skipped. Both outputs are written per ``batch_id``, so a batch replayed after
a failure replaces its own output instead of duplicating it (Kafka alerts
stay at-least-once).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import fraud_flag, percent
from ledgerlens.operators.fraud import to_messages
from ledgerlens.rules import FRAUD, FraudRule
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.sinks import append_batch
from ledgerlens.sources.topics import Topic, publish
from ledgerlens.streaming.common import Trigger, decoded

FRAUD_TRIGGER = Trigger(processing_time="10 seconds")


METRICS_SCHEMA = "batch_id bigint, total_count bigint, flagged_count bigint, fraud_rate double"


def batch_metrics(rows: DataFrame, batch_id: int, rule: FraudRule = FRAUD) -> DataFrame:
    """One row: messages seen, rows flagged and the flagged percentage."""
    counts = rows.agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(fraud_flag(rule)).alias("flagged_count")
    )
    return counts.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "total_count",
        "flagged_count",
        percent(F.col("flagged_count"), F.col("total_count")).alias("fraud_rate"),
    )


def process_fraud_batch(
    batch: DataFrame, batch_id: int, alerts: Topic, metrics_path: str, rule: FraudRule = FRAUD
) -> None:
    """Count the micro-batch once (which also fills the cache), skip it when
    empty, publish its flagged rows and append its metrics row."""
    rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics = batch_metrics(rows, batch_id, rule).first()
        if metrics["total_count"] == 0:
            return
        flagged = rows.filter(fraud_flag(rule)).select(*LEDGER_COLUMNS)
        messages = to_messages(flagged, key="nameOrig")
        if alerts.bootstrap_servers:
            publish(messages, alerts)
        else:
            append_batch(messages, alerts.path, batch_id)
        spark = rows.sparkSession
        append_batch(spark.createDataFrame([tuple(metrics)], METRICS_SCHEMA), metrics_path, batch_id)
    finally:
        rows.unpersist()


def start_fraud_stream(
    messages: DataFrame,
    alerts: Topic,
    metrics_path: str,
    checkpoint: str,
    trigger: Trigger = FRAUD_TRIGGER,
    rule: FraudRule = FRAUD,
) -> StreamingQuery:
    """Decode the topic with the fixed transaction schema and publish alerts
    for the rows the fraud rule flags."""
    writer = (
        decoded(messages)
        .writeStream.queryName("fraud_stream")
        .foreachBatch(lambda df, batch_id: process_fraud_batch(df, batch_id, alerts, metrics_path, rule))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()
