"""The churn stream: sliding event-time windows per sender, kept as
streaming aggregation state under a watermark.

Update mode (the default) emits every window whose aggregates changed in
the micro-batch; the churn rules then run on those rows and alerts are
published unkeyed as flat JSON and appended to a Parquet log. Append mode
emits each window once, after the watermark has closed it, with its final
aggregates and signals. A late row still counts in any of its windows that
is open; rows too late for both windows are dropped by the aggregation and
reported by ``start_late_row_report``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import event_time
from ledgerlens.operators.churn import SIGNAL_COLUMNS, churn_alerts, churn_windows, signal_columns, signal_count
from ledgerlens.rules import CHURN, CHURN_SIGNALS, ChurnRule
from ledgerlens.sources.sinks import append_batch
from ledgerlens.sources.topics import Topic, publish
from ledgerlens.streaming.common import MESSAGE_POSITION, Trigger, decoded

CHURN_TRIGGER = Trigger(processing_time="30 seconds")
# Churn reads the newest offsets by default, 500 per trigger.
CHURN_STARTING_OFFSETS = "latest"
CHURN_MAX_OFFSETS_PER_TRIGGER = 500

# Columns of the logs that the churn alerts and the late-row report append to.
ALERT_LOG = "customerId string, window_start timestamp, window_end timestamp, signals string, signal_count int"
LATE_ROW_LOG = (
    "batch_id bigint, partition int, offset bigint, timestamp timestamp, customerId string, step int, "
    "event_time timestamp, watermark timestamp"
)


def process_churn_batch(
    windows: DataFrame, batch_id: int, alerts_topic: Topic, alerts_path: str, rule: ChurnRule = CHURN
) -> None:
    """Alert on the windows this micro-batch changed. The changed windows
    are cached once, so the stateful aggregation is not re-run by the
    count and the two writes."""
    changed = windows.persist(StorageLevel.MEMORY_AND_DISK)
    alerts = churn_alerts(changed, rule).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if alerts.count() == 0:
            return
        messages = alerts.select(
            F.lit(None).cast("string").alias("key"), F.to_json(F.struct(*alerts.columns)).alias("value")
        )
        if alerts_topic.bootstrap_servers:
            publish(messages, alerts_topic)
        else:
            append_batch(messages, alerts_topic.path, batch_id)
        append_batch(alerts, alerts_path, batch_id)
    finally:
        alerts.unpersist()
        changed.unpersist()


def start_churn_stream(
    messages: DataFrame,
    alerts_topic: Topic,
    alerts_path: str,
    checkpoint: str,
    trigger: Trigger = CHURN_TRIGGER,
    rule: ChurnRule = CHURN,
) -> StreamingQuery:
    """Aggregate each sender over sliding windows and alert on changed
    windows where at least two churn signals hold (update mode)."""
    windows = churn_windows(decoded(messages), rule, watermark=True)
    writer = (
        windows.writeStream.queryName("churn_stream")
        .outputMode("update")
        .foreachBatch(lambda df, batch_id: process_churn_batch(df, batch_id, alerts_topic, alerts_path, rule))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def final_window_signals(windows: DataFrame, rule: ChurnRule = CHURN) -> DataFrame:
    """Windows with their aggregates, four signals, count and alert labels."""
    sig = signal_columns(rule)
    labels = [F.when(F.col(c), F.lit(label)) for c, label in zip(SIGNAL_COLUMNS, CHURN_SIGNALS)]
    return (
        windows.select("*", *[sig[c].alias(c) for c in SIGNAL_COLUMNS])
        .withColumn("signal_count", signal_count())
        .withColumn("signals", F.concat_ws(", ", *labels))
        .withColumn("alert", F.coalesce(F.col("signal_count") >= rule.min_signals, F.lit(False)))
    )


def start_final_windows_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = CHURN_TRIGGER,
    rule: ChurnRule = CHURN,
) -> StreamingQuery:
    """Append mode: each sender window is written once, when the watermark
    closes it, with its final aggregates and signals (Parquet file sink)."""
    windows = final_window_signals(churn_windows(decoded(messages), rule, watermark=True), rule)
    writer = (
        windows.writeStream.queryName("churn_final_windows")
        .outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def _latest_window_end(rule: ChurnRule) -> F.Column:
    """End of the last window an event falls in: the window that starts at
    the latest slide boundary at or before the event."""
    return F.window(F.col("event_time"), rule.slide).start + F.expr(f"INTERVAL {rule.window}")


def process_late_rows(
    spark: SparkSession, batch: DataFrame, batch_id: int, path: str, rule: ChurnRule = CHURN
) -> None:
    """Report the rows of this micro-batch that the churn aggregation drops.

    The churn query's watermark for batch N is the largest event time seen
    in batches before N minus the allowed delay. A row is dropped only when
    every window it falls in has ended at or before that watermark. The
    largest event time of each batch is logged beside the report, one row
    per batch, so the watermark is recomputed from that small log.
    """
    if batch.isEmpty():
        return
    rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        log = f"{path.rstrip('/')}/_batch_max"
        append_batch(
            rows.agg(F.max("event_time").alias("max_event_time")).withColumn("batch_id", F.lit(batch_id)),
            log,
            batch_id,
        )
        seen = spark.read.parquet(log).filter(F.col("batch_id") < batch_id).agg(F.max("max_event_time")).first()[0]
        if seen is None:
            return
        watermark = F.lit(seen) - F.expr(f"INTERVAL {rule.watermark}")
        late = rows.filter(F.col("event_time").isNotNull() & (_latest_window_end(rule) <= watermark))
        report = late.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            *MESSAGE_POSITION,
            F.col("nameOrig").alias("customerId"),
            "step",
            "event_time",
            watermark.alias("watermark"),
        )
        append_batch(report, f"{path.rstrip('/')}/late_rows", batch_id)
    finally:
        rows.unpersist()


def start_late_row_report(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = CHURN_TRIGGER,
    rule: ChurnRule = CHURN,
) -> StreamingQuery:
    """Run beside the churn stream, over the same micro-batches, and list
    the messages too late for every window they fall in."""
    spark = messages.sparkSession
    rows = decoded(messages, keep=MESSAGE_POSITION).withColumn("event_time", event_time("step"))
    writer = (
        rows.writeStream.queryName("churn_late_rows")
        .foreachBatch(lambda df, batch_id: process_late_rows(spark, df, batch_id, path, rule))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()
