"""Message topics: Kafka when brokers are configured, otherwise a folder of
Parquet message files with the same ``key``/``value`` layout.

Batch writes and streaming reads go through ``Topic`` so every job runs the
same plan against either transport.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import MESSAGE_SCHEMA


# Topic names: raw transactions in, fraud alerts and churn alerts out.
RAW_TOPIC = "txn-raw"
FLAGGED_TOPIC = "txn-flagged"
CHURN_TOPIC = "txn-churn"


@dataclass(frozen=True)
class Topic:
    """A named topic. With ``bootstrap_servers`` it is a Kafka topic; with
    ``folder`` it is a folder of Parquet message files."""

    name: str
    bootstrap_servers: str | None = None
    folder: str | None = None

    @property
    def path(self) -> str:
        if self.folder is None:
            raise ValueError(f"topic {self.name} has no folder")
        return f"{self.folder.rstrip('/')}/{self.name}"


# Producer settings of the raw transaction topic: every replica acknowledges,
# five retries, gzip batches of up to 32 KiB lingering 10 ms.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "10",
    "kafka.batch.size": str(32 * 1024),
}


def publish(messages: DataFrame, topic: Topic, producer_options: dict[str, str] | None = None) -> None:
    """Write ``key``/``value`` rows to the topic (appending)."""
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if topic.bootstrap_servers:
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
        for k, v in (producer_options or {}).items():
            writer = writer.option(k, v)
        writer.option("topic", topic.name).save()
    else:
        out.write.mode("append").parquet(topic.path)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of the topic as a batch DataFrame."""
    if topic.bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .load()
        )
    return spark.read.parquet(topic.path)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame of messages (Kafka source layout).

    Kafka takes ``starting_offsets`` and ``max_offsets_per_trigger``; a
    message folder is read file by file, ``max_files_per_trigger`` at a time,
    from the first file.
    """
    if topic.bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting_offsets)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic.path)


def publish_transactions(tx: DataFrame, topic: Topic) -> None:
    """Publish ledger rows to the raw topic as unkeyed envelope messages,
    with the producer settings of the transaction topic. Every task sends
    its own rows, so the publish rate grows with the cluster."""
    from ledgerlens.sources.envelope import encode_envelope

    messages = encode_envelope(tx).select(F.lit(None).cast("binary").alias("key"), "value")
    publish(messages, topic, PRODUCER_OPTIONS)
