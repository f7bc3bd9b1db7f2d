"""Publishes a folder of CSV export files to the raw topic, each file once.

The folder is read as a stream of files: its checkpoint records which files are
finished, so a later run takes only files added since. A file always falls
into one micro-batch as a whole. Each micro-batch writes folders of its own for
messages, rejected lines and line counts, and replaces them if it is replayed after
a failure. (Kafka has no such folders: there a replay can send messages again.)
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import checkpointed
from ledgerlens.sources.csv_lines import parse_csv_lines, split_csv_line
from ledgerlens.sources.envelope import encode_envelope
from ledgerlens.sources.sinks import append_batch, read_batches
from ledgerlens.sources.topics import PRODUCER_OPTIONS, Topic, publish
from ledgerlens.streaming.common import AVAILABLE_NOW, Trigger

LINE_COUNTS = "file string, published bigint, rejected bigint"
REJECTED_LINES = "file string, line_no bigint, reason string"
# Files count as new whatever their age, so that late or copied ones aren't passed over.
ANY_AGE = "36500d"


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, line) from lines read in parallel pieces of files.

    Rows of a piece keep their order, and a piece's first line number follows from the
    line counts of the pieces before it, so no task needs to see a whole file.
    """
    read = checkpointed(lines.withColumn("at", F.monotonically_increasing_id()))
    pieces = read.groupBy("file", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    return read.join(starts, ["file", "piece"]).select("file", (F.col("at") - F.col("first") + F.col("start") + 1).alias("line_no"), "line")


def names_every_field_once(header: Column) -> Column:
    once = F.lit(True)
    for name in LEDGER_COLUMNS:
        once = once & (F.size(F.array_remove(header, name)) == F.size(header) - 1)
    return once


def process_files(lines: DataFrame, batch_id: int, topic: Topic, log: str) -> None:
    """Publish the good lines of whole files, and log rejected lines and counts."""
    if lines.isEmpty():
        return
    numbered = numbered_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    header = split_csv_line(F.regexp_replace("line", r"\r$", ""))
    files = numbered.filter("line_no = 1").select("file", names_every_field_once(header).alias("usable"))
    parsed = parse_csv_lines(numbered).join(files, "file")
    parsed = parsed.withColumn("reason", F.when(~F.col("usable"), F.lit("header")).otherwise(F.col("reason")))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        messages = encode_envelope(parsed.filter("reason is null")).select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        if topic.bootstrap_servers:
            publish(messages, topic, PRODUCER_OPTIONS)
        else:
            append_batch(messages, topic.path, batch_id)
        append_batch(parsed.filter("reason is not null").select("file", "line_no", "reason"), f"{log}/rejected_lines", batch_id)
        counts = parsed.groupBy("file").agg(F.count_if(F.col("reason").isNull()).alias("published"), F.count("reason").alias("rejected"))
        every = files.select("file").join(counts, "file", "left").na.fill(0, ["published", "rejected"])
        append_batch(every, f"{log}/line_counts", batch_id)
    finally:
        parsed.unpersist()
        numbered.unpersist()


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    log: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Publish the files of ``folder`` that no earlier run with this
    ``checkpoint`` has published; return (file, published, rejected) for all
    files so far. Rejected lines are kept under ``log`` with file, line number
    and reason (``header`` for every line of a file whose first line doesn't name
    each ledger field once)."""
    lines = (
        spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", ANY_AGE)
        .text(folder)
        .select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("piece"), F.col("value").alias("line"))
    )
    writer = (
        lines.writeStream.queryName("csv_topic_load")
        .foreachBatch(lambda df, batch_id: process_files(df, batch_id, topic, log))
        .option("checkpointLocation", checkpoint)
    )
    query = trigger.apply(writer).start()
    query.awaitTermination()
    return read_line_counts(spark, log)


def read_line_counts(spark: SparkSession, log: str) -> DataFrame:
    return read_batches(spark, f"{log}/line_counts", LINE_COUNTS)
