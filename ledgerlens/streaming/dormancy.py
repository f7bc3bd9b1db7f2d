"""The live list of dormant customers.

A silent account sends nothing that could put it on the list, so the list
can't follow from the messages of one micro-batch. The stream keeps one row of
state per customer account (rows sent, latest step), and after each
micro-batch holds every account against the latest step of the whole topic:
accounts join as others' messages carry time past their limit, and leave when
they send again. There is no watermark: late messages count like any other.
The work per micro-batch grows with the number of accounts, not with history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import dormancy_severity
from ledgerlens.rules import DORMANCY, DormancyRule
from ledgerlens.sources.sinks import append_batch, read_batches
from ledgerlens.streaming.common import Trigger, decoded

DORMANCY_TRIGGER = Trigger(processing_time="5 minutes")
DORMANT_LIST = "customerId string, last_active_step int, transaction_count bigint, inactivity_steps int, severity string"


def account_activity(rows: DataFrame, rule: DormancyRule = DORMANCY) -> DataFrame:
    """Rows sent and latest step per customer account. All other senders share
    one row with a null id, which keeps their steps for the topic's latest."""
    customer = F.when(F.col("nameOrig").startswith(rule.prefix), F.col("nameOrig"))
    return rows.groupBy(customer.alias("customerId")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.max("step").alias("last_active_step")
    )


def dormant_accounts(activity: DataFrame, now: int | None, rule: DormancyRule = DORMANCY) -> DataFrame:
    idle = F.lit(now).cast("int") - F.col("last_active_step")
    return (
        activity.filter(F.col("customerId").isNotNull() & (F.col("transaction_count") >= rule.min_txns))
        .withColumn("inactivity_steps", idle)
        .filter(F.col("inactivity_steps") > rule.idle_steps)
        .select(
            "customerId", "last_active_step", "transaction_count", "inactivity_steps",
            dormancy_severity(F.col("inactivity_steps"), rule).alias("severity"),
        )
    )


def process_activity(activity: DataFrame, batch_id: int, path: str, rule: DormancyRule = DORMANCY) -> None:
    """Write the whole list as it stands after this micro-batch. A row without
    an id, holding the latest step, marks the list even when it is empty."""
    rows = activity.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        now = rows.agg(F.max("last_active_step")).first()[0]
        mark = rows.sparkSession.createDataFrame([(None, now, None, None, None)], DORMANT_LIST)
        append_batch(dormant_accounts(rows, now, rule).unionByName(mark), path, batch_id)
    finally:
        rows.unpersist()


def start_dormancy_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DORMANCY_TRIGGER,
    rule: DormancyRule = DORMANCY,
) -> StreamingQuery:
    """Keep the list of dormant customers under ``path``, one version per
    micro-batch; ``read_dormant_list`` gives the newest."""
    writer = (
        account_activity(decoded(messages), rule)
        .writeStream.queryName("dormancy_stream")
        .outputMode("complete")
        .foreachBatch(lambda df, batch_id: process_activity(df, batch_id, path, rule))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def read_dormant_list(spark: SparkSession, path: str) -> DataFrame:
    """The newest list; no rows before the first micro-batch."""
    lists = read_batches(spark, path, f"batch_id bigint, {DORMANT_LIST}")
    newest = lists.agg(F.max("batch_id")).first()[0]
    return lists.filter((F.col("batch_id") == F.lit(newest)) & F.col("customerId").isNotNull()).drop("batch_id")
