"""The live fraud alert board: each alert with its sender's profile.

The profile table is read anew in every micro-batch, so profile changes
count for later alerts without a restart. Each micro-batch writes its own
folder; one that is replayed after a failure replaces its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import fraud_flag
from ledgerlens.rules import FRAUD, FraudRule
from ledgerlens.sources.profiles import normalized_id, profile_latest
from ledgerlens.sources.sinks import append_batch
from ledgerlens.streaming.common import MESSAGE_POSITION, Trigger, decoded
from ledgerlens.streaming.fraud import FRAUD_TRIGGER

ALERT_COLUMNS = ("step", "type", "amount", "nameOrig", "nameDest")
PROFILE_COLUMNS = ("full_name", "segment", "country", "kyc_status")
ALERT_BOARD = (
    "partition int, offset bigint, timestamp timestamp, step int, type string, amount double, nameOrig string, "
    "nameDest string, full_name string, segment string, country string, kyc_status string"
)


def with_profiles(alerts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every alert once, with the newest profile of its sender where there is one.

    The profile documents are first cut to the alerts' senders, so the
    newest version is only looked for among those.
    """
    senders = alerts.select(F.col("nameOrig").alias("sender")).filter("sender is not null").distinct()
    wanted = profiles.join(senders, normalized_id() == F.col("sender"), "left_semi")
    newest = profile_latest(wanted).select(F.col("customerId").alias("nameOrig"), *PROFILE_COLUMNS)
    return alerts.join(newest, "nameOrig", "left").select(*MESSAGE_POSITION, *ALERT_COLUMNS, *PROFILE_COLUMNS)


def process_alerts(alerts: DataFrame, batch_id: int, profiles: Callable[[], DataFrame], path: str) -> None:
    rows = alerts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not rows.isEmpty():
            append_batch(with_profiles(rows, profiles()), path, batch_id)
    finally:
        rows.unpersist()


def start_alert_board(
    messages: DataFrame,
    profiles: Callable[[], DataFrame],
    path: str,
    checkpoint: str,
    trigger: Trigger = FRAUD_TRIGGER,
    rule: FraudRule = FRAUD,
) -> StreamingQuery:
    """Write the messages that the fraud rule flags, with sender profiles,
    under ``path``. ``profiles`` is called once per micro-batch and returns
    the profile documents as they are then."""
    flagged = decoded(messages, keep=MESSAGE_POSITION).filter(fraud_flag(rule))
    writer = (
        flagged.select(*MESSAGE_POSITION, *ALERT_COLUMNS)
        .writeStream.queryName("alert_board")
        .foreachBatch(lambda df, batch_id: process_alerts(df, batch_id, profiles, path))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()
