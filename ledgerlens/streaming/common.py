"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.sources.envelope import decode_envelope


@dataclass(frozen=True)
class Trigger:
    """``processing_time`` such as "10 seconds", or ``available_now`` to
    process everything available and stop."""

    processing_time: str | None = None
    available_now: bool = False

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


AVAILABLE_NOW = Trigger(available_now=True)

MESSAGE_POSITION = ("partition", "offset", "timestamp")


def decoded(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows decoded from topic messages (undecodable ones all null)."""
    return decode_envelope(messages, keep=keep)
