"""Streaming jobs on small made-up topics, one file per micro-batch, each
run resuming from the previous run's checkpoint."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_SCHEMA, MESSAGE_SCHEMA
from ledgerlens.sources.envelope import encode_envelope
from ledgerlens.sources.topics import Topic, read_topic_stream
from ledgerlens.streaming.churn import start_churn_stream, start_late_row_report
from ledgerlens.streaming.common import AVAILABLE_NOW, decoded
from ledgerlens.streaming.fraud import start_fraud_stream
from ledgerlens.streaming.landing import start_dedup_landing, start_flagged_step_stream, start_raw_landing
from ledgerlens.operators.churn import churn_windows


class MadeUpTopic:
    """A topic folder that receives one Parquet file per call to ``send``."""

    def __init__(self, spark, root):
        self.spark = spark
        self.topic = Topic("txn-raw", folder=root)
        self.offset = 0

    def send(self, rows, raw_values=()):
        ledger = self.spark.createDataFrame(
            [tuple(r.get(f) for f in LEDGER_SCHEMA.fieldNames()) for r in rows], LEDGER_SCHEMA
        )
        values = [r.value for r in encode_envelope(ledger).collect()] + list(raw_values)
        messages = []
        for v in values:
            ts = dt.datetime(2026, 3, 2) + dt.timedelta(seconds=self.offset)
            messages.append((None, None if v is None else v.encode(), "txn-raw", 0, self.offset, ts, 0))
            self.offset += 1
        self.spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.topic.path
        )


def _tx(account, step, **kw):
    base = {"step": step, "type": "PAYMENT", "amount": 100.0, "nameOrig": account, "newbalanceOrig": 1000.0}
    base.update(kw)
    return base


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_window_updates_late_rows_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    topic = MadeUpTopic(spark, f"{root}/in")
    emitted = []

    def collect(df, batch_id):
        for r in df.collect():
            start_step = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() // 3600) if r.window_start else None
            emitted.append((batch_id, r.customerId, start_step, r.window_txn_count))

    def run_once():
        stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
        windows = churn_windows(decoded(stream), watermark=True)
        q = (
            windows.writeStream.outputMode("update")
            .foreachBatch(collect)
            .option("checkpointLocation", f"{root}/ck")
            .trigger(availableNow=True)
            .start()
        )
        _run(q)

    batches = [[_tx("A", 1)], [_tx("A", 2)], [_tx("B", 100)], [_tx("B", 101)], [_tx("A", 3), _tx("C", 90), _tx("D", 80), _tx("E", None)]]
    for rows in batches:
        topic.send(rows)
        run_once()  # each run resumes offsets and window state from the checkpoint
    by_batch = {}
    for b, acct, start, n in emitted:
        by_batch.setdefault(b, set()).add((acct, start, n))
    data_batches = [by_batch[b] for b in sorted(by_batch) if by_batch[b]]
    assert data_batches == [
        {("A", -12, 1), ("A", 0, 1)},
        {("A", -12, 2), ("A", 0, 2)},
        {("B", 84, 1), ("B", 96, 1)},
        {("B", 84, 2), ("B", 96, 2)},
        {("C", 84, 1)},
    ]


def test_late_row_report_lists_rows_dropped_for_every_window(spark):
    root = tempfile.mkdtemp(prefix="late-")
    topic = MadeUpTopic(spark, f"{root}/in")
    for rows in [[_tx("A", 1)], [_tx("B", 100)], [_tx("B", 101)], [_tx("A", 3), _tx("C", 90), _tx("D", 80)]]:
        topic.send(rows)
        stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
        _run(start_late_row_report(stream, f"{root}/out", f"{root}/ck", AVAILABLE_NOW))
    late = spark.read.parquet(f"{root}/out/late_rows").collect()
    assert sorted((r.customerId, r.step) for r in late) == [("A", 3), ("D", 80)]


def test_fraud_stream_alerts_metrics_and_skipped_empty_batches(spark):
    root = tempfile.mkdtemp(prefix="fraud-")
    topic = MadeUpTopic(spark, f"{root}/in")
    alerts = Topic("txn-flagged", folder=root)
    hit = dict(type="TRANSFER", amount=300000.0, newbalanceDest=0.0)
    # Made-up batch: a hit, a boundary amount, a lower-case type and an undecodable message.
    topic.send(
        [_tx("C1", 5, **hit), _tx("C2", 5, type="CASH_OUT", amount=200000.0, newbalanceDest=0.0),
         _tx("C3", 5, type="transfer", amount=900000.0, newbalanceDest=0.0)],
        raw_values=["not json"],
    )
    stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
    _run(start_fraud_stream(stream, alerts, f"{root}/metrics", f"{root}/ck", AVAILABLE_NOW))
    # A restart with nothing new runs no batch and writes nothing.
    stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
    _run(start_fraud_stream(stream, alerts, f"{root}/metrics", f"{root}/ck", AVAILABLE_NOW))
    topic.send([_tx("C4", 6, type="CASH_OUT", amount=250000.0, newbalanceDest=0.0)])
    stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
    _run(start_fraud_stream(stream, alerts, f"{root}/metrics", f"{root}/ck", AVAILABLE_NOW))
    keys = sorted(r.key for r in spark.read.parquet(alerts.path).collect())
    assert keys == ["C1", "C4"]
    metrics = sorted(tuple(r) for r in spark.read.parquet(f"{root}/metrics").select(
        "batch_id", "total_count", "flagged_count", "fraud_rate").collect())
    assert metrics == [(0, 4, 1, 25.0), (1, 1, 1, 100.0)]


def test_landing_streams_land_each_message_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="land-")
    topic = MadeUpTopic(spark, f"{root}/in")
    first = [_tx("C1", 5), _tx("C2", None), _tx("C3", 7)]
    topic.send(first)
    for start, out in ((start_raw_landing, "raw"), (start_dedup_landing, "dedup")):
        stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
        _run(start(stream, f"{root}/{out}", f"{root}/ck-{out}", AVAILABLE_NOW))
    topic.send([_tx("C1", 5), _tx("C4", 7)])  # a retried copy of C1's message
    for start, out in ((start_raw_landing, "raw"), (start_dedup_landing, "dedup")):
        stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
        _run(start(stream, f"{root}/{out}", f"{root}/ck-{out}", AVAILABLE_NOW))
    raw = spark.read.parquet(f"{root}/raw")
    assert sorted((r.nameOrig, r.step) for r in raw.collect()) == sorted(
        [("C1", 5), ("C2", None), ("C3", 7), ("C1", 5), ("C4", 7)], key=repr
    )
    assert {d for d in os.listdir(f"{root}/raw") if d.startswith("step=")} == {
        "step=5", "step=7", "step=__HIVE_DEFAULT_PARTITION__"
    }
    dedup = spark.read.parquet(f"{root}/dedup")
    assert sorted(r.nameOrig for r in dedup.collect()) == ["C1", "C2", "C3", "C4"]


def test_flagged_step_stream_equals_batch_over_restarts(spark):
    root = tempfile.mkdtemp(prefix="steps-")
    topic = MadeUpTopic(spark, f"{root}/in")
    hit = dict(type="TRANSFER", amount=300000.0, newbalanceDest=0.0)
    for rows in [[_tx("C1", 5, **hit), _tx("C2", 5)], [_tx("C3", 5, **hit), _tx("C4", 1)], [_tx("C5", None)]]:
        topic.send(rows)
        stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
        _run(start_flagged_step_stream(stream, f"{root}/out", f"{root}/ck", AVAILABLE_NOW))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(1, 1, 0, 0.0), (5, 3, 2, 600000.0)]


def test_churn_stream_alerts_once_and_never_retracts(spark):
    root = tempfile.mkdtemp(prefix="churn-")
    topic = MadeUpTopic(spark, f"{root}/in")
    churn_topic = Topic("txn-churn", folder=root)
    topic.send([_tx("C3", 13, type="CASH_OUT", amount=5.0, newbalanceOrig=0.0), _tx("C2", 13, amount=20.0)])
    stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
    _run(start_churn_stream(stream, churn_topic, f"{root}/alerts", f"{root}/ck", AVAILABLE_NOW))
    # Later activity clears C3's signals; its earlier alerts stay in the log.
    topic.send([_tx("C3", 14, amount=1000.0)])
    stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
    _run(start_churn_stream(stream, churn_topic, f"{root}/alerts", f"{root}/ck", AVAILABLE_NOW))
    alerts = spark.read.parquet(f"{root}/alerts").collect()
    assert sorted((r.batch_id, r.customerId, r.signals) for r in alerts) == [
        (0, "C3", "LOW_FREQUENCY, LOW_AVG_AMOUNT, CASH_OUT_ONLY"),
        (0, "C3", "LOW_FREQUENCY, LOW_AVG_AMOUNT, CASH_OUT_ONLY"),
    ]
    messages = spark.read.parquet(churn_topic.path)
    assert messages.filter(F.col("key").isNotNull()).count() == 0
    parsed = messages.select(F.get_json_object("value", "$.customerId").alias("c")).collect()
    assert [r.c for r in parsed] == ["C3", "C3"]


def test_dormant_list_follows_other_accounts(spark):
    from ledgerlens.streaming.dormancy import read_dormant_list, start_dormancy_stream

    root = tempfile.mkdtemp(prefix="dormancy-")
    topic = MadeUpTopic(spark, f"{root}/in")

    def listed_after(rows):
        topic.send(rows)
        stream = read_topic_stream(spark, topic.topic)
        _run(start_dormancy_stream(stream, f"{root}/list", f"{root}/ck", AVAILABLE_NOW))
        return {r.customerId: (r.last_active_step, r.transaction_count, r.inactivity_steps, r.severity) for r in read_dormant_list(spark, f"{root}/list").collect()}

    # Made-up accounts: C1 falls silent at step 10, C2 sends four times only, M3 is no customer.
    assert listed_after([_tx("C1", s) for s in (6, 7, 8, 10, None)] + [_tx("C2", 1)] * 4 + [_tx("M3", 1)] * 5) == {}
    assert listed_after([_tx("M3", 82)]) == {}
    assert listed_after([_tx(None, 83)]) == {"C1": (10, 5, 73, "Dormant")}
    assert listed_after([_tx("C2", 3), _tx("M3", 131)]) == {"C1": (10, 5, 121, "Severely Dormant"), "C2": (3, 5, 128, "Severely Dormant")}
    assert listed_after([_tx("C1", 130), _tx("C2", 2)]) == {"C2": (3, 6, 128, "Severely Dormant")}
    assert listed_after([_tx("C2", 131)]) == {}


def test_alert_board_sees_profile_changes_while_it_runs(spark):
    from ledgerlens.schema import PROFILE_SCHEMA
    from ledgerlens.sources.sinks import read_batches
    from ledgerlens.streaming.alert_board import ALERT_BOARD, start_alert_board

    root = tempfile.mkdtemp(prefix="board-")
    topic = MadeUpTopic(spark, f"{root}/in")
    flagged = lambda who: _tx(who, 5, type="TRANSFER", amount=300000.0, newbalanceDest=0.0)
    for rows in ([flagged("C1"), flagged("C1"), _tx("C1", 5)], [flagged("C1"), flagged("C2"), flagged(None)]):
        topic.send(rows)
    # Made-up profiles: the country changes between the two micro-batches.
    calls = []

    def profiles():
        calls.append(1)
        doc = {"profile_id": f"p{len(calls)}", "customerId": " c1", "country": ["FR", "ES"][len(calls) - 1], "segment": " Retail"}
        return spark.createDataFrame([tuple(doc.get(f) for f in PROFILE_SCHEMA.fieldNames())] * 2, PROFILE_SCHEMA)

    for _ in range(2):  # the second run finds nothing new
        stream = read_topic_stream(spark, topic.topic, max_files_per_trigger=1)
        _run(start_alert_board(stream, profiles, f"{root}/board", f"{root}/ck", AVAILABLE_NOW))
    rows = read_batches(spark, f"{root}/board", ALERT_BOARD).orderBy("offset").collect()
    assert [(r.offset, r.nameOrig, r.country, r.segment) for r in rows] == [
        (0, "C1", "FR", "retail"), (1, "C1", "FR", "retail"), (3, "C1", "ES", "retail"), (4, "C2", None, None), (5, None, None, None)
    ]
