"""Envelopes, CSV export lines, profiles and customer views."""

import csv
import math
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import customers
from ledgerlens.plans import io as jobs
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, MESSAGE_SCHEMA
from ledgerlens.sources import csv_lines, envelope, profiles, topics
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("csv_ingest", csv_lines.CSV_INGEST_SQL),
    ("csv_rejects", csv_lines.CSV_REJECTS_SQL),
    ("envelope_decode", envelope.ENVELOPE_DECODE_SQL),
    ("decode_rejects", envelope.DECODE_REJECTS_SQL),
    ("message_duplicates", envelope.MESSAGE_DUPLICATES_SQL),
    ("profile_latest", profiles.PROFILE_LATEST_SQL),
    ("profile_rejects", profiles.PROFILE_REJECTS_SQL),
    ("customer_360", customers.CUSTOMER_360_SQL),
    ("segment_risk_summary", customers.SEGMENT_RISK_SUMMARY_SQL),
    ("profile_coverage", customers.PROFILE_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, odd_dir, name, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(getattr(jobs, name)(spark, d).collect(), duck_rows(sql, d))


def test_envelope_round_trip(spark, odd_dir):
    tx = spark.read.parquet(f"{odd_dir}/txn_ledger.parquet")
    encoded = envelope.encode_envelope(tx).select(F.col("value").cast("binary").alias("value"))
    assert_same_rows(envelope.decode_envelope(encoded).collect(), tx.collect())
    descriptor = envelope.encode_envelope(tx.limit(1)).select(
        F.get_json_object("value", "$.schema.name").alias("name"),
        F.get_json_object("value", "$.schema.fields[0].type").alias("t0"),
    ).first()
    assert (descriptor.name, descriptor.t0) == ("Transaction", "int32")


def _messages(spark, values):
    rows = [(None, v if v is None else v.encode("utf-8"), "txn-raw", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_odd_messages(spark):
    # Made-up messages covering each decoding rule.
    values = [
        '{"schema":{},"payload":{"step":3,"type":" PAYMENT","amount":10,"nameOrig":"C1","channel":"web"}}',
        '{"payload":{"step":"x","amount":1.5,"nameDest":"M2"}}',
        '{"payload":{"step":12.0,"nameOrig":123,"amount":"NaN","isFraud":4294967296}}',
        '{"step":1}',
        '{"payload":"text"}',
        '{"payload":{"step":1',
        "not json",
        None,
        '{"payload":{"step":null,"isFraud":1}}',
    ]
    got = envelope.decode_envelope(_messages(spark, values)).collect()
    assert len(got) == len(values)
    assert (got[0].step, got[0].type, got[0].amount, got[0].nameOrig) == (3, " PAYMENT", 10.0, "C1")
    assert (got[1].step, got[1].amount, got[1].nameDest) == (None, 1.5, "M2")
    assert (got[2].step, got[2].nameOrig, got[2].amount, got[2].isFraud) == (None, None, None, None)
    for r in got[3:8]:
        assert all(r[c] is None for c in LEDGER_COLUMNS)
    assert (got[8].step, got[8].isFraud) == (None, 1)
    reasons = {r.offset: r.reason for r in envelope.decode_rejects(_messages(spark, values)).collect()}
    assert reasons == {
        1: "bad_field",
        2: "bad_field",
        3: "no_payload",
        4: "no_payload",
        5: "not_json",
        6: "not_json",
        7: "null_value",
    }


INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _brute_force_csv(rows):
    """Python's csv module over the same lines: (accepted rows, rejects)."""
    headers = {f: next(csv.reader([line.removesuffix("\r")])) for f, n, line in rows if n == 1}
    accepted, rejected = [], []
    for f, n, line in rows:
        text = line.removesuffix("\r")
        if n == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) != len(headers[f]):
            rejected.append((f, n, "field_count"))
            continue
        record, out = dict(zip(headers[f], fields)), []
        for field in LEDGER_SCHEMA.fields:
            v = record[field.name]
            kind = field.dataType.simpleString()
            if kind == "int":
                ok = bool(INTEGER.match(v)) and -(2**31) <= int(v) < 2**31
                out.append(int(v) if ok else None)
            elif kind == "double":
                ok = bool(DECIMAL.match(v)) and math.isfinite(float(v))
                out.append(float(v) if ok else None)
            else:
                ok = True
                out.append(v)
            if not ok:
                break
        if ok:
            accepted.append(tuple(out))
        else:
            rejected.append((f, n, "bad_number"))
    return accepted, rejected


def test_csv_matches_python_csv_module(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/txn_csv_lines.parquet")
    accepted, rejected = _brute_force_csv([tuple(r) for r in lines.collect()])
    assert_same_rows(csv_lines.csv_ingest(lines).collect(), accepted)
    assert_same_rows(csv_lines.csv_rejects(lines).collect(), rejected)


def test_csv_binds_by_header_and_quoting(spark):
    # Made-up export files with different column orders and odd lines.
    header_a = ",".join(LEDGER_COLUMNS)
    header_b = ",".join(reversed(LEDGER_COLUMNS))
    rows = [
        ("a.csv", 1, header_a + "\r"),
        ("a.csv", 2, '7,TRANSFER,"250000.50","C1,2",0,0,C9,0,0,1,0\r'),
        ("a.csv", 3, ""),
        ("a.csv", 4, "7,TRANSFER,N/A,C1,0,0,C9,0,0,1,0"),
        ("a.csv", 5, "7,TRANSFER,1.0"),
        ("a.csv", 6, ',PAYMENT,1.0,C1,0,0,M1,0,0,0,0'),
        ("b.csv", 1, header_b),
        ("b.csv", 2, '0,1,0,0,C9,0,0," C1 ",5.25,CASH_OUT,8'),
        ("b.csv", 3, '0,1,0,0,C9,0,0,"say ""hi""",1e3,,8'),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = {(r.step, r.type, r.amount, r.nameOrig) for r in csv_lines.csv_ingest(lines).collect()}
    assert got == {(7, "TRANSFER", 250000.5, "C1,2"), (8, "CASH_OUT", 5.25, " C1 "), (8, "", 1000.0, 'say "hi"')}
    rejects = {(r.file, r.line_no): r.reason for r in csv_lines.csv_rejects(lines).collect()}
    assert rejects == {("a.csv", 4): "bad_number", ("a.csv", 5): "field_count", ("a.csv", 6): "bad_number"}


def test_transaction_replay_decodes_back_to_ingested_rows(spark, small_dir):
    published = jobs.transaction_replay(spark, small_dir)
    assert published.filter(F.col("key").isNotNull()).count() == 0
    decoded = envelope.decode_envelope(published.select(F.col("value").cast("binary").alias("value")))
    assert_same_rows(decoded.collect(), jobs.csv_ingest(spark, small_dir).collect())


def test_profile_upsert_equals_latest_over_all(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/customer_profiles.parquet")
    cutoff = F.lit("2026-02-15 00:00:00").cast("timestamp")
    base = profiles.profile_latest(docs.filter(F.col("updated_at").isNull() | (F.col("updated_at") < cutoff)))
    changes = docs.filter(F.col("updated_at") >= cutoff)
    merged = profiles.upsert_profiles(base, changes)
    expected = profiles.profile_latest(docs).collect()
    assert_same_rows(merged.collect(), expected)
    assert_same_rows(profiles.upsert_profiles(merged, changes).collect(), expected)


def test_read_csv_files_binds_each_file_by_its_header(spark, tmp_path):
    # Made-up export files with different column orders.
    names = list(LEDGER_COLUMNS)
    (tmp_path / "a.csv").write_text(",".join(names) + "\r\n" + "5,PAYMENT,10.5,C1,0,0,M1,0,0,0,0\r\n\n")
    rev = list(reversed(names))
    (tmp_path / "b.csv").write_text(",".join(rev) + "\n" + "0,0,0,0,M2,0,0,C2,7.25,CASH_OUT,9\n" + "0,0,x\n")
    accepted, rejected = csv_lines.read_csv_files(spark, str(tmp_path))
    got = sorted((r.step, r.type, r.amount, r.nameOrig, r.nameDest) for r in accepted.collect())
    assert got == [(5, "PAYMENT", 10.5, "C1", "M1"), (9, "CASH_OUT", 7.25, "C2", "M2")]
    assert [(r.line, r.reason) for r in rejected.collect()] == [("0,0,x", "field_count")]


def test_published_files_lose_and_double_no_rows(spark, tmp_path):
    # Made-up export files: one repeats its header, one has none, one has two that differ.
    names, row = list(LEDGER_COLUMNS), "5,PAYMENT,10.5,C1,0,0,M1,0,0,0,0"
    header, other = ",".join(names), ",".join(reversed(names))
    (tmp_path / "in").mkdir()
    for name, lines in {"a": [header, row, header, row], "b": [row], "c": [header, row, other]}.items():
        (tmp_path / "in" / f"{name}.csv").write_text("\n".join(lines) + "\n")
    topic = topics.Topic("t", folder=str(tmp_path))
    jobs.run_publish_job(spark, str(tmp_path / "in"), topic, str(tmp_path / "rejects"))
    sent = envelope.decode_envelope(topics.read_topic(spark, topic)).collect()
    assert [(r.step, r.nameDest) for r in sent] == [(5, "M1")] * 2
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert sorted((r.file[-5:], r.line, r.reason) for r in rejects) == [("b.csv", row, "header"), ("c.csv", row, "header")]


def test_history_read_recursively_keeps_step_inside_files(spark, small_dir, tmp_path):
    from ledgerlens.sources.tables import read_history

    tx = spark.read.parquet(f"{small_dir}/txn_ledger.parquet")
    # Files with the step column inside, in nested folders whose names carry no partition.
    tx.filter("step < 300").write.parquet(str(tmp_path / "a" / "part1"))
    tx.filter("step >= 300 OR step IS NULL").write.parquet(str(tmp_path / "b" / "c" / "part2"))
    assert_same_rows(read_history(spark, str(tmp_path), recursive=True).collect(), tx.collect())


def test_only_a_whole_json_object_decodes(spark):
    # Made-up messages: one good value, then the same with something wrong around it.
    good = '{"schema": 1, "payload": {"step": 1, "type": "DEBIT"}}'
    wrong = [good + " x", good + good, f"{good},{good}", good + "] x", good.replace('"', "'")]
    values = [good.encode(), *(w.encode() for w in wrong), good.replace("DEBIT", "\xff").encode("latin-1")]
    messages = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    steps = {r.i: r.step for r in envelope.decode_envelope(messages, keep=("i",)).collect()}
    assert steps == {i: 1 if i == 0 else None for i in range(len(values))}
    value = F.col("value")
    reasons = messages.select("i", envelope.decode_reason(value, envelope.parsed_payload(value)).alias("r")).collect()
    assert {r.i: r.r for r in reasons} == {i: None if i == 0 else "not_json" for i in range(len(values))}


def test_long_quoted_csv_fields(spark):
    # Made-up lines with very long quoted fields and text after a closing quote.
    lines = ['"' + "k" * 100_000 + '",z', '"' + 'k""' * 50_000 + '",z', '"q"rest,2']
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    for r in rows.select("line", csv_lines.split_csv_line(F.col("line")).alias("fields")).collect():
        assert r.fields == next(csv.reader([r.line]))


def test_payload_drift_tells_types_apart(spark):
    import datetime as dt

    from ledgerlens.sources.envelope import payload_drift

    # Made-up messages: the same field comes with several types, and some have no payload object.
    values = ['{"payload":{"step":1,"type":"PAYMENT","x":[1],"amount":null}}', '{"payload":{"step":"1","x":{},"type":true}}', '{"payload":{"step":1.5e3,"Step":2}}',
              '{"payload":[1]}', '{"payload":{"step":1}} trailing', "[]", "", None, '{"payload":{}}']
    rows = [(None if v is None else v.encode(), dt.datetime(2026, 3, 2, i)) for i, v in enumerate(values)]
    got = {(r.field, r.json_type): (r.expected, r.messages, r.first_seen.hour, r.last_seen.hour) for r in payload_drift(spark.createDataFrame(rows, "value binary, timestamp timestamp")).collect()}
    assert got == {
        ("step", "number"): (True, 2, 0, 2), ("step", "string"): (False, 1, 1, 1), ("Step", "number"): (False, 1, 2, 2), ("type", "string"): (True, 1, 0, 0),
        ("type", "boolean"): (False, 1, 1, 1), ("x", "array"): (False, 1, 0, 0), ("x", "object"): (False, 1, 1, 1), ("amount", "null"): (True, 1, 0, 0),
    }
