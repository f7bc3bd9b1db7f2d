"""Physical-plan properties: filters reach the scan, step filters prune
landed folders, no Python functions run in the data path, and windows over
the whole table only appear after a top-k cut."""

import tempfile

import pytest

from ledgerlens.operators import churn, fraud, insights, reports, scoring
from ledgerlens.sources.landing import land_history
from ledgerlens.sources.tables import read_history, read_ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tx(spark, small_dir):
    return read_ledger(spark, f"{small_dir}/txn_ledger.parquet")


def test_trailing_window_filter_is_pushed_to_the_scan(tx):
    plan = _plan(reports.compliance_summary(tx))
    assert "PushedFilters: [IsNotNull(step), GreaterThanOrEqual(step," in plan
    assert "ReadSchema: struct<step:int,type:string,amount:double,isFraud:int>" in plan


def test_step_filter_prunes_landed_folders(spark, tx):
    path = tempfile.mkdtemp(prefix="landed-") + "/history"
    land_history(tx, path)
    history = read_history(spark, path)
    plan = _plan(reports.trailing_window(history, steps=24))
    assert "PartitionFilters: [isnotnull(step" in plan
    kept = reports.trailing_window(history, steps=24).select("step").distinct().count()
    assert 0 < kept <= 24


def test_customer_prefix_is_pushed_to_the_scan(tx):
    assert "StringStartsWith(nameOrig,C)" in _plan(reports.dormancy_report(tx))


@pytest.mark.parametrize(
    "build",
    [
        lambda tx: scoring.risk_scores(tx),
        lambda tx: scoring.clv_scores(tx),
        lambda tx: churn.churn_alerts(churn.churn_windows(tx)),
        lambda tx: fraud.mule_candidates(tx),
        lambda tx: insights.activity_gaps(tx),
        lambda tx: insights.top_senders_by_type(tx),
    ],
    ids=["risk", "clv", "churn", "mules", "gaps", "top_senders"],
)
def test_no_python_and_no_whole_table_window(tx, build):
    plan = _plan(build(tx))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_top_senders_limit_runs_before_the_shuffle(tx):
    plan = _plan(insights.top_senders_by_type(tx))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_messages_and_csv_lines_are_parsed_once(spark, small_dir):
    from ledgerlens.sources import csv_lines, envelope

    messages = spark.read.parquet(f"{small_dir}/txn_messages.parquet")
    for df in (envelope.decode_envelope(messages), envelope.decode_rejects(messages)):
        assert _plan(df).count("from_json(") == 1
    lines = spark.read.parquet(f"{small_dir}/txn_csv_lines.parquet")
    plan = _plan(csv_lines.csv_rejects(lines)).split("\n")
    # Data lines are split once, in the projection that names the fields;
    # the join and the typed projection only refer to the result.
    splits = [line.count("regexp_extract_all(") for line in plan if " AS fields#" in line]
    assert splits == [1]
    assert all("regexp_extract_all(" not in line for line in plan if "BroadcastHashJoin" in line)
