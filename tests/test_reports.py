import pytest
from pyspark.sql import Row

from ledgerlens.operators import reports
from ledgerlens.plans import reports as jobs
from ledgerlens.schema import LEDGER_SCHEMA
from tests.compare import assert_same_rows, duck_rows

ORACLE = [
    ("latest_step", reports.LATEST_STEP_SQL, False),
    ("trailing_window", reports.TRAILING_WINDOW_SQL, False),
    ("customer_accounts", reports.CUSTOMER_ACCOUNTS_SQL, False),
    ("compliance_summary", reports.COMPLIANCE_SUMMARY_SQL, True),
    ("daily_summary", reports.DAILY_SUMMARY_SQL, False),
    ("summary_head", reports.SUMMARY_HEAD_SQL, True),
    ("customer_fraud_summary", reports.CUSTOMER_FRAUD_SUMMARY_SQL, False),
    ("dormancy_report", reports.DORMANCY_REPORT_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", ORACLE, ids=[o[0] for o in ORACLE])
def test_reports_match_reference_sql(spark, sf_dir, odd_dir, name, sql, ordered):
    for d in (sf_dir, odd_dir):
        got = getattr(jobs, name)(spark, d).collect()
        assert_same_rows(got, duck_rows(sql, d), ordered=ordered)


def _ledger(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(LEDGER_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[f] for f in LEDGER_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def test_latest_step_fails_clearly_on_empty_ledger(spark):
    empty = _ledger(spark, [{"step": None, "type": "PAYMENT"}])
    with pytest.raises(reports.EmptyLedgerError, match="no data"):
        reports.latest_step(empty)
    with pytest.raises(Exception, match="no data"):
        reports.latest_step_frame(empty).collect()
    with pytest.raises(reports.EmptyLedgerError):
        reports.compliance_summary(_ledger(spark, []))


def test_dormancy_boundaries(spark):
    # Made-up accounts on both sides of each dormancy threshold.
    rows = [{"step": 200, "nameOrig": "M0"}]
    for name, n, last in [("C1", 5, 128), ("C2", 5, 127), ("C3", 5, 80), ("C4", 5, 79), ("C5", 4, 79), ("M6", 5, 79)]:
        rows += [{"step": last, "nameOrig": name}] + [{"step": 1, "nameOrig": name}] * (n - 1)
    rows += [{"step": 100, "nameOrig": "c7"}] * 6 + [{"step": 100, "nameOrig": " C8"}] * 6
    got = {r.customerId: (r.inactivity_steps, r.severity) for r in reports.dormancy_report(_ledger(spark, rows)).collect()}
    assert got == {"C2": (73, "Dormant"), "C3": (120, "Dormant"), "C4": (121, "Severely Dormant")}


def test_compliance_window_bounds(spark):
    # Made-up rows at the first step inside and the last step outside the window.
    rows = [
        {"step": 200, "type": "TRANSFER", "amount": 300000.0, "isFraud": 1},
        {"step": 33, "type": "TRANSFER", "amount": 250000.0, "isFraud": 1},
        {"step": 32, "type": "PAYMENT", "amount": 20.0, "isFraud": 0},
        {"step": 152, "type": "CASH_OUT", "amount": 450000.0, "isFraud": 0},
    ]
    got = reports.compliance_summary(_ledger(spark, rows)).collect()
    assert [tuple(r) for r in got] == [
        ("CASH_OUT", 1, 450000.0, 0, 0.0, 33, 200),
        ("TRANSFER", 2, 550000.0, 2, 100.0, 33, 200),
    ]
    assert got == [Row(**r.asDict()) for r in got]


def test_dormancy_mode_writes_parquet_and_one_csv(spark, small_dir):
    import glob
    import os

    from ledgerlens.plans.outputs import output_root

    out = output_root(spark).removeprefix("file:")
    rows = jobs.run_reports(spark, "dormancy", jobs.ledger_table(spark, small_dir), out).collect()
    parts = glob.glob(os.path.join(out, "dormancy_report_csv", "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as f:
        lines = f.read().splitlines()
    assert lines[0].split(",") == [
        "customerId", "last_active_step", "transaction_count", "inactivity_steps", "severity", "max_dataset_step"
    ]
    assert len(lines) - 1 == len(rows)


def test_unknown_report_mode_is_rejected(spark, small_dir):
    from ledgerlens.plans.reports import run_reports

    with pytest.raises(ValueError, match="unknown report mode"):
        run_reports(spark, "weekly", jobs.ledger_table(spark, small_dir), "/nonexistent")


def test_command_line_report_mode(spark, small_dir, tmp_path, capsys):
    from ledgerlens.plans.cli import main

    view = jobs.ledger_table(spark, small_dir)
    main(["reports", "--mode", "compliance", "--table", view, "--output", str(tmp_path)])
    assert "window_start_step" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "compliance_summary")).count() > 0


def test_results_stay_readable_after_later_runs(spark, small_dir, odd_dir):
    from ledgerlens.plans import scoring

    first = jobs.daily_summary(spark, small_dir)
    n = first.count()
    other = jobs.daily_summary(spark, odd_dir)
    scoring.risk_scores(spark, small_dir)
    assert first.count() == n and other.count() > 0 and sorted(first.collect(), key=str) != sorted(other.collect(), key=str)
