"""Published tables as other processes find them."""

import json
import os
import subprocess
import sys

import pytest

from ledgerlens.operators.reports import EmptyLedgerError
from ledgerlens.plans import warehouse
from ledgerlens.sources.tables import table_path
from tests.compare import assert_same_rows, duck_rows

READER = """
import json, sys
from ledgerlens.plans.warehouse import table_sizes
from ledgerlens.session import build_session
spark = build_session(master="local[2]")
print(json.dumps([list(r) for r in table_sizes(spark, sys.argv[1], "bank").collect()]))
print(json.dumps([list(r) for r in spark.table("bank.compliance_summary").collect()]))
"""


def test_tables_match_reference_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(warehouse.report_warehouse(spark, d).collect(), duck_rows(warehouse.REPORT_WAREHOUSE_SQL, d))


def test_new_process_reads_the_newest_run_by_name(spark, small_dir, odd_dir, tmp_path):
    for d in (odd_dir, small_dir, small_dir):
        warehouse.run_warehouse_job(spark, table_path(d, "txn_ledger"), str(tmp_path / "bank"))
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    out = subprocess.run([sys.executable, "-c", READER, str(tmp_path / "bank")], env=env, cwd=tmp_path, capture_output=True, text=True, check=True).stdout
    sizes, summary = map(json.loads, out.strip().splitlines()[-2:])
    assert_same_rows(sizes, duck_rows(warehouse.REPORT_WAREHOUSE_SQL, small_dir))
    assert_same_rows(summary, duck_rows(warehouse.reports.COMPLIANCE_SUMMARY_SQL, small_dir))


def test_ledger_without_steps_publishes_nothing(spark, small_dir, tmp_path):
    spark.read.parquet(table_path(small_dir, "txn_ledger")).filter("step is null").write.parquet(str(tmp_path / "empty"))
    with pytest.raises(EmptyLedgerError):
        warehouse.run_warehouse_job(spark, str(tmp_path / "empty"), str(tmp_path / "bank"))
    assert warehouse.open_warehouse(spark, str(tmp_path / "bank"), "nothing_published") == []
