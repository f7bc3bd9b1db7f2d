"""The churn model: held-out quality, and no look past the cut."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import attrition
from ledgerlens.operators.reports import EmptyLedgerError, latest_step
from ledgerlens.plans.models import run_attrition_job
from ledgerlens.plans.reports import ledger
from tests.compare import duck_rows

OUTCOMES = """
WITH now AS (SELECT max(step) AS m FROM txn_ledger)
SELECT nameOrig, max(step) <= any_value(m) - 168 FROM txn_ledger, now
WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig
HAVING count(*) FILTER (WHERE step BETWEEN m - 335 AND m - 168) > 0
"""


def auc(rows):
    churned, kept = ([r.churn_score for r in rows if r.churned is c] for c in (True, False))
    return sum((a > b) + (a == b) / 2 for a in churned for b in kept) / (len(churned) * len(kept))


def test_held_out_week(spark, sf_dir, odd_dir, tmp_path):
    for i, d in enumerate((sf_dir, odd_dir)):
        out = f"{tmp_path}/{i}"
        rows = run_attrition_job(spark, ledger(spark, d), out).collect()
        assert {r.customerId: r.churned for r in rows} == dict(duck_rows(OUTCOMES, d)) and len(rows) == len({r.customerId for r in rows})
        assert all(0 <= r.churn_score <= 1 for r in rows)
        assert sum(r.churned for r in rows) < 50 or auc(rows) >= 0.70
        assert spark.read.parquet(f"{out}/churn_scores").count() > 0


def test_later_rows_change_no_score(spark, small_dir):
    tx = ledger(spark, small_dir)
    cut = latest_step(tx) - attrition.HORIZON
    scores = []
    for rows in (tx, tx.filter(F.col("step") <= cut)):
        model = attrition.train_attrition_model(rows, cut)
        scores.append({r.customerId: round(r.churn_score, 9) for r in attrition.attrition_scores(model, attrition.sender_features(rows, cut)).collect()})
    assert scores[0] == scores[1] and scores[0]


def test_ledger_without_steps(spark, small_dir, tmp_path):
    with pytest.raises(EmptyLedgerError):
        run_attrition_job(spark, ledger(spark, small_dir).filter("step is null"), str(tmp_path))
