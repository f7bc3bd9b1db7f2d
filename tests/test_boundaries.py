"""Small hand-checked ledgers on both sides of every threshold."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clv_tier, risk_tier
from ledgerlens.operators import churn, fraud, scoring
from ledgerlens.schema import LEDGER_SCHEMA


def _ledger(spark, rows):
    names = LEDGER_SCHEMA.fieldNames()
    defaults = {"oldbalanceOrg": 0.0, "newbalanceOrig": 0.0, "oldbalanceDest": 0.0, "newbalanceDest": 0.0,
                "isFraud": 0, "isFlaggedFraud": 0}
    return spark.createDataFrame([tuple({**defaults, **r}.get(n) for n in names) for r in rows], LEDGER_SCHEMA)


# A made-up ledger whose latest step is 200 (trailing window 33..200).
SMALL = [
    dict(step=200, type="TRANSFER", amount=300000.0, nameOrig="C1", newbalanceOrig=0.0, nameDest="C9", newbalanceDest=0.0, isFraud=1),
    dict(step=199, type="CASH_OUT", amount=200000.0, nameOrig="C1", newbalanceOrig=500.0, nameDest="C8", newbalanceDest=0.0),
    dict(step=198, type="PAYMENT", amount=10.0, nameOrig="C1", newbalanceOrig=900.0, nameDest="M1"),
    dict(step=197, type="DEBIT", amount=10.0, nameOrig="C1", newbalanceOrig=900.0, nameDest="C7", newbalanceDest=50.0),
    dict(step=196, type="CASH_IN", amount=80.0, nameOrig="C1", newbalanceOrig=980.0, nameDest="C6", newbalanceDest=50.0),
    dict(step=152, type="CASH_OUT", amount=450000.0, nameOrig="C2", newbalanceOrig=0.0, nameDest="C9", newbalanceDest=0.0),
    dict(step=151, type="PAYMENT", amount=10.0, nameOrig="C3", newbalanceOrig=1000.0, nameDest="M1"),
    dict(step=33, type="TRANSFER", amount=250000.0, nameOrig="C4", newbalanceOrig=1000.0, nameDest="C9", newbalanceDest=5.0, isFraud=1),
    dict(step=32, type="PAYMENT", amount=20.0, nameOrig="C5", newbalanceOrig=1000.0, nameDest="M1"),
]


def test_risk_scores_and_tiers(spark):
    got = {r.customerId: (round(r.risk_score, 6), r.risk_tier) for r in scoring.risk_scores(_ledger(spark, SMALL)).collect()}
    assert got == {"C1": (0.8, "High"), "C2": (0.35, "Medium"), "C3": (0.1, "Low"), "C4": (0.308333, "Medium")}


def test_clv_scores_and_tiers(spark):
    got = {r.customerId: (round(r.clv_score, 6), r.clv_tier) for r in scoring.clv_scores(_ledger(spark, SMALL)).collect()}
    assert got == {
        "C1": (1.0, "High Value"),
        "C2": (0.374028, "At Risk"),
        "C3": (0.100006, "At Risk"),
        "C4": (0.24997, "At Risk"),
        "C5": (0.100012, "At Risk"),
    }


def test_fraud_rule_boundary(spark):
    flagged = sorted(r.step for r in fraud.fraud_flags(_ledger(spark, SMALL)).collect())
    assert flagged == [152, 200]


def test_tier_edges(spark):
    df = spark.createDataFrame([(0.25,), (0.60,), (0.40,), (0.70,), (None,)], "s double")
    got = df.select(risk_tier(F.col("s")).alias("r"), clv_tier(F.col("s")).alias("c")).collect()
    assert [r.r for r in got[:2]] == ["Medium", "Medium"]
    assert [r.c for r in got[2:4]] == ["Growth Potential", "Growth Potential"]
    assert got[4].c == "At Risk"


def test_churn_signal_boundaries(spark):
    rows = [
        dict(step=13, type="PAYMENT", amount=19.99, nameOrig="C1", newbalanceOrig=1000.0),
        dict(step=13, type="PAYMENT", amount=20.0, nameOrig="C2", newbalanceOrig=1000.0),
        dict(step=13, type="CASH_OUT", amount=5.0, nameOrig="C3", newbalanceOrig=0.0),
        dict(step=13, type="CASH_OUT", amount=100.0, nameOrig="C4", newbalanceOrig=500.0),
        dict(step=13, type="CASH_OUT", amount=100.0, nameOrig="C4", newbalanceOrig=0.0),
        dict(step=13, type="CASH_OUT", amount=100.0, nameOrig="C5", newbalanceOrig=500.01),
        dict(step=13, type="CASH_OUT", amount=100.0, nameOrig="C5", newbalanceOrig=0.0),
        dict(step=13, type="CASH_OUT", amount=None, nameOrig="C6", newbalanceOrig=1000.0),
    ]
    windows = churn.churn_windows(_ledger(spark, rows))
    alerts = churn.churn_alerts(windows).collect()
    got = {}
    for a in alerts:
        got.setdefault(a.customerId, set()).add(a.signals)
    assert got == {
        "C1": {"LOW_FREQUENCY, LOW_AVG_AMOUNT"},
        "C3": {"LOW_FREQUENCY, LOW_AVG_AMOUNT, CASH_OUT_ONLY"},
        "C4": {"CASH_OUT_ONLY, LOW_OR_ZERO_BALANCE"},
    }
    assert all(len([a for a in alerts if a.customerId == c]) == 2 for c in got)
    signals = {r.customerId: r.signal_count for r in churn.churn_signals(windows).collect()}
    assert signals["C6"] is None and signals["C2"] == 1
    assert windows.agg(F.sum("window_txn_count")).first()[0] == 2 * len(rows)


def test_churn_windows_start_every_twelve_hours(spark):
    windows = churn.churn_windows(_ledger(spark, [dict(step=1, type="PAYMENT", amount=1.0, nameOrig="C1")]))
    starts = sorted(int(r.window_start.timestamp()) // 3600 for r in windows.collect())
    assert starts == [-12, 0]


@pytest.mark.parametrize("step,expected", [(0, 0), (23, 0), (24, 1), (-1, -1)])
def test_day_of_step(spark, step, expected):
    from ledgerlens.functions.columns import day_of_step, hour_of_day

    row = spark.createDataFrame([(step,)], "step int").select(day_of_step().alias("d"), hour_of_day().alias("h")).first()
    assert row.d == expected and 0 <= row.h < 24
