"""Every ledger job against its reference SQL, on sf0.01 and on the odd
folder (nulls, repeated rows and repeated keys)."""

import pytest

from ledgerlens.operators import boards, bursts, churn, fraud, insights, quality, scoring
from ledgerlens.plans import analytics, scoring as scoring_jobs
from ledgerlens.plans import churn as churn_jobs
from ledgerlens.plans import io as io_jobs
from ledgerlens.sources import envelope
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (scoring_jobs, scoring, "risk_factors"),
    (scoring_jobs, scoring, "clv_metrics"),
    (scoring_jobs, scoring, "factor_maxima"),
    (scoring_jobs, scoring, "risk_scores"),
    (scoring_jobs, scoring, "clv_scores"),
    (scoring_jobs, scoring, "top_risk"),
    (scoring_jobs, scoring, "top_clv"),
    (churn_jobs, churn, "churn_windows"),
    (churn_jobs, churn, "churn_signals"),
    (churn_jobs, churn, "churn_alerts"),
    (churn_jobs, churn, "churn_alert_summary"),
    (churn_jobs, churn, "churn_customer_alerts"),
    (churn_jobs, churn, "churn_alert_outcomes"),
    (scoring_jobs, scoring, "risk_history"),
    (io_jobs, envelope, "payload_drift"),
    (analytics, fraud, "fraud_flags"),
    (analytics, fraud, "fraud_board"),
    (analytics, fraud, "fraud_rule_confusion"),
    (analytics, fraud, "mule_candidates"),
    (analytics, fraud, "receiver_fan_in"),
    (analytics, insights, "calendar_day_summary"),
    (analytics, insights, "hourly_profile"),
    (analytics, insights, "type_day_rollup"),
    (analytics, insights, "customer_type_mix"),
    (analytics, insights, "fraud_amount_bands"),
    (analytics, insights, "new_senders_per_day"),
    (analytics, insights, "activity_gaps"),
    (analytics, insights, "amount_outliers"),
    (analytics, insights, "top_destinations"),
    (analytics, insights, "top_senders_by_type"),
    (analytics, insights, "sender_velocity"),
    (analytics, quality, "ledger_rejects"),
    (analytics, quality, "ledger_quality_report"),
    (analytics, quality, "duplicate_rows"),
    (analytics, quality, "balance_errors"),
    (analytics, boards, "risk_board"),
    (analytics, boards, "risk_clv_matrix"),
    (analytics, boards, "dormant_top_value"),
    (analytics, boards, "churn_value_at_risk"),
    (analytics, bursts, "structuring_senders"),
    (analytics, bursts, "stream_metrics_rollup"),
]


@pytest.mark.parametrize("jobs,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, odd_dir, jobs, sql_module, name):
    sql = getattr(sql_module, name.upper() + "_SQL")
    for d in (sf_dir, odd_dir):
        got = getattr(jobs, name)(spark, d).collect()
        assert_same_rows(got, duck_rows(sql, d))


def test_one_pass_sender_scores_agree_with_each_report(spark, sf_dir, odd_dir):
    from ledgerlens.operators import reports
    from ledgerlens.plans.reports import ledger

    for d in (sf_dir, odd_dir):
        tx = ledger(spark, d)
        fused = scoring.sender_scores(tx)
        risk = fused.filter("risk_tier IS NOT NULL").select("customerId", "risk_score", "risk_tier")
        assert_same_rows(risk.collect(), scoring.risk_scores(tx).collect())
        clv = fused.select("customerId", "clv_score", "clv_tier")
        assert_same_rows(clv.collect(), scoring.clv_scores(tx).select("customerId", "clv_score", "clv_tier").collect())
        dormant = fused.filter("severity IS NOT NULL").select(
            "customerId", "last_active_step", "transaction_count", "inactivity_steps", "severity"
        )
        assert_same_rows(dormant.collect(), reports.dormancy_report(tx).drop("max_dataset_step").collect())
        fraud_rows = fused.select("customerId", "transaction_count", "total_amount", "fraud_count")
        assert_same_rows(fraud_rows.collect(), reports.customer_fraud_summary(tx).drop("fraud_rate").collect())
