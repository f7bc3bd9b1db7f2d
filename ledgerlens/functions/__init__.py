"""Column expressions: pure ``Column -> Column`` helpers built from Spark
built-ins, so they stay inside whole-stage code generation."""

from ledgerlens.functions.columns import (
    clv_tier,
    day_of_step,
    dormancy_severity,
    event_time,
    fraud_flag,
    hour_of_day,
    max_normalize,
    percent,
    recency_score,
    risk_tier,
)
