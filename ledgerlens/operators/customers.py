"""Customer-level views that combine profiles with the ledger's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.reports import customer_accounts


def customer_360(
    profiles: DataFrame,
    risk: DataFrame,
    clv: DataFrame,
    fraud: DataFrame,
    dormancy: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """One row per latest profile with its scores, tiers, fraud totals,
    dormancy severity and number of distinct alerted churn windows.

    Every input is keyed by ``customerId``; the left joins all shuffle on
    that key, so the growing left side keeps one hash partitioning.
    """
    windows = (
        alerts.filter(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(F.count_distinct("window_start").alias("alert_windows"))
    )
    joined = (
        profiles.select("customerId", "full_name", "segment", "country")
        .join(risk.select("customerId", "risk_score", "risk_tier"), "customerId", "left")
        .join(clv.select("customerId", "clv_score", "clv_tier"), "customerId", "left")
        .join(fraud.select("customerId", "transaction_count", "fraud_count"), "customerId", "left")
        .join(dormancy.select("customerId", "severity"), "customerId", "left")
        .join(windows, "customerId", "left")
    )
    return joined.select(
        "customerId",
        "full_name",
        "segment",
        "country",
        "risk_score",
        "risk_tier",
        "clv_score",
        "clv_tier",
        F.coalesce("transaction_count", F.lit(0).cast("bigint")).alias("transaction_count"),
        F.coalesce("fraud_count", F.lit(0).cast("bigint")).alias("fraud_count"),
        "severity",
        F.coalesce("alert_windows", F.lit(0).cast("bigint")).alias("alert_windows"),
    )


def customer_360_from_scores(profiles: DataFrame, scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """``customer_360`` from the one-pass per-sender table: one join for
    all four reports plus one for the churn alert windows."""
    windows = (
        alerts.filter(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(F.count_distinct("window_start").alias("alert_windows"))
    )
    per_sender = scores.filter(F.col("customerId").isNotNull()).select(
        "customerId", "risk_score", "risk_tier", "clv_score", "clv_tier", "transaction_count", "fraud_count", "severity"
    )
    joined = (
        profiles.select("customerId", "full_name", "segment", "country")
        .join(per_sender, "customerId", "left")
        .join(windows, "customerId", "left")
    )
    return joined.select(
        "customerId",
        "full_name",
        "segment",
        "country",
        "risk_score",
        "risk_tier",
        "clv_score",
        "clv_tier",
        F.coalesce("transaction_count", F.lit(0).cast("bigint")).alias("transaction_count"),
        F.coalesce("fraud_count", F.lit(0).cast("bigint")).alias("fraud_count"),
        "severity",
        F.coalesce("alert_windows", F.lit(0).cast("bigint")).alias("alert_windows"),
    )


def segment_risk_summary(c360: DataFrame) -> DataFrame:
    return c360.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("risk_score").alias("scored_customers"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.avg("clv_score").alias("avg_clv_score"),
        F.count("severity").alias("dormant_customers"),
        F.count_if(F.col("fraud_count") > 0).alias("fraud_customers"),
    )


def profile_coverage(profile_ids: DataFrame, tx: DataFrame) -> DataFrame:
    """Ids in exactly one of: normalised profile ids, customer senders.

    ``profile_ids`` has one column, ``customerId``, already normalised.
    Sent and received row counts come from partial-aggregated ``groupBy``s.
    """
    sent = (
        customer_accounts(tx)
        .groupBy(F.col("nameOrig").alias("customerId"))
        .agg(F.count(F.lit(1)).alias("sent_rows"))
    )
    received = (
        tx.filter(F.col("nameDest").isNotNull())
        .groupBy(F.col("nameDest").alias("customerId"))
        .agg(F.count(F.lit(1)).alias("received_rows"))
    )
    ids = profile_ids.filter(F.col("customerId").isNotNull() & (F.col("customerId") != "")).distinct()
    ids = ids.withColumn("_profiled", F.lit(True))
    one_side = (
        ids.join(sent, "customerId", "full_outer")
        .filter(F.col("_profiled").isNull() | F.col("sent_rows").isNull())
        .select(
            "customerId",
            F.when(F.col("_profiled").isNotNull(), F.lit("profile_only")).otherwise(F.lit("ledger_only")).alias("side"),
            F.coalesce("sent_rows", F.lit(0).cast("bigint")).alias("sent_rows"),
        )
    )
    return one_side.join(received, "customerId", "left").select(
        "customerId", "side", "sent_rows", F.coalesce("received_rows", F.lit(0).cast("bigint")).alias("received_rows")
    )


def _customer_sql() -> dict[str, str]:
    from ledgerlens.operators.churn import CHURN_ALERTS_SQL
    from ledgerlens.operators.reports import CUSTOMER_FRAUD_SUMMARY_SQL, DORMANCY_REPORT_SQL
    from ledgerlens.operators.scoring import CLV_SCORES_SQL, RISK_SCORES_SQL
    from ledgerlens.sources.profiles import PROFILE_LATEST_SQL

    c360 = f"""
WITH p AS ({PROFILE_LATEST_SQL}), r AS ({RISK_SCORES_SQL}), c AS ({CLV_SCORES_SQL}),
f AS ({CUSTOMER_FRAUD_SUMMARY_SQL}), d AS ({DORMANCY_REPORT_SQL}),
a AS (SELECT customerId, count(DISTINCT window_start) AS alert_windows FROM ({CHURN_ALERTS_SQL})
      WHERE customerId IS NOT NULL GROUP BY customerId)
SELECT p.customerId, p.full_name, p.segment, p.country, r.risk_score, r.risk_tier, c.clv_score, c.clv_tier,
       coalesce(f.transaction_count, 0) AS transaction_count, coalesce(f.fraud_count, 0) AS fraud_count,
       d.severity, coalesce(a.alert_windows, 0) AS alert_windows
FROM p LEFT JOIN r ON p.customerId = r.customerId LEFT JOIN c ON p.customerId = c.customerId
LEFT JOIN f ON p.customerId = f.customerId LEFT JOIN d ON p.customerId = d.customerId
LEFT JOIN a ON p.customerId = a.customerId
"""
    segments = f"""
SELECT segment, count(*) AS customers, count(risk_score) AS scored_customers, avg(risk_score) AS avg_risk_score,
       avg(clv_score) AS avg_clv_score, count(severity) AS dormant_customers,
       count(*) FILTER (WHERE fraud_count > 0) AS fraud_customers
FROM ({c360}) GROUP BY segment
"""
    coverage = """
WITH p AS (SELECT DISTINCT upper(regexp_replace(customerId, '^\\s+|\\s+$', '', 'g')) AS customerId
           FROM customer_profiles),
p2 AS (SELECT customerId FROM p WHERE customerId IS NOT NULL AND customerId <> ''),
s AS (SELECT nameOrig AS customerId, count(*) AS sent_rows FROM txn_ledger WHERE starts_with(nameOrig, 'C')
      GROUP BY nameOrig),
rcv AS (SELECT nameDest AS customerId, count(*) AS received_rows FROM txn_ledger WHERE nameDest IS NOT NULL
        GROUP BY nameDest),
o AS (SELECT coalesce(p2.customerId, s.customerId) AS customerId,
             CASE WHEN p2.customerId IS NOT NULL THEN 'profile_only' ELSE 'ledger_only' END AS side,
             coalesce(s.sent_rows, 0) AS sent_rows
      FROM p2 FULL OUTER JOIN s ON p2.customerId = s.customerId
      WHERE p2.customerId IS NULL OR s.customerId IS NULL)
SELECT o.customerId, side, sent_rows, coalesce(rcv.received_rows, 0) AS received_rows
FROM o LEFT JOIN rcv ON o.customerId = rcv.customerId
"""
    return {"customer_360": c360, "segment_risk_summary": segments, "profile_coverage": coverage}


_SQL = _customer_sql()
CUSTOMER_360_SQL = _SQL["customer_360"]
SEGMENT_RISK_SUMMARY_SQL = _SQL["segment_risk_summary"]
PROFILE_COVERAGE_SQL = _SQL["profile_coverage"]
