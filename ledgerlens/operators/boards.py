"""Cross-report boards: risk tier against dormancy severity, risk tier
against lifetime-value tier, and dormant accounts worth winning back.

Every input is a per-account table, so the matches are shuffle joins on
``customerId``; a null id matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.reports import DORMANCY_REPORT_SQL, ranked_top
from ledgerlens.operators.scoring import CLV_SCORES_SQL, RISK_SCORES_SQL


def risk_board_from_scores(scores: DataFrame) -> DataFrame:
    """``risk_board`` over the one-pass per-sender table: each sender row
    already carries both its risk tier and its dormancy severity."""
    return (
        scores.filter(F.col("risk_tier").isNotNull() | F.col("severity").isNotNull())
        .groupBy("risk_tier", "severity")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def risk_clv_matrix_from_scores(scores: DataFrame) -> DataFrame:
    """``risk_clv_matrix`` over the one-pass per-sender table; the null
    sender matches no risk row, as in a join on the id."""
    risk = F.when(F.col("customerId").isNotNull(), F.col("risk_tier"))
    return scores.groupBy(risk.alias("risk_tier"), "clv_tier").agg(
        F.count(F.lit(1)).alias("accounts"), F.avg("clv_score").alias("avg_clv_score")
    )


def dormant_top_value_from_scores(scores: DataFrame, k: int = 20) -> DataFrame:
    """``dormant_top_value`` over the one-pass per-sender table."""
    order = [F.col("clv_score").desc_nulls_last(), F.col("customerId").asc()]
    top = scores.filter(F.col("severity").isNotNull()).orderBy(*order).limit(k)
    return ranked_top(top, order).select("rank", "customerId", "severity", "inactivity_steps", "clv_score", "clv_tier")


def churn_value_at_risk(scores: DataFrame, alerts: DataFrame, now: int, steps: int = 168) -> DataFrame:
    """Lifetime-value tiers against recent churn alerts: per tier, senders,
    senders with a churn alert in a window starting within the last
    ``steps`` steps, their share of the tier and the lifetime amount they
    hold. Points retention work at valuable customers who look like leaving.
    """
    since = F.timestamp_seconds(F.lit((now - steps + 1) * 3600))
    alerted = (
        alerts.filter(F.col("customerId").isNotNull() & (F.col("window_start") >= since))
        .select("customerId")
        .distinct()
        .withColumn("alerted", F.lit(True))
    )
    flagged = F.coalesce(F.col("alerted"), F.lit(False))
    return (
        scores.filter(F.col("customerId").isNotNull())
        .join(alerted, "customerId", "left")
        .groupBy("clv_tier")
        .agg(
            F.count(F.lit(1)).alias("senders"),
            F.count_if(flagged).alias("alerted_senders"),
            F.sum(F.when(flagged, F.col("total_amount"))).alias("alerted_amount"),
        )
        .withColumn("alerted_share", F.col("alerted_senders") / F.col("senders"))
        .select("clv_tier", "senders", "alerted_senders", "alerted_share", "alerted_amount")
    )


def risk_board(risk: DataFrame, dormancy: DataFrame) -> DataFrame:
    """Accounts per (risk tier, dormancy severity); an account in only one
    report has null for the other side."""
    r = risk.select(F.col("customerId").alias("rid"), "risk_tier")
    d = dormancy.select(F.col("customerId").alias("did"), "severity")
    return (
        r.join(d, F.col("rid") == F.col("did"), "full_outer")
        .groupBy("risk_tier", "severity")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def risk_clv_matrix(clv: DataFrame, risk: DataFrame) -> DataFrame:
    """Every lifetime-value row by (risk tier, value tier)."""
    r = risk.select(F.col("customerId").alias("rid"), "risk_tier")
    return (
        clv.join(r, F.col("customerId") == F.col("rid"), "left")
        .groupBy("risk_tier", "clv_tier")
        .agg(F.count(F.lit(1)).alias("accounts"), F.avg("clv_score").alias("avg_clv_score"))
    )


def dormant_top_value(dormancy: DataFrame, clv: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` dormant accounts with the highest lifetime value (null
    scores last, ties by id)."""
    c = clv.select(F.col("customerId").alias("cid"), "clv_score", "clv_tier")
    joined = dormancy.join(c, F.col("customerId") == F.col("cid"), "left")
    order = [F.col("clv_score").desc_nulls_last(), F.col("customerId").asc()]
    return ranked_top(joined.orderBy(*order).limit(k), order).select(
        "rank", "customerId", "severity", "inactivity_steps", "clv_score", "clv_tier"
    )


RISK_BOARD_SQL = (
    "WITH r AS (" + RISK_SCORES_SQL + "), d AS (" + DORMANCY_REPORT_SQL + ") "
    "SELECT risk_tier, severity, count(*) AS accounts "
    "FROM r FULL OUTER JOIN d ON r.customerId = d.customerId GROUP BY risk_tier, severity"
)

RISK_CLV_MATRIX_SQL = (
    "WITH r AS (" + RISK_SCORES_SQL + "), c AS (" + CLV_SCORES_SQL + ") "
    "SELECT risk_tier, clv_tier, count(*) AS accounts, avg(clv_score) AS avg_clv_score "
    "FROM c LEFT JOIN r ON c.customerId = r.customerId GROUP BY risk_tier, clv_tier"
)

DORMANT_TOP_VALUE_SQL = (
    "WITH d AS (" + DORMANCY_REPORT_SQL + "), c AS (" + CLV_SCORES_SQL + ") "
    "SELECT CAST(row_number() OVER (ORDER BY clv_score DESC NULLS LAST, d.customerId) AS INTEGER) AS rank, "
    "d.customerId, severity, inactivity_steps, clv_score, clv_tier "
    "FROM d LEFT JOIN c ON d.customerId = c.customerId ORDER BY rank LIMIT 20"
)


def _churn_value_sql() -> str:
    from ledgerlens.operators.churn import CHURN_ALERTS_SQL

    return (
        "WITH c AS (" + CLV_SCORES_SQL + "), "
        "t AS (SELECT nameOrig AS customerId, sum(amount) AS total_amount FROM txn_ledger GROUP BY nameOrig), "
        "now AS (SELECT max(step) AS m FROM txn_ledger), "
        "a AS (SELECT DISTINCT customerId FROM (" + CHURN_ALERTS_SQL + "), now "
        "      WHERE customerId IS NOT NULL AND window_start >= to_timestamp(CAST((now.m - 167) AS BIGINT) * 3600)) "
        "SELECT c.clv_tier, count(*) AS senders, count(a.customerId) AS alerted_senders, "
        "CAST(count(a.customerId) AS DOUBLE) / count(*) AS alerted_share, "
        "sum(t.total_amount) FILTER (WHERE a.customerId IS NOT NULL) AS alerted_amount "
        "FROM c JOIN t ON c.customerId = t.customerId LEFT JOIN a ON c.customerId = a.customerId "
        "WHERE c.customerId IS NOT NULL GROUP BY c.clv_tier"
    )


CHURN_VALUE_AT_RISK_SQL = _churn_value_sql()
