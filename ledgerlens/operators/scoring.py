"""Risk and customer-lifetime-value scoring.

Both scores normalise per-sender factors by their dataset-wide maxima. The
maxima come from one aggregate over the per-sender table, whose single row is
fetched and inlined as literals, so the scoring projection stays a narrow
per-row expression with no join. The per-sender table is checkpointed because
it feeds both the maxima and the scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clv_tier, dormancy_severity, max_normalize, recency_score, risk_tier
from ledgerlens.operators.reports import in_trailing_window, latest_step, ranked_top
from ledgerlens.session import checkpointed
from ledgerlens.rules import CLV, DORMANCY, RISK, ClvRule, DormancyRule, RiskRule

RISK_FACTORS = (
    "transaction_frequency",
    "average_transfer_amount",
    "cash_out_proportion",
    "unique_destination_count",
)
CLV_FACTORS = ("total_transaction_amount", "transaction_count")


def _risk_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transaction_frequency"),
        F.avg(F.when(F.col("type") == "TRANSFER", F.col("amount"))).alias("average_transfer_amount"),
        (F.count_if(F.col("type") == "CASH_OUT") / F.count(F.lit(1))).alias("cash_out_proportion"),
        F.count_distinct("nameDest").alias("unique_destination_count"),
    ]


def risk_factors(tx: DataFrame, rule: RiskRule = RISK, now: int | None = None) -> DataFrame:
    """Four raw factors per sender active in the trailing window."""
    now = latest_step(tx) if now is None else now
    return (
        tx.filter(in_trailing_window(now, rule.window_steps))
        .groupBy("nameOrig")
        .agg(*_risk_aggregates())
        .withColumnRenamed("nameOrig", "customerId")
    )


def clv_metrics(tx: DataFrame) -> DataFrame:
    """Lifetime totals per sender over all history. Distinct types are counted
    as stored, so case or spacing variants count separately."""
    return (
        tx.groupBy("nameOrig")
        .agg(
            F.sum("amount").alias("total_transaction_amount"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("type").alias("distinct_transaction_types"),
            F.max("step").alias("last_active_step"),
        )
        .withColumnRenamed("nameOrig", "customerId")
    )


def column_maxima(df: DataFrame, columns: tuple[str, ...]) -> dict[str, float | int]:
    """Maximum of each column in one aggregate; a null maximum counts as 0."""
    row = df.agg(*[F.max(c).alias(c) for c in columns]).first()
    return {c: (0 if row is None or row[c] is None else row[c]) for c in columns}


def factor_maxima(risk: DataFrame, clv: DataFrame) -> DataFrame:
    """One row of the maxima that normalise the risk and lifetime factors.

    Both inputs are reduced to a single row by a global aggregate; the two
    one-row results are put side by side with a union and a second global
    aggregate, so no join is needed.
    """
    risk_max = risk.agg(
        *[F.max(c).alias(f"max_{c}") for c in RISK_FACTORS],
        *[F.lit(None).cast(t).alias(f"max_{c}") for c, t in zip(CLV_FACTORS, ("double", "bigint"))],
    )
    clv_max = clv.agg(
        *[F.lit(None).cast(t).alias(f"max_{c}") for c, t in zip(RISK_FACTORS, ("bigint", "double", "double", "bigint"))],
        *[F.max(c).alias(f"max_{c}") for c in CLV_FACTORS],
    )
    both = risk_max.unionByName(clv_max)
    zero = {"bigint": F.lit(0).cast("bigint"), "double": F.lit(0.0)}
    out = []
    for c, t in zip(RISK_FACTORS + CLV_FACTORS, ("bigint", "double", "double", "bigint", "double", "bigint")):
        out.append(F.coalesce(F.max(f"max_{c}").cast(t), zero[t]).alias(f"max_{c}"))
    return both.agg(*out)


def risk_scores(tx: DataFrame, rule: RiskRule = RISK, now: int | None = None) -> DataFrame:
    """Weighted sum of max-normalised factors, floored at 0, with a tier.

    A null factor counts as 0. Only senders with a row in the trailing
    window are scored.
    """
    factors = checkpointed(risk_factors(tx, rule, now))
    m = column_maxima(factors, RISK_FACTORS)
    n1, n2, n3, n4 = (max_normalize(F.col(c), m[c], null_as_zero=True) for c in RISK_FACTORS)
    raw = (
        F.lit(rule.w_frequency) * n1
        + F.lit(rule.w_transfer) * n2
        + F.lit(rule.w_cash_out) * n3
        + F.lit(rule.w_destinations) * n4
    )
    score = F.greatest(F.lit(0.0), raw)
    return factors.select("customerId", score.alias("risk_score")).withColumn(
        "risk_tier", risk_tier(F.col("risk_score"), rule)
    )


def risk_history(tx: DataFrame, rule: RiskRule = RISK, now: int | None = None) -> DataFrame:
    """Risk scores for every past period of ``window_steps`` steps, counted
    back from the latest step, with the tier of the period before.

    All periods are scored from one aggregate by (period, sender). Each is
    normalised by its own maxima, which come as one row per period. A sender's
    periods are few and narrow, so the one before is found by a window over them.
    """
    now = latest_step(tx) if now is None else now
    back = F.floor((F.lit(now) - F.col("step")) / F.lit(rule.window_steps))
    end = (F.lit(now) - back * F.lit(rule.window_steps)).cast("int").alias("period_end_step")
    factors = checkpointed(tx.filter(F.col("step").isNotNull()).groupBy(end, F.col("nameOrig").alias("customerId")).agg(*_risk_aggregates()))
    maxima = factors.groupBy("period_end_step").agg(*[F.max(c).alias(f"max_{c}") for c in RISK_FACTORS])
    weights = (rule.w_frequency, rule.w_transfer, rule.w_cash_out, rule.w_destinations)
    share = [F.when(F.col(f"max_{c}") > 0, F.coalesce(F.col(c), F.lit(0)).cast("double") / F.col(f"max_{c}").cast("double")).otherwise(0.0) for c in RISK_FACTORS]
    raw = sum((F.lit(w) * x for w, x in zip(weights[1:], share[1:])), F.lit(weights[0]) * share[0])
    scored = factors.join(maxima, "period_end_step").select("period_end_step", "customerId", F.greatest(F.lit(0.0), raw).alias("risk_score"))
    scored = scored.withColumn("risk_tier", risk_tier(F.col("risk_score"), rule))
    earlier = Window.partitionBy("customerId").orderBy("period_end_step").rangeBetween(-rule.window_steps, -rule.window_steps)
    return scored.withColumn("previous_tier", F.max("risk_tier").over(earlier))


def clv_scores(tx: DataFrame, rule: ClvRule = CLV, now: int | None = None) -> DataFrame:
    """Lifetime value from volume, frequency, product diversity and recency.

    Volume and frequency are max-normalised and stay null when their input
    is null; a null term makes the score null, which is tiered ``At Risk``.
    """
    now = latest_step(tx) if now is None else now
    metrics = checkpointed(clv_metrics(tx))
    m = column_maxima(metrics, CLV_FACTORS)
    volume = max_normalize(F.col("total_transaction_amount"), m["total_transaction_amount"], null_as_zero=False)
    frequency = max_normalize(F.col("transaction_count"), m["transaction_count"], null_as_zero=False)
    diversity = F.col("distinct_transaction_types") / F.lit(rule.type_universe)
    recency = recency_score(F.lit(now) - F.col("last_active_step"), rule)
    scored = metrics.select(
        "customerId",
        volume.alias("transaction_volume_score"),
        frequency.alias("transaction_frequency_score"),
        diversity.alias("product_diversity_score"),
        recency.alias("recency_score"),
    )
    clv = (
        F.lit(rule.w_volume) * F.col("transaction_volume_score")
        + F.lit(rule.w_frequency) * F.col("transaction_frequency_score")
        + F.lit(rule.w_diversity) * F.col("product_diversity_score")
        + F.lit(rule.w_recency) * F.col("recency_score")
    )
    return scored.withColumn("clv_score", clv).withColumn("clv_tier", clv_tier(F.col("clv_score"), rule))


def sender_scores(
    tx: DataFrame,
    now: int | None = None,
    risk_rule: RiskRule = RISK,
    clv_rule: ClvRule = CLV,
    dormancy_rule: DormancyRule = DORMANCY,
) -> DataFrame:
    """Every per-sender result in one pass over the ledger.

    One ``groupBy`` on the sender computes the lifetime totals, the labelled
    frauds and, with conditional aggregates, the trailing-window risk
    factors; one global aggregate over that table gives all six maxima.
    The risk score, lifetime value, fraud rate and dormancy severity are
    then a single projection. Risk columns are null for senders without a
    window row, severity is null for accounts that are not dormant
    customers. Views that combine these reports (customer 360, the boards)
    read this table instead of joining four per-sender tables.
    """
    now = latest_step(tx) if now is None else now
    in_window = F.coalesce(in_trailing_window(now, risk_rule.window_steps), F.lit(False))
    window_rows = F.count_if(in_window)
    summary = (
        tx.groupBy("nameOrig")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_transaction_amount"),
            F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
            F.size(F.collect_set("type")).cast("bigint").alias("distinct_transaction_types"),
            F.max("step").alias("last_active_step"),
            window_rows.alias("transaction_frequency"),
            F.avg(F.when(in_window & (F.col("type") == "TRANSFER"), F.col("amount"))).alias("average_transfer_amount"),
            F.when(window_rows > 0, F.count_if(in_window & (F.col("type") == "CASH_OUT")) / window_rows).alias(
                "cash_out_proportion"
            ),
            F.count_distinct(F.when(in_window, F.col("nameDest"))).alias("unique_destination_count"),
        )
        .withColumnRenamed("nameOrig", "customerId")
    )
    summary = checkpointed(summary)
    active = F.col("transaction_frequency") > 0
    row = summary.agg(
        *[F.max(F.when(active, F.col(c))).alias(c) for c in RISK_FACTORS],
        *[F.max(c).alias(c) for c in CLV_FACTORS],
    ).first()
    m = {c: (0 if row is None or row[c] is None else row[c]) for c in RISK_FACTORS + CLV_FACTORS}
    n1, n2, n3, n4 = (max_normalize(F.col(c), m[c], null_as_zero=True) for c in RISK_FACTORS)
    raw_risk = (
        F.lit(risk_rule.w_frequency) * n1
        + F.lit(risk_rule.w_transfer) * n2
        + F.lit(risk_rule.w_cash_out) * n3
        + F.lit(risk_rule.w_destinations) * n4
    )
    risk = F.when(active, F.greatest(F.lit(0.0), raw_risk))
    volume = max_normalize(F.col("total_transaction_amount"), m["total_transaction_amount"], null_as_zero=False)
    frequency = max_normalize(F.col("transaction_count"), m["transaction_count"], null_as_zero=False)
    diversity = F.col("distinct_transaction_types") / F.lit(clv_rule.type_universe)
    recency = recency_score(F.lit(now) - F.col("last_active_step"), clv_rule)
    clv = (
        F.lit(clv_rule.w_volume) * volume
        + F.lit(clv_rule.w_frequency) * frequency
        + F.lit(clv_rule.w_diversity) * diversity
        + F.lit(clv_rule.w_recency) * recency
    )
    idle = (F.lit(now) - F.col("last_active_step")).cast("int")
    dormant = (
        F.col("customerId").startswith(dormancy_rule.prefix)
        & (F.col("transaction_count") >= dormancy_rule.min_txns)
        & (idle > dormancy_rule.idle_steps)
    )
    return summary.select(
        "customerId",
        risk.alias("risk_score"),
        F.when(active, risk_tier(risk, risk_rule)).alias("risk_tier"),
        clv.alias("clv_score"),
        clv_tier(clv, clv_rule).alias("clv_tier"),
        "transaction_count",
        F.col("total_transaction_amount").alias("total_amount"),
        "fraud_count",
        F.col("last_active_step").cast("int").alias("last_active_step"),
        F.when(F.coalesce(dormant, F.lit(False)), idle).alias("inactivity_steps"),
        F.when(F.coalesce(dormant, F.lit(False)), dormancy_severity(idle, dormancy_rule)).alias("severity"),
    )


def top_by_score(scores: DataFrame, score: str, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``score`` (nulls last), ties broken by
    ``customerId`` ascending (nulls last), ranked 1..k."""
    order = [F.col(score).desc_nulls_last(), F.col("customerId").asc_nulls_last()]
    return ranked_top(scores.orderBy(*order).limit(k), order).select("rank", *columns)


def top_risk(scores: DataFrame, k: int = 10) -> DataFrame:
    return top_by_score(scores, "risk_score", ["customerId", "risk_score", "risk_tier"], k)


def top_clv(scores: DataFrame, k: int = 10) -> DataFrame:
    return top_by_score(scores, "clv_score", ["customerId", "clv_score", "clv_tier"], k)


# Reference SQL (DuckDB) over a view named txn_ledger.

RISK_FACTORS_SQL = """
WITH now AS (SELECT max(step) AS m FROM txn_ledger)
SELECT nameOrig AS customerId,
       count(*) AS transaction_frequency,
       avg(CASE WHEN type = 'TRANSFER' THEN amount END) AS average_transfer_amount,
       CAST(count(*) FILTER (WHERE type = 'CASH_OUT') AS DOUBLE) / count(*) AS cash_out_proportion,
       count(DISTINCT nameDest) AS unique_destination_count
FROM txn_ledger, now WHERE step BETWEEN now.m - 167 AND now.m
GROUP BY nameOrig
"""

CLV_METRICS_SQL = """
SELECT nameOrig AS customerId, sum(amount) AS total_transaction_amount, count(*) AS transaction_count,
       count(DISTINCT type) AS distinct_transaction_types, CAST(max(step) AS INTEGER) AS last_active_step
FROM txn_ledger GROUP BY nameOrig
"""

RISK_SCORES_SQL = """
WITH f AS (""" + RISK_FACTORS_SQL + """),
mx AS (SELECT coalesce(max(transaction_frequency), 0) AS m1, coalesce(max(average_transfer_amount), 0) AS m2,
              coalesce(max(cash_out_proportion), 0) AS m3, coalesce(max(unique_destination_count), 0) AS m4 FROM f),
n AS (
  SELECT customerId,
    CASE WHEN m1 > 0 THEN CAST(transaction_frequency AS DOUBLE) / m1 ELSE 0.0 END AS n1,
    CASE WHEN m2 > 0 THEN coalesce(average_transfer_amount, 0) / m2 ELSE 0.0 END AS n2,
    CASE WHEN m3 > 0 THEN coalesce(cash_out_proportion, 0) / m3 ELSE 0.0 END AS n3,
    CASE WHEN m4 > 0 THEN CAST(unique_destination_count AS DOUBLE) / m4 ELSE 0.0 END AS n4
  FROM f, mx
),
s AS (SELECT customerId, greatest(CAST(0 AS DOUBLE), 0.25::DOUBLE * n1 + 0.25::DOUBLE * n2 + 0.25::DOUBLE * n3
      + 0.25::DOUBLE * n4) AS risk_score FROM n)
SELECT customerId, risk_score,
       CASE WHEN risk_score < 0.25::DOUBLE THEN 'Low' WHEN risk_score <= 0.60::DOUBLE THEN 'Medium' ELSE 'High' END
         AS risk_tier
FROM s
"""

CLV_SCORES_SQL = """
WITH now AS (SELECT max(step) AS m FROM txn_ledger),
c AS (""" + CLV_METRICS_SQL + """),
mx AS (SELECT coalesce(max(total_transaction_amount), 0) AS mt, coalesce(max(transaction_count), 0) AS mn FROM c),
t AS (
  SELECT customerId,
    CASE WHEN total_transaction_amount IS NULL THEN NULL WHEN mt > 0 THEN total_transaction_amount / mt ELSE 0.0 END
      AS transaction_volume_score,
    CASE WHEN mn > 0 THEN CAST(transaction_count AS DOUBLE) / mn ELSE 0.0 END AS transaction_frequency_score,
    distinct_transaction_types / 5.0::DOUBLE AS product_diversity_score,
    CASE WHEN last_active_step IS NULL THEN NULL WHEN now.m - last_active_step > 48 THEN 0.0::DOUBLE
         ELSE 1.0::DOUBLE / (now.m - last_active_step + 1) END AS recency_score
  FROM c, mx, now
),
s AS (SELECT *, 0.30::DOUBLE * transaction_volume_score + 0.25::DOUBLE * transaction_frequency_score
        + 0.25::DOUBLE * product_diversity_score + 0.20::DOUBLE * recency_score AS clv_score FROM t)
SELECT customerId, transaction_volume_score, transaction_frequency_score, product_diversity_score, recency_score,
       clv_score,
       CASE WHEN clv_score > 0.70::DOUBLE THEN 'High Value' WHEN clv_score >= 0.40::DOUBLE THEN 'Growth Potential'
            ELSE 'At Risk' END AS clv_tier
FROM s
"""

TOP_RISK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC NULLS LAST, customerId ASC NULLS LAST) AS INTEGER) AS rank,
       customerId, risk_score, risk_tier
FROM (""" + RISK_SCORES_SQL + """)
ORDER BY rank LIMIT 10
"""

TOP_CLV_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clv_score DESC NULLS LAST, customerId ASC NULLS LAST) AS INTEGER) AS rank,
       customerId, clv_score, clv_tier
FROM (""" + CLV_SCORES_SQL + """)
ORDER BY rank LIMIT 10
"""

FACTOR_MAXIMA_SQL = """
WITH r AS (""" + RISK_FACTORS_SQL + """), c AS (""" + CLV_METRICS_SQL + """)
SELECT (SELECT coalesce(max(transaction_frequency), 0) FROM r) AS max_transaction_frequency,
       (SELECT coalesce(max(average_transfer_amount), 0.0) FROM r) AS max_average_transfer_amount,
       (SELECT coalesce(max(cash_out_proportion), 0.0) FROM r) AS max_cash_out_proportion,
       (SELECT coalesce(max(unique_destination_count), 0) FROM r) AS max_unique_destination_count,
       (SELECT coalesce(max(total_transaction_amount), 0.0) FROM c) AS max_total_transaction_amount,
       (SELECT coalesce(max(transaction_count), 0) FROM c) AS max_transaction_count
"""

RISK_HISTORY_SQL = """
WITH now AS (SELECT max(step) AS m FROM txn_ledger),
f AS (
  SELECT CAST(now.m - ((now.m - step) // 168) * 168 AS INTEGER) AS period_end_step, nameOrig AS customerId,
         count(*) AS f1, avg(CASE WHEN type = 'TRANSFER' THEN amount END) AS f2,
         CAST(count(*) FILTER (WHERE type = 'CASH_OUT') AS DOUBLE) / count(*) AS f3, count(DISTINCT nameDest) AS f4
  FROM txn_ledger, now WHERE step IS NOT NULL GROUP BY ALL
),
mx AS (SELECT period_end_step, max(f1) AS m1, max(f2) AS m2, max(f3) AS m3, max(f4) AS m4 FROM f GROUP BY ALL),
s AS (
  SELECT period_end_step, customerId, greatest(0::DOUBLE,
    0.25::DOUBLE * CASE WHEN m1 > 0 THEN f1::DOUBLE / m1 ELSE 0 END
    + 0.25::DOUBLE * CASE WHEN m2 > 0 THEN coalesce(f2, 0) / m2 ELSE 0 END
    + 0.25::DOUBLE * CASE WHEN m3 > 0 THEN f3 / m3 ELSE 0 END
    + 0.25::DOUBLE * CASE WHEN m4 > 0 THEN f4::DOUBLE / m4 ELSE 0 END) AS risk_score
  FROM f JOIN mx USING (period_end_step)
),
t AS (SELECT *, CASE WHEN risk_score < 0.25::DOUBLE THEN 'Low' WHEN risk_score <= 0.60::DOUBLE THEN 'Medium'
                     ELSE 'High' END AS risk_tier FROM s)
SELECT t.*, p.risk_tier AS previous_tier
FROM t LEFT JOIN t p ON p.customerId IS NOT DISTINCT FROM t.customerId AND p.period_end_step = t.period_end_step - 168
"""
