"""Sums over short stretches of time: senders who split money below the fraud
rule's limit, and the fraud stream's batches rolled up by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import percent
from ledgerlens.rules import FRAUD, FraudRule


def structuring_senders(tx: DataFrame, rule: FraudRule = FRAUD, stretch: int = 24) -> DataFrame:
    """Senders whose rows below the rule's limit add up to more than it
    within ``stretch`` steps, with their largest such total.

    Rows are first summed per sender and step, so that even the busiest
    sender brings one row per step to the window. Amounts add up as decimals:
    totals don't depend on the order of the rows.
    """
    counted = tx.filter(
        F.col("type").isin(*rule.types) & (F.col("newbalanceDest") == 0) & (F.col("amount") > 0)
        & (F.col("amount") <= rule.min_amount) & F.col("step").isNotNull() & F.col("nameOrig").isNotNull()
    )
    steps = counted.groupBy(F.col("nameOrig").alias("customerId"), "step").agg(
        F.sum(F.col("amount").cast("decimal(18,8)")).alias("amount"), F.count(F.lit(1)).alias("n")
    )
    ahead = Window.partitionBy("customerId").orderBy("step").rangeBetween(0, stretch - 1)
    totals = steps.select(
        "customerId", "step", F.round(F.sum("amount").over(ahead), 2).alias("total"), F.sum("n").over(ahead).alias("n")
    )
    peak = F.max(F.struct("total", (-F.col("step")).alias("before"), "n")).alias("peak")
    return totals.filter(F.col("total") > rule.min_amount).groupBy("customerId").agg(peak).select(
        "customerId",
        F.col("peak.total").cast("double").alias("peak_amount"),
        (-F.col("peak.before")).alias("peak_start_step"),
        F.col("peak.n").alias("peak_rows"),
    )


def stream_metrics_rollup(batches: DataFrame) -> DataFrame:
    """Messages, flags and flagged rate per UTC hour of processing. A batch
    that ran again counts once, when it first ran."""
    first = batches.groupBy("batch_id").agg(F.min(F.struct("processed_at", "total_count", "flagged_count")).alias("b"))
    seconds = F.unix_seconds("b.processed_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    sums = first.groupBy(hour.alias("processing_hour")).agg(
        F.sum("b.total_count").alias("messages"), F.sum("b.flagged_count").alias("flagged")
    )
    rate = F.when(F.col("messages") == 0, 0.0).otherwise(percent(F.col("flagged"), F.col("messages")))
    return sums.withColumn("flagged_rate", rate)


# Reference SQL (DuckDB) over txn_ledger and streaming_metrics.

STRUCTURING_SENDERS_SQL = f"""
WITH c AS (
  SELECT nameOrig, step, CAST(amount AS DECIMAL(18, 8)) AS amount FROM txn_ledger
  WHERE type IN ('TRANSFER', 'CASH_OUT') AND newbalanceDest = 0 AND amount > 0 AND amount <= {FRAUD.min_amount}
    AND step IS NOT NULL AND nameOrig IS NOT NULL
), s AS (SELECT DISTINCT nameOrig, step FROM c),
t AS (
  SELECT s.nameOrig, s.step, round(sum(c.amount), 2) AS total, count(*) AS n
  FROM s JOIN c ON c.nameOrig = s.nameOrig AND c.step BETWEEN s.step AND s.step + 23 GROUP BY ALL
)
SELECT nameOrig AS customerId, CAST(total AS DOUBLE) AS peak_amount, step AS peak_start_step, n AS peak_rows
FROM t WHERE total > {FRAUD.min_amount}
QUALIFY row_number() OVER (PARTITION BY nameOrig ORDER BY total DESC, step) = 1
"""

STREAM_METRICS_ROLLUP_SQL = """
SELECT date_trunc('hour', processed_at) AS processing_hour, CAST(sum(total_count) AS BIGINT) AS messages,
       CAST(sum(flagged_count) AS BIGINT) AS flagged,
       CASE WHEN sum(total_count) = 0 THEN 0 ELSE sum(flagged_count) / sum(total_count) * 100 END AS flagged_rate
FROM (SELECT * FROM streaming_metrics QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY processed_at) = 1)
GROUP BY 1
"""
