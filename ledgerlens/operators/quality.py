"""Data-quality checks on the ledger: rule-breaking rows, column profiles,
repeated rows and balance disagreements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_COLUMNS, TRANSACTION_TYPES

REJECT_REASONS = ("all_null", "missing_step", "bad_type", "bad_amount", "missing_sender")


def reject_reason():
    """The first basic record rule a row breaks, or null for a clean row."""
    all_null = F.lit(True)
    for c in LEDGER_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    bad_type = ~F.coalesce(F.col("type").isin(*TRANSACTION_TYPES), F.lit(False))
    bad_amount = F.col("amount").isNull() | (F.col("amount") < 0)
    return (
        F.when(all_null, F.lit("all_null"))
        .when(F.col("step").isNull(), F.lit("missing_step"))
        .when(bad_type, F.lit("bad_type"))
        .when(bad_amount, F.lit("bad_amount"))
        .when(F.col("nameOrig").isNull(), F.lit("missing_sender"))
    )


def split_rejects(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, rejected rows with ``reason``); together they are the input."""
    marked = tx.withColumn("reason", reject_reason())
    clean = marked.filter(F.col("reason").isNull()).select(*LEDGER_COLUMNS)
    rejected = marked.filter(F.col("reason").isNotNull())
    return clean, rejected


def ledger_rejects(tx: DataFrame) -> DataFrame:
    return split_rejects(tx)[1]


def ledger_quality_report(tx: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values, from a single
    aggregate whose one row is unpivoted into 11 rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in LEDGER_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls_{c}"))
        aggs.append(F.count_distinct(c).alias(f"distinct_{c}"))
    wide = tx.agg(*aggs)
    pairs = ", ".join(f"'{c}', `nulls_{c}`, `distinct_{c}`" for c in LEDGER_COLUMNS)
    return wide.selectExpr(
        "rows", f"stack({len(LEDGER_COLUMNS)}, {pairs}) AS (column_name, nulls, distinct_values)"
    ).select("column_name", "rows", "nulls", "distinct_values")


def duplicate_rows(tx: DataFrame) -> DataFrame:
    """Rows occurring more than once (nulls equal), with their copy count."""
    return (
        tx.groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def balance_errors(tx: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose sender balance after disagrees with before and amount.

    Expected after: before + amount for ``CASH_IN``, else
    ``max(before - amount, 0)``.
    """
    expected = F.when(
        F.col("type") == "CASH_IN", F.col("oldbalanceOrg") + F.col("amount")
    ).otherwise(F.greatest(F.col("oldbalanceOrg") - F.col("amount"), F.lit(0.0)))
    error = F.col("newbalanceOrig") - expected
    needed = F.col("type").isNotNull() & F.col("amount").isNotNull()
    needed = needed & F.col("oldbalanceOrg").isNotNull() & F.col("newbalanceOrig").isNotNull()
    return (
        tx.filter(needed)
        .withColumn("error", error)
        .filter(F.abs(F.col("error")) > F.lit(tolerance))
    )


_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in LEDGER_COLUMNS)
_TYPES = ", ".join(f"'{t}'" for t in TRANSACTION_TYPES)

LEDGER_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {_ALL_NULL} THEN 'all_null'
                 WHEN step IS NULL THEN 'missing_step'
                 WHEN type IS NULL OR type NOT IN ({_TYPES}) THEN 'bad_type'
                 WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
                 WHEN nameOrig IS NULL THEN 'missing_sender' END AS reason
  FROM txn_ledger) WHERE reason IS NOT NULL
"""

LEDGER_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM txn_ledger"
    for c in LEDGER_COLUMNS
)

DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(LEDGER_COLUMNS)}, count(*) AS copies FROM txn_ledger
GROUP BY ALL HAVING count(*) > 1
"""

BALANCE_ERRORS_SQL = """
SELECT * FROM (
  SELECT *, newbalanceOrig - CASE WHEN type = 'CASH_IN' THEN oldbalanceOrg + amount
                                  ELSE greatest(oldbalanceOrg - amount, 0.0) END AS error
  FROM txn_ledger
  WHERE type IS NOT NULL AND amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL)
WHERE abs(error) > 0.01
"""
