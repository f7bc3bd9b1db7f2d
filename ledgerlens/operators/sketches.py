"""Approximate and heavy-hitter summaries with stated error bounds.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``)
with 2^14 buckets, about 0.8% relative standard error, so a 5% bound is six
deviations away. The sketch starts as a short list of hashes and only grows
to its full 16 KiB for groups with thousands of distinct values, so millions
of small per-sender groups stay small in the partial aggregation. Quantiles
use Spark's Greenwald-Khanna aggregate with accuracy 10,000 (rank error at
most n/10,000, inside the 1% bound). All are partial aggregates merged
across tasks, so no group's values are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

from ledgerlens.functions.columns import day_of_step

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated distinct non-null values of column ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_unique_destinations(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per sender (null is a group), the estimated distinct receivers."""
    return tx.groupBy(F.col("nameOrig").alias("customerId")).agg(
        approx_distinct("nameDest", lg_k).alias("approx_destinations")
    )


def amount_quantiles(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per type: exact count and approximate median, 90th and 99th percentile."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        tx.filter(F.col("amount").isNotNull())
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def sender_heavy_hitters(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders holding at least ``share`` of all ledger rows.

    Counts are exact: a partial-aggregated ``groupBy`` ships one row per
    sender and task, and the total comes from the same per-sender table, so
    the ledger is scanned once. The total is a single value fetched once
    and used as a literal threshold.
    """
    counts = (
        checkpointed(tx.groupBy("nameOrig").agg(F.count(F.lit(1)).alias("approx_rows")))
    )
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return (
        counts.filter(F.col("nameOrig").isNotNull() & (F.col("approx_rows") >= F.lit(share * total)))
        .select("nameOrig", "approx_rows", (F.col("approx_rows") / F.lit(float(total))).alias("share"))
    )


def approx_daily_active_senders(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day: exact rows and the estimated distinct senders."""
    return (
        tx.filter(F.col("step").isNotNull() & F.col("nameOrig").isNotNull())
        .groupBy(day_of_step("step").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), approx_distinct("nameOrig", lg_k).alias("approx_senders"))
    )


# Exact versions (DuckDB) that the estimates are checked against.

EXACT_UNIQUE_DESTINATIONS_SQL = """
SELECT nameOrig AS customerId, count(DISTINCT nameDest) AS exact FROM txn_ledger GROUP BY nameOrig
"""

EXACT_AMOUNT_SORTED_SQL = """
SELECT type, amount FROM txn_ledger WHERE amount IS NOT NULL ORDER BY type, amount
"""

EXACT_SENDER_ROWS_SQL = """
SELECT nameOrig, count(*) AS c, (SELECT count(*) FROM txn_ledger) AS n FROM txn_ledger GROUP BY nameOrig
"""

EXACT_DAILY_SENDERS_SQL = """
SELECT CAST(floor(step / 24) AS INTEGER) AS day, count(*) AS rows, count(DISTINCT nameOrig) AS exact
FROM txn_ledger WHERE step IS NOT NULL AND nameOrig IS NOT NULL GROUP BY 1
"""

# The heavy hitters are counted exactly, so their result can be stated.
SENDER_HEAVY_HITTERS_SQL = """
WITH n AS (SELECT count(*) AS total FROM txn_ledger)
SELECT nameOrig, count(*) AS approx_rows, CAST(count(*) AS DOUBLE) / any_value(n.total) AS share
FROM txn_ledger, n WHERE nameOrig IS NOT NULL GROUP BY nameOrig
HAVING count(*) >= 0.01 * any_value(n.total)
"""
