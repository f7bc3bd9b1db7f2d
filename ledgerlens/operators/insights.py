"""Activity profiles of the ledger: calendar days, clock hours, rollups,
per-sender type mix, amount bands, sender arrivals, idle gaps, outliers and
top-k rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import day_of_step, hour_of_day, percent
from ledgerlens.operators.reports import ranked_top
from ledgerlens.schema import LEDGER_COLUMNS, TRANSACTION_TYPES


def calendar_day_summary(tx: DataFrame) -> DataFrame:
    """True daily totals per type (24 steps a day)."""
    return (
        tx.filter(F.col("step").isNotNull())
        .groupBy(day_of_step("step").alias("day"), "type")
        .agg(
            F.count(F.lit(1)).alias("transaction_volume"),
            F.sum("amount").alias("total_amount"),
            F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
            F.count_distinct("nameOrig").alias("distinct_senders"),
        )
    )


def hourly_profile(tx: DataFrame) -> DataFrame:
    """Activity per UTC clock hour over all days."""
    return (
        tx.filter(F.col("step").isNotNull())
        .groupBy(hour_of_day("step").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("transaction_volume"),
            F.sum("amount").alias("total_amount"),
            F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
        )
        .withColumn("fraud_rate", percent(F.col("fraud_count"), F.col("transaction_volume")))
    )


def type_day_rollup(tx: DataFrame) -> DataFrame:
    """Totals per (day, type), per day and overall, from one ROLLUP."""
    level = (
        F.when(F.grouping("day") == 1, F.lit("all"))
        .when(F.grouping("type") == 1, F.lit("day"))
        .otherwise(F.lit("day_type"))
    )
    return (
        tx.filter(F.col("step").isNotNull())
        .withColumn("day", day_of_step("step"))
        .rollup("day", "type")
        .agg(
            level.alias("level"),
            F.count(F.lit(1)).alias("transaction_volume"),
            F.sum("amount").alias("total_amount"),
        )
        .select("level", "day", "type", "transaction_volume", "total_amount")
    )


def customer_type_mix(tx: DataFrame) -> DataFrame:
    """One row per sender with a count per transaction type; any other or a
    null type counts as ``other_type``."""
    counts = [F.count_if(F.col("type") == t).alias(t.lower()) for t in TRANSACTION_TYPES]
    other = F.count_if(~F.coalesce(F.col("type").isin(*TRANSACTION_TYPES), F.lit(False))).alias("other_type")
    return tx.groupBy(F.col("nameOrig").alias("customerId")).agg(*counts, other)


def amount_band(amount_col: str = "amount"):
    """The integer b with 10^b <= amount < 10^(b+1); -1 below 1.

    ``log10`` gives the estimate; one step of correction against exact
    powers of ten makes the boundaries exact.
    """
    a = F.col(amount_col)
    est = F.floor(F.log10(a)).cast("int")
    fixed = (
        F.when(F.pow(F.lit(10.0), est) > a, est - 1)
        .when(F.pow(F.lit(10.0), est + 1) <= a, est + 1)
        .otherwise(est)
    )
    return F.when(a >= 1, fixed).otherwise(F.lit(-1)).cast("int")


def fraud_amount_bands(tx: DataFrame) -> DataFrame:
    return (
        tx.filter(F.col("amount").isNotNull())
        .groupBy("type", amount_band().alias("band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def new_senders_per_day(tx: DataFrame) -> DataFrame:
    """Senders by the day of their first transaction, with a running total.

    The running total is a window over the per-day table, whose size is the
    number of days in the history, not the number of rows.
    """
    per_day = (
        tx.filter(F.col("step").isNotNull() & F.col("nameOrig").isNotNull())
        .groupBy("nameOrig")
        .agg(F.min("step").alias("first_step"))
        .groupBy(day_of_step("first_step").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_senders"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_senders", F.sum("new_senders").over(running))


def activity_gaps(tx: DataFrame, long_gap: int = 72) -> DataFrame:
    """Per sender: rows, first and last step, the longest gap between
    consecutive transactions and the number of gaps over ``long_gap``.

    Rows in the same step have gap 0, so only consecutive *distinct* steps can
    hold a positive gap. The window therefore runs over distinct
    (sender, step) pairs - at most one row per hour per sender, however busy
    the sender is.
    """
    steps = (
        tx.filter(F.col("step").isNotNull() & F.col("nameOrig").isNotNull())
        .groupBy("nameOrig", "step")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    by_sender = Window.partitionBy("nameOrig").orderBy("step")
    gaps = steps.withColumn("gap", F.col("step") - F.lag("step").over(by_sender))
    per = gaps.groupBy("nameOrig").agg(
        F.sum("rows").alias("active_rows"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.max("gap").alias("max_step_gap"),
        F.count_if(F.col("gap") > long_gap).alias("long_gaps"),
    )
    max_gap = (
        F.when(F.col("active_rows") == 1, F.lit(None))
        .otherwise(F.coalesce(F.col("max_step_gap"), F.lit(0)))
        .cast("int")
    )
    return per.select(
        F.col("nameOrig").alias("customerId"),
        "active_rows",
        F.col("first_step").cast("int").alias("first_step"),
        F.col("last_step").cast("int").alias("last_step"),
        max_gap.alias("max_gap"),
        "long_gaps",
    )


def amount_outliers(tx: DataFrame, min_rows: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Rows more than ``sigmas`` population standard deviations above their
    sender's mean amount, for senders with at least ``min_rows`` rows.

    The per-sender statistics are a partial-aggregated ``groupBy``; joining
    them back is a shuffle join on the sender, and adaptive execution splits
    the partition of a very busy sender.
    """
    rows = tx.filter(F.col("amount").isNotNull() & F.col("nameOrig").isNotNull())
    stats = (
        rows.groupBy("nameOrig")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("amount").alias("sender_mean"),
            F.stddev_pop("amount").alias("sender_stddev"),
        )
        .filter((F.col("n") >= min_rows) & (F.col("sender_stddev") > 0))
        .drop("n")
    )
    z = F.try_divide(F.col("amount") - F.col("sender_mean"), F.col("sender_stddev"))
    return (
        rows.join(stats, "nameOrig")
        .filter(F.col("amount") > F.col("sender_mean") + F.lit(sigmas) * F.col("sender_stddev"))
        .select(*LEDGER_COLUMNS, "sender_mean", "sender_stddev", z.alias("z"))
    )


def top_destinations(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` receivers that took in the most money."""
    per = (
        tx.filter(F.col("nameDest").isNotNull())
        .groupBy("nameDest")
        .agg(
            F.sum("amount").alias("total_received"),
            F.count(F.lit(1)).alias("transfers_in"),
            F.count_distinct("nameOrig").alias("distinct_senders"),
        )
        .filter(F.col("total_received").isNotNull())
    )
    order = [F.col("total_received").desc(), F.col("nameDest").asc()]
    return ranked_top(per.orderBy(*order).limit(k), order).select(
        "rank", "nameDest", "total_received", "transfers_in", "distinct_senders"
    )


def top_senders_by_type(tx: DataFrame, k: int = 3) -> DataFrame:
    """Per type, the ``k`` senders who sent the most money with it.

    ``row_number() <= k`` over a window lets Spark apply the limit per type
    inside each map task before the shuffle, so only ``k`` rows per type
    and task cross the network.
    """
    per = (
        tx.filter(F.col("type").isNotNull() & F.col("nameOrig").isNotNull() & F.col("amount").isNotNull())
        .groupBy("type", "nameOrig")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
    )
    w = Window.partitionBy("type").orderBy(F.col("total_amount").desc(), F.col("nameOrig").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("type", "rank", "nameOrig", "total_amount", "transaction_count")
    )


def sender_velocity(tx: DataFrame, lookback: int = 24, ratio: float = 10.0) -> DataFrame:
    """Bursts of sending: (sender, step) pairs whose amount is at least
    ``ratio`` times the sender's typical hourly amount over the previous
    ``lookback`` steps, typical meaning the mean over the hours in which it
    sent anything; senders silent over that stretch are not judged.

    The trailing sums are a range window over per-(sender, step) totals, so
    a sender's window holds at most one row per hour of history, however
    many transactions it makes.
    """
    per_step = (
        tx.filter(F.col("step").isNotNull() & F.col("nameOrig").isNotNull() & F.col("amount").isNotNull())
        .groupBy("nameOrig", "step")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    )
    before = Window.partitionBy("nameOrig").orderBy("step").rangeBetween(-lookback, -1)
    trailing = per_step.select(
        "*",
        F.count(F.lit(1)).over(before).alias("active_steps"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("trailing_rows"),
        F.coalesce(F.sum("amount").over(before), F.lit(0.0)).alias("trailing_amount"),
    )
    typical = F.try_divide(F.col("trailing_amount"), F.col("active_steps"))
    return (
        trailing.filter((F.col("trailing_amount") > 0) & (F.col("amount") >= F.lit(ratio) * typical))
        .select(
            F.col("nameOrig").alias("customerId"),
            F.col("step").cast("int").alias("step"),
            "rows",
            "amount",
            F.col("trailing_rows").cast("bigint").alias("trailing_rows"),
            "trailing_amount",
            F.try_divide(F.col("amount"), typical).alias("velocity_ratio"),
        )
    )


CALENDAR_DAY_SUMMARY_SQL = """
SELECT CAST(floor(step / 24) AS INTEGER) AS day, type, count(*) AS transaction_volume, sum(amount) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS fraud_count, count(DISTINCT nameOrig) AS distinct_senders
FROM txn_ledger WHERE step IS NOT NULL GROUP BY 1, 2
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(((step % 24) + 24) % 24 AS INTEGER) AS hour_of_day, count(*) AS transaction_volume,
       sum(amount) AS total_amount, count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) / count(*) * CAST(100 AS DOUBLE) AS fraud_rate
FROM txn_ledger WHERE step IS NOT NULL GROUP BY 1
"""

TYPE_DAY_ROLLUP_SQL = """
WITH d AS (SELECT CAST(floor(step / 24) AS INTEGER) AS day, type, amount FROM txn_ledger WHERE step IS NOT NULL)
SELECT 'day_type' AS level, day, type, count(*) AS transaction_volume, sum(amount) AS total_amount FROM d GROUP BY day, type
UNION ALL
SELECT 'day', day, NULL, count(*), sum(amount) FROM d GROUP BY day
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(amount) FROM d
"""

CUSTOMER_TYPE_MIX_SQL = """
SELECT nameOrig AS customerId,
  count(*) FILTER (WHERE type = 'CASH_IN') AS cash_in, count(*) FILTER (WHERE type = 'CASH_OUT') AS cash_out,
  count(*) FILTER (WHERE type = 'DEBIT') AS debit, count(*) FILTER (WHERE type = 'PAYMENT') AS payment,
  count(*) FILTER (WHERE type = 'TRANSFER') AS transfer,
  count(*) FILTER (WHERE type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'))
    AS other_type
FROM txn_ledger GROUP BY nameOrig
"""

FRAUD_AMOUNT_BANDS_SQL = """
WITH b AS (
  SELECT *, CAST(floor(log10(amount)) AS INTEGER) AS est FROM txn_ledger WHERE amount IS NOT NULL AND amount >= 1
), banded AS (
  SELECT type, amount, isFraud,
         CASE WHEN pow(10.0, est) > amount THEN est - 1 WHEN pow(10.0, est + 1) <= amount THEN est + 1
              ELSE est END AS band FROM b
  UNION ALL
  SELECT type, amount, isFraud, -1 FROM txn_ledger WHERE amount IS NOT NULL AND amount < 1
)
SELECT type, CAST(band AS INTEGER) AS band, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
       sum(amount) AS total_amount
FROM banded GROUP BY type, band
"""

NEW_SENDERS_PER_DAY_SQL = """
WITH f AS (SELECT nameOrig, min(step) AS first_step FROM txn_ledger
           WHERE step IS NOT NULL AND nameOrig IS NOT NULL GROUP BY nameOrig),
d AS (SELECT CAST(floor(first_step / 24) AS INTEGER) AS day, count(*) AS new_senders FROM f GROUP BY 1)
SELECT day, new_senders, CAST(sum(new_senders) OVER (ORDER BY day) AS BIGINT) AS cumulative_senders FROM d
"""

ACTIVITY_GAPS_SQL = """
WITH r AS (SELECT nameOrig, step FROM txn_ledger WHERE step IS NOT NULL AND nameOrig IS NOT NULL),
g AS (SELECT nameOrig, step, step - lag(step) OVER (PARTITION BY nameOrig ORDER BY step) AS gap FROM r)
SELECT nameOrig AS customerId, count(*) AS active_rows, CAST(min(step) AS INTEGER) AS first_step,
       CAST(max(step) AS INTEGER) AS last_step, CAST(max(gap) AS INTEGER) AS max_gap,
       count(*) FILTER (WHERE gap > 72) AS long_gaps
FROM g GROUP BY nameOrig
"""

AMOUNT_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM txn_ledger WHERE amount IS NOT NULL AND nameOrig IS NOT NULL),
s AS (SELECT nameOrig, count(*) AS n, avg(amount) AS m, stddev_pop(amount) AS sd FROM r GROUP BY nameOrig)
SELECT r.*, s.m AS sender_mean, s.sd AS sender_stddev, (r.amount - s.m) / s.sd AS z
FROM r JOIN s USING (nameOrig)
WHERE s.n >= 5 AND s.sd > 0 AND r.amount > s.m + 3 * s.sd
"""

TOP_DESTINATIONS_SQL = """
WITH p AS (SELECT nameDest, sum(amount) AS total_received, count(*) AS transfers_in,
                  count(DISTINCT nameOrig) AS distinct_senders
           FROM txn_ledger WHERE nameDest IS NOT NULL GROUP BY nameDest HAVING sum(amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_received DESC, nameDest) AS INTEGER) AS rank, nameDest,
       total_received, transfers_in, distinct_senders
FROM p ORDER BY rank LIMIT 10
"""

TOP_SENDERS_BY_TYPE_SQL = """
WITH p AS (SELECT type, nameOrig, sum(amount) AS total_amount, count(*) AS transaction_count FROM txn_ledger
           WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND amount IS NOT NULL GROUP BY type, nameOrig),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY type ORDER BY total_amount DESC, nameOrig) AS INTEGER) AS rank
      FROM p)
SELECT type, rank, nameOrig, total_amount, transaction_count FROM r WHERE rank <= 3
"""

SENDER_VELOCITY_SQL = """
WITH p AS (SELECT nameOrig, step, count(*) AS rows, sum(amount) AS amount FROM txn_ledger
           WHERE step IS NOT NULL AND nameOrig IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, count(*) OVER w AS active_steps, coalesce(sum(rows) OVER w, 0) AS trailing_rows,
             coalesce(sum(amount) OVER w, 0.0) AS trailing_amount
      FROM p WINDOW w AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT nameOrig AS customerId, CAST(step AS INTEGER) AS step, rows, amount, CAST(trailing_rows AS BIGINT) AS trailing_rows,
       trailing_amount, amount / (trailing_amount / active_steps) AS velocity_ratio
FROM t WHERE trailing_amount > 0 AND amount >= 10.0 * (trailing_amount / active_steps)
"""
