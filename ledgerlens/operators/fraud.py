"""The fraud rule and what is built on it: flagged rows, alert messages, the
per-type board and confusion counts, and money-mule candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import fraud_flag, percent
from ledgerlens.rules import FRAUD, FraudRule
from ledgerlens.schema import LEDGER_COLUMNS


def fraud_flags(tx: DataFrame, rule: FraudRule = FRAUD) -> DataFrame:
    """Rows the rule flags; the labels play no part."""
    return tx.filter(fraud_flag(rule))


def to_messages(df: DataFrame, key: str | None = None) -> DataFrame:
    """Serialise every column as one flat JSON object (null fields omitted),
    keyed by column ``key`` when given."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value")
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), value)


def alert_messages(tx: DataFrame, rule: FraudRule = FRAUD) -> DataFrame:
    """Flagged rows as alert messages keyed by sender."""
    return to_messages(fraud_flags(tx, rule).select(*LEDGER_COLUMNS), key="nameOrig")


def fraud_board(tx: DataFrame, rule: FraudRule = FRAUD) -> DataFrame:
    """Per type: flagged rows, their amount, and how many carry the label."""
    return (
        fraud_flags(tx, rule)
        .groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("flagged_count"),
            F.sum("amount").alias("flagged_amount"),
            F.count_if(F.col("isFraud") == 1).alias("labelled_fraud"),
        )
        .withColumn("precision_pct", percent(F.col("labelled_fraud"), F.col("flagged_count")))
    )


def fraud_rule_confusion(tx: DataFrame, rule: FraudRule = FRAUD) -> DataFrame:
    """Confusion counts of the rule against the labels, per type."""
    flagged = fraud_flag(rule)
    labelled = F.col("isFraud") == 1
    return (
        tx.filter(F.col("isFraud").isNotNull())
        .groupBy("type")
        .agg(
            F.count_if(flagged & labelled).alias("true_positive"),
            F.count_if(flagged & ~labelled).alias("false_positive"),
            F.count_if(~flagged & labelled).alias("false_negative"),
            F.count_if(~flagged & ~labelled).alias("true_negative"),
        )
    )


def mule_candidates(tx: DataFrame, rule: FraudRule = FRAUD, horizon: int = 24) -> DataFrame:
    """Receivers of flagged transfers that send a cash-out within ``horizon``
    steps afterwards.

    The range condition ``s <= c <= s + horizon`` becomes an equi-join: each
    distinct (receiver, inbound step) is expanded to its ``horizon + 1``
    candidate steps and matched against the distinct (sender, cash-out step)
    pairs. Both sides are de-duplicated first, so a busy account adds at most
    one row per step and no pairs of rows are formed.
    """
    inbound = (
        fraud_flags(tx, rule)
        .filter((F.col("type") == "TRANSFER") & F.col("nameDest").isNotNull())
        .select(F.col("nameDest").alias("account"), F.col("step").alias("in_step"), "amount")
    )
    cash_out_steps = (
        tx.filter((F.col("type") == "CASH_OUT") & F.col("nameOrig").isNotNull() & F.col("step").isNotNull())
        .select(F.col("nameOrig").alias("account"), F.col("step").alias("out_step"))
        .distinct()
    )
    followed_steps = (
        inbound.select("account", "in_step")
        .filter("in_step is not null")
        .distinct()
        .withColumn("out_step", F.explode(F.sequence(F.col("in_step"), F.col("in_step") + F.lit(horizon))))
        .join(cash_out_steps, ["account", "out_step"], "left_semi")
        .select("account", "in_step", F.lit(True).alias("followed"))
        .distinct()
    )
    followed = F.coalesce(F.col("followed"), F.lit(False))
    return (
        inbound.join(followed_steps, ["account", "in_step"], "left")
        .groupBy("account")
        .agg(
            F.count(F.lit(1)).alias("flagged_in"),
            F.count_if(followed).alias("followed_in"),
            F.sum(F.when(followed, F.col("amount"))).alias("amount_in"),
            F.min(F.when(followed, F.col("in_step"))).cast("int").alias("first_step"),
        )
        .filter(F.col("followed_in") > 0)
    )


def receiver_fan_in(tx: DataFrame, horizon: int = 24, min_new_senders: int = 10) -> DataFrame:
    """Receivers that take money from many first-time senders in a short
    stretch, a money-mule network signal.

    A sender's first contact with a receiver is its earliest step sending to
    it. First contacts are counted per (receiver, step) first, so a busy
    receiver contributes at most one row per hour to the window that counts
    first contacts in each ``horizon``-step stretch starting at a contact
    step. Receivers whose peak reaches ``min_new_senders`` are kept, with
    their total first-time senders and the earliest start of the peak.
    """
    contacts = (
        tx.filter(F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull() & F.col("step").isNotNull())
        .groupBy("nameDest", "nameOrig")
        .agg(F.min("step").alias("first_step"))
        .groupBy("nameDest", "first_step")
        .agg(F.count(F.lit(1)).alias("new_senders"))
    )
    ahead = Window.partitionBy("nameDest").orderBy("first_step").rangeBetween(0, horizon - 1)
    windows = contacts.withColumn("in_window", F.sum("new_senders").over(ahead))
    peak_order = F.struct(F.col("in_window"), -F.col("first_step"))
    return (
        windows.groupBy(F.col("nameDest").alias("account"))
        .agg(
            F.sum("new_senders").alias("first_time_senders"),
            F.max("in_window").alias("peak_new_senders"),
            F.max_by("first_step", peak_order).cast("int").alias("peak_window_start"),
        )
        .filter(F.col("peak_new_senders") >= min_new_senders)
    )


_FLAG_SQL = "(type IN ('TRANSFER', 'CASH_OUT') AND amount > 200000 AND newbalanceDest = 0)"

FRAUD_FLAGS_SQL = f"SELECT * FROM txn_ledger WHERE {_FLAG_SQL}"

_ROW_JSON = (
    "CAST(to_json({'step': step, 'type': type, 'amount': amount, 'nameOrig': nameOrig, "
    "'oldbalanceOrg': oldbalanceOrg, 'newbalanceOrig': newbalanceOrig, 'nameDest': nameDest, "
    "'oldbalanceDest': oldbalanceDest, 'newbalanceDest': newbalanceDest, 'isFraud': isFraud, "
    "'isFlaggedFraud': isFlaggedFraud}) AS VARCHAR)"
)

ALERT_MESSAGES_SQL = f"SELECT nameOrig AS key, {_ROW_JSON} AS value FROM txn_ledger WHERE {_FLAG_SQL}"

FRAUD_BOARD_SQL = f"""
SELECT type, count(*) AS flagged_count, sum(amount) AS flagged_amount,
       count(*) FILTER (WHERE isFraud = 1) AS labelled_fraud,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) / count(*) * CAST(100 AS DOUBLE) AS precision_pct
FROM txn_ledger WHERE {_FLAG_SQL} GROUP BY type
"""

FRAUD_RULE_CONFUSION_SQL = f"""
SELECT type,
  count(*) FILTER (WHERE coalesce({_FLAG_SQL}, false) AND isFraud = 1) AS true_positive,
  count(*) FILTER (WHERE coalesce({_FLAG_SQL}, false) AND isFraud <> 1) AS false_positive,
  count(*) FILTER (WHERE NOT coalesce({_FLAG_SQL}, false) AND isFraud = 1) AS false_negative,
  count(*) FILTER (WHERE NOT coalesce({_FLAG_SQL}, false) AND isFraud <> 1) AS true_negative
FROM txn_ledger WHERE isFraud IS NOT NULL GROUP BY type
"""

MULE_CANDIDATES_SQL = f"""
WITH inbound AS (
  SELECT nameDest AS account, step AS in_step, amount FROM txn_ledger
  WHERE {_FLAG_SQL} AND type = 'TRANSFER' AND nameDest IS NOT NULL
),
marked AS (
  SELECT i.*, EXISTS (SELECT 1 FROM txn_ledger c WHERE c.nameOrig = i.account AND c.type = 'CASH_OUT'
                      AND c.step BETWEEN i.in_step AND i.in_step + 24) AS followed
  FROM inbound i
)
SELECT account, count(*) AS flagged_in, count(*) FILTER (WHERE followed) AS followed_in,
       sum(amount) FILTER (WHERE followed) AS amount_in, CAST(min(in_step) FILTER (WHERE followed) AS INTEGER) AS first_step
FROM marked GROUP BY account HAVING count(*) FILTER (WHERE followed) > 0
"""

RECEIVER_FAN_IN_SQL = """
WITH c AS (SELECT nameDest, nameOrig, min(step) AS first_step FROM txn_ledger
           WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL GROUP BY 1, 2),
p AS (SELECT nameDest, first_step, count(*) AS new_senders FROM c GROUP BY 1, 2),
w AS (SELECT *, sum(new_senders) OVER (PARTITION BY nameDest ORDER BY first_step
                                       RANGE BETWEEN CURRENT ROW AND 23 FOLLOWING) AS in_window FROM p)
SELECT nameDest AS account, CAST(sum(new_senders) AS BIGINT) AS first_time_senders,
       CAST(max(in_window) AS BIGINT) AS peak_new_senders,
       CAST(arg_max(first_step, (in_window, -first_step)) AS INTEGER) AS peak_window_start
FROM w GROUP BY nameDest HAVING max(in_window) >= 10
"""
