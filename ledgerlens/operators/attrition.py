"""Predicts which active senders will stop sending within a week.

A sender's features describe its rows up to some step; the outcome is whether
any row follows in the week after. Training sets such a step one week and more
before the cut, so that both features and outcomes lie before it: the model never
looks past the cut at which it is tested or used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 168
RECENT = (24, 48, 96, 168)
FEATURES = ("idle", "idle_share", "tenure", "pace", "total_rows", "mean_amount", "emptied", *[f"hours_{n}" for n in RECENT])


def sender_features(tx: DataFrame, at: int, horizon: int = HORIZON) -> DataFrame:
    """One row per sender with a row in the ``horizon`` steps up to ``at``,
    from its rows up to ``at``. Rows count by the hour, so a sender's repeated
    rows don't pass for steady activity."""
    age = F.lit(at) - F.col("step")
    hourly = tx.filter((F.col("step") <= at) & F.col("nameOrig").isNotNull()).groupBy(F.col("nameOrig").alias("customerId"), "step").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"), F.min("newbalanceOrig").alias("left")
    )
    totals = hourly.groupBy("customerId").agg(
        F.min(age).alias("idle_steps"), F.max(age).alias("age"), F.count(F.lit(1)).alias("hours"), F.sum("rows").alias("rows"),
        F.sum("amount").alias("amount"), F.min_by("left", age).alias("left"), *[F.count_if(age < n).alias(f"n_{n}") for n in RECENT],
    )
    # The usual gap between active hours tells whether the present silence is a long one.
    gap = (F.col("age") - F.col("idle_steps") + 1) / F.col("hours")
    log = lambda c: F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))
    return totals.filter(F.col("idle_steps") < horizon).select(
        "customerId", log(F.col("idle_steps")).alias("idle"), log(F.col("idle_steps") / gap).alias("idle_share"), log(F.col("age")).alias("tenure"),
        log(gap).alias("pace"), log(F.col("rows")).alias("total_rows"), log(F.col("amount") / F.col("rows")).alias("mean_amount"),
        F.coalesce((F.col("left") <= 0).cast("double"), F.lit(0.0)).alias("emptied"), *[log(F.col(f"n_{n}")).alias(f"hours_{n}") for n in RECENT],
    )


def with_outcome(features: DataFrame, tx: DataFrame, after: int, until: int) -> DataFrame:
    """``features`` with ``churned``: no row of the sender from ``after`` + 1 to ``until``."""
    later = tx.filter(F.col("step").between(after + 1, until)).select(F.col("nameOrig").alias("customerId"), F.lit(False).alias("churned")).distinct()
    return features.join(later, "customerId", "left").withColumn("churned", F.coalesce("churned", F.lit(True)))


def train_attrition_model(tx: DataFrame, until: int, weeks: int = 3, horizon: int = HORIZON) -> PipelineModel | None:
    """Learn from up to ``weeks`` past weeks, all of whose outcomes lie at or
    before ``until``. None when these weeks have no senders of both outcomes."""
    past = [until - horizon * k for k in range(1, weeks + 1)]
    sets = [with_outcome(sender_features(tx, at, horizon), tx, at, at + horizon) for at in past]
    rows = reduce(DataFrame.union, sets).withColumn("label", F.col("churned").cast("double")).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(regParam=0.01),
        ]
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def attrition_scores(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """(customerId, churn_score) from 0 to 1. Without a model, the longer a
    sender has been silent for its pace, the higher its score."""
    if model is None:
        return features.select("customerId", (F.col("idle_share") / (1 + F.col("idle_share"))).alias("churn_score"))
    return model.transform(features).select("customerId", vector_to_array("probability")[1].alias("churn_score"))
