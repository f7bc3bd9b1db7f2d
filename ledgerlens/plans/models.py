"""Model jobs: train and evaluate the fraud classifier, score topic
messages with it, and segment senders."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import attrition, models
from ledgerlens.operators.reports import latest_step
from ledgerlens.plans.io import messages
from ledgerlens.plans.outputs import model_root, output_root
from ledgerlens.plans.reports import ledger
from ledgerlens.sources.envelope import decode_envelope
from ledgerlens.sources.sinks import write_snapshot


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Each ledger has a model of its own."""
    name = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return f"{model_root(spark)}/fraud_classifier-{name}"


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on steps up to 600, save the model, report held-out quality."""
    tx = ledger(spark, data_dir)
    model = models.train_fraud_model(tx)
    model.write().overwrite().save(model_path(spark, data_dir))
    return models.evaluate_fraud_model(model, tx)


def fraud_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every decoded topic message with the saved model (trained
    first when this session has none)."""
    path = model_path(spark, data_dir)
    try:
        model = PipelineModel.load(path)
    except AnalysisException:  # no model saved yet in this session's outputs
        fraud_classifier(spark, data_dir)
        model = PipelineModel.load(path)
    rows = decode_envelope(messages(spark, data_dir), keep=("partition", "offset"))
    return models.score_transactions(model, rows, keep=("partition", "offset"))


def run_attrition_job(spark: SparkSession, tx: DataFrame, out_dir: str) -> DataFrame:
    """Train on outcomes up to a week ago, save the model under ``out_dir``,
    and write the scores of the senders active in the last week as ``churn_scores``.

    Returns the back-test: the senders active in the week before last,
    scored as they stood a week ago, and whether each has sent since.
    """
    now = latest_step(tx)
    cut = now - attrition.HORIZON
    tested = attrition.train_attrition_model(tx, cut)
    current = attrition.train_attrition_model(tx, now)
    for name, model in (("tested_model", tested), ("model", current)):
        if model is not None:
            model.write().overwrite().save(f"{out_dir}/{name}")
    write_snapshot(attrition.attrition_scores(current, attrition.sender_features(tx, now)), f"{out_dir}/churn_scores")
    scores = attrition.attrition_scores(tested, attrition.sender_features(tx, cut))
    return attrition.with_outcome(scores, tx, cut, now)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of last week's churn model beside what the senders then did."""
    return run_attrition_job(spark, ledger(spark, data_dir), output_root(spark))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders by behaviour: lifetime amount, count, type diversity and recency, joined
    with trailing-window risk factors (zero for senders idle in the window), log-scaled and
    standardised, with k-means."""
    return models.customer_segments(ledger(spark, data_dir))
