"""Models checked by held-out accuracy."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.operators import models
from ledgerlens.plans import models as jobs
from ledgerlens.plans.io import messages
from ledgerlens.plans.reports import ledger
from ledgerlens.sources.envelope import decode_envelope


def test_fraud_classifier_and_message_scoring(spark, sf_dir):
    quality = jobs.fraud_classifier(spark, sf_dir).first()
    assert quality.train_rows > 0 and quality.test_rows > 0 and quality.test_frauds > 0
    assert quality.auc >= 0.90
    assert 0.0 <= quality.precision_at_100 <= 1.0

    scores = jobs.fraud_model_scoring(spark, sf_dir)
    decoded = decode_envelope(messages(spark, sf_dir), keep=("partition", "offset"))
    assert scores.count() == decoded.count()
    joined = scores.join(decoded, ["partition", "offset"])
    assert joined.filter(
        (F.col("type").isNull() | F.col("amount").isNull()) != F.col("fraud_score").isNull()
    ).count() == 0
    assert joined.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    labelled = joined.filter(F.col("fraud_score").isNotNull() & F.col("isFraud").isin(0, 1)).select(
        "fraud_score", F.col("isFraud").cast("double").alias("label")
    )
    assert BinaryClassificationEvaluator(rawPredictionCol="fraud_score").evaluate(labelled) >= 0.90


def test_customer_segments_cover_every_sender(spark, small_dir):
    segments = jobs.customer_segments(spark, small_dir)
    senders = spark.read.parquet(f"{small_dir}/txn_ledger.parquet").filter(F.col("nameOrig").isNotNull())
    assert segments.count() == senders.select("nameOrig").distinct().count()
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= set(range(5))


def test_training_rows_are_dealt_evenly_over_enough_tasks(spark, sf_dir):
    tx = ledger(spark, sf_dir).coalesce(1)
    whole = models.training_rows(tx)
    dealt = models.training_rows(tx, rows_per_task=1000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == whole.count() > 1000
    assert max(sizes) <= 1100
    assert dealt.exceptAll(whole).count() == 0
