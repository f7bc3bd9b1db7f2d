"""Learned models: a fraud classifier over transaction features and
behaviour segments of senders, both with Spark ML.

Features are built with built-in expressions; training and scoring are
distributed Spark ML stages, and a trained pipeline is saved so the stream
side can score messages with exactly the same feature steps.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.scoring import clv_metrics, risk_factors

TRAIN_UNTIL_STEP = 600
ROWS_PER_TASK = 1 << 17  # training rows that one task holds in memory, some 600 bytes each
BALANCES = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
NUMERIC_FEATURES = (
    "amount_log",
    *[f"{b}_log" for b in BALANCES],
    "orig_error",
    "dest_error",
    "orig_emptied",
    "dest_unchanged",
    "amount_round",
)


def _log1p(c: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))


def transaction_features(tx: DataFrame) -> DataFrame:
    """Per-row features from the row's own type, amount and balances only
    (never its labels): log-scaled amounts and balances, how far each
    balance moved from what the amount implies, and whether the sender was
    emptied or the receiver left unchanged."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    old_o, new_o = F.coalesce(F.col("oldbalanceOrg"), F.lit(0.0)), F.coalesce(F.col("newbalanceOrig"), F.lit(0.0))
    old_d, new_d = F.coalesce(F.col("oldbalanceDest"), F.lit(0.0)), F.coalesce(F.col("newbalanceDest"), F.lit(0.0))
    return tx.select(
        "*",
        F.when(F.coalesce(F.col("type"), F.lit("")) == "", F.lit("(none)")).otherwise(F.col("type")).alias("type_key"),
        _log1p("amount").alias("amount_log"),
        *[_log1p(b).alias(f"{b}_log") for b in BALANCES],
        (F.signum(old_o - amount - new_o) * F.log1p(F.abs(old_o - amount - new_o))).alias("orig_error"),
        (F.signum(old_d + amount - new_d) * F.log1p(F.abs(old_d + amount - new_d))).alias("dest_error"),
        ((old_o > 0) & (new_o == 0)).cast("double").alias("orig_emptied"),
        ((old_d == new_d) & (amount > 0)).cast("double").alias("dest_unchanged"),
        (F.pmod(amount, F.lit(1000.0)) == 0).cast("double").alias("amount_round"),
    )


def fraud_pipeline(max_iter: int = 25, max_depth: int = 5, seed: int = 7) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="type_key", outputCol="type_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_index"], outputCols=["type_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "type_vec"], outputCol="features"),
            GBTClassifier(
                featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed
            ),
        ]
    )


def labelled(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("isFraud").isin(0, 1) & F.col("step").isNotNull()).withColumn(
        "label", F.col("isFraud").cast("double")
    )


def fraud_score(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def training_rows(tx: DataFrame, until_step: int = TRAIN_UNTIL_STEP, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Label and features of the labelled rows up to ``until_step``.

    Each boosting round reads all of them from memory, where they take many
    times the room that they have in Parquet. So they are dealt over as many
    tasks as their number asks for, whatever the sizes of the files.
    """
    rows = labelled(tx).filter(F.col("step") <= until_step)
    tasks = -(-rows.count() // rows_per_task)
    features = transaction_features(rows).select("label", "type_key", *NUMERIC_FEATURES)
    return features.repartition(tasks) if tasks > 1 else features


def train_fraud_model(tx: DataFrame, until_step: int = TRAIN_UNTIL_STEP) -> PipelineModel:
    return fraud_pipeline().fit(training_rows(tx, until_step))


def evaluate_fraud_model(model: PipelineModel, tx: DataFrame, after_step: int = TRAIN_UNTIL_STEP) -> DataFrame:
    """One row: train and test sizes, test frauds, ROC AUC (ties counted
    half) and the share of frauds among the 100 highest-scored test rows.
    Where rows tie for the last places, frauds come last."""
    rows = labelled(tx)
    test = model.transform(transaction_features(rows.filter(F.col("step") > after_step)))
    test = test.select("label", fraud_score(test).alias("score")).persist()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(test)
    top = test.orderBy(F.col("score").desc(), "label").limit(100).agg(F.avg("label")).first()[0]
    test.unpersist()
    counts = rows.agg(
        F.count_if(F.col("step") <= after_step).alias("train_rows"),
        F.count_if(F.col("step") > after_step).alias("test_rows"),
        F.count_if((F.col("step") > after_step) & (F.col("label") == 1)).alias("test_frauds"),
    )
    return counts.select(
        "train_rows",
        "test_rows",
        "test_frauds",
        F.lit(float(auc)).alias("auc"),
        F.lit(top).cast("double").alias("precision_at_100"),
    )


def score_transactions(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Fraud score in [0, 1] per row; null when type or amount is null."""
    scored = model.transform(transaction_features(rows))
    score = F.when(F.col("type").isNull() | F.col("amount").isNull(), F.lit(None)).otherwise(fraud_score(scored))
    return scored.select(*keep, score.cast("double").alias("fraud_score"))


def _signed_log(name: str):
    """log(1 + |x|) with the sign of x, so that refunds don't break the scaling."""
    x = F.coalesce(F.col(name), F.lit(0.0))
    return F.signum(x) * F.log1p(F.abs(x))


def customer_segments(tx: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster senders by behaviour: lifetime amount, count, type diversity
    and recency, joined with trailing-window risk factors (zero for senders
    idle in the window), log-scaled and standardised, with k-means."""
    from ledgerlens.operators.reports import latest_step

    now = latest_step(tx)
    life = clv_metrics(tx).filter(F.col("customerId").isNotNull())
    risk = risk_factors(tx, now=now)
    joined = life.join(risk, "customerId", "left").select(
        "customerId",
        _signed_log("total_transaction_amount").alias("f_amount"),
        F.log1p("transaction_count").alias("f_count"),
        F.col("distinct_transaction_types").cast("double").alias("f_types"),
        F.log1p(F.greatest(F.lit(now) - F.coalesce("last_active_step", F.lit(0)), F.lit(0))).alias("f_idle"),
        F.log1p(F.coalesce("transaction_frequency", F.lit(0))).alias("f_recent"),
        _signed_log("average_transfer_amount").alias("f_transfer"),
        F.coalesce("cash_out_proportion", F.lit(0.0)).alias("f_cash_out"),
        F.log1p(F.coalesce("unique_destination_count", F.lit(0))).alias("f_destinations"),
    )
    features = [c for c in joined.columns if c.startswith("f_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(joined)
    return model.transform(joined).select("customerId", F.col("segment").cast("int").alias("segment"), *features)
