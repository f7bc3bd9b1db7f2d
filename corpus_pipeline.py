"""From raw documents to training tokens: quality rules, near-duplicates,
secrets, source mix, tokens. Each stage reads what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, pieces, quality, secrets, simhash
from ledgerlens.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1")
    return quality.quality_rules(docs, quality.fit_ratios(docs, trusted)).filter("quality.kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id, or one without an id if no other is there."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # Ids can be missing or shared by different texts; this key tells all rows apart that differ.
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.md5(F.col("text").cast("binary")).alias("hash"), *others))
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    firsts = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.dropDuplicates(["_key"]).join(firsts, "_key", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return secrets.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents until sources have their target weights."""
    plan = mixing.mix(docs.withColumn("size", mixing.n_words(F.col("text"))))
    return plan.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids."""
    return pieces.encode_pieces(docs).select("doc_id", "source", "lang", "pieces", "exact")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
