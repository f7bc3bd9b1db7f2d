"""Quality rules: repetition and length counts, and a comparison of each
document's word pairs with trusted text.

Words and neighbouring word pairs are hashed into a fixed number of buckets.
Two multinomials, one over trusted documents and one over the whole corpus,
give each bucket a log-likelihood ratio; a document's score is the mean ratio
of its buckets, and every document below one fixed threshold is rejected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import words_of

BUCKETS = 16384  # a power of two
THRESHOLD = -0.08


def _after(items: Column, n: int = 1) -> Column:
    """``items`` without its first n; reading neighbours by zipping keeps the work in proportion."""
    return F.slice(items, n + 1, F.size(items))


def _bucket(*hashes: Column) -> Column:
    """The bucket of a word, or of neighbouring words, by their hashes."""
    whole = hashes[0] if len(hashes) == 1 else F.xxhash64(*hashes)
    return whole.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def fit_ratios(docs: DataFrame, trusted: DataFrame, sample: int = 100_000) -> np.ndarray:
    """Log-likelihood ratio per bucket, from all of ``docs`` and from those
    whose ``doc_id`` is in ``trusted``. Of more than ``sample`` trusted ids,
    those with the lowest hash count, so that their list can be sent to every
    task and no text is shuffled. Only the fixed-size table of bucket
    counts reaches the Spark driver. No trusted rows: all ratios are 0."""
    known = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).withColumn("_trusted", F.lit(1))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left").select("_trusted", words_of(F.col("text")).alias("_words"))
    near = rows.select("_trusted", F.explode(F.arrays_zip(F.col("_words").alias("a"), _after(F.col("_words")).alias("b"))).alias("x"))
    one, two = F.xxhash64("x.a"), F.xxhash64("x.b")
    counts = (
        near.select("_trusted", F.explode(F.array(_bucket(one), F.when(F.col("x.b").isNotNull(), _bucket(one, two)))).alias("bucket"))
        .filter("bucket is not null").groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("t")).collect()
    )
    raw, good = np.ones(BUCKETS), np.ones(BUCKETS)
    for r in counts:
        raw[r.bucket] += r.n
        good[r.bucket] += r.t
    if good.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(good / good.sum()) - np.log(raw / raw.sum())


def quality_rules(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` plus a struct ``quality`` with the counts, the score and the
    verdict ``kept``.

    Null and empty texts have no words and are rejected. Each row is judged by
    itself, so repeated rows get equal verdicts and other columns don't matter.
    """
    text, words = F.coalesce(F.col("text"), F.lit("")), F.col("_words")
    solid = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), " \t\n\x0b\x0c\r", text)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    near = F.arrays_zip(words.alias("a"), _after(words).alias("b"), _after(words, 2).alias("c"))
    triples = F.slice(near, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(triples, lambda w: F.xxhash64(w["a"], w["b"], w["c"]))
    # Only texts with a repeated window pay for finding where it stands.
    repeats = F.size(F.array_distinct(F.col("_hashes"))) < F.size(F.col("_hashes"))
    windows = F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    win, at = F.col("_windows"), F.col("_at")
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), win)
    beside = F.arrays_zip(win.alias("x"), before.alias("p"), _after(win).alias("q"))
    twice = F.filter(beside, lambda x: (x["x"]["h"] == x["p"]["h"]) | (x["x"]["h"] == x["q"]["h"]))
    twice = F.sort_array(F.transform(twice, lambda x: x["x"]["i"]))
    covered = F.aggregate(
        F.zip_with(at, _after(at), lambda x, y: F.least(F.lit(3), F.coalesce(y - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda s, x: s + x,
    )
    table = F.lit(ratios)
    pair = lambda x: F.when(x["b"].isNull(), 0.0).otherwise(F.get(table, _bucket(x["a"], x["b"])))
    total = F.aggregate(F.arrays_zip(words.alias("a"), _after(words).alias("b")), F.lit(0.0), lambda s, x: s + F.get(table, _bucket(x["a"])) + pair(x))
    found = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(solid).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (total / F.greatest(2 * F.size(words), F.lit(1))).alias("score"),
    )
    # The counts come out of a generator: a filter on the verdict would
    # otherwise be pushed below them, with a copy of all their work per use.
    counted = (
        docs.withColumn("_words", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))).withColumn("_hashes", hashes)
        .withColumn("_windows", windows).withColumn("_at", twice)
        .withColumn("quality", F.explode(F.array(found))).drop("_words", "_hashes", "_windows", "_at")
    )
    q = F.col("quality")
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return counted.withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & (q["score"] >= threshold)))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Counts and verdict of every document; the labelled good ones are trusted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1")
    return quality_rules(docs, fit_ratios(docs, trusted)).select("doc_id", "quality.*")
