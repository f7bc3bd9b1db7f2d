"""Toxicity scores by weak supervision.

Many voters vote on a bounded sample of labelled rows: a lexicon, and
words, word beginnings and patterns that toxic rows favour. A generative label model
estimates each voter's accuracy from its counts and the other voters, with
correlated voters sharing one weight. A linear classifier learns its posterior
labels and scores all documents.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEXICON = ("idiot", "moron", "stupid", "loser", "pathetic", "scum", "worthless", "trash", "disgusting", "clown")
BEGINNINGS = (4, 5, 6, 7, 8)
SPACE = 1 << 20
WORD = re.compile(r"\w+")
PATTERNS = {  # of lower-case text; the names hold a space, which no word does
    "you are": re.compile(r"\byou(?:'re| are) (?:an?|such|so|nothing)\b"),
    "go away": re.compile(r"\b(?:shut up|go away|get lost)\b"),
    "! !": re.compile(r"[!?]{3}"),
}


def _code(vote: str) -> int:
    return zlib.crc32(vote.encode()) % SPACE


SEEDS = sorted(_code(w[: BEGINNINGS[-1]]) for w in LEXICON)


def stems(text: str | None) -> list[int]:
    """Hashed words, their beginnings of four to eight letters and the patterns found; each once."""
    low = (text or "").lower()
    words = set(WORD.findall(low))
    parts = words.union(*({w[:n] for w in words} for n in BEGINNINGS))
    return sorted({_code(p) for p in parts} | {_code(name) for name, p in PATTERNS.items() if p.search(low)})


def choose(train: DataFrame, voters: int = 400, favour: float = 8.0) -> pd.DataFrame:
    """(stem, pos, neg) of the voters among the ``stems`` of ``train``: the
    lexicon and at most ``voters`` stems that are ``favour`` times as frequent
    in toxic rows as in others, those that tell most first. Only they reach the Spark driver."""
    rows = train.agg(F.count_if("toxic").alias("pos"), F.count_if(~F.col("toxic")).alias("neg")).first()
    counts = train.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(F.count_if("toxic").alias("pos"), F.count_if(~F.col("toxic")).alias("neg"))
    gain = F.ln((F.col("pos") + 0.5) / (rows.pos + 1) / ((F.col("neg") + 0.5) / (rows.neg + 1)))
    strong = (F.col("pos") >= max(3, 0.01 * rows.pos)) & (gain > float(np.log(favour)))
    told, seed = F.when(strong, F.col("pos") * gain), F.col("stem").isin(SEEDS)
    top = counts.select("stem", "pos", "neg", told.alias("told"), seed.alias("seed")).filter("seed or told is not null")
    found = pd.DataFrame(top.orderBy(F.desc("seed"), F.desc("told"), "stem").limit(voters + len(SEEDS)).collect(), columns=["stem", "pos", "neg", "told", "seed"])
    best = found.dropna(subset="told").sort_values(["told", "stem"], ascending=[False, True]).head(voters)
    return found[found.seed.astype(bool) | found.stem.isin(best.stem)].sort_values("stem")[["stem", "pos", "neg"]].reset_index(drop=True)


def fit(chosen: pd.DataFrame, hits, labels, counts) -> dict[int, float]:
    """Weight per voter; -1 holds the intercept. ``hits`` are the different
    sets of voters (by place in ``chosen``) that fire together, with the label
    and the number of their rows. Without labelled rows of both kinds only the lexicon votes."""
    y, n = np.asarray(labels, bool), np.asarray(counts, float)
    if not y.any() or y.all():
        return {-1: -3.0} | dict.fromkeys(SEEDS, 6.0)
    bad, good = n[y].sum(), n[~y].sum()
    votes = np.zeros((len(y), len(chosen)))
    for row, places in zip(votes, hits, strict=True):
        row[np.asarray(places, int)] = 1
    pos, neg = chosen["pos"].to_numpy(float), chosen["neg"].to_numpy(float)
    centred = (votes - n @ votes / n.sum()) * np.sqrt(n)[:, None]
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    share = 1 / np.maximum(1, (np.where((c := centred.T @ centred / np.outer(spread, spread)) > 0.7, c, 0)).sum(0))
    prior = np.log(bad / good)
    q = y.astype(float)  # posterior of toxic
    for _ in range(30):
        # The counts by which the voters were chosen weigh as much as the posterior's.
        on = (votes.T @ (n * q) + pos + 0.5) / (n @ q + bad + 1)
        off = (votes.T @ (n * (1 - q)) + neg + 0.5) / (n @ (1 - q) + good + 1)
        # Silence speaks against it, so that one weak vote doesn't decide.
        fires, silent = np.log(on / off).clip(0), np.log((1 - on) / (1 - off)).clip(max=0)
        odds = votes @ (share * fires) + (1 - votes) @ (share * silent) + prior
        q = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    x, w = np.c_[votes, np.ones(len(y))], np.zeros(len(chosen) + 1)
    ridge = np.r_[np.full(len(chosen), 0.05), 1e-6]
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        w -= np.linalg.solve((x.T * (n * (p * (1 - p) + 1e-6))) @ x + np.diag(ridge), x.T @ (n * (p - q)) + ridge * w)
    return dict(zip([*chosen["stem"].tolist(), -1], w.tolist(), strict=True))


def toxicity_scores(docs: DataFrame, labelled: DataFrame, sample: int = 10_000, voters: int = 400) -> DataFrame:
    """``docs`` plus ``score`` from 0 to 1.

    Of the rows of ``labelled`` (doc_id, toxic), the ``sample`` with the lowest hash
    train the model, in which at most ``voters`` learned voters and the lexicon
    vote. Null and empty texts get the score of a text in which no voter fires.
    """
    @F.pandas_udf("array<int>")
    def stemmed(texts: pd.Series) -> pd.Series:
        return texts.map(stems)

    known = labelled.filter("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    train = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select((F.col("toxic") == 1).alias("toxic"), stemmed("text").alias("stems"))
    chosen = choose(train, voters)
    places = {s: i for i, s in enumerate(chosen["stem"].tolist())}

    @F.pandas_udf("array<int>")
    def firing(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: [places[s] for s in x if s in places])

    sets = train.groupBy("toxic", firing("stems").alias("hits")).count().orderBy("toxic", "hits").collect()
    weights = fit(chosen, [r["hits"] for r in sets], [r["toxic"] for r in sets], [r["count"] for r in sets])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        base = weights[-1]
        odds = np.array([base + sum(weights.get(s, 0.0) for s in stems(t)) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-odds.clip(-30, 30))))

    return docs.withColumn("score", score("text"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Score of every document; a fifth of the ids is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held).select("doc_id", "toxic")
    scored = toxicity_scores(docs, labels)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
