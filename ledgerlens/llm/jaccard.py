"""Documents with nearly the same word shingles, joined exactly.

A token-group matrix keeps the work small. Documents that are quickly found to
be alike form groups, and each group stores the union of its members' tokens.
Every document then looks its own tokens up: their overlap with a group's
union bounds how alike any member can be. Only groups that may hold a partner are
opened, and their members compared one by one.

Two sets that are alike enough also share some of their first tokens, in any
order that all sets keep to. So only these, with widespread tokens
put last, enter the matrix; no pair is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import components, saved
from ledgerlens.session import work_dir

SHINGLE = 4
PERCENT = 85
WIDESPREAD = 1 << 19  # tokens at most that are put last
CHUNK = 1 << 20  # tokens that a task counts at once
LIGHT_ROWS = 1 << 20  # rows of three numbers that are broadcast at once

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles. A text of fewer words is one shingle; without words it has none."""
    words = (text or b"").lower().split()
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))][: len(words)], np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(one) - SHINGLE + 1
    mixed = one[:n].copy()
    for i in range(1, SHINGLE):  # scrambled at each step, so that the order of words counts
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + one[i : i + n]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * _MIX)


def name_of(tokens: np.ndarray) -> int | None:
    """One number for a whole set; an empty set has none."""
    return int(np.array([xxhash.xxh3_64_intdigest(tokens.tobytes())], np.uint64).view(np.int64)[0]) if len(tokens) else None


def must_share(n: int | Column) -> int | Column:
    """How many of their first tokens two sets must share to be alike enough, if the smaller has n."""
    return 1 + (F.floor(n / 32) if isinstance(n, Column) else n // 32)


def first_tokens(tokens: np.ndarray, widespread: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The tokens that enter the matrix: rare ones first, then by hash."""
    often = np.zeros(len(tokens), np.int64)
    if len(widespread) and len(tokens):
        at = np.minimum(np.searchsorted(widespread, tokens), len(widespread) - 1)
        often = np.where(widespread[at] == tokens, counts[at], 0)
    n = len(tokens)
    return tokens[np.lexsort((tokens, often))[: n and n - -(-PERCENT * n // 100) + must_share(n)]]


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    both = int(np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Each set's name and size. Some rows also carry the tokens that several texts of the same chunk hold."""
    for texts in batches:
        rows, held, size = [], [], 0
        for i, text in enumerate(texts, 1):
            held.append(tokens := shingles(text))
            size += len(tokens)
            again = ([], [])
            if size > CHUNK or i == len(texts):
                found, counts = np.unique(np.concatenate(held), return_counts=True)
                again, held, size = (found[counts > 1].view(np.int64), counts[counts > 1]), [], 0
            rows.append((name_of(tokens), len(tokens), *again))
        names, sizes, often, times = zip(*rows, strict=True) if rows else ((),) * 4
        yield pd.DataFrame({"name": pd.array(names, "Int64"), "n": sizes, "often": often, "times": times})


def _compared(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([alike(shingles(x), shingles(y)) for x, y in zip(a, b, strict=True)], dtype=bool)


def _texts_of(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """``chosen`` (row_key, text_key, name) with the texts. It is broadcast in parts, so that the other texts are not shuffled."""
    chosen = saved(chosen)
    parts = 1 + chosen.count() // LIGHT_ROWS
    part = lambda i: F.broadcast(chosen.filter(F.pmod("row_key", F.lit(parts)) == i))
    return reduce(DataFrame.union, [texts.join(part(i), ["row_key", "text_key"]) for i in range(parts)])


def _links(pairs: DataFrame, texts: DataFrame, named: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) of sets that are alike, by their whole texts."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    firsts = named.groupBy("name").agg(F.min(F.struct("row_key", "text_key")).alias("first"))
    chosen = firsts.join(needed, "name", "left_semi").select("name", "first.*")
    held = _texts_of(chosen, texts).groupBy("name").agg(F.any_value("text").alias("text"))
    sides = [held.select(F.col("name").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab"]
    compare = F.pandas_udf(_compared, "boolean")
    return saved(pairs.join(sides[0], "a").join(sides[1], "b").filter(compare("a_text", "b_text")).select("a", "b"))


def _least_overlap(n: Column, low: Column, high: Column) -> Column:
    """How many first tokens a set of size n must share with a group whose sets
    have ``low`` to ``high`` tokens, to be alike enough to any of them.

    Alike sets of sizes n and m share 85/185 of n + m tokens. Those that are not
    among the first tokens of both lie behind the first ones of one of them.
    """
    behind = lambda m: m * (PERCENT / 100 - 1 / 32)
    need = lambda m: (n + m) * PERCENT / (100 + PERCENT) - F.greatest(behind(n), behind(m)) - 1
    low, high = F.greatest(low, n * PERCENT / 100), F.least(high, n * 100 / PERCENT)
    return F.greatest(must_share(F.floor(F.least(n, low))), F.least(need(low), need(high)))


def _pair_overlap(n: Column, m: Column) -> Column:
    """The same for two sets of sizes n and m."""
    behind = lambda size: F.ceil(PERCENT * size / 100) - must_share(size)
    return F.ceil(PERCENT * (n + m) / (100 + PERCENT)) - F.greatest(behind(n), behind(m))


def _promising(entries: DataFrame, holder: str) -> DataFrame:
    """The ``entries`` whose token has several holders, of those sets that keep enough
    of them to be alike to any other; ``common`` is how many a set keeps."""
    by_token, by_name = Window.partitionBy("token"), Window.partitionBy("name")
    held = entries.withColumn("low", F.min(holder).over(by_token)).withColumn("high", F.max(holder).over(by_token)).filter("low < high").drop("low", "high")
    smallest = F.floor(PERCENT * F.col("n") / 100)  # size of the smallest set that can be alike
    return saved(held.withColumn("common", F.count(F.lit(1)).over(by_name)).filter(F.col("common") >= must_share(smallest)))


def _sharing(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) that share enough first tokens for their whole texts to be worth comparing."""
    for side in "ab":
        pairs = pairs.join(lists.select(F.col("name").alias(side), F.col("n").alias(f"{side}_n"), F.col("tokens").alias(f"{side}_tokens")), side)
    enough = F.size(F.array_intersect("a_tokens", "b_tokens")) >= _pair_overlap(F.col("a_n"), F.col("b_n"))
    return saved(pairs.filter(enough).select("a", "b"))


def _sizes_fit(n: Column, m: Column) -> Column:
    """Whether sets of these sizes can be alike."""
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two texts are linked if their sets of word shingles have at least ``PERCENT``
    percent of their union in common; ``component_id`` is the smallest doc_id
    that links lead to. Null and wordless texts have no shingles and stand alone.
    Repeated rows stay repeated; a row without an id keeps a null one and takes its
    group's component_id, null if no other row is there. Other columns are ignored.
    Shingles and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("doc_id").alias("row_key"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    measure = F.pandas_udf(_measured, "struct<name:long,n:long,often:array<long>,times:array<long>>")
    marked = saved(texts.select("doc_id", "row_key", "text_key", measure("text").alias("m")).select("doc_id", "row_key", "text_key", "m.*"))
    named = marked.filter("n > 0").select("name", "row_key", "text_key")

    # The most frequent tokens count as widespread: as many as there is room for.
    often = saved(marked.select(F.explode(F.arrays_zip("often", "times")).alias("x")).groupBy("x.often").agg(F.sum("x.times").alias("times")))
    by_times = often.groupBy("times").count().toPandas().sort_values("times", ascending=False)
    left_out = by_times["times"][by_times["count"].cumsum() > WIDESPREAD]
    table = often.filter(F.col("times") > (int(left_out.max()) if len(left_out) else 0)).toPandas()
    order = np.argsort(known := table["often"].to_numpy(np.int64).view(np.uint64))
    widespread = spark.sparkContext.broadcast((known[order], table["times"].to_numpy(np.int64)[order]))

    @F.pandas_udf("struct<name:long,n:long,tokens:array<long>>")
    def firsts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch]
            yield pd.DataFrame({
                "name": pd.array([name_of(s) for s in sets], "Int64"), "n": [len(s) for s in sets],
                "tokens": [first_tokens(s, *widespread.value).view(np.int64) for s in sets],
            })

    folder = work_dir(spark, "first-tokens")
    texts.select(F.explode(F.array(firsts("text"))).alias("f")).select("f.name", "f.n", F.size("f.tokens").alias("firsts"), F.posexplode("f.tokens").alias("place", "token")).select(
        "name", "n", "token", (F.col("firsts") - F.col("place")).alias("left")  # first tokens from this one on
    ).write.parquet(folder)
    # Copies of a text give the same entries. They meet where their token is looked at, in the only shuffle of all first tokens.
    entries = _promising(spark.read.parquet(folder).repartition("token").distinct(), "name")

    # Groups: of the sets that it shares tokens with, each is compared with one of about its size that holds
    # the most tokens of others, so that the centre of a group is free of changes of its own.
    size_class = F.floor(F.log(F.col("n")) / np.log(100 / PERCENT))
    sized = entries.withColumn("size", size_class)
    centres = sized.groupBy("token", "size").agg(F.max(F.struct("common", "name")).alias("centre"), F.count(F.lit(1)).alias("sets"))
    centres = centres.filter("sets > 1").select("token", "size", F.col("centre.name").alias("a"))
    near = sized.join(centres, ["token", "size"]).filter("a <> name").groupBy("a", F.col("name").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    best = near.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b")
    lists = saved(entries.groupBy("name", "n").agg(F.collect_list("token").alias("tokens")))
    links = _links(_sharing(best, lists), texts, named)
    grouped = components(links).select(F.col("node").alias("name"), F.col("root").alias("own"))
    members = saved(entries.select("name", "n").distinct().join(grouped, "name", "left").withColumn("own", F.coalesce("own", "name")))
    weights = members.groupBy("own").agg(F.count(F.lit(1)).alias("weight"))
    members = saved(members.join(weights, "own"))

    # The matrix: which groups hold a token, in sets of which sizes. A set's tokens from one place on may all be a group's, so
    # a group can reach the overlap that it needs only if it holds one of the tokens before there are too few left.
    placed = _promising(entries.drop("common").join(members.select("name", "own", "weight"), "name"), "own")
    matrix = placed.groupBy("token", F.col("own").alias("group"), F.col("weight").alias("group_weight")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    n = F.col("n")
    fits = (100 * F.col("high") >= PERCENT * n) & (100 * n >= PERCENT * F.col("low")) & (F.col("left") >= _least_overlap(n, F.col("low"), F.col("high")))
    # Of two groups, the smaller one's members look into the larger one: one bound then speaks for many sets.
    larger = F.struct("group_weight", "group") > F.struct("weight", "own")
    opened = saved(placed.join(matrix, "token").filter(larger & fits).select(F.col("name").alias("a"), "n", "left", "token", "group"))
    inside = placed.select("token", F.col("own").alias("group"), F.col("name").alias("b"), F.col("n").alias("m"), F.col("left").alias("b_left"))
    m = F.col("m")
    # The first token that two sets share has as many after it in both.
    alike_enough = _sizes_fit(n, m) & (F.least("left", "b_left") >= _pair_overlap(n, m))
    pairs = _sharing(opened.join(inside, ["token", "group"]).filter(alike_enough).select("a", "b").distinct(), lists)
    links = links.union(_links(pairs, texts, named))

    roots = components(links).select(F.col("node").alias("name"), "root")
    ids = marked.groupBy("name").agg(F.min("doc_id").alias("first_id")).filter("name is not null")
    rooted = ids.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(lowest, "root").select("name", "component_id")
    out = marked.join(found, "name", "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_classes(spark, data_dir: str) -> DataFrame:
    """The class of similar texts of every document."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
