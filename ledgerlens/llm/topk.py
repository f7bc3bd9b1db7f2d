"""Exact nearest binary codes by incremental multi-index hashing.

Codes are cut into segments, each with an index from value to codes. A query
looks up ever more distant segment values. Once radius r is searched in turn over all
segments, every code within r bits has been met, so the search ends when the
k-th verified distance is at most r.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, WIDTH = 4, 16
VALUES = np.arange(1 << WIDTH, dtype=np.uint64)
SHELLS = [VALUES[np.bitwise_count(VALUES) == r].astype(np.int64) for r in range(WIDTH + 1)]


def nearest(codes: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and distances of all codes up to the k-th distance."""
    parts = [((codes >> np.uint64(WIDTH * s)) & np.uint64(0xFFFF)).astype(np.int64) for s in range(SEGMENTS)]
    order = [np.argsort(p, kind="stable") for p in parts]
    starts = [np.searchsorted(p[o], np.arange((1 << WIDTH) + 1)) for p, o in zip(parts, order, strict=True)]
    found = []
    for q in queries:
        far = np.full(len(codes), 255, np.uint8)
        counts = np.zeros(65, np.int64)
        for r in range(65):
            s, shell = r % SEGMENTS, SHELLS[r // SEGMENTS]
            probes = ((int(q) >> (WIDTH * s)) & 0xFFFF) ^ shell
            a, n = starts[s][probes], starts[s][probes + 1] - starts[s][probes]
            a, n = a[n > 0], n[n > 0]
            met = order[s][np.repeat(a - np.r_[0, n.cumsum()[:-1]], n) + np.arange(n.sum())] if len(n) else np.zeros(0, np.int64)
            met = met[far[met] == 255]
            far[met] = np.bitwise_count(codes[met] ^ q)
            counts += np.bincount(far[met], minlength=65)
            if counts[: r + 1].sum() >= min(k, len(codes)):
                break
        limit = np.searchsorted(counts.cumsum(), min(k, len(codes)))
        at = np.flatnonzero(far <= limit)
        found.append((at, far[at]))
    return found


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code): the signs of the first 64 numbers as bits. Null vectors and numbers give zeros."""
    bits = F.transform(F.slice(F.coalesce("embedding", F.array().cast("array<float>")), 1, 64), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return vectors.select("vec_id", F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)).alias("code"))


def top_k(codes: DataFrame, queries: DataFrame, k: int = 10, block: int = 65536, query_block: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, distance): the k nearest other rows of each query.

    Ties go to the smaller id. Equal codes are searched once and keep their
    k + 1 smallest ids, which is all that a result can hold. Both sides are
    dealt out in blocks, and each task searches one block for one set of queries.
    """
    first = Window.partitionBy("code").orderBy("vec_id")
    ids = codes.filter("vec_id is not null").distinct().withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k + 1)
    classes = ids.groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    deal = lambda n, size: max(1, -(-n // size))
    n_blocks, n_sets = deal(classes.count(), block), deal(queries.count(), query_block)
    blocks = classes.groupBy(F.pmod(F.xxhash64("code"), F.lit(n_blocks)).alias("b")).agg(F.collect_list("code").alias("codes"), F.collect_list("ids").alias("ids"))
    sets = queries.distinct().groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_sets)).alias("s")).agg(F.collect_list(F.struct("vec_id", "code")).alias("queries"))
    each = blocks.withColumn("s", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_sets - 1).cast("long"))))

    @F.pandas_udf("array<struct<query_id:long,vec_id:long,distance:int>>")
    def search(codes: pd.Series, ids: pd.Series, queries: pd.Series) -> pd.Series:
        out = []
        for c, i, qs in zip(codes, ids, queries, strict=True):
            met = nearest(np.asarray(c, np.int64).view(np.uint64), np.array([q["code"] for q in qs], np.int64).view(np.uint64), k + 1)
            rows = []
            for q, (at, far) in zip(qs, met, strict=True):
                own = sorted((int(d), int(v)) for p, d in zip(at, far, strict=True) for v in i[p] if v != q["vec_id"])[:k]
                rows += [{"query_id": int(q["vec_id"]), "vec_id": v, "distance": d} for d, v in own]
            out.append(rows)
        return pd.Series(out)

    found = each.join(sets, "s").select(F.explode(search("codes", "ids", "queries")).alias("x")).select("x.*")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The ten nearest codes of every hundredth vector, among all vectors."""
    codes = sign_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(codes, codes.filter("vec_id % 100 = 0"))
