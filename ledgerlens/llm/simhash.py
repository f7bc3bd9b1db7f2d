"""Near-duplicate documents by SimHash, with covering bit masks.

Every bit position gets a nonzero code of ``distance + 1`` bits. Each nonzero
vector v of that length makes one mask, of the positions whose code has an
odd product with v. Any ``distance`` differing bits leave some v orthogonal to all their
codes, so two fingerprints within the distance agree under at least one mask:
no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import components, saved

BITS = 64
BUCKET_ROWS = 1024


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))),
        np.uint64,
    )
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65536):  # bounded memory for very long texts
        ones += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def masks(distance: int) -> list[int]:
    """One signed 64-bit mask for each nonzero vector of distance + 1 bits."""
    top = 1 << (distance + 1)
    code = [1 + i * (top - 1) // BITS if top - 1 > BITS else 1 + i % (top - 1) for i in range(BITS)]
    found = [sum(bin(code[i] & v).count("1") % 2 << i for i in range(BITS)) for v in range(1, top)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in found]


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect whatever lies within the distance.

    Small buckets are compared in memory and give a spanning set of links.
    In larger ones, each fingerprint goes to every point within half the
    distance, among the bits its mask leaves free; those that meet there are
    within the distance, and all link to the smallest: work grows with the
    bucket, not with its square.
    """
    half, odd = distance // 2, distance % 2
    table = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).alias("m")) for i, m in enumerate(masks(distance))])
    keyed = prints.select("f", F.explode(table).alias("x")).select("x.t", "x.m", (F.col("x.m").bitwiseAND(F.col("f"))).alias("k"), "f")
    sizes = keyed.groupBy("t", "k").agg(F.count(F.lit(1)).alias("n"), F.min("f").alias("low"), F.max("f").alias("high"))
    sizes = saved(sizes.filter("n > 1"))
    pairs = sizes.filter("n = 2").filter(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= distance).select(F.col("low").alias("a"), F.col("high").alias("b"))
    members = keyed.join(sizes.filter("n > 2").select("t", "k", "n"), ["t", "k"])

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def spanning(groups: pd.Series) -> pd.Series:
        def one(values) -> list[dict]:
            v = np.sort(np.asarray(values, np.int64))
            left, out = np.arange(1, len(v)), []
            queue = [0]
            while queue:  # walk from each fingerprint to those not yet reached
                at = queue.pop()
                near = np.bitwise_count((v[left] ^ v[at]).view(np.uint64)) <= distance
                out += [{"a": int(v[at]), "b": int(v[j])} for j in left[near]]
                queue += left[near].tolist()
                left = left[~near]
                if not queue and len(left):
                    queue, left = [left[0]], left[1:]
            return out

        return groups.map(one)

    small = (
        members.filter(F.col("n") <= BUCKET_ROWS).groupBy("t", "k").agg(F.collect_list("f").alias("fs"))
        .select(F.explode(spanning("fs")).alias("x")).select("x.a", "x.b")
    )
    flips = [0]
    for _ in range(half + odd):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    signed = np.array(flips, np.uint64).view(np.int64)
    steps = F.filter(F.lit(signed), lambda s: s.bitwiseAND(F.col("m")) == 0)
    near = (
        members.filter(F.col("n") > BUCKET_ROWS).select("f", F.explode(steps).alias("s"))
        .select("f", F.col("f").bitwiseXOR(F.col("s")).alias("p")).distinct()
    )
    if odd:
        raise ValueError("the distance must be even")
    star = near.groupBy("p").agg(F.min("f").alias("b"))
    large = near.join(star, "p").filter("f <> b").select(F.col("f").alias("a"), "b")
    return pairs.union(small).union(large).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, f, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Null and
    wordless texts share fingerprint 0. Repeated rows stay repeated; rows
    without an id keep a null one and join the group of their fingerprint.
    """
    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series([fingerprint(x, shingle) for x in t], dtype="int64")

    marked = saved(docs.select("doc_id", prints(F.col("text").cast("binary")).alias("f")))
    firsts = saved(marked.groupBy("f").agg(F.min("doc_id").alias("first_id")))
    groups = components(_links(firsts.select("f"), distance)).select(F.col("node").alias("f"), "root")
    rooted = firsts.join(groups, "f", "left").withColumn("root", F.coalesce("root", "f"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("f", "component_id"), "f").select("doc_id", "f", "component_id")


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
