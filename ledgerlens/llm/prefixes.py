"""The prefix tree of many conversations: which turns they open with in common.

Conversations are cut into blocks of a fixed number of turns. A running digest
names everything up to a block's end, so conversations that agree so far meet
in one group. Where all of a group go on with the same block, or only one is
left, its turns are nodes as they stand. Only blocks at which the group parts
are looked at turn by turn.

The tree then falls into chains: the nodes that share their smallest
conversation. Each chain adds its sums to the nodes it hangs from, so no pass
over the depths is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved

BLOCK = 4  # turns
IDS = 100_000  # ids from so wide a range are joined to one text before hashing
NODE = ["depth", "a", "b"]


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, from 1 in each conversation: by turn, nulls
    first, then by role and text. Null roles and texts become empty."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    by = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return filled.withColumn("place", F.row_number().over(by).cast("long"))


def _digest(place: Column, seed: str) -> Column:
    """Digests of turns at their places; combined by exclusive or, they name a sequence."""
    return F.xxhash64(F.lit(seed), place, "role", "text")


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns, and digests (a, b) of all turns before it (a0, b0) and to its end."""
    marked = turns.select(
        "conv_id", F.col("place").alias("depth"), F.floor((F.col("place") - 1) / BLOCK).alias("block"),
        _digest(F.col("place"), "a").alias("a"), _digest(F.col("place"), "b").alias("b"), F.octet_length("text").cast("long").alias("bytes"),
    )
    blocks = marked.groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list(F.struct("depth", "a", "b", "bytes"))).alias("turns"), F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb")
    )
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    run = blocks.withColumns({"a": F.bit_xor("xa").over(so_far), "b": F.bit_xor("xb").over(so_far)})
    return run.select("conv_id", "block", "turns", "a", "b", F.col("a").bitwiseXOR(F.col("xa")).alias("a0"), F.col("b").bitwiseXOR(F.col("xb")).alias("b0"))


def _steps(a0: str, b0: str, turns: str) -> Column:
    """The nodes along a block's turns: (depth, a, b, bytes, and a0, b0 of the node above)."""
    start = F.struct(F.col(a0).alias("a"), F.col(b0).alias("b"), F.array().cast("array<struct<depth:bigint,a:bigint,b:bigint,bytes:bigint,a0:bigint,b0:bigint>>").alias("out"))

    def step(s: Column, t: Column) -> Column:
        a, b = s["a"].bitwiseXOR(t["a"]), s["b"].bitwiseXOR(t["b"])
        node = F.struct(t["depth"].alias("depth"), a.alias("a"), b.alias("b"), t["bytes"].alias("bytes"), s["a"].alias("a0"), s["b"].alias("b0"))
        return F.struct(a.alias("a"), b.alias("b"), F.concat(s["out"], F.array(node)).alias("out"))

    return F.aggregate(turns, start, step, lambda s: s["out"])


def _nodes(blocks: DataFrame) -> DataFrame:
    """(depth, a, b, bytes, a0, b0, conv_id, n_convs) of every node but the root."""
    same = blocks.groupBy("block", "a0", "b0", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("turns").alias("turns"))
    same = saved(same)  # one row per distinct block after the same turns
    start = F.struct("block", "a0", "b0").alias("start")
    ways = same.groupBy("block", "a0", "b0").agg(F.count(F.lit(1)).alias("ways")).filter("ways > 1").select(start, "ways")
    # Both sides are dealt out anew by the joint key, so a large group can be split.
    parts = same.select(start, "*").join(ways, "start", "left")
    nodes = parts.withColumn("x", F.explode(_steps("a0", "b0", "turns"))).select("ways", "conv_id", "n_convs", "x.*")
    whole = nodes.filter("ways is null").select(*NODE, "bytes", "a0", "b0", "conv_id", "n_convs")
    parted = nodes.filter("ways is not null").groupBy(*NODE).agg(
        *[F.any_value(c).alias(c) for c in ("bytes", "a0", "b0")], F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    return whole.unionByName(parted)


def _hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined ids, from rows sorted by node and range."""
    node, digest = None, None
    for frame in frames:
        out = []
        for depth, a, b, ids in zip(frame["depth"], frame["a"], frame["b"], frame["ids"], strict=True):
            if node != (depth, a, b):
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (depth, a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(out, columns=[*NODE, "ends"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of ``turns`` (conv_id, turn, role, text).

    A node at depth d stands for the conversations whose first d turns are the
    same; the root (depth 0) for all. ``conv_id`` is the smallest of them and
    ``parent_conv_id`` that of the node above. ``n_convs`` counts them, ``n_children`` the
    ways they go on, ``n_leaves`` the childless nodes from here down. ``saved_tokens``
    sums (n_convs - 1) times the last text's bytes from here down: what sharing
    these turns saves. ``ends_sha256`` hashes the ids that end here.

    Turns go by ``turn``, nulls first, equal ones by role and text; repeated
    rows are turns of their own. Null roles and texts are empty. Rows without a
    conv_id belong to no conversation. ``conversations`` (conv_id) names ones
    that may have no turns. No conversations: no rows.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    known = saved(known.filter("conv_id is not null").distinct())
    blocks = saved(_blocks(in_order(turns.filter("conv_id is not null"))))
    zero = F.lit(0).cast("long")
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    root = root.select(*[zero.alias(c) for c in (*NODE, "bytes")], F.lit(None).cast("long").alias("a0"), F.lit(None).cast("long").alias("b0"), "conv_id", "n_convs")
    nodes = saved(_nodes(blocks).unionByName(root))

    # Chains: the nodes of one smallest conversation, from where it leaves another to its end.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    cost = (F.col("n_convs") - 1) * F.col("bytes")
    placed = nodes.withColumns({"saved_here": F.sum(cost).over(below), "is_last": F.row_number().over(below) == 1})
    chains = nodes.groupBy("conv_id").agg(
        F.min_by(F.struct("depth", "a0", "b0"), "depth").alias("top"), F.max_by(F.struct(*NODE), "depth").alias("last"), F.sum(cost).alias("total")
    )
    heads = saved(chains.select("conv_id", "total", F.col("top.depth").alias("top"), F.col("top.a0").alias("a0"), F.col("top.b0").alias("b0"), "last"))
    hung = heads.filter("top > 0").select((F.col("top") - 1).alias("depth"), F.col("a0").alias("a"), F.col("b0").alias("b"))
    # A chain ends in a leaf unless others hang from its last node.
    inner = hung.distinct().select(F.struct(*NODE).alias("last"), F.lit(0).alias("leaf"))
    parents = nodes.select((F.col("depth") + 1).alias("top"), F.col("a").alias("a0"), F.col("b").alias("b0"), F.col("conv_id").alias("above_id"))
    sums = heads.join(inner, "last", "left").join(parents, ["top", "a0", "b0"], "left")
    sums = saved(sums.select("conv_id", "top", "total", F.coalesce("leaf", F.lit(1)).alias("leaf"), "above_id"))

    # Each chain's sums go to the nodes above it, which lie on its conversation's own way.
    way = blocks.join(sums.filter("top > 1"), "conv_id").filter(F.col("block") * BLOCK + 1 < F.col("top"))
    above = way.withColumn("x", F.explode(_steps("a0", "b0", "turns"))).filter("x.depth < top").select("x.depth", "x.a", "x.b", "total", "leaf")
    above = above.union(sums.filter("top > 0").select(zero, zero, zero, "total", "leaf"))
    added = above.groupBy(*NODE).agg(F.sum("total").alias("more_saved"), F.sum("leaf").alias("more_leaves"))
    children = hung.groupBy(*NODE).agg(F.count(F.lit(1)).alias("branches"))

    ends = blocks.groupBy("conv_id").agg(F.max_by(F.struct((F.element_at("turns", -1)["depth"]).alias("depth"), "a", "b"), "block").alias("end"))
    ends = known.join(ends, "conv_id", "left").select("conv_id", *[F.coalesce(f"end.{c}", zero).alias(c) for c in NODE])
    ranges = ends.groupBy(*NODE, F.expr(f"conv_id div {IDS}").alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    hashes = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInPandas(_hashed, "depth long, a long, b long, ends string")

    full = placed.join(added, NODE, "left").join(children, NODE, "left").join(hashes, NODE, "left")
    return (
        full.join(sums.select("conv_id", "top", "leaf", "above_id"), "conv_id")
        .select(
            "conv_id", "depth",
            F.when(F.col("depth") == F.col("top"), F.col("above_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
            "n_convs",
            (F.coalesce("branches", zero) + F.when(F.col("is_last"), 0).otherwise(1)).alias("n_children"),
            (F.col("leaf") + F.coalesce("more_leaves", zero)).cast("long").alias("n_leaves"),
            (F.col("saved_here") + F.coalesce("more_saved", zero)).alias("saved_tokens"),
            F.coalesce("ends", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
