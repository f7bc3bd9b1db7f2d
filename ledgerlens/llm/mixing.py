"""Mixing sources to target weights by entropy balancing.

Every document can be taken 0, 1 or 2 times. Of all ways to do so that give
each source its target of words, the most even one tilts a document's odds by
exp(lambda * size), with one lambda per source. Newton steps solve the convex
dual for all lambdas at once, over counts per (source, size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved

WEIGHTS = (3, 1, 2)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5) -> DataFrame:
    """(skey, source_size, target) per source. A target stops at twice the
    source's size; filling sources in the order in which they reach that
    limit shares the excess by weight among the rest. One row per source."""
    per = sizes.groupBy("skey").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    order = Window.orderBy(F.col("skey").isNull(), "skey")
    per = per.withColumn("w", F.element_at(F.lit([float(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1))
    fill = Window.orderBy(2 * F.col("source_size") / F.col("w"), "skey")
    before = F.coalesce(F.sum(2 * F.col("source_size")).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("w").over(fill.rowsBetween(0, Window.unboundedFollowing))
    per = per.withColumn("level", (share * F.sum("source_size").over(Window.partitionBy()) - before) / rest)
    # From the first source that its level doesn't fill, the level is final.
    first = F.first(F.when(2 * F.col("source_size") >= F.col("level") * F.col("w"), F.col("level")), ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, 0))
    target = F.when(first.isNull(), 2.0 * F.col("source_size")).otherwise(F.least(2.0 * F.col("source_size"), first * F.col("w")))
    return per.select("skey", "source_size", target.alias("target"))


def _running_starts(plan: DataFrame) -> DataFrame:
    """``plan`` plus ``start``: n * rate summed over its source's rows of longer
    texts. Sums run inside narrow classes of sizes first and then over the
    classes' totals, so that no task holds a whole source."""
    plan = plan.withColumn("_class", F.floor(8 * F.log2(F.col("size") + 1)))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = plan.groupBy("skey", "_class").agg(F.sum(F.col("n") * F.col("rate")).alias("_total"))
    totals = totals.withColumn("_base", F.coalesce(F.sum("_total").over(before("skey").orderBy(F.desc("_class"))), F.lit(0)))
    inside = F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before("skey", "_class").orderBy(F.desc("size"), "_bin")), F.lit(0))
    same = F.col("p.skey").eqNullSafe(F.col("t.skey")) & (F.col("p._class") == F.col("t._class"))
    return plan.withColumn("_inside", inside).alias("p").join(totals.alias("t"), same).select(
        "p.skey", "p.size", "p._bin", "p.n", "p.source_size", "p.target", "p.rate", (F.col("_base") + F.col("_inside")).alias("start"))


def mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, rounds: int = 60) -> DataFrame:
    """``docs`` (with ``size``, its words) plus source_size, target and copies.

    A null source is a source of its own, the last one. Documents of size 0
    are taken once. Rounding runs along each source from long to short texts,
    so the words taken stay near the target; the order among equal sizes is
    fixed by a hash and the id, so reruns agree.
    """
    docs = docs.withColumn("skey", F.col("source")).withColumn("_bin", F.pmod(F.xxhash64("doc_id"), F.lit(64)).cast("int"))
    fine = saved(docs.groupBy("skey", "size", "_bin").agg(F.count(F.lit(1)).alias("n")))
    sizes = fine.groupBy("skey", "size").agg(F.sum("n").alias("n"))
    goals = source_targets(sizes, weights, share)
    unit = F.greatest(F.lit(1.0), F.col("source_size") / F.col("docs"))
    per = sizes.groupBy("skey").agg(F.sum("n").alias("docs"))
    state = goals.alias("g").join(per.alias("p"), F.col("g.skey").eqNullSafe(F.col("p.skey"))).select(
        "g.*", unit.alias("unit"), F.lit(0.0).alias("x"), F.lit(-1e6).alias("lo"), F.lit(1e6).alias("hi"), F.lit(1.0).alias("miss"))
    state, sizes = saved(state), saved(sizes)
    for _ in range(rounds):
        z = F.col("h.size") / F.col("s.unit")
        rate = 1 / (1 + F.exp(-F.col("s.x") * z))
        sums = sizes.alias("h").join(state.alias("s"), F.col("h.skey").eqNullSafe(F.col("s.skey"))).groupBy("h.skey").agg(
            F.sum(2 * F.col("n") * F.col("size") * rate).alias("got"), F.sum(2 * F.col("n") * F.col("size") * z * rate * (1 - rate)).alias("slope"))
        s = state.alias("s").join(sums.alias("t"), F.col("s.skey").eqNullSafe(F.col("t.skey"))).select("s.*", "got", "slope")
        over = F.col("got") > F.col("target")
        s = s.withColumn("hi", F.when(over, F.col("x")).otherwise(F.col("hi"))).withColumn("lo", F.when(over, F.col("lo")).otherwise(F.col("x")))
        newton = F.col("x") - (F.col("got") - F.col("target")) / F.greatest("slope", F.lit(1e-300))
        # A step that leaves the bracket goes to a point inside it instead.
        inside = F.when((F.col("lo") > -1e6) & (F.col("hi") < 1e6), (F.col("lo") + F.col("hi")) / 2).when(over, F.col("x") - 1 - F.abs("x")).otherwise(F.col("x") + 1 + F.abs("x"))
        miss = F.when(F.col("target") >= 2 * F.col("source_size"), 0.0).otherwise(F.abs(F.col("got") - F.col("target")) / F.greatest("target", F.lit(1.0)))
        near = F.abs(newton - F.col("x")) <= 4 * (1 + F.abs("x"))
        step = F.when(miss < 1e-7, F.col("x")).when((newton > F.col("lo")) & (newton < F.col("hi")) & near, newton).otherwise(inside)
        state = saved(s.select("skey", "source_size", "target", "unit", F.round(step, 12).alias("x"), "lo", "hi", miss.alias("miss")))
        if (state.agg(F.max("miss")).first()[0] or 0) < 1e-7:
            break
    rate = F.when(F.col("target") >= 2 * F.col("source_size"), 2.0).otherwise(2 / (1 + F.exp(-F.col("x") * F.col("h.size") / F.col("unit"))))
    million = F.when(F.col("h.size") == 0, F.lit(1_000_000)).otherwise(F.round(rate * 1_000_000)).cast("long")
    plan = fine.alias("h").join(state.alias("s"), F.col("h.skey").eqNullSafe(F.col("s.skey"))).select("h.*", "source_size", "target", million.alias("rate"))
    plan = saved(_running_starts(plan))
    place = F.row_number().over(Window.partitionBy("skey", "size", "_bin").orderBy("_hash", "doc_id"))
    placed = docs.withColumn("_hash", F.xxhash64("doc_id", F.lit(7))).withColumn("_place", place)
    on = (F.col("d.size") == F.col("p.size")) & (F.col("d._bin") == F.col("p._bin")) & F.col("d.skey").eqNullSafe(F.col("p.skey"))
    upto = lambda k: F.floor((F.col("start") + k * F.col("rate") + 500_000) / 1_000_000)
    return placed.alias("d").join(plan.alias("p"), on).select(
        *[F.col(f"d.`{c}`") for c in docs.columns if c not in ("skey", "_bin")], "source_size", "target",
        (upto(F.col("_place")) - upto(F.col("_place") - 1)).cast("long").alias("copies"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
