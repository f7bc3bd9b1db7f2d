"""Secret scans through a trigram index.

Each rule's pattern gives a Boolean query: every clause must hold, and a
clause holds when all trigrams of one of its strings occur. Postings of those
trigrams are intersected to find candidate texts, and only candidates are
searched with the pattern. A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re._parser as regex
from functools import reduce
from itertools import product
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_dir


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the group whose length counts
    least: int = 1  # shorter matches are dropped


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Clauses of alternatives of trigrams, all in lower case; empty if the
    pattern has no mandatory trigram."""
    clauses: list[list[list[str]]] = []

    def close(runs: set[str]) -> None:
        if min(map(len, runs)) >= 3:
            clauses.append([sorted({r[i : i + 3] for i in range(len(r) - 2)}) for r in sorted(runs)])

    def exact(items) -> set[str] | None:
        """All strings that ``items`` match, if they are few."""
        found = {""}
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                part = {chr(arg).lower()}
            elif name == "SUBPATTERN":
                part = exact(arg[3])
            elif name == "BRANCH":
                parts = [exact(x) for x in arg[1]]
                part = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and arg[1] == 1:
                inner = exact(arg[2])
                part = inner and inner | ({""} if arg[0] == 0 else set())
            elif name == "IN" and all(str(x) == "LITERAL" for x, _ in arg):
                part = {chr(x).lower() for _, x in arg}
            else:
                part = None
            if part is None or len(found) * len(part) > 64:
                return None
            found = {a + b for a, b in product(found, part)}
        return found

    runs = {""}
    for item in regex.parse(pattern):
        part = exact([item])
        if part is None or len(runs) * len(part) > 64:
            close(runs)
            runs = part or {""}
        else:
            runs = {a + b for a, b in product(runs, part)}
    close(runs)
    return clauses


def _candidates(docs: DataFrame, rules) -> DataFrame:
    """(text_key, rules) for texts whose postings satisfy a rule's query."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted({g for q in queries.values() for c in q for a in c for g in a})
    low = F.lower("text")
    found = F.filter(F.array(*map(F.lit, grams)), lambda g: F.contains(F.col("_low"), g))
    postings = docs.select(_key().alias("text_key"), low.alias("_low")).select("text_key", F.explode(found).alias("gram"))
    held = postings.groupBy("text_key").agg(F.collect_set("gram").alias("_grams"))  # at most all the queries' trigrams
    has = lambda gs: reduce(and_, [F.array_contains("_grams", g) for g in gs])
    meets = lambda q: reduce(and_, [reduce(or_, [has(a) for a in c]) for c in q])
    names = F.filter(F.array(*[F.when(meets(q), F.lit(k)) for k, q in queries.items()]), lambda x: x.isNotNull())
    # Written out, so that the planner knows its size when it picks the join.
    path = work_dir(docs.sparkSession, "secret-candidates")
    held.select("text_key", names.alias("_rules")).filter(F.size("_rules") > 0).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _key() -> Column:
    return F.xxhash64("text")


def _running(lengths: Column) -> Column:
    """Sums of ``lengths`` before each element, by blocks: the work for n
    elements stays near n, where appending to one array would take n squared."""
    size = 256
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / size).cast("int")), lambda b: F.slice(lengths, b * size + 1, size))
    sums = lambda xs: F.aggregate(xs, F.array(F.lit(0)), lambda s, x: F.array_append(s, F.element_at(s, -1) + x))
    inner = F.transform(blocks, sums)
    starts = F.slice(sums(F.transform(inner, lambda s: F.element_at(s, -1))), 1, F.size(inner))
    return F.flatten(F.zip_with(F.transform(inner, lambda s: F.slice(s, 1, F.size(s) - 1)), starts, lambda s, at: F.transform(s, lambda x: x + at)))


def _long_enough(rule: Rule):
    return lambda x: x["m"] >= rule.least


def _span(i: int, rule: Rule):
    start = lambda x: x["at"] + x["gap"]
    return lambda x: F.struct(start(x).alias("start"), F.lit(i).alias("rule"), F.lit(rule.kind).alias("kind"), (start(x) + x["n"]).alias("end"))


def secret_spans(docs: DataFrame, rules=RULES) -> DataFrame:
    """``docs`` plus ``secrets``: an array of (start, rule, kind, end), in order.

    Positions count code points, ends are exclusive. A rule's matches are the
    leftmost non-overlapping ones, without those that are too short. Null and
    empty texts have none; equal texts share postings and get equal spans.
    """
    joined = docs.withColumn("_key", _key()).join(_candidates(docs, rules).withColumnRenamed("text_key", "_key"), "_key", "left")
    spans = []
    for i, r in enumerate(rules):
        name = f"_{r.kind}"
        hit = F.array_contains("_rules", r.kind) if trigram_query(r.pattern) else F.lit(True)
        # Runs that are long enough come first: a text without one needs no cutting.
        least = r.pattern[:-1] + f"{{{r.least},}}" if r.kind == "hex" else r.pattern
        text = F.when(hit & F.col("text").rlike(least), F.col("text"))
        joined = joined.withColumn(name, F.struct(
            F.transform(F.split(text, r.pattern, -1), lambda x: F.length(x)).alias("gaps"),
            F.transform(F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)), lambda x: F.length(x)).alias("sizes"),
            F.transform(F.regexp_extract_all(text, F.lit(r.pattern), F.lit(r.group)), lambda x: F.length(x)).alias("counted"),
        ))
        c = F.col(name)
        n = F.size(c["sizes"])
        before = _running(F.zip_with(F.slice(c["gaps"], 1, n), c["sizes"], lambda a, b: a + b))
        rows = F.arrays_zip(before.alias("at"), F.slice(c["gaps"], 1, n).alias("gap"), c["sizes"].alias("n"), c["counted"].alias("m"))
        found = F.transform(F.filter(rows, _long_enough(r)), _span(i, r))
        spans.append(F.when(n > 0, found))
    empty = F.expr("cast(array() as array<struct<start:int,rule:int,kind:string,end:int>>)")
    merged = F.array_sort(F.flatten(F.array(*[F.coalesce(s, empty) for s in spans])))
    return joined.withColumn("secrets", merged).drop("_key", "_rules", *[f"_{r.kind}" for r in rules])


def masked(docs: DataFrame, rules=RULES, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret span in ``text`` replaced by ``mark``;
    overlapping spans become one."""
    s = F.col("secrets")
    step = lambda acc, x: F.struct(
        F.when(x["end"] <= acc["at"], acc["out"]).otherwise(
            F.concat(acc["out"], F.when(x["start"] >= acc["at"], F.concat(F.substring(F.col("text"), acc["at"] + 1, x["start"] - acc["at"]), F.lit(mark))).otherwise(F.lit("")))).alias("out"),
        F.greatest(acc["at"], x["end"]).alias("at"))
    text = F.aggregate(s, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    found = secret_spans(docs, rules)
    return found.withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))).select(*docs.columns)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds and all spans."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    line = lambda xs: F.array_join(F.transform(xs, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(line(F.filter("secrets", lambda x: x["rule"] < 3)), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"),
    )
