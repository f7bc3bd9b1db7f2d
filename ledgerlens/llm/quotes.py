"""Conversations from messages that quote each other.

A passage behind '>' marks is text of an earlier message: all of it, or some
of its paragraphs. Passages of every level are normalised and hashed, and
joined to the bodies and paragraphs with that text. The fewer marks stand
before a passage, the nearer is the message it names.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved

LINE = re.compile(r"\r?\n")
MARK = re.compile(r"(?:[ \t]*>)+")


def _passages(runs: list[list[str]]) -> list[tuple[int, bytes]]:
    """(length, hash) of the text of all runs of lines, then of each run and paragraph."""
    texts = {" ".join(" ".join(line for run in runs for line in run).lower().split()): None}
    for run in runs:
        paragraphs = [[]]
        for line in run:
            if words := line.lower().split():
                paragraphs[-1] += words
            elif paragraphs[-1]:
                paragraphs.append([])
        texts[" ".join(w for p in paragraphs for w in p)] = None
        texts |= dict.fromkeys(" ".join(p) for p in paragraphs)
    return [(len(t), hashlib.blake2b(t.encode(), digest_size=16).digest()) for t in texts if t]


def parse(text: str | None) -> tuple[str, list[dict], list[dict]]:
    """The text without quotes, its own passages, and the quoted ones with their levels."""
    levels: dict[int, list[list[str]]] = {0: []}
    last = None
    for line in LINE.split(text or ""):
        level = 0
        if m := MARK.match(line):
            level, line = m[0].count(">"), line[m.end() :].removeprefix(" ")
        if level != last:
            levels.setdefault(level, []).append([])
        levels[level][-1].append(line)
        last = level
    own = levels.pop(0)
    quoted = [{"level": level, "size": -n, "key": k} for level, runs in levels.items() for n, k in _passages(runs)]
    return "\n".join(line for run in own for line in run).strip(" "), [{"key": k, "part": i > 0} for i, (_, k) in enumerate(_passages(own))], quoted


def link_quotes(messages: DataFrame) -> DataFrame:
    """Messages (message_id, scope, sent, text) as conversations without quotes.

    Adds body, parent_id, conversation_id (the first message's id) and depth,
    by which replies are ordered. A passage's original is the earliest message of its scope
    with that body, or else with that paragraph, sent before the reply. The parent is the original
    of the passage with the fewest marks, and of several the longest; a message without one begins
    a conversation. Repeated message ids keep one row. Null texts have no body and quote nothing.
    """
    @F.pandas_udf("struct<body:string,own:array<struct<key:binary,part:boolean>>,quoted:array<struct<level:int,size:int,key:binary>>>")
    def parsed_text(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse(t) for t in texts], columns=["body", "own", "quoted"])

    parsed = messages.dropDuplicates(["message_id"]).withColumn("_p", parsed_text("text"))
    parsed = saved(parsed.withColumns({"body": F.col("_p.body"), "_own": F.col("_p.own"), "_quoted": F.col("_p.quoted")}).drop("_p", "text"))
    order = F.struct("sent", "message_id")
    owned = parsed.select("scope", order.alias("_at"), F.explode("_own").alias("o")).select("scope", "_at", "o.key", "o.part")
    firsts = owned.groupBy("scope", "key").agg(F.min(F.when(~F.col("part"), F.col("_at"))).alias("_whole"), F.min("_at").alias("_any"))
    asked = parsed.select("scope", order.alias("_at"), F.explode("_quoted").alias("q")).select("scope", "_at", "q.*")
    original = F.when(F.col("_whole") < F.col("_at"), F.col("_whole")).when(F.col("_any") < F.col("_at"), F.col("_any"))
    found = asked.join(firsts, ["scope", "key"]).withColumn("_to", original).filter("_to is not null")
    parents = found.groupBy(F.col("_at.message_id").alias("message_id")).agg(F.min(F.struct("level", "size", "_to")).alias("_best"))
    linked = parsed.drop("_own", "_quoted").join(parents.select("message_id", F.col("_best._to.message_id").alias("parent_id")), "message_id", "left")
    linked = saved(linked)
    # Each round doubles how far a message looks back.
    up = saved(linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("long").alias("depth")))
    while True:
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_more"))
        new = saved(up.join(above, "top").select("message_id", F.col("_top").alias("top"), (F.col("depth") + F.col("_more")).alias("depth")))
        if new.agg(F.sum("depth")).first() == up.agg(F.sum("depth")).first():
            break
        up = new
    return linked.join(up.withColumnRenamed("top", "conversation_id"), "message_id")
