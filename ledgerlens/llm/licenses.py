"""Licence scans with a positional index of rare words.

Templates are indexed by word and position. In each file, every template's
rarest words (by document frequency over the corpus) are looked up; the other
words' postings are intersected at their places relative to them. Templates of
one phrase must match fully, so one word finds them; longer notices need most
words and a key phrase, and are looked up by one word more than may be missing.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Notice(NamedTuple):
    label: str
    text: str
    key: str = ""  # must stand in the file; empty: all words must match


BASE = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
NOTICES = (
    Notice("gpl-2", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license", "version 2 of the license"),
    Notice("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license", "version 3 of the license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)


def _words(text: str) -> list[bytes]:
    return WORD.findall(text.encode())


def scan_licenses(docs: DataFrame, base=BASE, notices=NOTICES, least: float = 0.8) -> DataFrame:
    """``docs`` plus a struct ``license``. Null and empty texts match nothing;
    rows are scanned one by one, so repeated rows get equal results."""
    templates = [(_words(n.text), _words(n.key)) for n in (*base, *notices)]
    vocabulary = sorted({w for t, _ in templates for w in t})

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        known = set(vocabulary)
        at = {w: i for i, w in enumerate(vocabulary)}
        return texts.map(lambda t: [at[w] for w in known.intersection(WORD.findall((t or b"").lower()))])

    # One count for each word of the templates.
    seen = docs.select(F.explode(present(F.col("text").cast("binary"))).alias("w")).groupBy("w").count().collect()
    frequency = {vocabulary[r.w]: r["count"] for r in seen}
    labels, n_base = [n.label for n in (*base, *notices)], len(base)
    anchors: dict[bytes, list[tuple[int, int]]] = {}  # template and position
    for k, (t, _) in enumerate(templates):
        missing = 0 if k < n_base else sum((len(t) - n) / len(t) >= least for n in range(1, len(t) + 1))
        for i in sorted(range(len(t)), key=lambda i: (frequency.get(t[i], 0), i))[: missing + 1]:
            anchors.setdefault(t[i], []).append((k, i))

    def scan(text: bytes | None) -> tuple:
        words = WORD.findall((text or b"").lower())
        starts: list[int] = []
        found, more, score = set(), set(), 0.0
        tried = set()
        for at in [i for i, w in enumerate(words) if w in anchors] if anchors.keys() & set(words) else []:
            for k, i in anchors[words[at]]:
                t, key = templates[k]
                start = at - i
                if (k, start) in tried:
                    continue
                tried.add((k, start))
                share = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(t)) / len(t)
                near = words[max(0, start) : start + len(t) + len(key)]
                if k < n_base and share == 1:
                    starts.append(start)
                    found.add(labels[k])
                elif k < n_base or share < least or not any(near[i : i + len(key)] == key for i in range(len(near))):
                    continue
                more.add(labels[k])
                score = max(score, share)
        return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(found)), ",".join(sorted(more | found)), score

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan(t) for t in texts], columns=names)
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("license", scanned(F.col("text").cast("binary")))


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "license.*")
