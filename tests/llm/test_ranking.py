"""Ranked search against a plain version that scores every document."""

import math
import re
from collections import Counter

from ledgerlens.llm.ranking import benchmark_matches, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, k=20):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    full = [c for _, c in counts if c]
    n_docs, n_terms, df = len(full), sum(c.total() for c in full), Counter(t for c in full for t in c)
    out = []
    for item, text in items:
        scores = []
        terms = TERM.findall((text or "").translate(LOWER))
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(1, n_terms)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms if c[t])
            if s > 0:
                scores.append((-s, i is None, i))
        out += [(item, r, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def rows(df):
    return sorted((tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_small_rows(spark):
    docs = [(1, "The red fox, the RED fox"), (2, "a red fox"), (3, "a red fox"), (3, "a red fox"), (4, None), (5, ""), (6, "É été é"), (None, "a red fox"), (7, "fox " * 30000), (8, "blue-green 42")]
    items = [(1, "Red fox fox"), (2, "é ÉTÉ"), (3, None), (4, "!?"), (5, "42 green"), (None, "blue")]
    d = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score int, rank int")
    q = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    for k in (2, 20):
        assert rows(ranked_search(d, q.union(q), k)) == sorted(plain_search(docs, items, k), key=str)
    assert ranked_search(d.limit(0), q).count() == ranked_search(d, q.limit(0)).count() == 0


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.ranking.BLOCK_TERMS", 3)
    docs, items = [(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(60)], [(i, f"w{i} w{i + 1}") for i in range(5)]
    got = ranked_search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(got) == sorted(plain_search(docs, items), key=str)


def test_whole_tables(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        docs, items = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("documents", "benchmark"))
        want = plain_search([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
        assert rows(benchmark_matches(spark, d)) == sorted(want, key=str)
