"""Similar documents against all pairs compared in plain Python."""

import random
import re

from ledgerlens.llm import jaccard
from ledgerlens.llm.jaccard import document_classes, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_classes(docs):
    sets = []
    for _, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 85 * (len(a) + len(b) - both):
                    root[top(i)] = top(j)
    ids = {}
    for i, (doc, _) in enumerate(docs):
        ids.setdefault(top(i), []).append(doc)
    return sorted(((d, len(s), min((x for x in ids[top(i)] if x is not None), default=None)) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_chains_of_copies_and_common_passages(spark):
    pick = random.Random(3)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    passage, texts = words(60), []
    for size in (5, 8, 30, 30, 120, 400):
        text = words(size)
        for _ in range(25):  # each copy differs a little more from the first
            text = list(text)
            text[pick.randrange(len(text))] = f"x{pick.randrange(10**6)}"
            texts.append(text)
        texts += [words(pick.randrange(1, 20)) + passage + words(pick.randrange(40)) for _ in range(8)]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    pick.shuffle(docs)
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, name string")
    assert found(similar_documents(df)) == plain_classes(docs)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\tTWO "), (6, "two one"), (6, "one two"), (None, "one two"), (None, "alone here"), (7, "long " * 50_000), (8, "LONG " * 9)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert found(similar_documents(df)) == plain_classes(docs)
    assert similar_documents(df.limit(0)).count() == 0


def test_whole_tables(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        docs = [tuple(r) for r in spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text").collect()]
        assert found(document_classes(spark, d)) == plain_classes(docs)


def test_shared_phrases_alone_are_dropped_early(spark, monkeypatch):
    pick, kept = random.Random(5), []
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    docs = []  # made-up texts, of which every two share a phrase of eight words
    for i in range(0, 100, 2):
        phrase = words(8)
        docs += [(i, " ".join(words(90) + phrase)), (i + 1, " ".join(phrase + words(90)))]

    def counted(df, save=jaccard.saved):
        df = save(df)
        if "token" in df.columns:
            kept.append(df.count())
        return df

    monkeypatch.setattr(jaccard, "saved", counted)
    assert found(similar_documents(spark.createDataFrame(docs, "doc_id long, text string"))) == plain_classes(docs)
    assert kept and not any(kept)


def test_texts_are_fetched_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "LIGHT_ROWS", 7)
    docs = [(i, " ".join(f"w{i % 4}x{j}" for j in range(40)) + f" end{i}") for i in range(24)]
    assert found(similar_documents(spark.createDataFrame(docs, "doc_id long, text string"))) == plain_classes(docs)
