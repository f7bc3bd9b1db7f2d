"""Ranked lexical search: the best documents for each of a set of query texts.

Every task holds the queries' terms and walks its documents in batches. For
each query, a batch's documents are grouped by their presence mask: the bitmap
of the query's terms that they hold. A mask has a highest possible score,
from the best part that each of its terms earns anywhere in the batch. Masks are
evaluated from the highest downwards, until none left can reach the
query's k-th best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters, digits and everything beyond ASCII make terms; only A-Z are lower-cased.
TERM_BYTES = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BLOCK_TERMS = 8192  # queries, and distinct terms of theirs, that go to the tasks at once
CELLS = 1 << 22  # documents x terms that a task counts at once
NO_ID = 2**63 - 1


def terms_of(text: bytes | str | None) -> list[bytes]:
    text = text.encode() if isinstance(text, str) else text or b""
    return text.translate(TERM_BYTES).split()


class Queries:
    """A block of queries: each one's distinct terms with how often it repeats them."""

    def __init__(self, rows: list[tuple]):
        self.ids = [item for item, _ in rows]
        counts = [Counter(terms) for _, terms in rows]
        self.places = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.places[t] for t in c], np.int64) for c in counts]
        self.repeats = [np.array(list(c.values()), np.int64) for c in counts]

    def frequencies(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """How often each term stands in each text, and each text's number of terms."""
        found, lengths = np.zeros((len(self.places), len(texts)), np.int64), np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            words = terms_of(text)
            lengths[row] = len(words)
            counts = Counter(words)
            for t in counts.keys() & self.places.keys():
                found[self.places[t], row] = counts[t]
        return found, lengths

    def batches(self, frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        step = max(1, min(4096, CELLS // max(1, len(self.places))))
        for frame in frames:
            for i in range(0, len(frame), step):
                part = frame.iloc[i : i + step]
                yield part["doc"].to_numpy(np.int64), *self.frequencies(part["text"].tolist())


def best_of(parts: np.ndarray, weights: np.ndarray, docs: np.ndarray, k: int, best: tuple) -> tuple:
    """The k best (scores, documents) of ``best`` and of a batch.

    ``parts`` has, for each of the query's terms, what it earns in each document; 0 where it is absent.
    """
    masks = np.ascontiguousarray(np.packbits(parts > 0, axis=0).T)
    masks, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_inverse=True)
    held = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(parts)).astype(np.int64)
    highest = held @ (parts.max(1) * weights)
    order = np.argsort(-highest, kind="stable")
    members, sizes = np.argsort(group, kind="stable"), np.bincount(group, minlength=len(masks))
    starts = np.cumsum(sizes) - sizes
    at, many = 0, 4 * k
    while at < len(order):
        least = best[0][-1] if len(best[0]) == k else 1
        if highest[order[at]] < least:
            break
        upto = at + 1 + int(np.searchsorted(np.cumsum(sizes[order[at:]]), many))
        rows = np.concatenate([members[starts[m] : starts[m] + sizes[m]] for m in order[at:upto] if highest[m] >= least])
        scores = weights @ parts[:, rows]
        good = scores >= least
        scores, ids = np.r_[best[0], scores[good]], np.r_[best[1], docs[rows[good]]]
        top = np.lexsort((ids, -scores))[:k]
        best, at, many = (scores[top], ids[top]), upto, 2 * many
    return best


def search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, doc, score): at least the k best documents of every query in the block."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = shared.value
        holding, totals = np.zeros(len(q.places), np.int64), np.zeros(2, np.int64)
        for _, found, lengths in q.batches(frames):
            holding += np.count_nonzero(found, axis=1)
            totals += [(lengths > 0).sum(), lengths.sum()]
        yield pd.DataFrame({"place": np.arange(-2, len(holding)), "n": np.r_[totals, holding]})

    counted = docs.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    numbers = {r.place: r.n for r in counted}
    n_docs, n_terms = numbers.get(-2, 0), max(1, numbers.get(-1, 0))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * numbers.get(i, 0) + 1))) for i in range(len(queries.places))], np.int64)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q.ids)
        for ids, found, lengths in q.batches(frames):
            size = 75 + 25 * lengths * n_docs // n_terms
            term, doc = np.nonzero(found)
            often = found[term, doc]
            found[term, doc] = 1_000_000_000 * often // (1000 * often + 12 * size[doc])
            for i, terms in enumerate(q.terms):
                if len(terms):
                    best[i] = best_of(found[terms], weights[terms] * q.repeats[i], ids, k, best[i])
        for i, (scores, ids) in enumerate(best):
            yield pd.DataFrame({"query": i, "doc": ids, "score": scores})

    return docs.mapInPandas(search, "query long, doc long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): for each row of ``items`` (item_id, text),
    the ``k`` rows of ``docs`` (doc_id, text) with the highest scores above 0.

    Rare terms weigh more, repeats in a document count less and less, and long
    documents get less for each. Equal scores go by ascending doc_id, missing
    ids last. Repeated documents each take a place; repeated items are
    answered once. Null and empty texts hold no terms: such items get no rows.
    Other columns are ignored. Items go to the tasks in blocks of about
    ``BLOCK_TERMS`` items or distinct terms, so their number isn't limited.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    results, block, held = [], [], set()

    def flush() -> None:
        queries = Queries(block)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        by = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        top = search_block(rows, queries, k).withColumn("rank", F.row_number().over(by)).filter(F.col("rank") <= k)
        results.append(top.join(F.broadcast(names), "query").select("item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score"))

    for item in items.select("item_id", "text").distinct().toLocalIterator():
        terms = terms_of(item.text)
        if block and max(len(block) + 1, len(held | set(terms))) > BLOCK_TERMS:
            flush()
            block, held = [], set()
        block.append((item.item_id, terms))
        held.update(terms)
    flush()
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The 20 best-matching documents of every benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked_search(docs, items)
