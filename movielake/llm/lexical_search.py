"""Ranked lexical search: the best documents for each of a set of queries.

Queries are known beforehand, as for a benchmark whose passages are looked up in a corpus.  The
method is MaxScore with bounds for pairs of terms:

1. Spark counts each document's query terms once and stores them, one row per document.
2. Each query's terms are paired, heaviest with next heaviest.  Over the documents in a pair's
   intersection the highest joint score is stored, and over all documents that of each term.
3. Every task goes through its documents in blocks.  The pairs of a query that together can't lift
   a document into the best found so far aren't searched for documents; those lists are only
   looked up for documents that other terms brought in.  Heavy terms seldom meet, so the bound of
   a pair is often no more than that of one of its terms, and more lists are skipped.

Scores are whole numbers and exact, and no document is left out that could be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.llm.words import blocks, hash_words
from movielake.operators.relational import top_k_per_group
from movielake.session import new_run_dir

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
GAPS = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])
#: Queries are searched in sets that together hold about so many terms, which each task receives.
TERMS_AT_ONCE = 1_000_000
#: Counted terms that a task holds at once.
POSTINGS_AT_ONCE = 4_000_000
#: Share of a document's length, in percent, in how fast repeated terms stop counting.
LENGTH_PERCENT = 90


@dataclass
class Queries:
    """A set of queries over the numbered terms of a vocabulary, and what bounds their scores."""

    vocabulary: np.ndarray  #: sorted hashes of the terms
    terms: list[np.ndarray]  #: each query's terms
    weight: np.ndarray  #: of each term
    best: np.ndarray  #: highest score that each term gives a document
    joint: dict[tuple[int, int], int]  #: highest score of two terms in a document that holds both

    def pairs(self, query: int) -> list[tuple[int, ...]]:
        """The query's terms in pairs, heaviest with next heaviest; the last may be alone."""
        terms = self.terms[query]
        order = terms[np.lexsort((terms, -self.weight[terms]))].tolist()
        return [tuple(sorted(order[i : i + 2])) for i in range(0, len(order), 2)]

    def bound(self, pair: tuple[int, ...]) -> int:
        """Highest score that the terms of a pair give a document, which may hold only one."""
        return max(self.joint.get(pair, 0), *(int(self.best[t]) for t in pair))


def _hash_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "text"):
            words, bounds = hash_words(block.column("text"), GAPS)
            number = block.column("number").to_numpy().repeat(np.diff(bounds))
            yield pa.record_batch([number, words.view(np.int64)], names=["number", "term"])


def _count_terms(vocabulary: np.ndarray):
    """Per document: its id, number of terms, and the numbers and counts of its query terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words, bounds = hash_words(block.column("text"), GAPS)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                hit = vocabulary[at] == words
                owner = np.arange(len(block)).repeat(np.diff(bounds))
                code, count = np.unique(owner[hit] * len(vocabulary) + at[hit], return_counts=True)
                offsets = np.searchsorted(code, np.arange(len(block) + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, x.astype(np.int32)) for x in (code % len(vocabulary), count)]
                yield pa.record_batch([block.column("doc_id"), np.diff(bounds), *lists], names=["doc_id", "length", "terms", "counts"])

    return run


@dataclass
class Postings:
    """The documents of a block by term, with the score that the term gives each."""

    ids: np.ndarray
    docs: np.ndarray
    score: np.ndarray
    starts: np.ndarray

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.score[part]


def _postings(batches: Iterator[pa.RecordBatch], weight: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Postings]:
    for batch in batches:
        ends, start = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy()), 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + POSTINGS_AT_ONCE, side="right")))
            part = batch.slice(start, stop - start)
            start = stop
            term, count = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * part.column("length").to_numpy() * n_docs // n_terms
            docs = np.arange(len(part)).repeat(pc.list_value_length(part.column("terms")).to_numpy())
            score = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[docs]))
            order = np.argsort(term, kind="stable")
            starts = np.searchsorted(term[order], np.arange(len(weight) + 1))
            yield Postings(part.column("doc_id").fill_null(0).to_numpy(), docs[order], score[order], starts)


def _highest(queries: Queries, n_docs: int, n_terms: int):
    """Highest scores of each term and, in the intersection of both lists, of each pair."""
    pairs = sorted({p for q in range(len(queries.terms)) for p in queries.pairs(q) if len(p) == 2})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, joint = np.zeros(len(queries.weight), np.int64), np.zeros(len(pairs), np.int64)
        for block in _postings(batches, queries.weight, n_docs, n_terms):
            held = np.flatnonzero(np.diff(block.starts))
            best[held] = np.maximum(best[held], np.maximum.reduceat(block.score, block.starts[held])) if len(held) else 0
            other = np.zeros(len(block.ids), np.int64)
            for i, (a, b) in enumerate(pairs):
                docs, score = block.of(a)
                other[docs] = score
                with_b, score_b = block.of(b)
                both = other[with_b] > 0
                if both.any():
                    joint[i] = max(joint[i], int((other[with_b] + score_b)[both].max()))
                other[docs] = 0
        first = np.concatenate([np.arange(len(best)), [p[0] for p in pairs]]).astype(np.int64)
        second = np.concatenate([np.arange(len(best)), [p[1] for p in pairs]]).astype(np.int64)
        high = np.concatenate([best, joint])
        yield pa.record_batch([first[high > 0], second[high > 0], high[high > 0]], names=["first", "second", "high"])

    return run


def _search_block(block: Postings, pairs: list[tuple[int, ...]], bounds: np.ndarray, least: int, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block, and their scores, that reach ``least``.

    ``pairs`` are in ascending order of ``bounds``; ``total`` holds zeros and is left so.
    """
    reach = np.cumsum(bounds)
    skipped = int(np.searchsorted(reach, least))
    for pair in pairs[skipped:]:
        for term in pair:
            docs, score = block.of(term)
            total[docs] += score
    found = np.flatnonzero(total)
    score = total[found]
    total[found] = 0
    for i in range(skipped - 1, -1, -1):
        near = score + reach[i] >= least
        found, score = found[near], score[near]
        for term in pairs[i]:
            docs, part = block.of(term)
            if len(docs) and len(found):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                score += np.where(docs[at] == found, part[at], 0)
    near = score >= least
    return found[near], score[near]


def _best_of_task(queries: Queries, n_docs: int, n_terms: int, k: int):
    plans = []
    for query in range(len(queries.terms)):
        pairs = sorted(queries.pairs(query), key=queries.bound)
        plans.append((pairs, np.array([queries.bound(p) for p in pairs], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(plans)
        for block in _postings(batches, queries.weight, n_docs, n_terms):
            total = np.zeros(len(block.ids), np.int64)
            for q, (pairs, bounds) in enumerate(plans):
                ids, scores = best[q]
                found, score = _search_block(block, pairs, bounds, int(scores[-1]) if len(scores) == k else 1, total)
                if len(found):
                    ids, scores = np.concatenate([ids, block.ids[found]]), np.concatenate([scores, score])
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        number = np.arange(len(best)).repeat([len(ids) for ids, _ in best])
        yield pa.record_batch([number, *(np.concatenate([b[i] for b in best]) for i in (0, 1))], names=["number", "doc_id", "score"])

    return run


def _search_set(docs: DataFrame, terms: DataFrame, k: int, folder: str) -> DataFrame | None:
    """The best documents for the queries of ``terms(number, term)``, as ``(number, doc_id, score)``."""
    spark = docs.sparkSession
    held = terms.orderBy("number").toArrow()
    if not held.num_rows:
        return None
    numbers, first = np.unique(held.column("number").to_numpy(), return_index=True)
    vocabulary, number = np.unique(held.column("term").to_numpy().view(np.uint64), return_inverse=True)

    docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms(vocabulary), "doc_id long, length long, terms array<int>, counts array<int>"
    ).filter("length > 0").write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("length")).first()
    if not n_docs:
        return None
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    queries = Queries(vocabulary, np.split(number, first[1:]), weight, np.zeros(len(vocabulary), np.int64), {})
    highest = counted.mapInArrow(_highest(queries, n_docs, n_terms), "first long, second long, high long")
    for a, b, high in highest.groupBy("first", "second").agg(F.max("high")).collect():
        if a == b:
            queries.best[a] = high
        else:
            queries.joint[a, b] = high
    known = counted.filter("doc_id IS NOT NULL")
    found = known.mapInArrow(_best_of_task(queries, n_docs, n_terms, k), "number long, doc_id long, score long")
    names = spark.createDataFrame([(i, int(n)) for i, n in enumerate(numbers)], "number long, query long")
    return found.join(F.broadcast(names), "number").select(F.col("query").alias("number"), "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each query.

    ``docs`` has ``doc_id, text``, ``queries`` has ``item_id, text``; other columns are ignored.  A
    document's score adds up, over the distinct terms of the query it holds, the term's weight
    times a share that grows with its occurrences and falls with the document's length.  Ties go
    to the smaller ``doc_id``, and documents without a common term aren't listed.

    A null or empty text has no terms: such a document isn't counted, such a query has no rows, and
    an empty table gives an empty result.  Query rows that share an ``item_id``, null included, are
    one query.  Document rows that share a ``doc_id`` are documents of their own and can be listed
    twice; those without one are counted but never listed.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lexical_search")
    items = queries.select("item_id").distinct().select("item_id", F.xxhash64(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("number"))
    rows = queries.select(F.xxhash64(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("number"), F.col("text").cast("binary").alias("text"))
    rows.mapInArrow(_hash_queries, "number long, term long").distinct().write.parquet(f"{folder}/queries")
    terms = spark.read.parquet(f"{folder}/queries")
    sets = max(1, math.ceil(terms.count() / TERMS_AT_ONCE))
    found = [_search_set(docs, terms.filter(F.pmod("number", F.lit(sets)) == i), k, f"{folder}/counted{i}") for i in range(sets)]
    found = [f for f in found if f is not None] or [spark.createDataFrame([], "number long, doc_id long, score long")]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    ranked = top_k_per_group(best, ["number"], [F.col("score").desc(), F.col("doc_id")], k)
    return ranked.join(items, "number").select("item_id", "rank", "doc_id", "score")
