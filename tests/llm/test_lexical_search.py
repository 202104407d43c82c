"""Ranked lexical search against reference SQL and a plain Python ranking."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from movielake.llm import lexical_search
from movielake.llm.queries import benchmark_matches
from tests.compare import assert_same_rows, sql_text
from tests.conftest import data_dir

duckdb = pytest.importorskip("duckdb")

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, folder):
    src, con = data_dir(folder), duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{src}/{table}.parquet')")
    assert assert_same_rows(benchmark_matches(spark, src), con, sql_text("movielake.llm", "best_documents.sql")) > 0


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted: dict = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms_of(text))
    found = set()
    for item, terms in wanted.items():
        scores = []
        for doc, count in counts:
            m = 10 + 90 * sum(count.values()) * n_docs // n_terms
            parts = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m)) for t in terms if count[t]]
            if sum(parts) > 0 and doc is not None:
                scores.append((-sum(parts), doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], start=1)}
    return found


@pytest.mark.parametrize("k", [1, 10])
@pytest.mark.parametrize("at_once", [(10**6, 4 * 10**6), (50, 300)])
def test_bounds_lose_no_document(spark, monkeypatch, k, at_once):
    """Made-up texts: frequent and rare words, copies, nulls, an empty and a very long one; with the
    small limits the queries are searched in several sets and the documents in many blocks."""
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once[0])
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", at_once[1])
    draw = random.Random(7)
    words = ["É", "é", "Ab9", "aB9", "日本"] + [f"w{i}" for i in range(80)]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: "".join(w + draw.choice(" ,\n_-") for w in draw.choices(words, weights, k=n))
    docs = [(i, text(draw.choice((1, 6, 40)))) for i in range(400)]
    docs += [(500 + i, docs[i][1]) for i in range(30)] + [(600, None), (601, ""), (602, " ,;"), (603, text(60_000)), (None, text(40)), (3, text(5))]
    queries = [(i, text(n)) for i, n in enumerate((1, 2, 3, 5, 8, 20, 60) * 3)] + [(30, None), (31, "absent"), (32, "w1"), (32, "w70"), (None, "w2 w50"), (33, "!")]
    docs_df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, number int").repartition(3)
    got = lexical_search.search(docs_df, spark.createDataFrame(queries, "item_id long, text string"), k)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_ranking(docs, queries, k), key=str)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(none, queries).collect() == []
    assert lexical_search.search(docs, queries.limit(0)).collect() == []
    twice = lexical_search.search(docs.unionAll(docs), queries).collect()
    assert sorted(tuple(r)[:3] for r in twice) == [(1, 1, 1), (1, 2, 1)]
