"""Link clusters, item similarity and ALS recommendations."""

from __future__ import annotations

import os

import pytest

from movielake.operators import graph
from movielake.plans import analytics
from tests.conftest import data_dir, duck


def _union_find_clusters(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, d in edges:
        ra, rb = find(("movie", m)), find(("doc", d))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        movies = {n[1] for n in members if n[0] == "movie"}
        docs = {n[1] for n in members if n[0] == "doc"}
        for n in members:
            out[n] = (min(movies), len(movies), len(docs))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_link_clusters_match_union_find(spark, folder):
    src = data_dir(folder)
    edges = duck(src).sql(
        "SELECT movie_id, TRY_CAST(regexp_replace(tmdb_id, '^\\s+|\\s+$', '', 'g') AS BIGINT) FROM film_links "
        "WHERE regexp_full_match(regexp_replace(tmdb_id, '^\\s+|\\s+$', '', 'g'), '[0-9]+')"
    ).fetchall()
    expected = _union_find_clusters(edges)
    got = {(r.node_type, r.node_id): (r.cluster, r.n_movies, r.n_docs) for r in analytics.link_clusters(spark, src).collect()}
    assert got == expected


def test_link_clusters_chain_needs_several_rounds(spark):
    # A path 1-a-2-b-3-c-4 (made-up links sharing documents) settles on movie 1 for every node.
    links = spark.createDataFrame(
        [(1, "x", "10"), (2, "x", "10"), (2, "x", "11"), (3, "x", "11"), (3, "x", "12"), (4, "x", "12"), (9, "x", "99")],
        "movie_id long, imdb_id string, tmdb_id string",
    )
    got = {(r.node_type, r.node_id): (r.cluster, r.n_movies, r.n_docs) for r in graph.link_clusters(links).collect()}
    assert got[("movie", 4)] == (1, 4, 3)
    assert got[("doc", 12)] == (1, 4, 3)
    assert got[("doc", 99)] == (9, 1, 1)


def test_als_recommendations_meet_acceptance(spark, scratch):
    src = data_dir("sf0.01")
    recs = analytics.als_recommendations(spark, src, out_dir=scratch)
    metrics = spark.read.parquet(os.path.join(scratch, "metrics")).first()
    assert metrics.n_pairs > 0
    assert metrics.rmse <= 1.05 * metrics.baseline_rmse
    rows = recs.collect()
    films = {r[0] for r in duck(src).sql("SELECT movie_id FROM films").fetchall()}
    rated = set(duck(src).sql("SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL").fetchall())
    per_user = {}
    for r in rows:
        assert r.movie_id in films
        assert (r.user_id, r.movie_id) not in rated
        per_user.setdefault(r.user_id, []).append(r)
    for user, rs in per_user.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert len({r.movie_id for r in rs}) == len(rs)
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))
    again = analytics.als_recommendations(spark, src, out_dir=os.path.join(scratch, "again"))
    assert sorted(tuple(r)[:3] for r in again.collect()) == sorted(tuple(r)[:3] for r in rows)
