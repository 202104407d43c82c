"""Approximate queries checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from movielake.plans import analytics, ingest
from tests.conftest import data_dir, duck

GENRES = """
WITH genres AS (
    SELECT movie_id, parts[i] AS genre
    FROM (SELECT movie_id, string_split(genres, '|') AS parts FROM films) p,
         generate_series(1, len(parts)) AS g(i)
    WHERE list_position(parts, parts[i]) = i AND parts[i] <> '' AND parts[i] <> '(no genres listed)'
)
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_distinct_raters_within_five_percent(spark, folder):
    src = data_dir(folder)
    exact = dict(
        duck(src).sql("SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY 1").fetchall()
    )
    rows = duck(src).sql("SELECT movie_id, count(*) FROM ratings GROUP BY 1").fetchall()
    got = {r.movie_id: (r.n_rows, r.n_users_approx) for r in analytics.approx_distinct_raters(spark, src).collect()}
    assert got.keys() == exact.keys()
    for movie, n in rows:
        assert got[movie][0] == n
        assert abs(got[movie][1] - exact[movie]) <= math.ceil(0.05 * exact[movie])


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_daily_unique_fetches_within_two_percent(spark, folder):
    src = data_dir(folder)
    exact = {
        d: (n, ids)
        for d, n, ids in duck(src).sql(
            "SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER), count(*), "
            "count(DISTINCT tmdb_id) FROM fetch_log WHERE http_status = 200 GROUP BY 1"
        ).fetchall()
    }
    got = {r.day: (r.n_rows, r.ids_approx) for r in ingest.approx_daily_unique_fetches(spark, src).collect()}
    assert got.keys() == exact.keys()
    for d, (n, ids) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - ids) <= math.ceil(0.02 * ids)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_rating_quantiles_within_rank_bound(spark, folder):
    src = data_dir(folder)
    con = duck(src)
    values = {}
    for genre, rating in con.sql(
        GENRES + "SELECT g.genre, r.rating FROM ratings r JOIN genres g USING (movie_id) WHERE r.rating IS NOT NULL"
    ).fetchall():
        values.setdefault(genre, []).append(rating)
    got = {r.genre: r for r in analytics.approx_rating_quantiles(spark, src).collect()}
    assert got.keys() == values.keys()
    for genre, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[genre].n_ratings == n
        for q, v in ((0.5, got[genre].p50), (0.9, got[genre].p90)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ok and min(abs(i - target) for i in ok) <= 0.01 * n, (genre, q, v)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_top_keywords_within_bounds(spark, folder):
    src = data_dir(folder)
    exact = dict(
        duck(src).sql(
            "SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS k, count(*) FROM "
            "(SELECT unnest(list_transform(struct_extract(keywords, 'keywords'), lambda k: k.name)) AS name "
            " FROM movie_docs WHERE id IS NOT NULL) "
            "WHERE name IS NOT NULL AND regexp_replace(name, '^\\s+|\\s+$', '', 'g') <> '' GROUP BY 1"
        ).fetchall()
    )
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    got = {r.keyword: r.n_approx for r in analytics.approx_top_keywords(spark, src).collect()}
    assert len(got) <= 100
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * total
        assert exact[k] >= kth - 0.002 * total
    for k, v in exact.items():
        if v > kth + 0.002 * total:
            assert k in got


def test_sample_is_seeded_sub_multiset_near_one_percent(spark):
    src = data_dir("sf0.1")
    a = analytics.sample_ratings(spark, src, seed=7)
    b = analytics.sample_ratings(spark, src, seed=7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    con = duck(src)
    n = con.sql("SELECT count(*) FROM ratings").fetchall()[0][0]
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    full = {}
    for r in con.sql("SELECT user_id, movie_id, rating, timestamp FROM ratings").fetchall():
        full[r] = full.get(r, 0) + 1
    seen = {}
    for r in rows_a:
        seen[r] = seen.get(r, 0) + 1
    assert all(full.get(r, 0) >= c for r, c in seen.items())


def test_sample_count_per_year_within_bound(spark):
    import datetime as dt

    src = data_dir("sf0.1")
    con = duck(src)
    per_year = dict(
        con.sql(
            "SELECT year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)), count(*) "
            "FROM ratings GROUP BY 1"
        ).fetchall()
    )
    got = {}
    for r in analytics.sample_ratings(spark, src, seed=11).collect():
        y = dt.datetime.fromtimestamp(r.timestamp, dt.timezone.utc).year
        got[y] = got.get(y, 0) + 1
    for y, n in per_year.items():
        assert abs(got.get(y, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_sample_does_not_depend_on_file_splits(spark):
    src = data_dir("sf0.01")
    key, samples = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    for size in ("64m", "100k"):
        spark.conf.set(key, size)
        samples.append(sorted(map(str, analytics.sample_ratings(spark, src, seed=7).collect())))
    spark.conf.set(key, before)
    assert samples[0] and samples[0] == samples[1]
