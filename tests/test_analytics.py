"""Rating, catalog and document analytics against their reference SQL."""

from __future__ import annotations

import random

import pytest

from movielake.operators import links as ln
from movielake.operators import ratings as rt
from movielake.plans import analytics as a


def test_title_parts_edge_cases(spark):
    from movielake.operators.ratings import parse_catalog_titles

    films = spark.createDataFrame(
        [
            (1, "Lantern, The (1994)"),
            (2, "Kikujiro (Kikujirô no natsu) (1999)"),
            (3, "No Year"),
            (4, "Series (2007-2010)"),
            (5, ' Say "Hi", Bob (1999) '),
            (6, "Apple, An (Alt) (2001)"),
        ],
        "movie_id long, title string",
    )
    got = {r.movie_id: tuple(r)[1:] for r in parse_catalog_titles(films).collect()}
    assert got[1] == ("The Lantern", None, 1994, None)
    assert got[2] == ("Kikujiro", "Kikujirô no natsu", 1999, None)
    assert got[3] == ("No Year", None, None, None)
    assert got[4] == ("Series", None, 2007, 2010)
    assert got[5] == ('Say "Hi", Bob', None, 1999, None)
    assert got[6] == ("An Apple", "Alt", 2001, None)


def test_links_are_repaired_only_without_doubt(spark):
    """Made-up catalog: good, broken and missing links with no, one and several candidates."""
    films = [(1, "Kept (2000)"), (2, "lantern,  THE (Other Name) (1999)"), (3, "Lantern, The (1999)"), (4, "Twice (2001)"), (5, "Taken (2002)"),
             (6, "Nowhere (2003)"), (7, "No Year"), (8, "A B (C  d) (2004)"), (9, "Both (Both) (2005)"), (10, "One (Two) (2006)")]
    links = [(1, "10"), (2, ""), (3, None), (4, "999"), (5, "x"), (6, None), (7, None), (8, None), (9, "n/a")]
    docs = [(10, "Taken", "2002-01-01"), (20, " The  LANTERN ", "1999-05-05"), (40, "Twice", "2001-01-01"), (41, "twice", "2001-12-31"), (42, "Twice", "2001-13-31"),
            (70, "No Year", ""), (80, "c D", "2004-01-01"), (None, "Nowhere", "2003-01-01"), (90, "Both", "2005-01-01"), (91, "", "2005-01-01"),
            (100, "One", "2006-01-01"), (100, "Two", "2006-02-02"), (100, "One", "2006-03-03")]
    got = ln.repair_links(
        spark.createDataFrame(films, "movie_id long, title string"),
        spark.createDataFrame(links, "movie_id long, tmdb_id string"),
        spark.createDataFrame(docs, "id long, title string, release_date string"),
    )
    assert {r.movie_id: tuple(r)[1:] for r in got.collect()} == {
        1: (10, "link", 0), 2: (None, "none", 0), 3: (20, "title", 1), 4: (None, "none", 2), 5: (None, "none", 0),
        6: (None, "none", 0), 7: (None, "none", 0), 8: (80, "title", 1), 9: (90, "title", 1), 10: (100, "title", 1),
    }


def test_report_counts_a_movie_once_in_totals(spark):
    """Made-up movies in several genres, one without a genre or year, one never rated."""
    films = spark.createDataFrame([(1, "x", "Drama|War"), (2, "y", "Drama"), (3, "z", "(no genres listed)"), (4, "u", "War")], "movie_id long, title string, genres string")
    movies = spark.createDataFrame([(1, 1994, 8.0, 5, 10, 0), (2, 1999, 6.0, 9, 20, 5), (3, None, 9.0, 0, 30, 5), (4, 1999, 1.0, 9, 1, 1)],
                                   "ml_movie_id long, release_year int, vote_average double, vote_count long, budget long, revenue long")
    ratings = spark.createDataFrame([(u, m, r, 0) for u, m, r in ((1, 1, 5.0), (2, 1, 4.0), (1, 2, 2.0), (1, 3, 3.0), (1, 3, None))],
                                    "user_id long, movie_id long, rating double, timestamp long")
    got = {(r.genre, r.decade): tuple(r)[2:] for r in rt.rating_feature_report(movies, ratings, films).collect()}
    near = pytest.approx
    assert got == {
        (None, None): (3, 4, 3.5, near(1.0), near(-0.59603956), None),
        (None, 1990): (2, 3, near(11 / 3), near(1.0), near(-1.0), None),
        ("Drama", None): (2, 3, near(11 / 3), near(1.0), near(-1.0), None),
        ("Drama", 1990): (2, 3, near(11 / 3), near(1.0), near(-1.0), None),
        ("War", None): (1, 2, 4.5, None, None, None),
        ("War", 1990): (1, 2, 4.5, None, None, None),
    }
