"""Model tables against their reference SQL, on the small, medium and odd tables."""

from __future__ import annotations

import pytest

from movielake.plans import model
from tests.compare import assert_same_rows, sql_text
from tests.conftest import data_dir, duck

CASES = [
    (model.build_movies, "movies_dimension.sql"),
    (model.build_rating, "rating_fact.sql"),
    (model.build_rating_time, "rating_time_dimension.sql"),
    (model.build_search, "search_table.sql"),
    (model.build_keywords, "document_keywords.sql"),
    (model.flatten_keywords, "keyword_children.sql"),
    (model.flatten_reviews, "review_children.sql"),
    (model.pooled_keywords, "pooled_keywords.sql"),
    (model.count_by_year, "seconds_per_year.sql"),
    (model.movie_genres, "movie_genre_bridge.sql"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    src = data_dir(folder)
    con = duck(src)
    n = assert_same_rows(job(spark, src), con, sql_text("movielake.plans.sql", sql))
    assert n > 0
