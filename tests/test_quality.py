"""Checks, reports and validations against reference SQL, and the failing paths."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from movielake.operators import quality as q
from movielake.plans import quality
from movielake.plans.common import CheckFailed
from tests.compare import assert_same_rows, sql_text
from tests.conftest import data_dir, duck

CASES = [
    (quality.check_non_empty, "result_counts.sql"),
    (quality.check_title_mapping, "title_mismatches.sql"),
    (quality.link_integrity_report, "link_integrity_report.sql"),
    (quality.duplicate_links, "duplicate_links.sql"),
    (quality.validate_ratings, "rating_quarantine.sql"),
    (quality.validate_documents, "document_quarantine.sql"),
    (quality.rating_time_coverage, "rating_time_coverage.sql"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    src = data_dir(folder)
    assert_same_rows(job(spark, src), duck(src), sql_text("movielake.plans.sql", sql))


def test_validate_ratings_clean_plus_quarantine_is_input(spark, scratch):
    src = data_dir("odd")
    bad = quality.validate_ratings(spark, src, out_dir=scratch)
    clean = spark.read.parquet(os.path.join(scratch, "clean"))
    total = spark.read.parquet(os.path.join(src, "ratings.parquet")).count()
    assert bad.count() + clean.count() == total
    assert clean.count() == clean.distinct().count()


def test_validate_documents_side_output(spark, scratch):
    src = data_dir("odd")
    bad = quality.validate_documents(spark, src, out_dir=scratch)
    passing = spark.read.parquet(os.path.join(scratch, "passing"))
    assert bad.count() + passing.count() == spark.read.parquet(os.path.join(src, "movie_docs.parquet")).count()


def test_expected_titles_pass_and_fail(spark):
    src = data_dir("sf0.01")
    films = spark.read.parquet(os.path.join(src, "films.parquet"))
    links = spark.read.parquet(os.path.join(src, "film_links.parquet"))
    docs = spark.read.parquet(os.path.join(src, "movie_docs.parquet"))
    from movielake.operators.model import build_movies

    movies = build_movies(links, docs, films)
    catalog = films.select(F.col("movie_id").alias("ml_movie_id"), F.col("title").alias("catalog_title"))
    row = movies.join(catalog, "ml_movie_id").select("ml_movie_id", "catalog_title", "title").first()
    good = [(row.ml_movie_id, row.catalog_title, row.title)]
    report = quality.check_expected_titles(spark, src, good)
    assert [r.passed for r in report.collect()] == [True]
    with pytest.raises(CheckFailed):
        quality.check_expected_titles(spark, src, [(row.ml_movie_id, row.catalog_title, row.title + "x")])
    with pytest.raises(CheckFailed):
        quality.check_expected_titles(spark, src, [(-5, "Nothing (2000)", "Nothing")])


def test_titles_with_alternative_title_and_long_title(spark):
    # Catalog titles with an alternative title and a long title; the documents are made up.
    films = spark.createDataFrame(
        [
            (8012, "Kikujiro (Kikujirô no natsu) (1999)", "Comedy|Drama"),
            (169518, "Enemy of the Reich: The Noor Inayat Khan Story (2014)", "Documentary"),
            (3, "Lantern, The (1994)", "Drama"),
        ],
        "movie_id long, title string, genres string",
    )
    movies = spark.createDataFrame(
        [
            (8012, 1, "Kikujiro"),
            (169518, 2, "Enemy of the Reich: The Noor Inayat Khan Story"),
            (3, 3, "The Lantern"),
        ],
        "ml_movie_id long, tmdb_movie_id long, title string",
    )
    assert q.title_mismatches(films, movies).count() == 0
    expected = spark.createDataFrame(
        [(8012, "Kikujiro (Kikujirô no natsu) (1999)", "Kikujiro")], quality.EXPECTED_SCHEMA
    )
    assert [r.passed for r in q.check_expected_titles(films, movies, expected).collect()] == [True]


def test_title_mapping_fails_above_share(spark):
    with pytest.raises(CheckFailed):
        quality.check_title_mapping(spark, data_dir("sf0.01"), max_share=0.001)


def test_non_empty_fails_on_empty_table(spark):
    empty = spark.range(0).select(F.col("id").alias("x"))
    report = q.check_non_empty({"a": spark.range(3), "b": empty})
    with pytest.raises(CheckFailed):
        quality.raise_if_failed(report, "check_non_empty", "table")


def test_copies_split_large_counts_into_chunks(spark):
    rows = spark.createDataFrame([("a", 7), ("b", 1), ("c", 25)], "v string, k long")
    out = q._copies(rows, ["v"], F.col("k"), per_task=4)
    counts = {r.v: r.n for r in out.groupBy("v").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"a": 7, "b": 1, "c": 25}


def test_a_movie_row_without_title_fails_the_expected_title(spark):
    films = spark.createDataFrame([(1, "Lantern (1994)")], "movie_id long, title string")
    movies = spark.createDataFrame([(1, "Lantern"), (1, None)], "ml_movie_id long, title string")
    expected = spark.createDataFrame([(1, "Lantern (1994)", "Lantern")], "ml_movie_id long, catalog_title string, title string")
    row = q.check_expected_titles(films, movies, expected).first()
    assert (row.n_rows, row.n_equal, row.passed) == (2, 1, False)
