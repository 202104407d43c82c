"""Data-quality jobs: checks that fail the run, reports and validations with a quarantine."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.operators import model as m
from movielake.operators import quality as q
from movielake.plans.common import CheckFailed, output_dir, publish, tables

DEFAULT_MAX_MISMATCH_SHARE = 0.10
EXPECTED_SCHEMA = "ml_movie_id long, catalog_title string, title string"


def result_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four result tables built from a source folder (not written)."""
    links, docs, films, ratings = tables(spark, source_dir, "film_links", "movie_docs", "films", "ratings")
    return {
        "movies": m.build_movies(links, docs, films),
        "rating": m.build_rating(ratings),
        "rating_time": m.build_rating_time(ratings),
        "movie_for_search": m.build_search(docs),
    }


def raise_if_failed(report: DataFrame, check: str, name_col: str) -> DataFrame:
    """Raise ``CheckFailed`` naming up to twenty failing rows when any row has ``passed`` false."""
    failed = [r[name_col] for r in report.where(~F.col("passed")).select(name_col).limit(20).collect()]
    if failed:
        raise CheckFailed(f"{check} failed for: {', '.join(map(str, failed))}")
    return report


def check_non_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four result tables; fails the run naming any empty table."""
    report = q.check_non_empty(result_tables(spark, source_dir))
    return raise_if_failed(report, "check_non_empty", "table")


def check_expected_titles(
    spark: SparkSession,
    source_dir: str,
    expected: DataFrame | Iterable[tuple[int, str, str]] = (),
) -> DataFrame:
    """Check that each ``(ml_movie_id, catalog_title, title)`` holds in the catalog and in every
    movie dimension row of the id; fails the run naming the failing ids."""
    links, docs, films = tables(spark, source_dir, "film_links", "movie_docs", "films")
    if not isinstance(expected, DataFrame):
        expected = spark.createDataFrame(list(expected), EXPECTED_SCHEMA)
    report = q.check_expected_titles(films, m.build_movies(links, docs, films), expected)
    return raise_if_failed(report, "check_expected_titles", "ml_movie_id")


def check_title_mapping(
    spark: SparkSession, source_dir: str, max_share: float = DEFAULT_MAX_MISMATCH_SHARE
) -> DataFrame:
    """Movie dimension rows whose document title does not match the catalog title; fails the
    run when they exceed ``max_share`` of all movie dimension rows."""
    links, docs, films = tables(spark, source_dir, "film_links", "movie_docs", "films")
    movies = m.build_movies(links, docs, films)
    mismatches = q.title_mismatches(films, movies)
    assert_mismatch_share(mismatches, movies, max_share)
    return mismatches


def assert_mismatch_share(mismatches: DataFrame, movies: DataFrame, max_share: float) -> None:
    bad, total = mismatches.count(), movies.count()
    if bad > max_share * total:
        raise CheckFailed(
            f"check_title_mapping failed: {bad} of {total} movies differ in title (limit {max_share:.0%})"
        )


def link_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of broken and ambiguous links between catalog, links, documents and ratings."""
    films, links, docs, ratings = tables(spark, source_dir, "films", "film_links", "movie_docs", "ratings")
    return q.link_integrity_report(films, links, docs, ratings)


def duplicate_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked from two or more catalog movies."""
    (links,) = tables(spark, source_dir, "film_links")
    return q.duplicate_links(links)


def validate_ratings(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``<out>/clean`` and ``<out>/quarantine`` ratings; return the quarantine."""
    ratings, films = tables(spark, source_dir, "ratings", "films")
    out = output_dir(spark, "validated_ratings", out_dir)
    quarantine, clean = q.validate_ratings(ratings, films)
    publish(clean, f"{out}/clean")
    return publish(quarantine, f"{out}/quarantine")


def validate_documents(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``<out>/passing`` and ``<out>/quarantine`` documents; return the quarantine."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    out = output_dir(spark, "validated_documents", out_dir)
    quarantine, passing = q.validate_documents(docs)
    publish(passing, f"{out}/passing")
    return publish(quarantine, f"{out}/quarantine")


def rating_time_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every fact timestamp has exactly one time dimension row."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return q.rating_time_coverage(m.build_rating(ratings), m.build_rating_time(ratings))
