"""Jobs that build and publish the star schema and search tables from a source folder.

Each job takes the Spark session and the folder holding the named source tables, and an
optional output folder (by default a fresh folder under the session's shared folder).  Jobs
whose product is a published table write it and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from movielake.operators import model as m
from movielake.plans.common import output_dir, publish, tables


def build_movies(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ``movies`` dimension built from links, the document snapshot and the catalog."""
    links, docs, films = tables(spark, source_dir, "film_links", "movie_docs", "films")
    path = output_dir(spark, "movies", out_dir)
    return publish(m.build_movies(links, docs, films), path)


def build_rating(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ``rating`` fact table: every raw rating, renamed and typed."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return publish(m.build_rating(ratings), output_dir(spark, "rating", out_dir))


def build_rating_time(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``rating_time`` dimension, one folder per year."""
    (ratings,) = tables(spark, source_dir, "ratings")
    path = output_dir(spark, "rating_time", out_dir)
    return publish(m.build_rating_time(ratings), path, partition_by="year")


def build_search(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ``movie_for_search`` table."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return publish(m.build_search(docs), output_dir(spark, "movie_for_search", out_dir))


def build_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document row, its keyword names joined by spaces."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return m.build_keywords(docs)


def flatten_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword child table of the document snapshot."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return m.flatten_keywords(docs)


def flatten_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review child table of the document snapshot."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return m.flatten_reviews(docs)


def pooled_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword names pooled over every snapshot row of an id."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return m.pooled_keywords(docs)


def count_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rating seconds per UTC year."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return m.count_by_year(ratings)


def movie_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie-to-genre bridge table of the catalog."""
    (films,) = tables(spark, source_dir, "films")
    return m.movie_genres(films)
