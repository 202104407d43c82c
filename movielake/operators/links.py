"""Repairing the link table: matching catalog movies to documents without a shared key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.functions.columns import normalize_tag, parse_release_date
from movielake.operators.model import link_targets
from movielake.operators.ratings import parse_catalog_titles


def good_links(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Links whose document exists: ``(movie_id, doc_id)``."""
    return link_targets(links).join(docs.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")


def title_candidates(films: DataFrame, docs: DataFrame) -> DataFrame:
    """``(movie_id, n_candidates, candidate)``: how many documents have a movie's title and year.

    A document matches by its release year and by the movie's base or alternative title, ignoring
    case and white space.  ``candidate`` is the smallest matching id.  Movies without a match have
    no row.

    Documents are counted per title and year before they meet the movies, so a title that many of
    both carry doesn't give a row for each pair.  Documents counted under both titles of a movie,
    which takes two rows of one id, are then subtracted.
    """
    year = F.year(parse_release_date("release_date"))
    named = docs.select("id", normalize_tag("title").alias("title"), year.alias("year")).dropna().distinct()
    by_title = named.groupBy("title", "year").agg(F.count("*").alias("n"), F.min("id").alias("candidate"))
    titles = F.array_sort(F.array_distinct(F.array_compact(F.array(normalize_tag("base_title"), normalize_tag("alt_title")))))
    wanted = parse_catalog_titles(films).select("movie_id", "year", titles.alias("titles")).where("year IS NOT NULL")
    matched = wanted.select("movie_id", "year", F.explode("titles").alias("title")).join(by_title, ["title", "year"])
    matched = matched.groupBy("movie_id").agg(F.sum("n").alias("n"), F.min("candidate").alias("candidate"))

    other = named.select("id", "year", F.col("title").alias("second"))
    twice = named.withColumnRenamed("title", "first").join(other, ["id", "year"]).where("first < second")
    twice = twice.groupBy("first", "second", "year").agg(F.count("*").alias("both"))
    pairs = wanted.where(F.size("titles") == 2).select("movie_id", "year", F.col("titles")[0].alias("first"), F.col("titles")[1].alias("second"))
    twice = pairs.join(twice, ["first", "second", "year"]).select("movie_id", "both")
    n = F.col("n") - F.coalesce("both", F.lit(0))
    return matched.join(twice, "movie_id", "left").select("movie_id", n.alias("n_candidates"), "candidate")


def repair_links(films: DataFrame, links: DataFrame, docs: DataFrame) -> DataFrame:
    """A link for every catalog movie: ``(movie_id, tmdb_id, origin, n_candidates)``.

    A link whose document exists stays (origin ``link``).  Other movies get the only document with
    their title and year that no such link points to (origin ``title``); with none or several
    there is no link (origin ``none``), and ``n_candidates`` tells which.
    """
    good = good_links(links, docs)
    free = docs.join(good.select(F.col("doc_id").alias("id")), "id", "left_anti")
    found = title_candidates(films.join(good, "movie_id", "left_anti"), free)
    one = F.col("n_candidates") == 1
    joined = films.select("movie_id").join(good, "movie_id", "left").join(found, "movie_id", "left")
    return joined.select(
        "movie_id",
        F.coalesce("doc_id", F.when(one, F.col("candidate"))).alias("tmdb_id"),
        F.when(F.col("doc_id").isNotNull(), "link").when(one, "title").otherwise("none").alias("origin"),
        F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
    )
