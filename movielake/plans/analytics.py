"""Rating, catalog and document analytics jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from movielake.operators import approx as ap
from movielake.operators import graph as gr
from movielake.operators import links as ln
from movielake.operators import model as m
from movielake.operators import prior_features as pf
from movielake.operators import ratings as r
from movielake.operators import recommend as rec
from movielake.operators import review_terms as rt
from movielake.operators import similarity as sim
from movielake.operators import snapshot as sn
from movielake.plans.common import output_dir, publish, tables


def _movies(spark: SparkSession, source_dir: str) -> DataFrame:
    links, docs, films = tables(spark, source_dir, "film_links", "movie_docs", "films")
    return m.build_movies(links, docs, films)


def movie_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie rating count, raters, mean and first and last rating second."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return r.movie_rating_stats(ratings)


def genre_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating count and mean per catalog genre."""
    ratings, films = tables(spark, source_dir, "ratings", "films")
    return r.genre_rating_stats(ratings, films)


def top_movies_by_genre(
    spark: SparkSession, source_dir: str, min_ratings: int = 50, k: int = 10
) -> DataFrame:
    """The best-rated movies of each genre among movies with enough ratings."""
    ratings, films = tables(spark, source_dir, "ratings", "films")
    return r.top_movies_by_genre(ratings, films, min_ratings, k)


def ratings_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating activity by UTC weekday and hour."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return r.ratings_by_weekday_hour(ratings)


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user activity summary."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return r.user_activity(ratings)


def yearly_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings, raters and rated movies per UTC year."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return r.yearly_rating_trend(ratings)


def monthly_top_movies(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The most-rated movies of each UTC month."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return r.monthly_top_movies(ratings, k)


def release_year_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie count, known budget and revenue and mean vote per release year."""
    return r.release_year_stats(_movies(spark, source_dir))


def keyword_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and entries per normalised keyword."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return r.keyword_frequency(docs)


def keyword_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating count and mean per document keyword over linked catalog movies."""
    (docs, ratings) = tables(spark, source_dir, "movie_docs", "ratings")
    return r.keyword_rating_stats(_movies(spark, source_dir), docs, ratings)


def parse_catalog_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog titles split into base title, alternative title and years."""
    (films,) = tables(spark, source_dir, "films")
    return r.parse_catalog_titles(films)


def rated_movies_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rating joined to its movie dimension rows."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return r.rated_movies_enriched(m.build_rating(ratings), _movies(spark, source_dir))


def latest_user_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current rating per user and movie."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return r.latest_user_ratings(ratings)


def review_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document review count, authors and longest review."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return r.review_stats(docs)


def tag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised user tags per movie."""
    (tags,) = tables(spark, source_dir, "tags")
    return r.tag_counts(tags)


def approx_distinct_raters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie rows and estimated distinct raters."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return ap.approx_distinct_raters(ratings)


def approx_rating_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per genre."""
    ratings, films = tables(spark, source_dir, "ratings", "films")
    return ap.approx_rating_quantiles(ratings, films)


def approx_top_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated hundred most frequent document keywords."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return ap.approx_top_keywords(docs)


def sample_ratings(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A seeded one-percent Bernoulli sample of rating rows."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return ap.sample_ratings(ratings, fraction, seed)


def link_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected clusters of catalog movies and documents in the link graph."""
    (links,) = tables(spark, source_dir, "film_links")
    return gr.link_clusters(links)


def item_similarity(
    spark: SparkSession, source_dir: str, k: int = 10, min_common: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Ten most similar movies per movie by cosine similarity over common raters.  The current
    ratings are written once to ``<out>/latest`` and read back for the two passes over them."""
    (ratings,) = tables(spark, source_dir, "ratings")
    out = output_dir(spark, "item_similarity", out_dir)
    latest = publish(r.latest_user_ratings(ratings), f"{out}/latest")
    return sim.item_similarity(ratings, k, min_common, latest=latest)


def als_recommendations(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Ten unrated catalog movies per user from an ALS model; the held-out and baseline errors
    are written to ``<out>/metrics`` and the recommendations to ``<out>/recommendations``.  The
    current ratings are written once to ``<out>/latest`` and read back by every step."""
    ratings, films = tables(spark, source_dir, "ratings", "films")
    out = output_dir(spark, "als", out_dir)
    latest = publish(r.latest_user_ratings(ratings), f"{out}/latest")
    recs, metrics = rec.als_recommendations(ratings, films, seed=seed, latest=latest)
    publish(metrics, f"{out}/metrics")
    return publish(recs, f"{out}/recommendations")


def movie_rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie rating distribution: rows and share per rating value."""
    (ratings,) = tables(spark, source_dir, "ratings")
    return r.movie_rating_histogram(ratings)


def user_genre_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and genre: ratings and mean rating."""
    ratings, films = tables(spark, source_dir, "ratings", "films")
    return r.user_genre_profile(ratings, films)


def keyword_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword-to-document postings of the document snapshot."""
    (docs,) = tables(spark, source_dir, "movie_docs")
    return r.keyword_postings(docs)


def rating_feature_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings against outside votes, budget and revenue, per genre and decade with totals."""
    ratings, films, links, docs = tables(spark, source_dir, "ratings", "films", "film_links", "movie_docs")
    return r.rating_feature_report(m.build_movies(links, sn.upsert_latest(docs, None), films), ratings, films)


def repair_links(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """A link for every catalog movie, missing and broken ones found by title and year; written to
    ``<out>/links``."""
    films, links, docs = tables(spark, source_dir, "films", "film_links", "movie_docs")
    return publish(ln.repair_links(films, links, docs), f"{output_dir(spark, 'repair_links', out_dir)}/links")


def rating_prior_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every rating, number and mean of what was rated before it by its user, of its movie and
    in the genres they share.  The users' part is written to ``<out>/user_history`` and read back
    for the movies' part, which needs it twice."""
    ratings, films = tables(spark, source_dir, "ratings", "films")
    out = output_dir(spark, "rating_prior_features", out_dir)
    rows = publish(pf.user_history(ratings, films), f"{out}/user_history")
    return pf.with_means(pf.add_movie_history(rows))


def genre_review_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty words per genre that most set the reviews of its movies apart from others."""
    films, links, docs = tables(spark, source_dir, "films", "film_links", "movie_docs")
    newest = sn.upsert_latest(docs, None)
    return rt.genre_review_terms(m.build_movies(links, newest, films), newest, films)
