"""The star schema and search tables, and the child tables of a document.

Inputs use the landed column names: ``films(movie_id, title, genres)``,
``film_links(movie_id, imdb_id, tmdb_id)``, ``ratings(user_id, movie_id, rating, timestamp)``
and documents with the ``movielake.schemas.DOCUMENT`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.functions.columns import (
    date_parts,
    day_of_week,
    doc_id_from_link,
    iso_week,
    join_words,
    parse_release_date,
    utc_date_of_seconds,
    utc_hour_of_seconds,
)
from movielake.operators.relational import spread
from movielake.schemas import MOVIES_COLUMNS, RATING_COLUMNS, RATING_TIME_COLUMNS, SEARCH_COLUMNS

NO_GENRES = "(no genres listed)"


def link_targets(links: DataFrame) -> DataFrame:
    """Links that name a document: ``(movie_id, doc_id)``; unreadable document ids are dropped."""
    return links.select(
        F.col("movie_id"), doc_id_from_link("tmdb_id").alias("doc_id")
    ).where(F.col("doc_id").isNotNull())


def build_movies(links: DataFrame, docs: DataFrame, films: DataFrame) -> DataFrame:
    """Movie dimension: every link joined to the documents with its id and to its catalog row.

    Repeated document ids multiply rows and two catalog ids linked to one document give two
    rows.  The title comes from the document, the genres from the catalog.  The release date is
    split into parts when it is a real zero-padded ``yyyy-MM-dd`` date; otherwise the parts are
    NULL and the row stays.
    """
    link = link_targets(links)
    doc = docs.select(
        F.col("id").alias("doc_id"),
        "release_date",
        "budget",
        "revenue",
        "title",
        "vote_average",
        "vote_count",
    ).where(F.col("doc_id").isNotNull())
    film = films.select("movie_id", F.col("genres").alias("ml_genre"))
    joined = link.join(doc, "doc_id").join(film, "movie_id")
    year, month, day = date_parts(parse_release_date("release_date"))
    return joined.select(
        F.col("movie_id").alias("ml_movie_id"),
        F.col("doc_id").alias("tmdb_movie_id"),
        "ml_genre",
        year.alias("release_year"),
        month.alias("release_month"),
        day.alias("release_day"),
        "budget",
        "revenue",
        "title",
        "vote_average",
        "vote_count",
    ).select(*MOVIES_COLUMNS)


def build_rating(ratings: DataFrame) -> DataFrame:
    """Rating fact table: renamed and typed, nothing filtered or deduplicated."""
    return ratings.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("movie_id").cast("long").alias("ml_movie_id"),
        F.col("timestamp").cast("long").alias("timestamp"),
        F.col("rating").cast("double").alias("rating"),
    ).select(*RATING_COLUMNS)


def time_parts(seconds: DataFrame, column: str = "timestamp") -> DataFrame:
    """UTC calendar parts of epoch seconds: year, month, day, hour, ISO week, weekday."""
    date = utc_date_of_seconds(column)
    year, month, day = date_parts(date)
    return seconds.select(
        F.col(column).alias("timestamp"),
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        utc_hour_of_seconds(column).alias("hour"),
        iso_week(date).alias("week"),
        day_of_week(date).alias("weekday"),
    )


def distinct_seconds(ratings: DataFrame) -> DataFrame:
    """Distinct non-NULL rating timestamps."""
    return spread(ratings.select("timestamp").where(F.col("timestamp").isNotNull()), "timestamp").distinct()


def build_rating_time(ratings: DataFrame) -> DataFrame:
    """Time dimension: one row per distinct rating second with its UTC calendar parts.

    The distinct runs on the one epoch column before the parts are derived: the parts all follow
    from it, so deduplicating seven columns would only widen the shuffle."""
    return time_parts(distinct_seconds(ratings)).select(*RATING_TIME_COLUMNS)


def count_by_year(ratings: DataFrame) -> DataFrame:
    """Distinct rating seconds per UTC calendar year."""
    year = F.year(utc_date_of_seconds("timestamp"))
    return (
        distinct_seconds(ratings)
        .groupBy(year.alias("year"))
        .agg(F.count(F.lit(1)).alias("seconds"))
    )


def _with_keywords(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("id").isNotNull() & (F.size("keywords.keywords") > 0))


def build_keywords(docs: DataFrame) -> DataFrame:
    """Per document row with keywords: its non-NULL names in array order joined by spaces.

    A per-row array expression: no explode, regroup or self-join, hence no shuffle."""
    return _with_keywords(docs).select(
        "id", join_words(F.col("keywords.keywords.name")).alias("keywords")
    )


def build_search(docs: DataFrame) -> DataFrame:
    """Search table: every document row with at least one keyword, linked to the catalog or
    not, with its keyword names joined into one text."""
    return _with_keywords(docs).select(
        F.col("id").alias("tmdb_id"),
        "title",
        join_words(F.col("keywords.keywords.name")).alias("keywords"),
        "tagline",
        "overview",
    ).select(*SEARCH_COLUMNS)


def flatten_keywords(docs: DataFrame) -> DataFrame:
    """Child table of keywords: one row per element, with its 1-based position."""
    return (
        docs.where(F.col("id").isNotNull())
        .select(F.col("id").alias("movie_id"), F.posexplode("keywords.keywords").alias("pos", "kw"))
        .select(
            "movie_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("kw.id").alias("keyword_id"),
            F.col("kw.name").alias("name"),
        )
    )


def flatten_reviews(docs: DataFrame, path: str = "reviews.results") -> DataFrame:
    """Child table of reviews: one row per review element."""
    return (
        docs.where(F.col("id").isNotNull())
        .select(F.col("id").alias("movie_id"), F.explode(path).alias("r"))
        .select(
            "movie_id",
            F.col("r.id").alias("review_id"),
            F.col("r.author").alias("author"),
            F.col("r.content").alias("content"),
            F.col("r.created_at").alias("created_at"),
        )
    )


def pooled_keywords(docs: DataFrame) -> DataFrame:
    """Per document id, the keyword names of all its rows pooled, sorted by code point and
    joined by spaces, with their number.

    This is what grouping exploded keywords by id gives when an id has several rows.  Each row
    contributes its names as one array and partial aggregation merges them before the shuffle.
    """
    per_row = _with_keywords(docs).select(
        "id", F.filter("keywords.keywords.name", lambda n: n.isNotNull()).alias("names")
    )
    pooled = per_row.groupBy("id").agg(F.flatten(F.collect_list("names")).alias("names"))
    return pooled.select(
        "id",
        F.array_join(F.array_sort("names"), " ").alias("keywords"),
        F.size("names").cast("long").alias("n_names"),
    )


def movie_genres(films: DataFrame) -> DataFrame:
    """Bridge from catalog movies to their genres: one row per movie and genre, with the 1-based
    place of the genre's first occurrence.  ``(no genres listed)`` and empty parts give no row.
    Per-row array work only, so there is no shuffle."""
    parts = F.split(F.col("genres"), r"\|", -1)
    exploded = films.select("movie_id", parts.alias("parts"), F.posexplode(parts).alias("pos", "genre"))
    first = F.array_position("parts", F.col("genre")) == F.col("pos") + 1
    return exploded.where(
        first & (F.col("genre") != "") & (F.col("genre") != NO_GENRES)
    ).select("movie_id", "genre", (F.col("pos") + 1).cast("int").alias("position"))
