"""Declared schemas of the inputs and results.

Documents are read under a declared schema instead of inferring one per load: inference costs a
pass over the data, and two days with different field sets would infer different types.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEYWORDS_TYPE = T.StructType(
    [
        T.StructField(
            "keywords",
            T.ArrayType(
                T.StructType(
                    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
                )
            ),
        )
    ]
)

REVIEW_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

REVIEWS_TYPE = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("results", T.ArrayType(REVIEW_TYPE)),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_results", T.IntegerType()),
    ]
)

# One movie document as the metadata API returns it, with keywords and reviews appended.
DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("runtime", T.IntegerType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("keywords", KEYWORDS_TYPE),
        T.StructField("reviews", REVIEWS_TYPE),
    ]
)

DOCUMENT_COLUMNS: list[str] = DOCUMENT.fieldNames()

# Fields that the API adds to documents in changeset files; the first snapshots lack them.
ADDED_FIELDS = T.StructType(
    [
        T.StructField("original_title", T.StringType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField(
            "genres",
            T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])),
        ),
    ]
)

# Raw catalog files: every value is text until typed.
FILMS_CSV = "movieId string, title string, genres string"
LINKS_CSV = "movieId string, imdbId string, tmdbId string"
RATINGS_CSV = "userId string, movieId string, rating string, timestamp string"

# Append-only API response log.
RESPONSE_LOG = T.StructType(
    [
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

# Result tables, columns in published order.
MOVIES_COLUMNS = [
    "ml_movie_id",
    "tmdb_movie_id",
    "ml_genre",
    "release_year",
    "release_month",
    "release_day",
    "budget",
    "revenue",
    "title",
    "vote_average",
    "vote_count",
]
RATING_COLUMNS = ["user_id", "ml_movie_id", "timestamp", "rating"]
RATING_TIME_COLUMNS = ["timestamp", "year", "month", "day", "hour", "week", "weekday"]
SEARCH_COLUMNS = ["tmdb_id", "title", "keywords", "tagline", "overview"]
