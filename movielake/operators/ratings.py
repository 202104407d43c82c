"""Rating analytics over the catalog, the rating table and the documents.

Ratings are by far the largest input and one movie (or one user) may hold a large share of
them.  The operators therefore aggregate ratings per movie first -- partial aggregation merges
the hot movie's rows inside every input task -- and only then join the small per-movie result to
genres or keywords.  Distinct counts use Spark's two-level distinct aggregation, which first
shuffles on (group, value) and so spreads a hot group across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movielake.functions.columns import (
    canonical_title,
    day_of_week,
    normalize_keyword,
    normalize_tag,
    trim_space,
    utc_date_of_seconds,
    utc_hour_of_seconds,
)
from movielake.operators.model import movie_genres
from movielake.operators.relational import join_skew_safe, spread, top_k_per_group


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows with a rating."""
    return ratings.where(F.col("rating").isNotNull())


def per_movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: number and sum of its non-NULL ratings (``n``, ``s``)."""
    return rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: ratings, distinct raters, mean rating, first and last rating second."""
    return rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def genre_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per catalog genre: rated movies, ratings and mean rating; a rating counts once for every
    genre of its movie."""
    genres = movie_genres(films).select("movie_id", "genre")
    joined = per_movie_totals(ratings).join(genres, "movie_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def top_movies_by_genre(
    ratings: DataFrame, films: DataFrame, min_ratings: int = 50, k: int = 10
) -> DataFrame:
    """Per genre, the ``k`` best-rated movies among those with at least ``min_ratings`` ratings:
    highest mean first, then more ratings, then the smaller movie id."""
    stats = (
        per_movie_totals(ratings)
        .where(F.col("n") >= min_ratings)
        .select("movie_id", F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("avg_rating"))
    )
    genres = movie_genres(films).select("movie_id", "genre")
    titles = films.select("movie_id", "title")
    candidates = stats.join(genres, "movie_id").join(titles, "movie_id")
    ranked = top_k_per_group(
        candidates,
        ["genre"],
        [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()],
        k,
    )
    return ranked.select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings", "avg_rating"
    )


def ratings_by_weekday_hour(ratings: DataFrame) -> DataFrame:
    """Rows and mean rating per UTC weekday (1 = Sunday) and hour."""
    date = utc_date_of_seconds("timestamp")
    return ratings.groupBy(
        day_of_week(date).alias("weekday"), utc_hour_of_seconds("timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("avg_rating"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating and active period."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def yearly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar year: rows, raters, rated movies and mean rating."""
    year = F.year(utc_date_of_seconds("timestamp")).alias("year")
    return ratings.groupBy(year).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
    )


def monthly_top_movies(ratings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-rated movies of each UTC calendar month (ties: smaller movie id)."""
    date = utc_date_of_seconds("timestamp")
    counts = ratings.groupBy(
        F.year(date).alias("year"), F.month(date).alias("month"), "movie_id"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_k_per_group(
        counts, ["year", "month"], [F.col("n_rows").desc(), F.col("movie_id").asc()], k
    )
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "movie_id", "n_rows")


def release_year_stats(movies: DataFrame) -> DataFrame:
    """Per release year of the movie dimension: rows, mean known budget and revenue (above 0)
    and mean vote over rows with votes."""
    return (
        movies.where(F.col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.avg(F.when(F.col("budget") > 0, F.col("budget"))).alias("avg_budget"),
            F.avg(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("avg_revenue"),
            F.avg(F.when(F.col("vote_count") > 0, F.col("vote_average"))).alias("avg_vote"),
        )
    )


def document_keywords(docs: DataFrame) -> DataFrame:
    """``(id, keyword)`` per keyword element of documents with an id: names trimmed and
    lower-cased, NULL and blank names skipped.  Repeats are kept."""
    names = docs.where(F.col("id").isNotNull()).select(
        "id", F.explode("keywords.keywords.name").alias("name")
    )
    return names.select("id", normalize_keyword("name").alias("keyword")).where(
        F.col("keyword").isNotNull()
    )


def keyword_frequency(docs: DataFrame) -> DataFrame:
    """Per normalised keyword: documents carrying it and keyword elements giving it."""
    return document_keywords(docs).groupBy("keyword").agg(
        F.countDistinct("id").alias("n_docs"), F.count(F.lit(1)).alias("n_entries")
    )


def keyword_rating_stats(movies: DataFrame, docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per normalised document keyword: rated catalog movies carrying it, their ratings and the
    mean rating, each movie counted once per keyword."""
    doc_kw = document_keywords(docs).distinct()
    movie_doc = movies.select("ml_movie_id", "tmdb_movie_id").distinct()
    movie_kw = (
        movie_doc.join(doc_kw, movie_doc["tmdb_movie_id"] == doc_kw["id"])
        .select(F.col("ml_movie_id").alias("movie_id"), "keyword")
        .distinct()
    )
    joined = movie_kw.join(per_movie_totals(ratings), "movie_id")
    return joined.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def parse_catalog_titles(films: DataFrame) -> DataFrame:
    """Split catalog titles ``Title (Alternative) (Year)`` into base title, alternative title,
    year and end year of a range; a trailing ``, The``/``, A``/``, An`` moves to the front."""
    t = trim_space("title")
    year_group = r"\(([0-9]{4})(?:-([0-9]{4}))?\)$"
    has_year = t.rlike(year_group)
    year = F.when(has_year, F.regexp_extract(t, year_group, 1).cast("int"))
    year_end = F.when(
        has_year & (F.regexp_extract(t, year_group, 2) != ""),
        F.regexp_extract(t, year_group, 2).cast("int"),
    )
    rest = F.when(has_year, F.regexp_replace(t, r"(?U)\s*" + year_group, "")).otherwise(t)
    alt_group = r"\(([^()]*)\)$"
    has_alt = rest.rlike(alt_group)
    alt = F.when(has_alt, F.regexp_extract(rest, alt_group, 1))
    base = trim_space(F.when(has_alt, F.regexp_replace(rest, r"(?U)\s*" + alt_group, "")).otherwise(rest))
    article = r", (The|A|An)$"
    moved = F.when(
        base.rlike(article),
        F.concat(F.regexp_extract(base, article, 1), F.lit(" "), F.regexp_replace(base, article, "")),
    ).otherwise(base)
    return films.select(
        "movie_id",
        moved.alias("base_title"),
        alt.alias("alt_title"),
        year.alias("year"),
        year_end.alias("year_end"),
    )


def rated_movies_enriched(rating: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with its movie dimension rows; a rating without one keeps NULL movie
    columns.  The hot movies of the rating table are salted (or the dimension broadcast after a
    size check), so skew on one movie does not land in one task."""
    dim = movies.select("ml_movie_id", "tmdb_movie_id", "title", "ml_genre", "release_year")
    joined = join_skew_safe(rating, dim, "ml_movie_id", "left")
    return joined.select(
        "user_id", "ml_movie_id", "timestamp", "rating", "tmdb_movie_id", "title", "ml_genre", "release_year"
    )


def latest_user_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per user and movie: the non-NULL rating with the greatest timestamp
    (then the greatest rating), with the pair's number of rows."""
    latest = F.max(F.when(F.col("rating").isNotNull(), F.struct("timestamp", "rating")))
    grouped = ratings.groupBy("user_id", "movie_id").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("n_rows")
    )
    return grouped.where(F.col("latest").isNotNull()).select(
        "user_id",
        "movie_id",
        F.col("latest.rating").alias("rating"),
        F.col("latest.timestamp").alias("timestamp"),
        "n_rows",
    )


def review_stats(docs: DataFrame) -> DataFrame:
    """Per document id (rows pooled): distinct review ids, distinct authors and the longest
    review in code points."""
    reviews = docs.where(F.col("id").isNotNull()).select("id", F.explode("reviews.results").alias("r"))
    return reviews.groupBy("id").agg(
        F.countDistinct("r.id").alias("n_reviews"),
        F.countDistinct("r.author").alias("n_authors"),
        F.max(F.char_length("r.content")).cast("int").alias("max_chars"),
    )


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per movie and normalised tag: distinct users and uses."""
    normal = tags.select("movie_id", "user_id", normalize_tag("tag").alias("tag")).where(
        F.col("tag").isNotNull()
    )
    return normal.groupBy("movie_id", "tag").agg(
        F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows")
    )


def title_matches(catalog_title, doc_title):
    """Whether a catalog title, article moved to the front, starts with the document title and
    ``' ('``; a NULL document title never matches."""
    prefix = F.concat(doc_title, F.lit(" ("))
    return F.coalesce(canonical_title(catalog_title).startswith(prefix), F.lit(False))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie and rating value: rows and their share of the movie's non-NULL ratings.

    The histogram is aggregated per (movie, value) first, so the per-movie window that computes
    shares sees at most one row per distinct value."""
    counts = rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("movie_id"))
    return counts.select("movie_id", "rating", "n_rows", (F.col("n_rows") / total).alias("share"))


def user_genre_profile(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per user and catalog genre: ratings and mean rating, each rating counting once for every
    genre of its movie.  Ratings are reduced per (user, movie) before meeting the genres.  Both
    groupings keep to one dealing of large tables by user."""
    per_pair = spread(rated(ratings).select("user_id", "movie_id", "rating"), "user_id").groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    genres = movie_genres(films).select("movie_id", "genre")
    joined = join_skew_safe(per_pair, genres, "movie_id", "inner")
    return joined.groupBy("user_id", "genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


def keyword_postings(docs: DataFrame) -> DataFrame:
    """Inverted index of the documents: one row per normalised keyword and document id with the
    number of keyword elements giving it.  Rows, not per-keyword lists, so a keyword carried by a
    large share of documents never becomes one huge value."""
    return document_keywords(docs).groupBy("keyword", F.col("id").alias("tmdb_id")).agg(
        F.count(F.lit(1)).alias("n_entries")
    )


def rating_feature_report(movies: DataFrame, ratings: DataFrame, films: DataFrame) -> DataFrame:
    """How catalog ratings go with outside votes, budget and revenue, per genre and release decade.

    ``movies`` are rows of the movie dimension; those without ratings don't count.  Totals have a
    NULL: no genre stands for all movies, each counted once, also those without genres; no decade
    for all years, also unknown ones.  Each ``*_corr`` is the correlation over movies of their mean
    rating with the outside figure, where that is known; NULL with under two different values.

    Ratings are reduced per movie first, and one grouping gives all the totals.
    """
    rated_movies = movies.join(per_movie_totals(ratings).withColumnRenamed("movie_id", "ml_movie_id"), "ml_movie_id")
    genres = movie_genres(films).groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    tagged = rated_movies.join(genres, F.col("ml_movie_id") == F.col("movie_id"), "left")
    everything = F.array(F.lit(None).cast("string"))
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    figures = {
        "vote": F.when(F.col("vote_count") > 0, F.col("vote_average")),
        "budget": F.when(F.col("budget") > 0, F.col("budget").cast("double")),
        "revenue": F.when(F.col("revenue") > 0, F.col("revenue").cast("double")),
    }
    rows = tagged.select(
        F.explode(F.concat(everything, F.coalesce("genres", F.array().cast("array<string>")))).alias("genre"),
        decade.alias("decade"),
        "n",
        "s",
        (F.col("s") / F.col("n")).alias("mean"),
        *[c.alias(name) for name, c in figures.items()],
    )

    def correlation(name: str) -> Column:
        x, y = F.col(name), F.when(F.col(name).isNotNull(), F.col("mean"))
        value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), value).alias(f"{name}_corr")

    grouped = rows.groupingSets([["genre", "decade"], ["genre"]], "genre", "decade").agg(
        F.grouping("decade").alias("all_years"),
        F.count("*").alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        *[correlation(name) for name in figures],
    )
    return grouped.where("all_years = 1 OR decade IS NOT NULL").drop("all_years")
