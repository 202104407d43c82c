"""Words that set the reviews of a genre's movies apart from all other reviews.

A word is scored by its log-likelihood ratio: how much better two rates, one in the genre's
reviews and one in the others, explain the reviews that hold it than one common rate does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movielake.operators.fulltext import TIE_DECIMALS, text_terms
from movielake.operators.model import movie_genres
from movielake.operators.relational import top_k_per_group


def _part(held: str, reviews: str, rate: Column) -> Column:
    return F.when(F.col(held) > 0, F.col(held) * F.ln(F.col(held) / (F.col(reviews) * rate))).otherwise(0.0)


def genre_review_terms(movies: DataFrame, docs: DataFrame, films: DataFrame, k: int = 20) -> DataFrame:
    """``(genre, rank, term, n_reviews, n_other, score)``: the ``k`` most typical terms per genre.

    ``docs`` has one row per id; only documents of the movie dimension count, with the genres of
    all their catalog movies.  A review holds a term or not, however often.  Reviews are reduced
    to counts per document before genres multiply them.  Ties go to the term first in code point
    order.
    """
    linked = movies.select(F.col("tmdb_movie_id").alias("id"), F.col("ml_movie_id").alias("movie_id"))
    texts = docs.join(linked.select("id").distinct(), "id", "left_semi").select("id", F.explode("reviews.results.content").alias("content"))
    texts = texts.where("content IS NOT NULL")
    genres = linked.join(movie_genres(films), "movie_id").select("id", "genre").distinct()

    terms = texts.select("id", F.explode(F.array_distinct(text_terms("content"))).alias("term")).groupBy("id", "term").agg(F.count("*").alias("n"))
    inside = terms.join(genres, "id").groupBy("genre", "term").agg(F.sum("n").alias("n_reviews"))
    anywhere = terms.groupBy("term").agg(F.sum("n").alias("n_all"))
    reviews = texts.groupBy("id").agg(F.count("*").alias("n"))
    sizes = reviews.join(genres, "id").groupBy("genre").agg(F.sum("n").alias("in_genre"))
    sizes = sizes.withColumn("elsewhere", F.lit(texts.count()) - F.col("in_genre"))

    counted = inside.join(anywhere, "term").join(sizes, "genre").withColumn("n_other", F.col("n_all") - F.col("n_reviews"))
    common = F.col("n_all") / (F.col("in_genre") + F.col("elsewhere"))
    score = 2 * (_part("n_reviews", "in_genre", common) + _part("n_other", "elsewhere", common))
    typical = counted.where(F.col("n_reviews") * F.col("elsewhere") > F.col("n_other") * F.col("in_genre"))
    scored = typical.select("genre", "term", "n_reviews", "n_other", score.alias("score"))
    ranked = top_k_per_group(scored, ["genre"], [F.round("score", TIE_DECIMALS).desc(), F.col("term")], k)
    return ranked.select("genre", "rank", "term", "n_reviews", "n_other", "score")
