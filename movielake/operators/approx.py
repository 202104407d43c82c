"""Approximate aggregates with stated error bounds, all mergeable sketches.

Sketches are built with partial aggregation inside each task and merged after the shuffle, so a
hot key never moves its raw rows to one task and the shuffle carries one small sketch per key
and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.operators.fetchlog import filter_successful, with_day
from movielake.operators.model import movie_genres
from movielake.operators.ratings import document_keywords, rated

# HyperLogLog sketch sizes (log2 of the register count).  The relative standard error is about
# 1.04 / sqrt(2^lg_k): 0.8% at 14, which keeps a 5% bound at six standard errors, and 0.4% at
# 16 for a 2% bound.  Small counts are held exactly (the sketch's list mode), and the same input
# always gives the same estimate.
RATERS_LG_K = 14
DAILY_IDS_LG_K = 16
# KLL sketch size; normalized rank error is about 0.3% at this size, within a 1% bound.
QUANTILE_K = 1000
# Items tracked by the frequent-items sketch; its count error is about 3.5 / 10000 of the total.
TOP_K_TRACKED = 10000


def approx_distinct(column: str, lg_k: int):
    """Estimated distinct values of ``column`` from a mergeable HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_raters(ratings: DataFrame, lg_k: int = RATERS_LG_K) -> DataFrame:
    """Per movie: exact rows and an estimate of distinct raters."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct("user_id", lg_k).alias("n_users_approx"),
    )


def approx_daily_unique_fetches(log: DataFrame, lg_k: int = DAILY_IDS_LG_K) -> DataFrame:
    """Per UTC day: exact successful rows and an estimate of distinct ids fetched."""
    ok = with_day(filter_successful(log))
    return ok.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct("tmdb_id", lg_k).alias("ids_approx")
    )


def approx_rating_quantiles(ratings: DataFrame, films: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """Per genre: exact rating count and approximate median and 90th percentile.

    One KLL sketch per movie is built map-side, joined to the movie's genres and merged per genre,
    so each rating counts once for every genre of its movie without copying raw ratings."""
    per_movie = rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("kll_sketch_agg_double", F.col("rating").cast("double"), F.lit(k)).alias("sk"),
    )
    genres = movie_genres(films).select("movie_id", "genre")
    merged = per_movie.join(genres, "movie_id").groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.call_function("kll_merge_agg_double", F.col("sk"), F.lit(k)).alias("sk"),
    )
    return merged.select(
        "genre", "n_ratings", _quantile("sk", 0.5).alias("p50"), _quantile("sk", 0.9).alias("p90")
    )


def _quantile(sketch: str, rank: float):
    return F.call_function("kll_sketch_get_quantile_double", F.col(sketch), F.lit(rank))


def approx_top_keywords(docs: DataFrame, k: int = 100, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` most frequent normalised keywords with estimated entry counts, from one
    frequent-items sketch merged across tasks."""
    kw = document_keywords(docs)
    top = kw.agg(
        F.call_function("approx_top_k", F.col("keyword"), F.lit(k), F.lit(tracked)).alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("keyword"), F.col("t.count").cast("long").alias("n_approx")
    )


def sample_ratings(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row, repeats included, kept independently with ``fraction``.

    ``ratings`` is read from files.  A row is drawn by a hash of the seed, its file's name and its
    place in the file, so the same seed over the same files gives the same rows, however the
    files are split into tasks."""
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return ratings.where(F.pmod(draw, F.lit(1 << 40)) < int(fraction * (1 << 40))).select(
        "user_id", "movie_id", "rating", "timestamp"
    )
