"""Rating statistics kept up to date from new ratings alone.

Ratings arrive in batches, each with a name of its own.  For every batch the store gets two
tables, which replace those of an earlier delivery of the same batch:

- ``users/batch=<name>``: the pairs of movie and user that no other batch has;
- ``stats/batch=<name>``: per movie, the batch's ratings, their sum, first and last second, and
  the number of such new users.

The statistics over all batches are sums and extremes of these rows, so the order of batches
doesn't matter and no old rating is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movielake.operators.ratings import rated
from movielake.operators.relational import fits_broadcast, spread
from movielake.plans.common import publish
from movielake.sources.sinks import is_complete
from movielake.sources.tables import list_dir

PAIR = ["movie_id", "user_id"]


def _batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the batches whose table in ``root`` is complete."""
    names = [n.removeprefix("batch=") for n in list_dir(spark, root) if n.startswith("batch=")]
    return sorted(n for n in names if is_complete(spark, f"{root}/batch={n}"))


def _read(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    return spark.read.option("basePath", root).parquet(*[f"{root}/batch={n}" for n in names])


def add_batch(spark: SparkSession, store: str, name: str, ratings: DataFrame) -> None:
    """Take a batch of ratings into the store; one taken again counts once.

    Users that a movie already has are looked up among the stored pairs.  When the batch's own
    pairs fit a broadcast, the stored ones are only scanned.
    """
    rows = rated(ratings).select(*PAIR)
    pairs = spread(rows, *PAIR).distinct()
    others = [n for n in _batches(spark, f"{store}/users") if n != name]
    if others:
        known = _read(spark, f"{store}/users", others).select(*PAIR)
        if fits_broadcast(pairs):
            known = known.join(F.broadcast(pairs), PAIR, "left_semi")
        else:
            pairs = spread(rows, *PAIR, beside=known).distinct()
        pairs = pairs.join(known, PAIR, "left_anti")
    new = publish(pairs, f"{store}/users/batch={name}").groupBy("movie_id").agg(F.count("*").alias("new_users"))
    stats = rated(ratings).groupBy("movie_id").agg(
        F.count("*").alias("new_ratings"), F.sum("rating").alias("total"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    stats = stats.join(new, "movie_id", "left").fillna(0, ["new_users"])
    stats.coalesce(1).write.mode("overwrite").parquet(f"{store}/stats/batch={name}")


def current_stats(spark: SparkSession, store: str) -> DataFrame:
    """Statistics per movie over all batches in the store, as ``movie_rating_stats`` gives them."""
    stats = _read(spark, f"{store}/stats", _batches(spark, f"{store}/stats"))
    n = F.sum("new_ratings")
    return stats.groupBy("movie_id").agg(
        n.alias("n_ratings"), F.sum("new_users").alias("n_users"), (F.sum("total") / n).alias("avg_rating"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def incremental_rating_stats(spark: SparkSession, arrivals: str, store: str) -> DataFrame:
    """Take the yearly batches ``<arrivals>/year=YYYY/`` into the store, oldest first.

    Returns one row per year and movie rated in it: ``new_ratings`` in that year, and the movie's
    statistics over this and all earlier years.
    """
    for folder in sorted(n for n in list_dir(spark, arrivals) if n.startswith("year=")):
        add_batch(spark, store, folder.removeprefix("year="), spark.read.parquet(f"{arrivals}/{folder}"))
    stats = _read(spark, f"{store}/stats", _batches(spark, f"{store}/stats"))
    so_far = Window.partitionBy("movie_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("new_ratings").over(so_far)
    return stats.select(
        F.col("batch").cast("int").alias("year"),
        "movie_id",
        "new_ratings",
        n.alias("n_ratings"),
        F.sum("new_users").over(so_far).alias("n_users"),
        (F.sum("total").over(so_far) / n).alias("avg_rating"),
        F.min("first_ts").over(so_far).alias("first_ts"),
        F.max("last_ts").over(so_far).alias("last_ts"),
    )
