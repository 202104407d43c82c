"""Data-quality checks and validations.

Checks return a report DataFrame with a ``passed`` column (or the offending rows); the jobs in
``movielake.plans.quality`` raise ``CheckFailed`` when a report fails.  Validations split a table
into rows that pass and a quarantine with the first rule each row breaks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.functions.columns import doc_id_from_link
from movielake.operators.model import distinct_seconds, link_targets
from movielake.operators.ratings import title_matches
from movielake.operators.relational import join_skew_safe
from movielake.operators.snapshot import unreadable_release_date

VALID_RATINGS = [x / 2 for x in range(1, 11)]  # 0.5, 1.0, ..., 5.0


def check_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table, rows, passed)``, passed when it has a row."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("rows") > 0)


def check_expected_titles(films: DataFrame, movies: DataFrame, expected: DataFrame) -> DataFrame:
    """Per expected ``(ml_movie_id, catalog_title, title)``: whether the catalog carries exactly
    that title and every movie dimension row of the id exactly the document title.  A missing id
    fails."""
    catalog = films.select(F.col("movie_id").alias("ml_movie_id"), F.col("title").alias("films_title"))
    with_catalog = expected.join(catalog, "ml_movie_id", "left")
    dim = movies.select("ml_movie_id", F.col("title").alias("movie_title"), F.lit(1).alias("row"))
    joined = with_catalog.join(dim, "ml_movie_id", "left")
    report = joined.groupBy("ml_movie_id", "catalog_title", "title").agg(
        F.coalesce(F.max(F.col("films_title") == F.col("catalog_title")), F.lit(False)).alias("catalog_ok"),
        F.count("row").alias("n_rows"),
        F.count_if(F.col("movie_title") == F.col("title")).alias("n_equal"),
    )
    passed = F.col("catalog_ok") & (F.col("n_rows") > 0) & (F.col("n_equal") == F.col("n_rows"))
    return report.select("ml_movie_id", "catalog_ok", "n_rows", "n_equal", passed.alias("passed"))


def title_mismatches(films: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie dimension rows whose document title does not match the catalog title: the catalog
    title, article moved to the front, must start with the document title and ``' ('``."""
    catalog = films.select(F.col("movie_id").alias("ml_movie_id"), F.col("title").alias("catalog_title"))
    joined = movies.select("ml_movie_id", "tmdb_movie_id", "title").join(catalog, "ml_movie_id")
    return joined.where(~title_matches(F.col("catalog_title"), F.col("title"))).select(
        "ml_movie_id", "tmdb_movie_id", "catalog_title", "title"
    )


def link_integrity_report(
    films: DataFrame, links: DataFrame, docs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Counts of broken and ambiguous links, one row per kind, every kind present."""
    doc_id = doc_id_from_link("tmdb_id")
    targets = link_targets(links)
    doc_ids = docs.select("id").where(F.col("id").isNotNull()).distinct()
    link_ids = targets.select(F.col("doc_id").alias("id")).distinct()
    film_ids = films.select("movie_id").distinct()
    # Ratings are reduced to one row per movie before they meet the catalog, so the hot movie
    # is merged inside each task instead of being joined row by row.
    rating_movies = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    kinds = [
        ("link_without_id", links.agg(F.count_if(doc_id.isNull()).alias("n"))),
        (
            "link_to_missing_doc",
            targets.join(doc_ids, targets["doc_id"] == doc_ids["id"], "left_anti").agg(
                F.count(F.lit(1)).alias("n")
            ),
        ),
        ("doc_without_link", doc_ids.join(link_ids, "id", "left_anti").agg(F.count(F.lit(1)).alias("n"))),
        (
            "doc_linked_twice",
            targets.groupBy("doc_id")
            .agg(F.countDistinct("movie_id").alias("m"))
            .where(F.col("m") >= 2)
            .agg(F.count(F.lit(1)).alias("n")),
        ),
        (
            "film_without_link",
            film_ids.join(links.select("movie_id"), "movie_id", "left_anti").agg(F.count(F.lit(1)).alias("n")),
        ),
        (
            "rating_unknown_movie",
            rating_movies.join(film_ids, "movie_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")),
        ),
    ]
    parts = [df.select(F.lit(kind).alias("kind"), F.col("n").cast("long").alias("n")) for kind, df in kinds]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def duplicate_links(links: DataFrame) -> DataFrame:
    """Documents linked from two or more distinct catalog movies, with those movies."""
    grouped = link_targets(links).groupBy(F.col("doc_id").alias("tmdb_id")).agg(
        F.array_sort(F.collect_set("movie_id")).alias("movie_ids")
    )
    return grouped.select("tmdb_id", F.size("movie_ids").cast("long").alias("n_movies"), "movie_ids").where(
        F.col("n_movies") >= 2
    )


def validate_ratings(ratings: DataFrame, films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into ``(quarantine, clean)``.

    Rules, first broken wins: ``null_rating``; ``bad_rating`` (not a half star from 0.5 to 5.0);
    ``unknown_movie`` (absent from the catalog); ``repeated_line`` (k identical rows keep one and
    quarantine k-1).  Identical rows are counted with one aggregation and re-expanded, so a line
    repeated many times never gathers in one task, and the catalog lookup runs once per distinct
    row through the skew-safe join.
    """
    cols = ["user_id", "movie_id", "rating", "timestamp"]
    grouped = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
    known = films.select("movie_id").distinct().withColumn("known", F.lit(True))
    looked_up = join_skew_safe(grouped, known, "movie_id", "left")
    rating = F.col("rating")
    reason = (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when(~rating.isin(*VALID_RATINGS), F.lit("bad_rating"))
        .when(F.col("known").isNull(), F.lit("unknown_movie"))
    )
    flagged = looked_up.select(*cols, "k", reason.alias("reason"))
    bad = _copies(flagged.where(F.col("reason").isNotNull()), cols + ["reason"], F.col("k"))
    good = flagged.where(F.col("reason").isNull())
    repeats = _copies(
        good.where(F.col("k") > 1).withColumn("reason", F.lit("repeated_line")), cols + ["reason"], F.col("k") - 1
    )
    quarantine = bad.unionByName(repeats)
    clean = good.select(*cols)
    return quarantine, clean


# Copies of one row emitted by a single task; larger counts are cut into chunks first.
COPIES_PER_TASK = 1_000_000


def _copies(rows: DataFrame, cols: list[str], count, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """``count`` copies of every row.  A row needing more than ``per_task`` copies is first cut
    into chunks, which are spread over tasks before they are expanded, so a line repeated a huge
    number of times is not written out by one task."""
    n = count.cast("long")
    small = rows.where(n <= per_task).select(*cols, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("_i"))
    chunks = rows.where(n > per_task).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), ((n - 1) / per_task).cast("int"))).alias("_chunk")
    )
    spread = chunks.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    size = F.least(F.lit(per_task).cast("long"), F.col("_n") - F.col("_chunk") * per_task).cast("int")
    big = spread.select(*cols, F.explode(F.sequence(F.lit(1), size)).alias("_i"))
    return small.unionByName(big).drop("_i")


def validate_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshot documents into ``(quarantine, passing)``.

    Rules, first broken wins: ``null_id``; ``repeated_id`` (every row of an id held by more than
    one row); ``bad_release_date`` (neither NULL, ``''`` nor a real zero-padded date).  Repeated
    ids are found with one aggregation and joined back, never by gathering a whole id's rows."""
    repeated = (
        docs.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .select("id", F.lit(True).alias("repeated"))
    )
    marked = join_skew_safe(docs, repeated, "id", "left")
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("repeated").isNotNull(), F.lit("repeated_id"))
        .when(unreadable_release_date("release_date"), F.lit("bad_release_date"))
    )
    flagged = marked.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).select("id", "title", "release_date", "reason")
    passing = flagged.where(F.col("reason").isNull()).select(*docs.columns)
    return quarantine, passing


def rating_time_coverage(rating: DataFrame, rating_time: DataFrame) -> DataFrame:
    """One row: distinct fact seconds, time rows, fact seconds without a time row, seconds with
    more than one, and whether both are zero.  One full outer join of two per-second tables and
    one aggregation."""
    fact = (
        distinct_seconds(rating)
        .withColumn("in_fact", F.lit(True))
    )
    times = rating_time.groupBy("timestamp").agg(F.count(F.lit(1)).alias("n_time"))
    joined = fact.join(times, "timestamp", "full_outer")
    report = joined.agg(
        F.count_if(F.col("in_fact").isNotNull()).alias("fact_seconds"),
        F.coalesce(F.sum("n_time"), F.lit(0)).cast("long").alias("time_rows"),
        F.count_if(F.col("in_fact").isNotNull() & F.col("n_time").isNull()).alias("missing"),
        F.count_if(F.col("n_time") > 1).alias("doubled"),
    )
    return report.withColumn("passed", (F.col("missing") == 0) & (F.col("doubled") == 0))
