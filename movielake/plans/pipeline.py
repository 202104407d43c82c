"""End-to-end pipelines: landing raw files, the full build and publishing results as CSV.

``full_build`` is the batch job of the whole system: merge every changeset into the snapshot,
rebuild the four result tables, run the checks, fail the run if any check fails.  Each table is
written as a new version of a versioned table, so readers keep seeing the previous complete
version until the new one is done, and a rerun on the same input writes the same rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.functions.columns import utc_date_of_ts
from movielake.operators import fetchlog as fl
from movielake.operators import model as m
from movielake.operators import quality as q
from movielake.operators import snapshot as sn
from movielake.plans.common import CheckFailed, output_dir, run_concurrently, tables
from movielake.plans.quality import DEFAULT_MAX_MISMATCH_SHARE, EXPECTED_SCHEMA
from movielake.plans.snapshot import refresh_store
from movielake.schemas import RATING_TIME_COLUMNS
from movielake.sources.sinks import write_csv, write_day_lines, write_id_list, write_new_version
from movielake.sources.tables import path_exists, read_csv, read_table

RESULT_TABLES = ("movies", "rating", "rating_time", "movie_for_search")


def _publish_version(df: DataFrame, root: str, partition_by: str | None = None) -> DataFrame:
    spark = df.sparkSession
    path = write_new_version(df, root, partition_by)
    if partition_by:
        return spark.read.option("basePath", path).parquet(path).select(*df.columns)
    return spark.read.parquet(path)


def full_build(
    spark: SparkSession,
    source_dir: str,
    expected: DataFrame | Iterable[tuple[int, str, str]] = (),
    max_share: float = DEFAULT_MAX_MISMATCH_SHARE,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge all changesets, rebuild and write the four result tables, then check them.

    Returns ``(table, rows)`` for the snapshot and the four results.  After writing, the checks
    run: every result non-empty, the caller's ``(ml_movie_id, catalog_title, title)`` triples,
    and the title mapping within ``max_share``; any failure raises ``CheckFailed`` naming it.
    """
    wh = output_dir(spark, "warehouse", warehouse)
    docs, changes = tables(spark, source_dir, "movie_docs", "doc_changes")
    snapshot = _publish_version(sn.upsert_latest(docs, changes), f"{wh}/snapshot")
    return rebuild_and_check(spark, source_dir, snapshot, wh, expected, max_share)


def rebuild_and_check(
    spark: SparkSession,
    source_dir: str,
    snapshot: DataFrame,
    warehouse: str,
    expected: DataFrame | Iterable[tuple[int, str, str]] = (),
    max_share: float = DEFAULT_MAX_MISMATCH_SHARE,
) -> DataFrame:
    """Rebuild the four result tables from ``snapshot`` and the catalog, write each as a new
    version under ``warehouse``, run the checks and raise ``CheckFailed`` if any fails."""
    links, films, ratings = tables(spark, source_dir, "film_links", "films", "ratings")
    snap_docs = snapshot.drop(sn.VERSION)
    wh = warehouse
    built = run_concurrently(
        {
            "movies": lambda: _publish_version(m.build_movies(links, snap_docs, films), f"{wh}/movies"),
            "rating": lambda: _publish_version(m.build_rating(ratings), f"{wh}/rating"),
            "rating_time": lambda: _publish_version(
                m.build_rating_time(ratings), f"{wh}/rating_time", partition_by="year"
            ).select(*RATING_TIME_COLUMNS),
            "movie_for_search": lambda: _publish_version(m.build_search(snap_docs), f"{wh}/movie_for_search"),
        }
    )
    counts = {r["table"]: r["rows"] for r in q.check_non_empty(built).collect()}
    failures = [f"check_non_empty ({t} is empty)" for t in RESULT_TABLES if counts[t] == 0]
    if not isinstance(expected, DataFrame):
        expected = spark.createDataFrame(list(expected), EXPECTED_SCHEMA)
    bad_ids = [
        r.ml_movie_id
        for r in q.check_expected_titles(films, built["movies"], expected)
        .where(~F.col("passed"))
        .limit(20)
        .collect()
    ]
    if bad_ids:
        failures.append(f"check_expected_titles (ids {', '.join(map(str, bad_ids))})")
    mismatched = q.title_mismatches(films, built["movies"]).count()
    if mismatched > max_share * counts["movies"]:
        failures.append(f"check_title_mapping ({mismatched} of {counts['movies']} titles differ)")
    rows = [("snapshot", snapshot.count())] + [(t, counts[t]) for t in RESULT_TABLES]
    if failures:
        raise CheckFailed("full build failed: " + "; ".join(failures))
    return spark.createDataFrame(rows, "table string, rows long")


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    lake: str,
    day: _dt.date | str,
    fetch: Callable[[int], tuple[int, str | None]] | DataFrame,
    min_delay: float = fl.DEFAULT_MIN_DELAY,
    partitions: int = 1,
    expected: DataFrame | Iterable[tuple[int, str, str]] = (),
    max_share: float = DEFAULT_MAX_MISMATCH_SHARE,
    clock: Callable[[], _dt.datetime] | None = None,
) -> DataFrame:
    """The daily update: fetch what changed the day before, export, merge, rebuild, check.

    1. The ids listed by the change feed on the previous day are written as an id list.
    2. Each distinct id is fetched once with ``fetch(id) -> (status, body)`` -- or answered from
       ``fetch`` given as a table of current responses ``(tmdb_id, http_status, content)`` -- and
       the responses are appended to ``<lake>/fetch_log`` (the log starts as the source folder's
       log).
    3. Successful bodies of the previous and the run day are exported as JSON lines to
       ``<lake>/changes/day=YYYY-MM-DD/``, newest body per id and day, replacing those days.
    4. The documents of both days are merged into the snapshot store ``<lake>/snapshot``.
    5. The result tables are rebuilt under ``<lake>/warehouse`` and checked.

    Running the same day twice gives the same snapshot: the merge is idempotent and the export
    keeps one body per id and day.  ``clock`` gives the fetch time (UTC now by default).
    """
    day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    previous = day - _dt.timedelta(days=1)
    pages = read_table(spark, source_dir, "change_feed").where(F.col("feed_day") == F.lit(previous))
    ids = fl.changed_ids(pages).select("id").distinct()
    write_id_list(ids, f"{lake}/ids/day={previous.isoformat()}")
    log_path = f"{lake}/fetch_log"
    if not path_exists(spark, log_path):
        fl.append_response_log(read_table(spark, source_dir, "fetch_log"), log_path, reset=True)
    if isinstance(fetch, DataFrame):
        fetched_at = clock() if clock else None
        responses = fl.fetch_from_table(ids, fetch, fetched_at)
    else:
        responses = fl.fetch_details(ids, fetch, min_delay, partitions, clock)
    fl.append_response_log(responses, log_path)
    log = spark.read.parquet(log_path)
    window = fl.filter_day_range(log, previous, day + _dt.timedelta(days=1))
    newest = fl.newest_response_per_day(window)
    write_day_lines(newest, f"{lake}/changes", previous, day + _dt.timedelta(days=1))
    bodies = newest.select("content", F.lit(200).alias("http_status"), "tmdb_id", "ts")
    documents, _ = fl.parse_response_bodies(bodies)
    changes = documents.withColumn("day", utc_date_of_ts("ts"))
    snapshot = refresh_store(
        spark, f"{lake}/snapshot", changes, read_table(spark, source_dir, "movie_docs")
    )
    return rebuild_and_check(spark, source_dir, snapshot, f"{lake}/warehouse", expected, max_share)


def register_views(spark: SparkSession, **named: DataFrame) -> list[str]:
    """Name DataFrames as session views so they can be queried with ``spark.sql``."""
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return sorted(named)


def land_raw_tables(
    spark: SparkSession, sources: Mapping[str, str], raw_dir: str, multi_line: bool = False
) -> DataFrame:
    """Land raw CSV files (header line, quoted fields, doubled quotes) in the raw zone unchanged.

    Every value stays text; nothing is trimmed, filtered or deduplicated.  Returns
    ``(table, rows)`` counted on the landed copy.  Catalog files hold one record per line, so they
    are read line by line and a large file is split across tasks; pass ``multi_line=True`` for
    files whose quoted values span lines.
    """

    def land(name: str, path: str) -> int:
        dest = f"{raw_dir.rstrip('/')}/{name}"
        write_csv(read_csv(spark, path, multi_line=multi_line), dest)
        return read_csv(spark, dest, multi_line=multi_line).count()

    counts = run_concurrently({n: (lambda n=n, p=p: land(n, p)) for n, p in sources.items()})
    return spark.createDataFrame(list(counts.items()), "table string, rows long")


def publish_results_csv(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the four result tables and publish each as CSV with a header line.

    Returns ``(table, rows)`` counted on the CSV read back.  Text holding commas, quotes, line
    breaks, non-ASCII letters or outer spaces reads back equal; only empty text may read back as
    NULL.
    """
    out = output_dir(spark, "results_csv", out_dir)
    links, docs, films, ratings = tables(spark, source_dir, "film_links", "movie_docs", "films", "ratings")
    built = {
        "movies": m.build_movies(links, docs, films),
        "rating": m.build_rating(ratings),
        "rating_time": m.build_rating_time(ratings),
        "movie_for_search": m.build_search(docs),
    }

    def publish_one(name: str, df: DataFrame) -> int:
        write_csv(df, f"{out}/{name}")
        return read_csv(spark, f"{out}/{name}", multi_line=True).count()

    counts = run_concurrently({n: (lambda n=n, df=df: publish_one(n, df)) for n, df in built.items()})
    return spark.createDataFrame(list(counts.items()), "table string, rows long")
