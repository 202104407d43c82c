"""Jobs over the response log, the change feed and the id export.

These are the collection side of the pipeline: which ids changed, which still need fetching,
what the fetcher did each day, and the daily JSON-lines export of successful bodies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.functions.columns import day_key, utc_date_of_ts
from movielake.operators import approx as ap
from movielake.operators import fetchlog as fl
from movielake.plans.common import output_dir, publish, tables
from movielake.schemas import RESPONSE_LOG
from movielake.sources.sinks import write_day_lines, write_id_list
from movielake.sources.tables import read_id_export


def fetch_time_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest successful fetch."""
    (log,) = tables(spark, source_dir, "fetch_log")
    return fl.fetch_time_bounds(log)


def daily_fetch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful fetches per UTC day, empty days included."""
    (log,) = tables(spark, source_dir, "fetch_log")
    return fl.daily_fetch_counts(log)


def fetch_status_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses per UTC day and status."""
    (log,) = tables(spark, source_dir, "fetch_log")
    return fl.fetch_status_by_day(log)


def latest_response_per_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest successful body per id."""
    (log,) = tables(spark, source_dir, "fetch_log")
    return fl.latest_response_per_id(log)


def newest_response_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest successful body per UTC day and id."""
    (log,) = tables(spark, source_dir, "fetch_log")
    return fl.newest_response_per_day(log)


def fetch_retry_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids whose latest fetch failed with a retryable status."""
    (log,) = tables(spark, source_dir, "fetch_log")
    return fl.fetch_retry_ids(log)


def approx_daily_unique_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ids fetched successfully per UTC day."""
    (log,) = tables(spark, source_dir, "fetch_log")
    return ap.approx_daily_unique_fetches(log)


def pending_fetch_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed ids still lacking a successful fetch made on or after their change day."""
    pages, log = tables(spark, source_dir, "change_feed", "fetch_log")
    return fl.pending_fetch_ids(pages, log)


def fetch_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per changed document, the time until a successful fetch and the failures before it."""
    pages, log = tables(spark, source_dir, "change_feed", "fetch_log")
    return fl.fetch_delays(pages, log)


def changed_ids(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ids changed per feed day; each day's ids are also written as a headerless id list under
    ``<out>/lists/feed_day=YYYY-MM-DD/``."""
    (pages,) = tables(spark, source_dir, "change_feed")
    out = output_dir(spark, "changed_ids", out_dir)
    result = publish(fl.changed_ids(pages), f"{out}/table")
    lists = result.select(F.col("id").cast("string").alias("value"), day_key("feed_day").alias("feed_day"))
    lists.hint("rebalance", "feed_day").write.mode("overwrite").partitionBy("feed_day").text(f"{out}/lists")
    return result


def _id_list_job(spark: SparkSession, ids: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    path = f"{output_dir(spark, job, out_dir)}/ids"
    write_id_list(ids, path)
    return spark.read.text(path).select(F.col("value").cast("long").alias("id"))


def extract_export_ids(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct ids of the full export, written as a headerless id list and read back."""
    (export,) = tables(spark, source_dir, "id_export")
    return _id_list_job(spark, fl.export_ids(export), "export_ids", out_dir)


def new_export_ids(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The work list of a collection run: export ids with no document and no successful fetch,
    written as a headerless id list and read back."""
    export, docs, log = tables(spark, source_dir, "id_export", "movie_docs", "fetch_log")
    return _id_list_job(spark, fl.new_export_ids(export, docs, log), "new_export_ids", out_dir)


def parse_response_bodies(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Successful bodies as typed documents; unusable bodies are written with their reason to
    ``<out>/quarantine``."""
    (log,) = tables(spark, source_dir, "fetch_log")
    out = output_dir(spark, "parsed_responses", out_dir)
    documents, rejected = fl.parse_response_bodies(log)
    publish(rejected, f"{out}/quarantine")
    return publish(documents, f"{out}/documents")


def export_daily_json(
    spark: SparkSession,
    source_dir: str,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export successful bodies as JSON lines, one folder ``day=YYYY-MM-DD`` per UTC fetch day of
    the window ``[start, end)`` (default: first to last successful day, both included).

    Only the days of the window are replaced; a window day without bodies still gets an empty
    folder.  See ``write_day_lines`` for the lines.  Returns the exported rows ``(day, tmdb_id, content)``.
    """
    (log,) = tables(spark, source_dir, "fetch_log")
    if start is None or end is None:
        lo, hi = fl.success_day_bounds(log)
        if lo is None:
            return fl.export_rows(log.limit(0))
        start = start or lo
        end = end or hi + _dt.timedelta(days=1)
    start = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    rows = fl.export_rows(log, start, end)
    root = output_dir(spark, "daily_json", out_dir)
    write_day_lines(rows, root, start, end)
    return rows


def fetch_details(
    spark: SparkSession,
    source_dir: str,
    responses: DataFrame,
    log_path: str,
    fetched_at: _dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Look up every id of the change feed once and append all answers to the response log.

    ``responses`` holds current answers ``(tmdb_id, http_status, content)``; ids it lacks get
    status 404.  The answers are written once, then appended and returned from that copy.
    """
    (feed,) = tables(spark, source_dir, "change_feed")
    out = output_dir(spark, "fetch_details", out_dir)
    answers = fl.fetch_from_table(fl.changed_ids(feed).select("id"), responses, fetched_at)
    answers = publish(answers, f"{out}/answers")
    fl.append_response_log(answers, log_path)
    return answers


def first_collection(
    spark: SparkSession,
    export_file: str,
    responses: DataFrame,
    lake: str,
    fetched_at: _dt.datetime | None = None,
) -> DataFrame:
    """The first collection run: look up all known ids, start the log afresh, export every day.

    1. The ids of the gzipped JSON-lines ``export_file`` are written to ``<lake>/ids``, one a line.
    2. The response log ``<lake>/fetch_log`` is emptied, then gets one row per distinct id,
       failures included, answered from ``responses`` as in ``fetch_details``.
    3. Successful bodies are exported to ``<lake>/changes/day=YYYY-MM-DD`` for every day of the log.

    Returns the log's rows with ``export_day``, the day that a successful body was exported to.
    """
    ids = read_id_export(spark, export_file).where(F.col("id").isNotNull()).distinct()
    write_id_list(ids, f"{lake}/ids")
    log_path = f"{lake}/fetch_log"
    fl.append_response_log(spark.createDataFrame([], RESPONSE_LOG), log_path, reset=True)
    fl.append_response_log(fl.fetch_from_table(ids, responses, fetched_at), log_path)
    log = spark.read.parquet(log_path)
    first, last = fl.success_day_bounds(log)
    if first is not None:
        write_day_lines(fl.export_rows(log), f"{lake}/changes", first, last + _dt.timedelta(days=1))
    day = F.when(F.col("http_status") == 200, utc_date_of_ts("ts"))
    return log.select("tmdb_id", "http_status", "ts", "content", day.alias("export_day"))
