"""Operators over the API response log, the change feed and the id export.

The response log ``(tmdb_id, http_status, ts, content)`` is append-only and keyless: the same id
is fetched many times, rows can be stored after later rows, and only status-200 rows carry a
body.  Days are UTC calendar days ``[00:00, next 00:00)``, so a row at exactly midnight belongs
to the day that starts then.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movielake.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date_of_ts
from movielake.functions.json_text import has_integer, is_json_object, read_object
from movielake.schemas import DOCUMENT, RESPONSE_LOG

RETRYABLE = (429,)
# Seconds between calls to the metadata API (it allows 40 requests per 10 seconds).
DEFAULT_MIN_DELAY = 0.35


def filter_successful(log: DataFrame) -> DataFrame:
    """Rows whose status is exactly 200."""
    return log.where(F.col("http_status") == 200)


def filter_day_range(log: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Rows fetched in ``[start, end)``, both bounds midnight UTC.  The bounds are compared with
    the raw timestamp, so the filter reaches the Parquet scan."""
    lo = _midnight_utc(start)
    hi = _midnight_utc(end)
    return log.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))


def _midnight_utc(day: _dt.date | str) -> _dt.datetime:
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def null_failed_content(log: DataFrame) -> DataFrame:
    """Body set to NULL unless the status is 200."""
    return log.withColumn("content", F.when(F.col("http_status") == 200, F.col("content")))


def with_day(log: DataFrame, column: str = "day") -> DataFrame:
    """Add the UTC calendar day of ``ts``."""
    return log.withColumn(column, utc_date_of_ts("ts"))


def fetch_time_bounds(log: DataFrame) -> DataFrame:
    """One row: first and last successful fetch time (NULL when none) and their number."""
    ok = filter_successful(log)
    return ok.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_success")
    )


def daily_fetch_counts(log: DataFrame) -> DataFrame:
    """Successful fetches per UTC day, every day from the first to the last successful day
    included (0 for empty days).  The calendar comes from the bounds, so it is as long as the
    span, not the log."""
    ok = with_day(filter_successful(log))
    counts = ok.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    bounds = ok.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def fetch_status_by_day(log: DataFrame) -> DataFrame:
    """Rows and distinct ids per UTC day and HTTP status."""
    return with_day(log).groupBy("day", "http_status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("tmdb_id").alias("ids")
    )


def _newest(ts: str = "ts", content: str = "content") -> Column:
    # max over (ts, content): the latest time, then the greatest body; a NULL body sorts below
    # every text, so a body beats NULL at equal times.
    return F.max(F.struct(F.col(ts).alias("ts"), F.col(content).alias("content")))


def latest_response_per_id(log: DataFrame) -> DataFrame:
    """Per id, the newest successful response and its body."""
    newest = filter_successful(log).groupBy("tmdb_id").agg(_newest().alias("n"))
    return newest.select("tmdb_id", F.col("n.ts").alias("ts"), F.col("n.content").alias("content"))


def newest_response_per_day(log: DataFrame) -> DataFrame:
    """Per UTC day and id, the newest successful response and the id's successful rows that
    day, so that a day's export can hold one body per id."""
    ok = with_day(filter_successful(log))
    grouped = ok.groupBy("day", "tmdb_id").agg(_newest().alias("n"), F.count(F.lit(1)).alias("n_rows"))
    return grouped.select(
        "day", "tmdb_id", F.col("n.ts").alias("ts"), F.col("n.content").alias("content"), "n_rows"
    )


def fetch_retry_ids(log: DataFrame) -> DataFrame:
    """Ids whose latest fetch failed with a retryable status (429, or 500 and above).  Among
    rows sharing the latest time a 200 wins, else the smallest status."""
    status = F.col("http_status")
    key = F.struct(
        F.col("ts").alias("ts"),
        (status == 200).alias("ok"),
        (-status).alias("neg_status"),
    )
    last = log.groupBy("tmdb_id").agg(F.max(key).alias("k"))
    chosen = last.select(
        "tmdb_id", (-F.col("k.neg_status")).cast("int").alias("last_status"), F.col("k.ts").alias("last_ts")
    )
    return chosen.where(F.col("last_status").isin(*RETRYABLE) | (F.col("last_status") >= 500))


def export_rows(log: DataFrame, start=None, end=None) -> DataFrame:
    """Successful rows in ``[start, end)`` (all when no window) as ``(day, tmdb_id, content)``."""
    ok = filter_successful(log)
    if start is not None and end is not None:
        ok = filter_day_range(ok, start, end)
    return with_day(ok).select("day", "tmdb_id", "content")


def success_day_bounds(log: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """First and last UTC day holding a successful row (one aggregated row to the driver)."""
    row = with_day(filter_successful(log)).agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def changed_ids(pages: DataFrame) -> DataFrame:
    """Ids changed on each feed day with the number of page elements listing them."""
    ids = pages.select("feed_day", F.explode("results.id").alias("id")).where(F.col("id").isNotNull())
    return ids.groupBy("feed_day", "id").agg(F.count(F.lit(1)).alias("n"))


def pending_fetch_ids(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Changed ids with no successful fetch at or after 00:00 UTC of the day they changed.

    The log is first reduced to each id's latest successful time, so the check is an equi-join
    against one row per id instead of a range join against every fetch."""
    changed = changed_ids(pages).select("feed_day", "id")
    last_ok = (
        filter_successful(log)
        .groupBy(F.col("tmdb_id").alias("id"))
        .agg(F.max("ts").alias("last_ok"))
    )
    joined = changed.join(last_ok, "id", "left")
    # The day's midnight as an instant, built from the date alone (no session time zone).
    midnight = F.timestamp_seconds(F.unix_date("feed_day").cast("long") * F.lit(86400))
    pending = F.col("last_ok").isNull() | (F.col("last_ok") < midnight)
    return joined.where(pending).select("feed_day", "id")


def fetch_delays(pages: DataFrame, log: DataFrame) -> DataFrame:
    """How long each changed document waited for a successful fetch, and the failures before it.

    One row per feed day and changed id: ``fetched_at``, the first successful fetch from the day's
    start (00:00 UTC) on; ``delay_hours`` from there; ``n_failed``, the id's failed fetches between
    the two, or up to the log's end where there was no success.

    Changes begin at midnight, so the log is first reduced to one row per id and day.  The next
    success is then found in a window that is as long as an id's days, not its fetches.
    """
    log = with_day(log.withColumnRenamed("tmdb_id", "id"))
    succeeded = log.where("http_status = 200").groupBy("id", "day").agg(F.min("ts").alias("first_ok"))
    failed = log.where("http_status <> 200").select("id", "day", "ts").join(succeeded, ["id", "day"], "left")
    failed = failed.groupBy("id", "day").agg(F.count("*").alias("failures"), F.count_if(F.col("ts") < F.col("first_ok")).alias("before_ok"))
    changed = changed_ids(pages).select("id", F.col("feed_day").alias("day"), F.lit(True).alias("changed"))
    parts = changed.unionByName(succeeded, True).unionByName(failed, True)
    days = parts.groupBy("id", "day").agg(*[F.max(c).alias(c) for c in ("changed", "first_ok", "failures", "before_ok")])

    by_day = Window.partitionBy("id").orderBy("day")
    earlier = F.coalesce(F.sum("failures").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = days.withColumn("earlier", earlier)
    success = F.when(F.col("first_ok").isNotNull(), F.struct("first_ok", (F.col("earlier") + F.coalesce("before_ok", F.lit(0))).alias("failures")))
    following = by_day.rowsBetween(0, Window.unboundedFollowing)
    found = counted.select(
        "id", "day", "changed", "earlier", F.min(success).over(following).alias("ok"), F.coalesce(F.sum("failures").over(following), F.lit(0)).alias("later")
    )
    start = F.unix_date("day").cast("long") * MICROS_PER_DAY
    return found.where("changed").select(
        F.col("day").alias("feed_day"),
        "id",
        F.col("ok.first_ok").alias("fetched_at"),
        ((F.unix_micros("ok.first_ok") - start) / MICROS_PER_HOUR).alias("delay_hours"),
        F.when(F.col("ok").isNull(), F.col("later")).otherwise(F.col("ok.failures") - F.col("earlier")).alias("n_failed"),
    )


def export_ids(export: DataFrame) -> DataFrame:
    """Distinct non-NULL ids of the full id export."""
    return export.select("id").where(F.col("id").isNotNull()).distinct()


def new_export_ids(export: DataFrame, docs: DataFrame, log: DataFrame) -> DataFrame:
    """Export ids with neither a snapshot document nor a successful fetch."""
    have_doc = docs.select("id").where(F.col("id").isNotNull())
    fetched = filter_successful(log).select(F.col("tmdb_id").alias("id"))
    return export_ids(export).join(have_doc, "id", "left_anti").join(fetched, "id", "left_anti")


def parse_response_bodies(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful bodies parsed into typed documents, and the unusable ones with a reason.

    A body is usable when it is one valid JSON object whose ``id`` is an integer; white space
    around it doesn't matter.  The document columns are read by name, as ``read_object`` says.
    Unusable rows are returned as ``(tmdb_id, ts, reason)`` with reason ``invalid_json`` or
    ``no_id``.
    """
    body = F.col("content")
    reason = F.when(~is_json_object(body), "invalid_json").when(~has_integer(body, "id"), "no_id")
    classified = filter_successful(log).select("tmdb_id", "ts", "content", reason.alias("reason"))
    good = classified.where("reason IS NULL").select("tmdb_id", "ts", read_object(body, DOCUMENT).alias("d"))
    documents = good.select("tmdb_id", "ts", *[F.col(f"d.{c}").alias(c) for c in DOCUMENT.fieldNames()])
    rejected = classified.where("reason IS NOT NULL").select("tmdb_id", "ts", "reason")
    return documents, rejected


def fetch_details(
    ids: DataFrame,
    fetch: Callable[[int], tuple[int, str | None]],
    min_delay: float = DEFAULT_MIN_DELAY,
    partitions: int = 1,
    clock: Callable[[], _dt.datetime] | None = None,
) -> DataFrame:
    """Call ``fetch(id) -> (http_status, body)`` once per distinct id and emit response-log rows.

    Failures are rows too, with a NULL body.  The rate budget is global: with ``partitions``
    tasks each waits ``partitions * min_delay`` seconds before a call.  ``fetch`` must be
    importable on executors or picklable.  Spark may re-run a task, so write the result once and
    read it back rather than reusing the plan.
    """
    delay = min_delay * partitions
    now = clock or (lambda: _dt.datetime.now(_dt.timezone.utc))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for raw in batch["id"].tolist():
                if delay:
                    time.sleep(delay)
                status, body = fetch(int(raw))
                out.append((int(raw), int(status), now(), body if status == 200 else None))
            yield pd.DataFrame(out, columns=["tmdb_id", "http_status", "ts", "content"])

    distinct = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()
    return distinct.repartition(partitions).mapInPandas(call, RESPONSE_LOG)


def fetch_from_table(
    ids: DataFrame, responses: DataFrame, fetched_at: _dt.datetime | None = None
) -> DataFrame:
    """Response-log rows for each distinct id, answered from a table of current responses
    ``(tmdb_id, http_status, content)`` (for example a bulk export of the API) instead of one call
    per id.  Ids the table lacks get status 404 and a NULL body.  A join, so it scales with the
    id list and the table like any other Spark join."""
    at = fetched_at or _dt.datetime.now(_dt.timezone.utc)
    distinct = ids.select(F.col(ids.columns[0]).cast("long").alias("tmdb_id")).where(
        F.col("tmdb_id").isNotNull()
    ).distinct()
    answered = distinct.join(responses.select("tmdb_id", "http_status", "content"), "tmdb_id", "left")
    status = F.coalesce(F.col("http_status"), F.lit(404)).cast("int")
    return answered.select(
        "tmdb_id",
        status.alias("http_status"),
        F.lit(at).cast("timestamp").alias("ts"),
        F.when(status == 200, F.col("content")).alias("content"),
    )


def append_response_log(rows: DataFrame, path: str, reset: bool = False) -> str:
    """Append response rows to the log table; ``reset`` starts the log afresh (a full
    collection)."""
    rows.select(*RESPONSE_LOG.fieldNames()).write.mode("overwrite" if reset else "append").parquet(path)
    return path
