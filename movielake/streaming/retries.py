"""A queue of failed lookups to repeat, kept from the response log read as a stream.

Spark keeps the responses of each document id as state in the checkpoint.  When rows arrive, only
the entries from the first changed response on are worked out again, so a row stored late corrects
those around it.  Each micro-batch writes its entries to ``<out>/batch=<id>``; a replayed batch
rewrites the same folder, and of an entry the newest counts.  A stop and restart therefore neither
loses nor repeats a retry.

``late_limit`` bounds the state: responses older than that before the newest one seen are reduced
to one and a number, and rows stored even later are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movielake.operators.fetchlog import RETRYABLE
from movielake.streaming.export import log_stream

#: A failure is due for a retry after so many microseconds.
RETRY_AFTER = 60 * 1_000_000

_STATE = "times array<long>, statuses array<int>, before int"
_ENTRY = "tmdb_id long, failed_us long, http_status int, failures long, answered_us long, answer_status int, due boolean, latest_us long"


def is_failure(status: int) -> bool:
    """Whether a response asks for a retry."""
    return status in RETRYABLE or status >= 500


def merge_responses(known: dict[int, int], arrived: Iterator[tuple[int, int]]) -> int | None:
    """Add ``(time, status)`` to ``known`` and return the first time that changed.

    Of several responses at one time a 200 wins, else the smallest status.
    """
    first = None
    for at, status in arrived:
        old = known.get(at)
        if old is None or (old != 200 and (status == 200 or status < old)):
            known[at] = status
            first = at if first is None else min(first, at)
    return first


def queue_entries(responses: list[tuple[int, int]], before: int, start: int) -> list[tuple]:
    """Entries of an id from response number ``start`` on: time, status, failures in a row, the
    next response's time and status, and whether the failure is due without one in time.

    ``before`` is the number of failures in a row that precede the first response.
    """
    entries, streak = [], before
    for i, (at, status) in enumerate(responses):
        streak = streak + 1 if is_failure(status) else 0
        if i < start:
            continue
        answer = responses[i + 1] if i + 1 < len(responses) else (None, None)
        due = streak > 0 and (answer[0] is None or answer[0] > at + RETRY_AFTER)
        entries.append((at, status, streak, *answer, due))
    return entries


def _update(key: tuple, frames: Iterator[pd.DataFrame], state, bounded: bool) -> Iterator[pd.DataFrame]:
    limit = state.getCurrentWatermarkMs() * 1000 if bounded else 0
    times, statuses, before = state.get if state.exists else ([], [], 0)
    known = dict(zip(times, statuses))
    arrived = ((t, s) for f in frames for t, s in zip(f["us"].tolist(), f["http_status"].tolist()) if t >= limit)
    first = merge_responses(known, arrived)
    if first is None:
        return
    responses = sorted(known.items())
    start = max(0, sum(at < first for at, _ in responses) - 1)
    entries = queue_entries(responses, before, start)
    # Objects hold whole numbers and gaps as they are; typed columns take far longer to make, and there is one table for each id.
    yield pd.DataFrame([(key[0], *e, responses[-1][0]) for e in entries], columns=[c.split()[0] for c in _ENTRY.split(", ")], dtype=object)
    done = max(0, sum(at < limit for at, _ in responses) - 1)
    if done:
        before, responses = queue_entries(responses[:done], before, done - 1)[0][2], responses[done:]
    state.update(([at for at, _ in responses], [s for _, s in responses], before))


def stream_retry_queue(
    spark: SparkSession,
    log_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    late_limit: str | None = None,
) -> DataFrame:
    """Read all log files that have arrived and return the queue as it stands; see ``current_queue``."""
    log = log_stream(spark, log_dir, files_per_batch)
    if late_limit:
        log = log.withWatermark("ts", late_limit)
    responses = log.select("tmdb_id", "http_status", F.unix_micros("ts").alias("us"), "ts")
    entries = responses.groupBy("tmdb_id").applyInPandasWithState(partial(_update, bounded=bool(late_limit)), _ENTRY, _STATE, "update", "NoTimeout")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    query = (
        entries.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_queue(spark, out_dir)


def current_queue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Failures due for a retry by the newest response's time, with the response that followed.

    ``failures`` counts the id's failures in a row up to this one.  A failure is not due when the
    id's next response came within a minute.
    """
    entries = spark.read.parquet(out_dir)
    newest = Window.partitionBy("tmdb_id", "failed_us").orderBy(F.col("batch").desc())
    entries = entries.withColumn("n", F.row_number().over(newest)).where("n = 1 AND due")
    latest = spark.read.parquet(out_dir).agg(F.max("latest_us").alias("now"))
    due_at = F.col("failed_us") + RETRY_AFTER
    return entries.join(F.broadcast(latest), due_at <= F.col("now")).select(
        "tmdb_id",
        F.timestamp_micros("failed_us").alias("failed_at"),
        "http_status",
        "failures",
        F.timestamp_micros(due_at).alias("due_at"),
        F.timestamp_micros("answered_us").alias("answered_at"),
        "answer_status",
    )
