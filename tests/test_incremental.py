"""Incremental rating statistics and the retry queue: order, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from movielake.operators.ratings import movie_rating_stats
from movielake.plans import incremental
from movielake.schemas import RESPONSE_LOG
from movielake.streaming import retries
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def ratings(spark):
    """Made-up ratings with repeats, re-ratings in other batches and nulls."""
    draw = random.Random(5)
    rows = [(draw.randrange(30), draw.randrange(6), draw.choice([None, 1.0, 2.5, 5.0]), draw.randrange(400)) for _ in range(600)]
    return spark.createDataFrame(rows + rows[:20], "user_id long, movie_id long, rating double, timestamp long")


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2], [1, 0, 1, 2, 3, 0]])
@pytest.mark.parametrize("broadcast", [True, False])
def test_order_and_repeats_leave_the_same_statistics(spark, ratings, scratch, monkeypatch, order, broadcast):
    monkeypatch.setattr(incremental, "fits_broadcast", lambda df: broadcast)
    for part in order:
        incremental.add_batch(spark, scratch, f"b{part}", ratings.where(f"timestamp DIV 100 = {part}"))
    assert sorted(spark_rows(incremental.current_stats(spark, scratch))) == sorted(spark_rows(movie_rating_stats(ratings)))


def test_an_empty_batch_changes_nothing(spark, ratings, scratch):
    incremental.add_batch(spark, scratch, "a", ratings)
    before = sorted(spark_rows(incremental.current_stats(spark, scratch)))
    incremental.add_batch(spark, scratch, "b", ratings.limit(0))
    assert sorted(spark_rows(incremental.current_stats(spark, scratch))) == before


def test_streaks_answers_and_due_times():
    minute = retries.RETRY_AFTER
    responses = [(0, 500), (minute, 429), (3 * minute, 503), (5 * minute, 404), (9 * minute, 500)]
    assert retries.queue_entries(responses, 2, 0) == [
        (0, 500, 3, minute, 429, False),
        (minute, 429, 4, 3 * minute, 503, True),
        (3 * minute, 503, 5, 5 * minute, 404, True),
        (5 * minute, 404, 0, 9 * minute, 500, False),
        (9 * minute, 500, 1, None, None, True),
    ]


def _log(spark, rows, path):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, status, start + dt.timedelta(seconds=s), None) for i, status, s in rows]
    spark.createDataFrame(rows, RESPONSE_LOG).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("late_limit", [None, "1 hour"])
def test_late_rows_correct_the_queue(spark, scratch, late_limit):
    """Made-up log in four files: the third brings a response between two known ones."""
    files = [
        [(1, 500, 0), (2, 500, 0), (3, 200, 0)],
        [(1, 500, 600), (1, 503, 600), (3, 429, 700)],
        [(1, 200, 300), (2, 404, 30), (2, 404, 30)],
        [(1, 200, 4000), (3, 500, 8000), (3, 500, 8059)],
    ]
    run = lambda: retries.stream_retry_queue(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/cp", 1, late_limit)
    for rows in files:
        _log(spark, rows, f"{scratch}/log")
        queue = run()
    got = sorted((r.tmdb_id, int(r.failed_at.timestamp()) % 86400, r.http_status, r.failures, r.answer_status) for r in queue.collect())
    assert got == [(1, 0, 500, 1, 200), (1, 600, 500, 1, 200), (3, 700, 429, 1, 500)]
    assert sorted(spark_rows(run())) == sorted(spark_rows(queue))
