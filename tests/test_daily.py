"""The daily update flow with a pure lookup in place of the metadata API."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from movielake.operators import fetchlog as fl
from movielake.plans import pipeline
from movielake.plans.snapshot import read_store, store_versions
from tests.conftest import data_dir


def fake_lookup(tmdb_id: int):
    # Made-up documents: ids divisible by 7 are missing (404), others get a small body.
    if tmdb_id % 7 == 0:
        return 404, None
    body = {"id": tmdb_id, "title": f"Doc {tmdb_id}", "vote_count": 5, "popularity": 1.0,
            "keywords": {"keywords": [{"id": 1, "name": "refreshed"}]}}
    return 200, json.dumps(body)


def test_fetch_details_calls_each_distinct_id_once(spark):
    ids = spark.createDataFrame([(5,), (5,), (6,), (14,)], "id long")
    rows = {r.tmdb_id: r for r in fl.fetch_details(ids, fake_lookup, min_delay=0).collect()}
    assert sorted(rows) == [5, 6, 14]
    assert rows[14].http_status == 404 and rows[14].content is None
    assert rows[5].http_status == 200 and json.loads(rows[5].content)["id"] == 5


def test_daily_refresh_twice_gives_same_snapshot(spark, scratch):
    src = data_dir("sf0.01")
    day = dt.date(2024, 3, 12)

    def clock():
        return dt.datetime(2024, 3, 12, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)

    first = pipeline.daily_refresh(spark, src, scratch, day, fake_lookup, min_delay=0, clock=clock, max_share=1.0)
    assert {r.table for r in first.collect()} == {"snapshot", "movies", "rating", "rating_time", "movie_for_search"}
    v1 = read_store(spark, os.path.join(scratch, "snapshot"))
    v1_rows = sorted(map(tuple, v1.collect()))
    pipeline.daily_refresh(spark, src, scratch, day, fake_lookup, min_delay=0, clock=clock, max_share=1.0)
    assert len(store_versions(spark, os.path.join(scratch, "snapshot"))) == 2
    latest = read_store(spark, os.path.join(scratch, "snapshot"))
    assert v1_rows == sorted(map(tuple, latest.collect()))
    fetched = {
        r.id
        for r in fl.changed_ids(spark.read.parquet(os.path.join(src, "change_feed.parquet")))
        .where(F.col("feed_day") == F.lit(day - dt.timedelta(days=1)))
        .collect()
        if r.id % 7 != 0
    }
    refreshed = {r.id: r.title for r in latest.where(F.col("version_day") == F.lit(day)).collect()}
    assert fetched and fetched <= set(refreshed)
    assert all(refreshed[i] == f"Doc {i}" for i in fetched)
    days = sorted(d for d in os.listdir(os.path.join(scratch, "changes")) if d.startswith("day="))
    assert days[-2:] == ["day=2024-03-11", "day=2024-03-12"]


def test_fetch_from_table_answers_each_distinct_id_once(spark):
    ids = spark.createDataFrame([(5,), (5,), (6,), (None,)], "id long")
    # Made-up current responses: id 5 answered, id 6 absent.
    responses = spark.createDataFrame([(5, 200, '{"id": 5}'), (9, 200, '{"id": 9}')], "tmdb_id long, http_status int, content string")
    at = dt.datetime(2024, 3, 12, 7, 0, tzinfo=dt.timezone.utc)
    rows = {r.tmdb_id: r for r in fl.fetch_from_table(ids, responses, at).collect()}
    assert sorted(rows) == [5, 6]
    assert (rows[5].http_status, rows[5].content) == (200, '{"id": 5}')
    assert (rows[6].http_status, rows[6].content) == (404, None)


def test_a_body_fetched_after_the_days_run_reaches_the_snapshot(spark, scratch):
    src, day = data_dir("sf0.001"), dt.date(2024, 3, 12)

    def run(on: dt.date) -> None:
        clock = lambda: dt.datetime(on.year, on.month, on.day, 7, tzinfo=dt.timezone.utc)
        pipeline.daily_refresh(spark, src, scratch, on, fake_lookup, min_delay=0, clock=clock, max_share=1.0)

    run(day)
    # A made-up document that arrives in the evening.
    evening = [(987654321, 200, dt.datetime(2024, 3, 12, 21), '{"id": 987654321, "title": "Late"}')]
    fl.append_response_log(spark.createDataFrame(evening, fl.RESPONSE_LOG), f"{scratch}/fetch_log")
    run(day + dt.timedelta(days=1))
    late = read_store(spark, os.path.join(scratch, "snapshot")).where("id = 987654321").collect()
    assert [r.title for r in late] == ["Late"]
