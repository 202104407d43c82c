"""Physical plans: shuffles, pruning and Python evaluation where they matter at scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from movielake.operators import model as m
from movielake.operators import relational as rel
from movielake.plans import analytics, ingest, model, quality, snapshot
from movielake.sources import sinks
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_search_and_keywords_need_no_shuffle(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "movie_docs.parquet"))
    films = spark.read.parquet(os.path.join(data_dir("sf0.01"), "films.parquet"))
    for df in (m.build_search(docs), m.build_keywords(docs), m.flatten_keywords(docs), m.movie_genres(films)):
        assert "Exchange" not in plan(df)


PYTHON_FREE = [
    model.build_movies,
    model.build_rating_time,
    analytics.top_movies_by_genre,
    analytics.keyword_rating_stats,
    analytics.approx_rating_quantiles,
    ingest.parse_response_bodies,
    snapshot.upsert_latest,
    snapshot.change_audit,
    quality.link_integrity_report,
]


@pytest.mark.parametrize("job", PYTHON_FREE, ids=[j.__name__ for j in PYTHON_FREE])
def test_no_python_evaluation(spark, job, scratch):
    kwargs = {"out_dir": scratch} if "out_dir" in job.__code__.co_varnames else {}
    df = job(spark, data_dir("sf0.001"), **kwargs)
    text = plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_rating_scans_read_only_needed_columns(spark):
    df = analytics.ratings_by_weekday_hour(spark, data_dir("sf0.01"))
    text = plan(df)
    assert "ReadSchema: struct<rating:double,timestamp:bigint>" in text


def test_keyword_scan_prunes_nested_fields(spark):
    text = plan(analytics.keyword_frequency(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<id:bigint,keywords:struct<keywords:array<struct<name:string>>>>" in text


def test_success_filter_reaches_the_log_scan(spark):
    text = plan(ingest.fetch_time_bounds(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)]" in text


def test_year_folders_prune_partitions(spark, scratch):
    ratings = spark.read.parquet(os.path.join(data_dir("sf0.01"), "ratings.parquet"))
    sinks.write_partitioned(m.build_rating_time(ratings), os.path.join(scratch, "rt"), "year")
    back = spark.read.parquet(os.path.join(scratch, "rt")).where(F.col("year") == 2016)
    text = plan(back)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text


def test_top_k_limits_groups_before_the_shuffle(spark):
    text = plan(analytics.monthly_top_movies(spark, data_dir("sf0.01")))
    assert text.count("WindowGroupLimit") >= 2


def test_salted_join_spreads_hot_keys(spark):
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k long, s string")
    joined = rel.join_skew_safe(big, small, "k", "left", max_broadcast_bytes=1, hot=[1])
    text = optimized(joined)
    assert "__salt" in text and "Generate explode" in text
    assert sorted(tuple(r) for r in joined.collect()) == sorted(tuple(r) for r in big.join(small, "k", "left").collect())


def test_latest_merge_passes_untouched_rows_through_a_broadcast(spark):
    text = plan(snapshot.upsert_latest(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text and "LeftSemi" in text
