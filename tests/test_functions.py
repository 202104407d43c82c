"""Column functions and generic operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from movielake.functions import columns as c
from movielake.operators import fetchlog as fl
from movielake.operators import model as m
from movielake.operators import relational as rel
from movielake.plans.pipeline import register_views


def test_calendar_parts_in_utc(spark):
    # Epoch, a week of the previous ISO year, the last second of a leap day, a week of the next ISO year.
    df = spark.createDataFrame([(0,), (1451606400,), (1456790399,), (1546214400,), (-1,)], "timestamp long")
    got = {r.timestamp: tuple(r)[1:] for r in m.build_rating_time(df).collect()}
    assert got[0] == (1970, 1, 1, 0, 1, 5)
    assert got[1451606400] == (2016, 1, 1, 0, 53, 6)
    assert got[1456790399] == (2016, 2, 29, 23, 9, 2)
    assert got[1546214400] == (2018, 12, 31, 0, 1, 2)
    assert got[-1] == (1969, 12, 31, 23, 1, 4)


def test_calendar_parts_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1451606400,)], "timestamp long")
        assert tuple(m.build_rating_time(df).first())[1:] == (2016, 1, 1, 0, 53, 6)
        log = spark.createDataFrame([(dt.datetime(2024, 3, 2, 0, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert log.select(c.utc_date_of_ts("ts")).first()[0] == dt.date(2024, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "text,expected",
    [("2019-02-28", dt.date(2019, 2, 28)), ("", None), ("2019-02-30", None), ("2019-2-3", None), (None, None), ("1999-7-4", None)],
)
def test_strict_dates(spark, text, expected):
    assert spark.createDataFrame([(text,)], "d string").select(c.strict_date("d")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("7", 7), (" 16659", 16659), ("7.0", None), ("x", None), ("n/a", None), ("-", None), ("", None), (None, None), ("tt123", None), ("99999999999999999999", None)],
)
def test_link_document_ids(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(c.doc_id_from_link("t")).first()[0] == expected


def test_keywords_joined_in_order_skipping_nulls(spark):
    docs = spark.createDataFrame(
        [(1, [("road trip",), (None,), ("summer",), ("summer",)]), (2, []), (3, None), (4, [(None,)])],
        "id long, names array<struct<name:string>>",
    ).select("id", F.struct(F.col("names").alias("keywords")).alias("keywords"))
    docs = docs.select(
        "id",
        F.struct(
            F.transform("keywords.keywords", lambda k: F.struct(F.lit(None).cast("long").alias("id"), k["name"].alias("name"))).alias("keywords")
        ).alias("keywords"),
    )
    got = {r.id: r.keywords for r in m.build_keywords(docs).collect()}
    assert got == {1: "road trip summer summer", 4: ""}


def test_normalisers(spark):
    df = spark.createDataFrame([("  Summer  Love ",), ("   ",), (None,), ("ÉTÉ",)], "t string")
    assert [r[0] for r in df.select(c.normalize_tag("t")).collect()] == ["summer love", None, None, "été"]
    assert [r[0] for r in df.select(c.normalize_keyword("t")).collect()] == ["summer  love", None, None, "été"]


def test_canonical_title(spark):
    df = spark.createDataFrame(
        [("Lantern, The (1994)",), ("Apple, An (Alt) (2001)",), ("Plain (1999)",), ("No Year, The",)], "t string"
    )
    assert [r[0] for r in df.select(c.canonical_title("t")).collect()] == [
        "The Lantern (1994)",
        "An Apple (Alt) (2001)",
        "Plain (1999)",
        "No Year, The",
    ]


def test_anti_join_exists_and_not_in(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    right_null = spark.createDataFrame([(2,), (None,)], "id long")
    right = spark.createDataFrame([(2,)], "id long")
    empty = spark.createDataFrame([], "id long")
    assert sorted(r.id for r in rel.anti_join(left, right_null, "id").collect() if r.id is not None) == [1]
    assert rel.anti_join(left, right_null, "id", null_aware=True).count() == 0
    assert sorted(r.id for r in rel.anti_join(left, right, "id", null_aware=True).collect()) == [1]
    assert rel.anti_join(left, empty, "id", null_aware=True).count() == 3


def test_union_distinct_by_name_with_nested_values(spark):
    a = spark.createDataFrame([(1, [1, 2]), (1, [1, 2])], "id long, xs array<long>")
    b = spark.createDataFrame([([1, 2], 1), ([2, 1], 1)], "xs array<long>, id long")
    assert rel.union_distinct(a, b).count() == 2


def test_skew_safe_join_same_rows_in_every_path(spark):
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (3, 0)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, s string")
    plain = sorted(tuple(r) for r in big.join(small, "k", "left").collect())
    for kwargs in ({}, {"max_broadcast_bytes": 1, "hot": [1]}, {"max_broadcast_bytes": 1, "hot": []}):
        got = sorted(tuple(r) for r in rel.join_skew_safe(big, small, "k", "left", **kwargs).collect())
        assert got == plain
    semi = rel.join_skew_safe(big, small, "k", "left_semi", max_broadcast_bytes=1, hot=[1])
    assert semi.count() == 301


def test_top_k_per_group_is_total(spark):
    df = spark.createDataFrame([("g", i, i % 3) for i in range(20)], "g string, id long, score long")
    got = [r.id for r in rel.top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id")], 4).orderBy("rank").collect()]
    assert got == [2, 5, 8, 11]


def test_collect_values_keeps_repeats_skips_nulls(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, None, 1), (1, "a", 3), (1, "b", 0)], "k long, v string, o long")
    assert rel.collect_values(df, "k", "v", "o").first().v == ["b", "b", "a"]


def test_midnight_belongs_to_the_day_it_starts(spark):
    utc = dt.timezone.utc
    log = spark.createDataFrame(
        [
            (1, 200, dt.datetime(2024, 3, 1, 23, 0, tzinfo=utc), "{}"),
            (2, 200, dt.datetime(2024, 3, 2, 0, 0, tzinfo=utc), "{}"),
            (3, 200, dt.datetime(2024, 3, 2, 1, 0, tzinfo=utc), "{}"),
            (4, 404, dt.datetime(2024, 3, 4, 1, 0, tzinfo=utc), None),
            (5, 200, dt.datetime(2024, 3, 4, 2, 0, tzinfo=utc), "{}"),
        ],
        "tmdb_id long, http_status int, ts timestamp, content string",
    )
    days = {r.tmdb_id: r.day for r in fl.export_rows(log).collect()}
    assert days == {1: dt.date(2024, 3, 1), 2: dt.date(2024, 3, 2), 3: dt.date(2024, 3, 2), 5: dt.date(2024, 3, 4)}
    counts = {r.day: r.n for r in fl.daily_fetch_counts(log).collect()}
    assert counts == {dt.date(2024, 3, 1): 1, dt.date(2024, 3, 2): 2, dt.date(2024, 3, 3): 0, dt.date(2024, 3, 4): 1}
    window = fl.filter_day_range(log, "2024-03-02", "2024-03-03")
    assert sorted(r.tmdb_id for r in window.collect()) == [2, 3]
    assert [r.content for r in fl.null_failed_content(log).where("tmdb_id = 4").collect()] == [None]


def test_time_bounds_without_success_are_null(spark):
    log = spark.createDataFrame([(1, 404, dt.datetime(2024, 3, 1), None)], "tmdb_id long, http_status int, ts timestamp, content string")
    row = fl.fetch_time_bounds(log).first()
    assert (row.first_ts, row.last_ts, row.n_success) == (None, None, 0)
    assert fl.daily_fetch_counts(log).count() == 0


def test_register_views(spark):
    register_views(spark, tiny=spark.range(3))
    assert spark.sql("SELECT count(*) FROM tiny").first()[0] == 3


def test_filter_by_key_text_ids(spark):
    df = spark.createDataFrame([("8012",), ("x",), ("169518",)], "movieId string")
    assert [r.movieId for r in rel.filter_by_key(df, "movieId", 8012).collect()] == ["8012"]


def test_hot_keys_finds_keys_above_the_share(spark):
    big = spark.createDataFrame([(1, i) for i in range(400)] + [(k, 0) for k in range(2, 60)], "k long, v long")
    assert rel.hot_keys(big, "k", hot_share=0.2, min_rows=10) == [1]
    assert rel.hot_keys(big, "k", hot_share=0.2, min_rows=1000) == []
    salted = rel.join_skew_safe(big, spark.createDataFrame([(1, "a")], "k long, s string"), "k", "inner", max_broadcast_bytes=1)
    assert salted.count() == 400
