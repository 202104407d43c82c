"""Generic readers, writers and relational operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from pyspark.sql import functions as F

from movielake.functions import columns as c
from movielake.operators import model as m
from movielake.operators import relational as rel
from movielake.sources import sinks, tables
from tests.conftest import data_dir


def test_projection_derivation_and_nested_fields(spark):
    df = spark.createDataFrame([(1, "2019-02-28", (("a",),))], "id long, d string, s struct<t: struct<u: string>>")
    renamed = rel.project_rename(df, {"id": "tmdb_id", "d": "release_date"})
    assert renamed.columns == ["tmdb_id", "release_date"]
    derived = rel.derive_columns(renamed, {"release_date": c.parse_release_date("release_date")})
    assert derived.first().release_date == dt.date(2019, 2, 28)
    assert rel.nested_field(df, "s.t.u").first()["s_t_u"] == "a"


def test_explode_keeps_order_and_drops_empty(spark):
    df = spark.createDataFrame([(1, ["x", "y"]), (2, []), (3, None)], "id long, xs array<string>")
    assert [(r.id, r.element) for r in rel.explode_array(df, "id", "xs").collect()] == [(1, "x"), (1, "y")]
    assert [(r.pos, r.element) for r in rel.explode_array(df, "id", "xs", keep_position=True).collect()] == [(0, "x"), (1, "y")]


def test_three_way_join_multiplies_repeated_keys(spark):
    links = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "link_movie_id long, doc_id long")
    docs = spark.createDataFrame([(10, "A"), (10, "A2")], "id long, title string")
    catalog = spark.createDataFrame([(1, "Drama"), (2, "Comedy"), (3, "War")], "movie_id long, genres string")
    assert rel.join_three_way(links, docs, catalog).count() == 4
    assert rel.join_crosswalk(links, docs).count() == 4


def test_search_keywords_equal_exploded_and_regrouped_for_unique_ids(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "movie_docs.parquet"))
    per_row = {r.id: r.keywords for r in m.build_keywords(docs).collect()}
    exploded = docs.select("id", F.posexplode("keywords.keywords").alias("pos", "kw")).select(
        "id", "pos", F.col("kw.name").alias("name")
    )
    pooled = rel.collect_values(exploded, "id", "name", "pos").select("id", c.join_words("name").alias("keywords"))
    search = m.build_search(docs)
    via_join = rel.join_aggregate(search.select(F.col("tmdb_id").alias("id")), pooled, "id")
    assert {r.id: r.keywords for r in via_join.collect()} == per_row


def test_counts_distincts_preview_and_first_match(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b")], "id long, v string")
    assert rel.count_rows(df).first().rows == 4
    assert rel.distinct_rows(df).count() == 3
    assert rel.distinct_rows(df, ["id"]).count() == 3
    assert sorted(r.id for r in rel.distinct_ids(df).collect()) == [1, 2]
    assert rel.preview(df, 2).count() == 2
    assert [r.id for r in rel.preview(df, 2, [F.col("id").desc_nulls_last()]).collect()] == [2, 1]
    assert rel.first_match(df, F.col("v") == "b").first().id is None
    assert rel.first_match(df, F.col("v") == "zzz").count() == 0


def test_headerless_ids_and_id_export(spark, scratch):
    ids = spark.createDataFrame([(5,), (6,), (7,)], "id long")
    sinks.write_id_list(ids, os.path.join(scratch, "ids"))
    back = tables.read_csv_headerless(spark, os.path.join(scratch, "ids"), ["id"])
    assert sorted(int(r.id) for r in back.collect()) == [5, 6, 7]
    with open(os.path.join(scratch, "quoted.csv"), "w", encoding="utf-8") as fh:
        fh.write('1,"A ""quoted"", title"\n')  # a made-up title
    assert tuple(tables.read_csv_headerless(spark, os.path.join(scratch, "quoted.csv")).first()) == ("1", 'A "quoted", title')
    # A made-up gzipped export with extra fields per line.
    path = os.path.join(scratch, "export.json.gz")
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        for i in (11, 12):
            fh.write(json.dumps({"id": i, "original_title": "x", "popularity": 1.5, "adult": False}) + "\n")
    assert sorted(r.id for r in tables.read_id_export(spark, path).collect()) == [11, 12]


def test_partitioned_round_trip_restores_column_order(spark, scratch):
    df = spark.createDataFrame([(1, 2016, 1), (2, 2017, 2)], "timestamp long, year int, month int")
    sinks.write_partitioned(df, os.path.join(scratch, "t"), "year")
    back = tables.read_partitioned(spark, os.path.join(scratch, "t"), df.columns)
    assert back.columns == df.columns
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2016, 1), (2, 2017, 2)]
    assert sorted(os.listdir(os.path.join(scratch, "t")))[-2:] == ["year=2016", "year=2017"]


def test_versioned_table_reads_newest_complete(spark, scratch):
    root = os.path.join(scratch, "v")
    assert sinks.latest_version_path(spark, root) is None
    sinks.write_new_version(spark.range(2), root)
    sinks.write_new_version(spark.range(5), root)
    assert sinks.snapshot_versions(spark, root) == [1, 2]
    assert spark.read.parquet(sinks.latest_version_path(spark, root)).count() == 5


def test_json_and_day_helpers(spark):
    df = spark.createDataFrame([('{"id": 7, "title": "x"}', dt.date(2024, 3, 1), dt.date(2024, 3, 3), "1456790399")],
                               "body string, lo date, hi date, epoch string")
    row = df.select(
        c.json_field("body", "$.id").alias("id"),
        c.to_json_line(F.struct(F.lit(1).alias("a"), F.lit(None).cast("int").alias("b"))).alias("line"),
        c.day_span("lo", "hi").alias("span"),
        c.shift_days("lo", -1).alias("prev"),
        c.day_key("hi").alias("key"),
        c.cast_id(F.lit("12")).alias("cid"),
        F.unix_seconds(c.epoch_to_timestamp("epoch")).alias("secs"),
        *[x.alias(n) for x, n in zip(c.day_and_hour(F.col("epoch").cast("long")), ("day", "hour"))],
    ).first()
    assert (row.id, row.line, row.span, row.prev, row.key, row.cid) == ("7", '{"a":1,"b":null}', 3, dt.date(2024, 2, 29), "2024-03-03", 12)
    assert (row.secs, row.day, row.hour) == (1456790399, 29, 23)
