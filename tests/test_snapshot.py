"""Snapshot merges against reference SQL, plus the merge laws and refresh branches."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from movielake.operators import snapshot as sn
from movielake.operators.model import build_search
from movielake.plans import snapshot
from movielake.schemas import DOCUMENT
from tests.compare import assert_same_rows, spark_rows, sql_text
from tests.conftest import data_dir, duck

CASES = [
    (snapshot.upsert_snapshot, "union_upsert.sql"),
    (snapshot.upsert_latest, "latest_upsert.sql"),
    (snapshot.change_audit, "change_audit.sql"),
    (snapshot.changeset_profile, "changeset_profile.sql"),
    (snapshot.document_history, "document_history.sql"),
    (snapshot.search_index_feed, "search_index_feed.sql"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    src = data_dir(folder)
    n = assert_same_rows(job(spark, src), duck(src), sql_text("movielake.plans.sql", sql))
    assert n > 0


def test_refresh_matches_latest_upsert(spark, scratch):
    src = data_dir("odd")
    got = snapshot.refresh_snapshot(spark, src, store=scratch)
    assert_same_rows(got, duck(src), sql_text("movielake.plans.sql", "latest_upsert.sql"))
    assert [v[0] for v in snapshot.store_versions(spark, scratch)] == [1]


def test_days_one_at_a_time_in_any_order_equal_all_at_once(spark, scratch):
    src = data_dir("odd")
    docs = spark.read.parquet(os.path.join(src, "movie_docs.parquet"))
    changes = spark.read.parquet(os.path.join(src, "doc_changes.parquet"))
    days = [r.day for r in changes.select("day").distinct().collect()]
    random.Random(3).shuffle(days)
    store = os.path.join(scratch, "store")
    for d in days:
        snapshot.refresh_store(spark, store, changes.where(F.col("day") == d), initial=docs)
    # applying a day again changes nothing
    again = snapshot.refresh_store(spark, store, changes.where(F.col("day") == days[0]), initial=docs)
    all_at_once = sn.upsert_latest(docs, changes)
    assert sorted(spark_rows(again)) == sorted(spark_rows(all_at_once))


def test_refresh_branches(spark, scratch):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "id long, title string")
    docs = docs.select(*[F.col(c) if c in docs.columns else F.lit(None).alias(c) for c in sn.DOCUMENT_COLUMNS])
    docs = spark.createDataFrame(docs.rdd, spark.read.schema(
        "id long, title string, original_language string, status string, release_date string, budget long, "
        "revenue long, runtime int, popularity double, vote_average double, vote_count long, tagline string, "
        "overview string, keywords struct<keywords:array<struct<id:long,name:string>>>, "
        "reviews struct<page:int,results:array<struct<id:string,author:string,content:string,created_at:string>>,"
        "total_pages:int,total_results:int>").json(spark.sparkContext.emptyRDD()).schema)
    import datetime as dt

    changes = docs.where("id = 2").withColumn("title", F.lit("B")).withColumn("day", F.lit(dt.date(2024, 3, 2)))
    # neither input
    with pytest.raises(FileNotFoundError):
        snapshot.refresh_store(spark, os.path.join(scratch, "none"), None, None)
    # snapshot only: returned unchanged, nothing written
    keep_root = os.path.join(scratch, "keep")
    kept = snapshot.refresh_store(spark, keep_root, changes.limit(0), initial=docs)
    assert sorted((r.id, r.title) for r in kept.collect()) == [(1, "a"), (2, "b")]
    assert [v[0] for v in snapshot.store_versions(spark, keep_root)] == []
    # changes only: bootstrap
    boot_root = os.path.join(scratch, "boot")
    boot = snapshot.refresh_store(spark, boot_root, changes, initial=None)
    assert [(r.id, r.title) for r in boot.collect()] == [(2, "B")]
    assert [v[0] for v in snapshot.store_versions(spark, boot_root)] == [1]
    # both: merge
    merge_root = os.path.join(scratch, "merge")
    merged = snapshot.refresh_store(spark, merge_root, changes, initial=docs)
    assert sorted((r.id, r.title, r.version_day) for r in merged.collect()) == [
        (1, "a", None),
        (2, "B", dt.date(2024, 3, 2)),
    ]


def test_union_upsert_keeps_two_versions_and_drops_null_ids(spark):
    snap = spark.createDataFrame([(1, "a"), (2, "b")], "id long, title string")
    chg = spark.createDataFrame([(2, "B"), (2, "C"), (None, "x"), (2, "B")], "id long, title string")
    full = [c for c in sn.DOCUMENT_COLUMNS]

    def widen(df):
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in full])

    got = sn.upsert_snapshot(widen(snap), widen(chg))
    assert sorted((r.id, r.title) for r in got.collect()) == [(1, "a"), (2, "B"), (2, "C")]


def test_refresh_from_changeset_files(spark, scratch):
    import datetime as dt

    src = data_dir("odd")
    docs = spark.read.parquet(os.path.join(src, "movie_docs.parquet"))
    changes = spark.read.parquet(os.path.join(src, "doc_changes.parquet"))
    root = os.path.join(scratch, "update")
    changes.drop("landed_at").write.partitionBy("day").json(root)
    days = sorted(r.day for r in changes.select("day").distinct().collect())
    store = os.path.join(scratch, "store")
    for d in reversed(days):
        snapshot.refresh_from_files(spark, store, root, d, initial=docs)
    # a day without a changeset changes nothing and writes nothing
    before = [v[0] for v in snapshot.store_versions(spark, store)]
    same = snapshot.refresh_from_files(spark, store, root, dt.date(2024, 3, 17), initial=docs)
    assert [v[0] for v in snapshot.store_versions(spark, store)] == before
    assert_same_rows(same, duck(src), sql_text("movielake.plans.sql", "latest_upsert.sql"))
    # all days at once from the files into a fresh store
    once = snapshot.refresh_from_files(spark, os.path.join(scratch, "once"), root, None, initial=docs)
    assert_same_rows(once, duck(src), sql_text("movielake.plans.sql", "latest_upsert.sql"))
    with pytest.raises(FileNotFoundError):
        snapshot.refresh_from_files(spark, os.path.join(scratch, "none"), os.path.join(scratch, "missing"))


def test_store_writes_deltas_and_compacts(spark, scratch):
    src = data_dir("odd")
    docs = spark.read.parquet(os.path.join(src, "movie_docs.parquet"))
    changes = spark.read.parquet(os.path.join(src, "doc_changes.parquet"))
    days = sorted(r.day for r in changes.select("day").distinct().collect())
    store = os.path.join(scratch, "store")
    for d in days:
        got = snapshot.refresh_store(spark, store, changes.where(F.col("day") == d), initial=docs, compact_every=3)
    kinds = [k for _, k, _ in snapshot.store_versions(spark, store)]
    assert kinds[0] == "base" and "delta" in kinds and kinds.count("base") > 1
    for no, kind, path in snapshot.store_versions(spark, store):
        if kind == "delta":
            day_rows = changes.where(F.col("id").isNotNull()).select("day", "id").distinct()
            assert spark.read.parquet(path).count() <= day_rows.count()
    assert_same_rows(got, duck(src), sql_text("movielake.plans.sql", "latest_upsert.sql"))


def test_an_unreadable_snapshot_table_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/src/movie_docs.parquet")
    with open(f"{scratch}/src/movie_docs.parquet/part-0.parquet", "w") as f:
        f.write("not a table")  # deliberately damaged for the test
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "doc_changes.parquet")).write.parquet(f"{scratch}/src/doc_changes.parquet")
    with pytest.raises(Exception):
        snapshot.refresh_snapshot(spark, f"{scratch}/src", store=f"{scratch}/store")
    assert not os.path.exists(f"{scratch}/store")


def _doc(spark, rows: list[tuple]):
    """Made-up documents from (id, title, vote_count, day)."""
    df = spark.createDataFrame(rows, "id long, title string, vote_count long, day string")
    fields = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT]
    return df.select(*fields, F.col("day").cast("date").alias("day"))


@pytest.mark.parametrize("broadcast", [True, False])
def test_history_periods(spark, monkeypatch, broadcast):
    """A document that returns to an older text gets a new version; one that only repeats doesn't."""
    monkeypatch.setattr(sn, "fits_broadcast", lambda df: broadcast)
    docs = _doc(spark, [(1, "a", 1, None), (2, "same", 1, None), (3, None, None, None), (None, "x", 1, None)])
    changes = _doc(spark, [(1, "a", 1, "2024-03-02"), (1, "b", 1, "2024-03-03"), (1, "c", 0, "2024-03-03"), (1, "a", 1, "2024-03-05"),
                           (3, None, None, "2024-03-02"), (4, "new", 1, "2024-03-04"), (None, "x", 1, "2024-03-04")])
    got = sn.document_history(docs, changes)
    rows = sorted((r.id, r.version, str(r.valid_from), str(r.valid_to), r.title) for r in got.collect())
    assert rows == [(1, 1, "None", "2024-03-03", "a"), (1, 2, "2024-03-03", "2024-03-05", "b"), (1, 3, "2024-03-05", "None", "a"),
                    (2, 1, "None", "None", "same"), (3, 1, "None", "None", None), (4, 1, "2024-03-04", "None", "new")]


def test_history_gives_the_snapshot_of_any_day(spark):
    src = data_dir("odd")
    docs, changes = (spark.read.parquet(os.path.join(src, f"{t}.parquet")) for t in ("movie_docs", "doc_changes"))
    history = snapshot.document_history(spark, src)
    days = sorted(r.day for r in changes.select("day").distinct().collect())
    for day in (days[0], days[len(days) // 2], days[-1]):
        expected = sn.upsert_latest(docs, changes.where(F.col("day") <= day)).drop(sn.VERSION)
        assert sorted(map(str, spark_rows(sn.documents_as_of(history, day)))) == sorted(map(str, spark_rows(expected)))


def test_feed_keeps_an_index_equal_to_the_search_table(spark):
    src = data_dir("odd")
    docs, changes = (spark.read.parquet(os.path.join(src, f"{t}.parquet")) for t in ("movie_docs", "doc_changes"))
    index = {r.tmdb_id: tuple(r)[1:] for r in build_search(sn.upsert_latest(docs, None)).collect()}
    for r in sorted(snapshot.search_index_feed(spark, src).collect(), key=lambda r: r.day):
        if r.action == "delete":
            del index[r.tmdb_id]
        else:
            index[r.tmdb_id] = tuple(r)[3:]
    assert index == {r.tmdb_id: tuple(r)[1:] for r in build_search(sn.upsert_latest(docs, changes)).collect()}
