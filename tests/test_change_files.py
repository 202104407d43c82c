"""Merging changeset files whose documents carry fields that the snapshot doesn't have."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from movielake.functions.json_text import has_integer, is_json_object, object_fields, read_object
from movielake.plans import snapshot
from movielake.schemas import DOCUMENT
from tests.compare import spark_rows

# Made-up texts: which are one JSON object, and which of those have an integer id.
VALID = {
    '{"id": 2}': True,
    '\n {"id": 2}\r\n\t': True,
    '{"id": 1, "id": 2}': True,
    '{"id": "2"}': False,
    '{"id": 2.0}': False,
    '{"id": null}': False,
    '{"title": "a"}': False,
    "{}": False,
    '{"title": "a } b", "id": -3}': True,
}
INVALID = ['{"id": 2} trailing', '{"id": 2}{"id": 3}', '{"id": 2}, {"id": 3}', '{"id": 2}]', '{"id": 2}] x', '{"id": 2}}', "[1]",
           "5", "null", '"{"', '{"id": 2, "title": "ab', '{"id": 2, "title": "a\nb"}', "{'id': 2}", "", " ", '{"id": 2,}', None]


def test_only_whole_objects_are_valid(spark):
    texts = [*VALID, *INVALID]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = rows.select("i", is_json_object(F.col("t")).alias("ok"), has_integer(F.col("t"), "id").alias("id")).orderBy("i").collect()
    assert [r.ok for r in got] == [t in VALID for t in texts]
    assert {texts[r.i]: r.id for r in got if r.ok} == VALID


def test_values_are_read_by_name_and_converted(spark):
    text = '{"vote_count": 7.0, "id": 1, "id": 2, "budget": "x", "title": "\\u00e9", "other": 1}'
    for t, expected in ((text, 2), (text.replace('"id": 1, ', ""), 2)):
        row = spark.createDataFrame([(t,)], "t string").select(read_object(F.col("t"), DOCUMENT).alias("d")).first().d
        assert (row.id, row.title, row.budget, row.runtime) == (expected, "é", None, None)


def test_field_types_hold_every_value(spark):
    texts = ['{"a": 1, "b": [], "c": {"x": 1}}', '{"a": 1.5, "b": [{"n": 1}], "d": null}', '{"c": "text"}', "{broken"]
    found = object_fields(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    assert {f.name: f.dataType.simpleString() for f in found} == {"a": "double", "b": "array<struct<n:bigint>>", "c": "string", "d": "string"}


def _write(root: str, day: str, docs: list) -> None:
    os.makedirs(f"{root}/day={day}", exist_ok=True)
    with open(f"{root}/day={day}/part-0", "w", encoding="utf-8") as f:
        f.writelines((d if isinstance(d, str) else json.dumps(d)) + "\n" for d in docs)


@pytest.fixture
def files(spark, scratch):
    """Made-up changes: every day brings fields of its own, and one day has damaged lines only."""
    base = spark.createDataFrame([(1, "one", 5), (2, "two", 5), (None, "no id", 1)], "id long, title string, vote_count long")
    fields = [F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT]
    base.select(*fields).write.parquet(f"{scratch}/src/movie_docs.parquet")
    root = f"{scratch}/update"
    _write(root, "2024-03-02", [{"id": 2, "title": "two b", "adult": True}, {"budget": 3, "id": 3, "homepage": "http://x"}, "{broken"])
    _write(root, "2024-03-03", [{"collection": {"id": 9, "name": "c"}, "id": 2, "title": "two c"}, {"id": 3, "title": "t"}])
    _write(root, "2024-03-04", ["", '{"id": "4"}', '{"id": 5} {"id": 6}'])
    return scratch


def _by_id(df):
    return {r.id: r.asDict(recursive=True) for r in df.collect()}


def test_new_fields_become_columns(spark, files):
    got = snapshot.merge_change_files(spark, f"{files}/src", f"{files}/update", store=f"{files}/store")
    assert got.columns == [*DOCUMENT.fieldNames(), "original_title", "imdb_id", "adult", "genres", "collection", "homepage", "version_day"]
    rows = _by_id(got)
    assert rows.keys() == {1, 2, 3}
    assert (rows[1]["title"], rows[1]["version_day"], rows[1]["homepage"]) == ("one", None, None)
    # The newer version replaces the whole document: it has no "adult".
    assert (rows[2]["title"], rows[2]["adult"], rows[2]["collection"]) == ("two c", None, {"id": 9, "name": "c"})
    assert (rows[3]["title"], rows[3]["budget"], rows[3]["homepage"]) == ("t", None, None)
    assert rows[3]["version_day"] == dt.date(2024, 3, 3)


def test_order_of_days_does_not_matter(spark, files):
    days = ["2024-03-02", "2024-03-03", "2024-03-04"]
    expected = _by_id(snapshot.merge_change_files(spark, f"{files}/src", f"{files}/update", store=f"{files}/once"))
    for n, order in enumerate(itertools.permutations(days)):
        for day in (*order, order[0]):
            got = snapshot.merge_change_files(spark, f"{files}/src", f"{files}/update", day, store=f"{files}/store{n}")
        assert _by_id(got) == expected


def test_days_without_a_file_or_valid_lines_write_nothing(spark, files):
    for day in ("2024-03-04", "2024-03-17"):
        got = snapshot.merge_change_files(spark, f"{files}/src", f"{files}/update", day, store=f"{files}/none")
        assert _by_id(got).keys() == {1, 2} and got.columns[-5:-1] == ["original_title", "imdb_id", "adult", "genres"]
    assert snapshot.store_versions(spark, f"{files}/none") == []


def test_compaction_keeps_added_fields(spark, files):
    docs = spark.read.parquet(f"{files}/src/movie_docs.parquet")
    change = docs.where("id = 1").withColumns({"day": F.lit("2024-03-05").cast("date"), "extra": F.lit("e")})
    store = f"{files}/compact"
    snapshot.refresh_store(spark, store, change, docs, added=["extra"])
    for day in ("2024-03-06", "2024-03-07", "2024-03-08"):
        later = docs.where("id = 2").withColumn("day", F.lit(day).cast("date"))
        got = snapshot.refresh_store(spark, store, later, docs, compact_every=2)
    assert {r.id: r.extra for r in got.collect()} == {1: "e", 2: None}
    assert len(spark_rows(got)) == 2
