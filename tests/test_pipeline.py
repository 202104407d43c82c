"""The full build and CSV publishing."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from movielake.plans import pipeline, quality
from movielake.plans.common import CheckFailed
from movielake.sources.sinks import snapshot_versions
from movielake.sources.tables import read_csv
from tests.compare import assert_same_rows, sql_text
from tests.conftest import data_dir, duck


def test_full_build_counts_match_reference_sql(spark, scratch):
    src = data_dir("sf0.01")
    got = pipeline.full_build(spark, src, warehouse=scratch)
    assert_same_rows(got, duck(src), sql_text("movielake.plans.sql", "full_build_counts.sql"))
    for t in ("snapshot", "movies", "rating", "rating_time", "movie_for_search"):
        assert snapshot_versions(spark, os.path.join(scratch, t)) == [1]
    assert any(d.startswith("year=") for d in os.listdir(os.path.join(scratch, "rating_time", "v=00000001")))


def test_full_build_twice_gives_same_tables(spark, scratch):
    src = data_dir("odd")
    first = sorted(tuple(r) for r in pipeline.full_build(spark, src, warehouse=scratch).collect())
    second = sorted(tuple(r) for r in pipeline.full_build(spark, src, warehouse=scratch).collect())
    assert first == second
    a = spark.read.parquet(os.path.join(scratch, "movies", "v=00000001"))
    b = spark.read.parquet(os.path.join(scratch, "movies", "v=00000002"))
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())


def test_full_build_fails_after_writing_on_wrong_title(spark, scratch):
    src = data_dir("sf0.001")
    with pytest.raises(CheckFailed, match="check_expected_titles"):
        pipeline.full_build(spark, src, expected=[(-1, "Missing (2000)", "Missing")], warehouse=scratch)
    assert snapshot_versions(spark, os.path.join(scratch, "movies")) == [1]


def test_full_build_fails_on_strict_title_share(spark, scratch):
    with pytest.raises(CheckFailed, match="check_title_mapping"):
        pipeline.full_build(spark, data_dir("sf0.01"), max_share=0.0001, warehouse=scratch)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_published_csv_round_trips(spark, folder, scratch):
    src = data_dir(folder)
    report = {r.table: r.rows for r in pipeline.publish_results_csv(spark, src, out_dir=scratch).collect()}
    built = quality.result_tables(spark, src)
    for name, df in built.items():
        assert report[name] == df.count()
        back = read_csv(spark, os.path.join(scratch, name), multi_line=True)
        assert back.columns == df.columns
        as_text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])

        def norm(rows):
            return Counter(tuple(None if v == "" else v for v in r) for r in rows)

        assert norm(back.collect()) == norm(as_text.collect())
