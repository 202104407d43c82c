"""The same answers with ANSI SQL mode off: parsing and casts never rely on errors."""

from __future__ import annotations

import pytest

from movielake.plans import analytics, ingest, model, snapshot
from tests.compare import assert_same_rows, sql_text
from tests.conftest import data_dir, duck

CASES = [
    (model.build_movies, "movies_dimension.sql"),
    (analytics.parse_catalog_titles, "catalog_title_parts.sql"),
    (ingest.latest_response_per_id, "latest_response_per_id.sql"),
    (snapshot.upsert_latest, "latest_upsert.sql"),
    (analytics.keyword_frequency, "keyword_frequency.sql"),
]


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql_without_ansi(ansi_off, job, sql):
    src = data_dir("odd")
    assert_same_rows(job(ansi_off, src), duck(src), sql_text("movielake.plans.sql", sql))
