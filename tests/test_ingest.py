"""Response-log, change-feed and id-export jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from movielake.operators import fetchlog as fl
from movielake.plans import ingest
from tests.compare import assert_same_rows, sql_text
from tests.conftest import data_dir, duck

CASES = [
    (ingest.fetch_time_bounds, "fetch_time_bounds.sql"),
    (ingest.daily_fetch_counts, "daily_fetch_counts.sql"),
    (ingest.fetch_status_by_day, "fetch_status_by_day.sql"),
    (ingest.latest_response_per_id, "latest_response_per_id.sql"),
    (ingest.newest_response_per_day, "newest_response_per_day.sql"),
    (ingest.fetch_retry_ids, "fetch_retry_ids.sql"),
    (ingest.changed_ids, "changed_ids.sql"),
    (ingest.fetch_delays, "fetch_delays.sql"),
    (ingest.pending_fetch_ids, "pending_fetch_ids.sql"),
    (ingest.extract_export_ids, "export_ids.sql"),
    (ingest.new_export_ids, "new_export_ids.sql"),
    (ingest.export_daily_json, "daily_export_rows.sql"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    src = data_dir(folder)
    n = assert_same_rows(job(spark, src), duck(src), sql_text("movielake.plans.sql", sql))
    assert n > 0


def test_daily_export_folders(spark, scratch):
    src = data_dir("odd")
    rows = ingest.export_daily_json(spark, src, out_dir=scratch)
    days = sorted(d for d in os.listdir(scratch) if d.startswith("day="))
    per_day = {}
    for r in rows.collect():
        per_day.setdefault(r.day.isoformat(), []).append("null" if r.content is None else r.content.replace("\n", " ").replace("\r", " "))
    first, last = min(per_day), max(per_day)
    assert days[0] == f"day={first}" and days[-1] == f"day={last}"
    # every calendar day of the span has a folder, empty or not
    span = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1
    assert len(days) == span
    for d in days:
        lines = []
        folder = os.path.join(scratch, d)
        for f in os.listdir(folder):
            if f.startswith("part-"):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    lines.extend(fh.read().splitlines())
        assert sorted(lines) == sorted(per_day.get(d[4:], []))


def test_export_window_replaces_only_its_days(spark, scratch):
    src = data_dir("sf0.001")
    ingest.export_daily_json(spark, src, out_dir=scratch)
    before = {d: sorted(os.listdir(os.path.join(scratch, d))) for d in os.listdir(scratch) if d.startswith("day=")}
    ingest.export_daily_json(spark, src, start="2024-03-10", end="2024-03-12", out_dir=scratch)
    after = {d: sorted(os.listdir(os.path.join(scratch, d))) for d in os.listdir(scratch) if d.startswith("day=")}
    assert before.keys() == after.keys()
    for d in before:
        if d in ("day=2024-03-10", "day=2024-03-11"):
            continue
        assert before[d] == after[d]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_response_bodies_against_python_json(spark, folder, scratch):
    src = data_dir(folder)
    con = duck(src)
    log = con.sql("SELECT tmdb_id, content FROM fetch_log WHERE http_status = 200").fetchall()
    usable, bad = [], {}
    for tmdb_id, body in log:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            bad[("invalid_json", tmdb_id)] = bad.get(("invalid_json", tmdb_id), 0) + 1
        elif type(doc.get("id")) is not int:
            bad[("no_id", tmdb_id)] = bad.get(("no_id", tmdb_id), 0) + 1
        else:
            usable.append((tmdb_id, doc["id"], doc.get("title"), doc.get("vote_count")))
    got = ingest.parse_response_bodies(spark, src, out_dir=scratch)
    assert sorted(tuple(r) for r in got.select("tmdb_id", "id", "title", "vote_count").collect()) == sorted(usable)
    q = spark.read.parquet(os.path.join(scratch, "quarantine"))
    got_bad = {}
    for r in q.collect():
        got_bad[(r.reason, r.tmdb_id)] = got_bad.get((r.reason, r.tmdb_id), 0) + 1
    assert got_bad == bad


def _lines(folder: str) -> list[str]:
    out = []
    for f in sorted(os.listdir(folder)):
        if f.startswith("part-"):
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


def test_export_clears_a_day_that_lost_its_rows(spark, scratch):
    # Made-up log: the second day's only row disappears before the second export.
    log = spark.createDataFrame(
        [(1, 200, dt.datetime(2024, 3, 1, 9), '{"id":\n1}'), (2, 200, dt.datetime(2024, 3, 2, 9), None)], fl.RESPONSE_LOG
    )
    window = dict(start="2024-03-01", end="2024-03-03", out_dir=f"{scratch}/out")
    log.write.parquet(f"{scratch}/a/fetch_log.parquet")
    log.where("tmdb_id = 1").write.parquet(f"{scratch}/b/fetch_log.parquet")
    ingest.export_daily_json(spark, f"{scratch}/a", **window)
    assert _lines(f"{scratch}/out/day=2024-03-01") == ['{"id": 1}']
    assert _lines(f"{scratch}/out/day=2024-03-02") == ["null"]
    ingest.export_daily_json(spark, f"{scratch}/b", **window)
    assert _lines(f"{scratch}/out/day=2024-03-01") == ['{"id": 1}']
    assert _lines(f"{scratch}/out/day=2024-03-02") == []


def test_first_collection_logs_each_id_once_and_exports_successes(spark, scratch):
    # Made-up export and answers: id 3 is listed twice, 4 fails, 5 is unknown.
    export = spark.createDataFrame([('{"id": %d, "adult": true}' % i,) for i in (1, 3, 3, 4, 5)], "value string")
    export.coalesce(1).write.option("compression", "gzip").text(f"{scratch}/export")
    answers = spark.createDataFrame(
        [(1, 200, '{"id": 1}'), (3, 200, "{broken"), (4, 500, "error")], "tmdb_id long, http_status int, content string"
    )
    at = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    for _ in range(2):
        rows = ingest.first_collection(spark, f"{scratch}/export", answers, f"{scratch}/lake", at).collect()
        assert sorted((r.tmdb_id, r.http_status, r.content) for r in rows if r.content) == [(1, 200, '{"id": 1}'), (3, 200, "{broken")]
        assert sorted((r.tmdb_id, r.http_status) for r in rows) == [(1, 200), (3, 200), (4, 500), (5, 404)]
        assert {r.tmdb_id for r in rows if r.export_day} == {1, 3}
        assert sorted(_lines(f"{scratch}/lake/changes/day=2024-03-01")) == ['{"id": 1}', "{broken"]


def test_delay_counts_failures_up_to_the_success(spark):
    """Made-up log: failures before, at the time of and after a success, and a fetch at midnight."""
    at = lambda day, hour: dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)
    log = [(1, 500, at(1, 9)), (1, 500, at(2, 1)), (1, 404, at(2, 1)), (1, 200, at(3, 6)), (1, 500, at(3, 5)), (1, 500, at(3, 6)), (1, 500, at(4, 0)),
           (1, 429, at(5, 1)), (2, 200, at(2, 0)), (2, 200, at(2, 3))]
    log = spark.createDataFrame([(*row, None) for row in log], fl.RESPONSE_LOG)
    pages = spark.createDataFrame([(dt.date(2024, 3, d), [(i,) for i in ids]) for d, ids in {2: [1, 2, 1, None], 3: [1, 3], 4: [1]}.items()],
                                  "feed_day date, results array<struct<id: long>>")
    got = {(r.feed_day.day, r.id): (r.delay_hours, r.n_failed) for r in fl.fetch_delays(pages, log).collect()}
    assert got == {(2, 1): (30.0, 3), (2, 2): (0.0, 0), (3, 1): (6.0, 1), (3, 3): (None, 0), (4, 1): (None, 2)}
