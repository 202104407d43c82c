"""Large tables are dealt to more tasks than the session's shuffle partitions."""

from __future__ import annotations

import re

import pytest

from movielake.operators import  ratings, relational
from movielake.plans import incremental


@pytest.fixture
def rows(spark, monkeypatch):
    """Invented ratings, of which a task is to hold 20."""
    monkeypatch.setattr(relational, "ROWS_OF_TASK", 20)
    rows = [(i % 37, i % 11, float(i % 5), 1_000_000 * (i % 400)) for i in range(900)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")


def widest(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan))


def all_dealt(df) -> bool:
    """Whether no shuffle has only the session's 8 partitions."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " 8)" not in "".join(re.findall(r"hashpartitioning\(.*?\)", plan)) and widest(df) == 45


def test_batches_are_joined_in_many_tasks(spark, rows, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "fits_broadcast", lambda df: False)
    written = []
    publish = incremental.publish
    monkeypatch.setattr(incremental, "publish", lambda df, path: (written.append(widest(df)), publish(df, path))[1])
    for name, batch in (("a", rows), ("b", rows.limit(100))):
        incremental.add_batch(spark, scratch, name, batch)
    assert written[0] == 45 and written[1] > 20
    got = {r.movie_id: (r.n_ratings, r.n_users) for r in incremental.current_stats(spark, scratch).collect()}
    both = ratings.movie_rating_stats(rows.union(rows.limit(100))).collect()
    assert got == {r.movie_id: (r.n_ratings, r.n_users) for r in both}
