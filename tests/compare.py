"""Comparing a Spark result with rows from DuckDB, as multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from importlib import resources

REL_TOL = 1e-9


def sql_text(package: str, name: str) -> str:
    """A reference SQL file shipped with the library."""
    return resources.files(package).joinpath(name).read_text()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df, con, sql: str, check_columns: bool = True) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same multiset of rows."""
    cols, expected = duck_rows(con, sql)
    if check_columns:
        assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    g, e = Counter(got), Counter(expected)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
    )
    return len(got)
