"""The catalog title parser against a plain-Python statement of the same rules, on generated
titles (made up for the test) that mix articles, alternative titles, years and stray spaces."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from movielake.operators.ratings import parse_catalog_titles

YEAR = re.compile(r"\(([0-9]{4})(?:-([0-9]{4}))?\)$")
ALT = re.compile(r"\(([^()]*)\)$")
ARTICLE = re.compile(r", (The|A|An)$")


def expected(title: str):
    t = title.strip()
    year = year_end = alt = None
    m = YEAR.search(t)
    if m:
        year = int(m.group(1))
        year_end = int(m.group(2)) if m.group(2) else None
        t = t[: m.start()].rstrip()
    m = ALT.search(t)
    if m:
        alt = m.group(1)
        t = t[: m.start()].rstrip()
    base = t.strip()
    m = ARTICLE.search(base)
    if m:
        base = f"{m.group(1)} {base[: m.start()]}"
    return base, alt, year, year_end


words = st.sampled_from(["Lantern", "Say \"Hi\", Bob", "Été", "Kikujirô", "No", "A", "The", "x"])
pieces = st.lists(words, min_size=1, max_size=3).map(" ".join)
article = st.sampled_from(["", ", The", ", A", ", An", ", the"])
alt = st.sampled_from(["", " (Alt Name)", " (a.k.a. X)", " ()", " (nested (x))"])
year = st.sampled_from(["", " (1994)", " (2007-2010)", "(1999)", " (99)", " (1994) "])
space = st.sampled_from(["", " ", "  "])
titles = st.builds(lambda s1, p, a, al, y, s2: s1 + p + a + al + y + s2, space, pieces, article, alt, year, space)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(titles, min_size=1, max_size=25))
def test_parser_matches_plain_rules(spark, batch):
    films = spark.createDataFrame(list(enumerate(batch)), "movie_id long, title string")
    got = {r.movie_id: (r.base_title, r.alt_title, r.year, r.year_end) for r in parse_catalog_titles(films).collect()}
    assert got == {i: expected(t) for i, t in enumerate(batch)}
