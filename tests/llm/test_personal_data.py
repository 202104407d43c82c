"""Personal data: the tagger's gradient, exact patterns against plain ones, held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from movielake.llm import personal_data as pd_
from movielake.llm import queries
from movielake.llm.char_tagger import N_CODES, Tagger
from tests.conftest import data_dir


def test_gradient_equals_differences():
    draw = np.random.default_rng(1)
    tagger = Tagger(5, seed=2)
    tagger.parameters["steps"] = draw.normal(size=(5, 5))
    codes, labels = draw.integers(0, N_CODES, (3, 7)), draw.integers(0, 5, (3, 7))
    _, found = tagger.gradient(codes, labels)
    assert found.keys() == tagger.parameters.keys()
    for name, p in tagger.parameters.items():
        for at in [np.unravel_index(np.abs(found[name]).argmax(), p.shape)] + [tuple(draw.integers(0, s) for s in p.shape) for _ in range(4)]:
            kept, losses = p[at], []
            for change in (1e-5, -1e-5):
                p[at] = kept + change
                losses.append(tagger.gradient(codes, labels)[0])
            p[at] = kept
            assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6), name


def plain_spans(text: str) -> list[tuple]:
    """The patterns in their simple form, which can take long on odd texts."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    only = lambda t: re.sub("[^0-9]", "", t)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(only(t)) <= 19 and luhn(only(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(only(t)) <= 15),
    ]
    spans = [(m.start(), m.end(), i) for i, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m[0])]
    return [(s, e, pd_.KINDS[i]) for s, e, i in sorted(spans, key=lambda s: (s[0], s[2]))]


def test_patterns_equal_plain_ones():
    """Made-up texts from the characters that matter, and made-up personal data in a row."""
    draw = random.Random(2)
    pieces = ["a@b.c", "@", ".", "..", "a", "_", "-", "é", " ", "1", "25", "256", "001", "+1", "+", "(", ") ", "4111111111111111", "1.2.3.4", "555-1234", "x.y@z-1.co", "٣"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randrange(14)))
        assert pd_.pattern_spans(text) == plain_spans(text), text


def test_long_texts_take_little_time():
    start = time.process_time()
    for unit in ("a", "@", "1", "1.", "+1 ", "a@", "a@b", "1-", "a@b.", "+"):
        pd_.pattern_spans(unit * 100_000)
    assert time.process_time() - start < 20


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented prose with invented personal data, tokens and version numbers."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randrange(2, 9))) for _ in range(300)]

    def card() -> str:
        digits = "".join(draw.choices("0123456789", k=15))
        return next(digits + c for c in "0123456789" if pd_.passes_luhn(digits + c))

    data = {
        "email": lambda: f"{draw.choice(words)}.{draw.randrange(99)}@{draw.choice(words)}.com",
        "ip": lambda: ".".join(str(draw.randrange(1, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}",
        "": lambda: draw.choice((f"version {draw.randrange(9)}.{draw.randrange(9)}", "".join(draw.choices("abcdef0123456789", k=20)), f"in {draw.randrange(1900, 2030)}")),
    }

    def text(rewritten: bool = False) -> tuple[str, list]:
        out, spans = "", []
        for kind in draw.choices(list(data), k=3):
            out += " ".join(draw.choices(words, k=draw.randrange(3, 20))) + " "
            found = data[kind]()
            found = pd_.rewrite(kind, found, draw) if rewritten and kind else found
            spans += [(len(out), len(out) + len(found), kind)] if kind else []
            out += found + " "
        return out, spans

    docs = spark.createDataFrame([(i, text()[0]) for i in range(900)], "doc_id long, text string")
    return pd_.train(docs, sample=700), text


def test_held_out_accuracy(made_up):
    """New forms are found that the patterns don't know, and little else."""
    tagger, text = made_up
    cases = [text(rewritten=True) for _ in range(300)]
    found = pd_.tagged_spans(tagger, [t for t, _ in cases])
    right = sum(len({s for s in spans} & set(got)) for (_, spans), got in zip(cases, found))
    assert right >= 0.6 * sum(len(spans) for _, spans in cases)
    assert right >= 0.85 * sum(map(len, found))


def test_blocks_of_windows_do_not_matter(made_up):
    tagger, text = made_up
    texts = [text(True)[0] for _ in range(20)] + ["", "1", " ".join(text(True)[0] for _ in range(40))]
    assert pd_.tagged_spans(tagger, texts, 3) == pd_.tagged_spans(tagger, texts)


def test_every_row_gives_a_row(spark, made_up):
    tagger, text = made_up
    texts = [None, "", "none here", "1.2.3.4 +1 (222) 555-0199", "é😀 a@b.cd", "x" * 4_000 + " a@b.cd", text(True)[0]]
    rows = [(i, t, "s", 0) for i, t in enumerate(texts)] + [(3, texts[3], "s", 0), (None, "a@b.cd", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, start int")
    for model in (tagger, None):
        got = pd_.find_personal_data(docs, model).collect()
        exact = sorted(((r.doc_id or -1, [(s.start, s.end, s.kind) for s in r.spans if s.exact]) for r in got), key=str)
        assert exact == sorted(((i or -1, plain_spans(t or "")) for i, t, *_ in rows), key=str)
        for r in got:
            assert all(a.end <= b.start for a, b in zip(r.spans, r.spans[1:]) if a.exact != b.exact)
    assert pd_.find_personal_data(docs.limit(0), tagger).collect() == []
    assert pd_.train(docs.limit(0)) is None


def test_counts_and_digests_of_the_documents(spark):
    src = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{src}/documents.parquet").select("doc_id", "text").collect()}
    got = queries.personal_data(spark, src).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = plain_spans(texts[r.doc_id])
        joined = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert [r[f"n_{kind}"] for kind in pd_.KINDS] == [sum(s[2] == kind for s in spans) for kind in pd_.KINDS]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))
    assert any(r.n_email for r in got)
