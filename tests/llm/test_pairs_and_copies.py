"""Deduplication, near duplicates and fingerprints against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from movielake.llm import exact_dedup, fingerprint, jaccard_join

SCHEMA = "doc_id long, text string, source string, kept string"


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts() -> list[str | None]:
    """Invented texts with copies, near copies, odd white space and a very long one."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choices(words, k=draw.choice((3, 40, 120)))) for _ in range(25)]
    near = []
    for text in base:
        for edits in (1, 2, 6):
            parts = text.split(" ")
            for _ in range(edits):
                parts[draw.randrange(len(parts))] = draw.choice(words)
            near.append(" ".join(parts))
    odd = [None, "", " \n\t", "É a b", "é a b", "One", "one", "a b", "A  B", "x" * 3000, "long " * 40_000, "a b c d e"]
    return base + [t.upper() for t in base[:8]] + near + odd + ["same text again and again"] * 40


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "s", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 500])
def test_exact_groups(docs, table_bytes):
    """With a small table most contents go through several levels of spill files."""
    groups: dict[str, list[int]] = {}
    for row in docs.collect():
        groups.setdefault(ascii_lower(row.text), []).append(row.doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(r) for r in exact_dedup.deduplicate(docs, table_bytes=table_bytes).collect()} == expected


def test_exact_groups_with_repeated_and_missing_ids(spark):
    rows = [(5, "a", "", ""), (5, "A", "", ""), (None, "a", "", ""), (None, "b", "", "")]
    got = exact_dedup.deduplicate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 1, True), (5, 3, False), (5, 3, False), (5, 3, True)]


def test_equal_digests_do_not_merge_different_contents(monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda content: b"0" * 32)
    records = [(i, [i], text) for i, text in enumerate([b"a", b"b", b"a", b"c", b"b"])]
    for limit in (10_000, 250):
        group = {piece: (digest, twin) for digest, twin, piece, _ in exact_dedup.grace_groups(records, limit)}
        assert len(set(group.values())) == 3 and group[0] == group[2] and group[1] == group[4]


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_components_equal_brute_force(docs, width, percent):
    sets = {r.doc_id: shingle_set(r.text, width) for r in docs.collect()}
    label = {i: i for i in sets}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    expected = {(i, len(s), root(i)) for i, s in sets.items()}
    assert {tuple(r) for r in jaccard_join.link_similar(docs, width, percent).collect()} == expected


@pytest.mark.parametrize("pairs_of_task", [1, 200])
def test_repeated_ids_are_told_apart_by_text(spark, monkeypatch, pairs_of_task):
    monkeypatch.setattr(jaccard_join, "PAIRS_OF_TASK", pairs_of_task)
    long = [f"w{i}" for i in range(60)]
    near = [" ".join(long[:i] + ["x"] + long[i + 1 :]) for i in range(0, 60, 4)]
    rows = [(7, "a b c d"), (7, " ".join(long)), (7, "e f g h"), (7, "e f g h"), (5, "e f g h"), (None, "a b c d"), (None, "only here"), (9, None)]
    docs = spark.createDataFrame(rows + [(20 + i, t) for i, t in enumerate(near)], "doc_id long, text string")
    got = jaccard_join.link_similar(docs, 1, 90).collect()
    expected = [(7, 4, 7), (7, 60, 7), (7, 4, 5), (7, 4, 5), (5, 4, 5), (None, 4, 7), (None, 2, None), (9, 0, 9)] + [(20 + i, 60, 7) for i in range(len(near))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_fingerprints_find_the_differing_paragraphs(spark):
    draw = random.Random(5)
    line = lambda: " ".join(draw.choices("ab cd ef gh ij kl".split(), k=draw.randrange(1, 60)))
    shared = [line() for _ in range(60)]
    texts = ["\n".join(draw.sample(shared, draw.randrange(0, 50)) + [line()]) for _ in range(25)] + [None, "", "é" * 500, "x"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprint.compare_versions(docs).collect()}
    paragraphs = lambda text: set(re.findall(r"[^\n]{1,160}", text))

    def likeness(a: str, b: str) -> float:
        a, b = paragraphs(a), paragraphs(b)
        return len(a & b) / len(a | b) if a | b else 1.0

    for i, text in enumerate(t or "" for t in texts):
        following = texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(likeness(text, edited))
        assert row.near_next == pytest.approx(likeness(text, following))
        assert (row.fingerprint == got[(i - 1) % len(texts)].fingerprint) == (paragraphs(text) == paragraphs(following))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.deduplicate(empty).count() == 0
    assert jaccard_join.link_similar(empty).count() == 0
    assert fingerprint.compare_versions(empty).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_part_and_others_rarely_do(percent):
    """Random numbers stand for the hashes of shingles."""
    draw = np.random.default_rng(5)
    for n in [*range(1, 40), 150, 700]:
        base = draw.integers(0, 1 << 62, n, dtype=np.uint64)
        common = n * percent // 100 if n * percent % 100 == 0 else n * percent // 100 + 1
        sets = [base, base[:common], draw.integers(0, 1 << 62, n, dtype=np.uint64)]
        sizes = np.array([len(x) for x in sets])
        part, text = jaccard_join.set_parts(np.concatenate(sets), np.repeat(np.arange(3), sizes), sizes, percent)
        of = [set(part[text == i]) for i in range(3)]
        assert common == n or of[0] & of[1]
        assert percent < 80 or not of[0] & of[2]


def test_common_phrases_do_not_make_texts_meet(spark, monkeypatch):
    """Invented texts of few words share many phrases, but none is nearly equal to another."""
    compared = []
    verified = jaccard_join._verified

    def counting(texts, units, sketches, pairs, *rest):
        compared.append(pairs.count())
        return verified(texts, units, sketches, pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verified", counting)
    draw = random.Random(8)
    phrases = [" ".join(draw.choices("abcdefghij", k=6)) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(phrases, k=25))) for i in range(400)], "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.link_similar(docs).collect()} == set(range(400))
    assert sum(compared) < 400


def test_near_copies_of_one_text_are_not_listed_in_pairs(spark, monkeypatch):
    """Made-up copies with 1 to 20 changed words: some link with many others, some with none."""
    compared = []
    verified = jaccard_join._verified

    def counting(texts, units, sketches, pairs, *rest):
        compared.append(pairs.count())
        return verified(texts, units, sketches, pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verified", counting)
    monkeypatch.setattr(jaccard_join, "PAIRS_OF_TASK", 60)
    draw = random.Random(4)
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(500):
        words = list(base)
        for at in draw.sample(range(150), draw.randrange(1, 21)):
            words[at] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = [shingle_set(text, 1) for _, text in rows]
    label = list(range(500))
    for b in range(500):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if label[a] != label[b] and 100 * shared >= 90 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = jaccard_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 1, 90).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label)) and len(set(label)) > 20
    assert sum(compared) < 30 * len(rows)  # all pairs would be 249 for each
