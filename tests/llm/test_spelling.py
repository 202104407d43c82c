"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import itertools
import random

import pytest

from movielake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain_groups(words: dict[str, int], ratio: int) -> set[tuple]:
    near: dict[str, list] = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    found = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    """Made-up words over few letters, so that many are near, with repeated bigrams and long ones."""
    draw = random.Random(seed)
    words = {"aaaaaa", "aaaaaaa", "aaaaab", "baaaaa", "abababab", "babababa", "ababababa", "ééßßéé", "éßßéé", "x" * 5000, "x" * 5001, "x" * 5002, "日本語日本語", "日本語本語"}
    while len(words) < 700:
        word = "".join(draw.choices("abcé", k=draw.choice((5, 6, 7, 9))))
        words.add(word)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(word))
            words.add(draw.choice((word[:at] + word[at + 1 :], word[:at] + draw.choice("abd") + word[at:], word[:at] + "z" + word[at + 1 :])))
    counts = {w: draw.choice((5, 5, 25, 26, 125, 700)) for w in sorted(words) if len(w) >= 5}
    got = spelling.group_variants(spark.createDataFrame([(*c, 0) for c in counts.items()], "word string, n long, length int").repartition(3))
    assert set(map(tuple, got.collect())) == plain_groups(counts, spelling.FORM_RATIO) and got.count() == len(counts)


def test_pivots_do_not_overlap_and_are_rare():
    draw = random.Random(4)
    for _ in range(300):
        grams = [(at, draw.randrange(20)) for at in draw.sample(range(12), draw.choice((3, 5)))]
        pairs = [(a, b) for a, b in itertools.combinations(sorted(grams), 2) if b[0] - a[0] >= 2]
        chosen = spelling.choose_pivots(grams)
        cost = dict(grams)
        assert chosen[1] - chosen[0] >= 2 and sum(cost[at] for at in chosen) == min(a[1] + b[1] for a, b in pairs)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße STRASSE-strasse x1strasse", None, "", "ÀB àb", "strasse " * 50_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    words = spelling.words_in(docs)
    assert {r.word: r.n for r in spelling.frequent_words(words, 1, 1).collect()} == {"straße": 1, "strasse": 50_003, "x": 1, "Àb": 1, "àb": 1}
    assert spelling.group_variants(spelling.frequent_words(words.limit(0))).collect() == []
