"""Grouping of spelling variants: words that differ by one inserted, deleted or replaced character.

Near words are found with pivotal grams.  Put a word's bigrams in one order for all words, rare
ones first.  One edit touches at most two bigrams, and at most one of two bigrams that don't
overlap.  So of two near words, the one whose third bigram comes first in that order shares one of
its two pivots, disjoint bigrams out of its first three, with the first three of the other, at a
place that is off by one at most.  Pivots are chosen by dynamic programming, as rare as possible,
which keeps the lists of words that meet short.  Every pair that meets is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.session import new_run_dir

#: Letters of words: ASCII letters and U+00C0 to U+00FF; A-Z count as a-z.
WORD = r"([a-z\x{C0}-\x{FF}]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shortest words, and fewest occurrences, that are grouped.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A variant's form is so many times as frequent.
FORM_RATIO = 5
#: Bigrams are counted in so many classes; any order of them gives right results.
_CLASSES = 1 << 16
#: Bigrams of which one edit leaves at least one untouched, in place.
_PREFIX = 3

_GRAMS = "word string, n long, last long, letters long, pivots array<struct<gram: long, at: int>>, prefix array<struct<gram: long, at: int>>"


def words_in(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every word of every text, in lower case, repeats kept.  Null texts have none."""
    found = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(WORD), F.lit(1))
    return docs.select("doc_id", F.explode(found).alias("word"))


def frequent_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the different values of ``word`` that are long and frequent enough."""
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter((F.col("n") >= least_count) & (F.char_length("word") >= least_length))


def _bigrams(word: str) -> list[int]:
    points = [ord(c) for c in word]
    return [a << 21 | b for a, b in zip(points, points[1:])]


def _class(grams: np.ndarray) -> np.ndarray:
    return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_CLASSES, np.int64)
    for batch in batches:
        grams = [g for word in batch.column("word").to_pylist() for g in _bigrams(word)]
        total += np.bincount(_class(np.array(grams, np.int64)), minlength=_CLASSES)
    held = np.flatnonzero(total)
    yield pa.record_batch([held, total[held]], names=["class", "n"])


def choose_pivots(grams: list[tuple[int, int]], wanted: int = 2) -> list[int]:
    """Places of ``wanted`` bigrams that don't overlap and cost least, from ``(place, cost)``."""
    grams = sorted(grams)
    best: list[list] = [[(0, [])] + [None] * wanted]  # best[i][c]: of the first i bigrams, c chosen
    for i, (at, cost) in enumerate(grams):
        free = sum(other <= at - 2 for other, _ in grams[:i])
        row = list(best[i])
        for c in range(1, wanted + 1):
            if (before := best[free][c - 1]) and (row[c] is None or before[0] + cost < row[c][0]):
                row[c] = before[0] + cost, [*before[1], at]
        best.append(row)
    return best[-1][wanted][1]


def _index(rank: np.ndarray, size: np.ndarray):
    """Pivots and first bigrams of each word; ``rank`` orders the classes and ``size`` counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                grams = np.array(_bigrams(word), np.int64)
                of = _class(grams)
                order = (rank[of] << 42 | grams).tolist()
                first = sorted(zip(order, range(len(order))))[:_PREFIX]
                pivots = choose_pivots([(at, int(size[of[at]])) for _, at in first])
                # All occurrences of the last bigram count, or one could miss its counterpart.
                prefix = [{"gram": g, "at": at} for at, g in enumerate(order) if g <= first[-1][0]]
                letters = 0
                for c in word:
                    letters |= 1 << ord(c) % 63
                rows.append((word, n, first[-1][0], letters, [{"gram": order[at], "at": at} for at in pivots], prefix))
            gram = pa.list_(pa.struct([("gram", pa.int64()), ("at", pa.int32())]))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), gram, gram]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)]
            yield pa.record_batch(columns, names=["word", "n", "last", "letters", "pivots", "prefix"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``: every pair of different words of ``words(word, n)`` one edit apart, once, with
    their counts ``n_a`` and ``n_b``.  Words are unique and have at least five characters."""
    counts = words.mapInArrow(_count_classes, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    size = np.zeros(_CLASSES, np.int64)
    size[counts.column("class").to_numpy()] = counts.column("n").to_numpy()
    rank = np.empty(_CLASSES, np.int64)
    rank[np.argsort(size, kind="stable")] = np.arange(_CLASSES)
    indexed = words.mapInArrow(_index(rank, size), _GRAMS).withColumn("length", F.char_length("word"))

    own = ["word", "n", "last", "letters", "length"]
    pivots = indexed.select(*[F.col(c).alias(f"{c}_p") for c in own], F.explode("pivots").alias("p")).select("*", "p.gram", "p.at").drop("p")
    prefix = indexed.select(*own, F.explode("prefix").alias("p"))
    prefix = prefix.select(*own, "p.gram", F.explode(F.array(*[F.col("p.at") + d for d in (-1, 0, 1)])).alias("at"))
    alike = (
        (F.col("last_p") <= F.col("last"))
        & (F.abs(F.col("length_p") - F.col("length")) <= 1)
        & (F.bit_count(F.col("letters_p").bitwiseXOR(F.col("letters"))) <= 2)
        & (F.levenshtein("word_p", "word", 1) == 1)
    )
    met = pivots.join(prefix, ["gram", "at"]).filter(alike)
    ordered = F.col("word_p") < F.col("word")
    pair = [F.when(ordered, F.col(x)).otherwise(F.col(y)).alias(name) for x, y, name in (("word_p", "word", "a"), ("word", "word_p", "b"), ("n_p", "n", "n_a"), ("n", "n_p", "n_b"))]
    return met.select(*pair).distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``(word, root)``: where following ``forms(word, form)`` from each word ends.

    Each round doubles the steps taken.  Counts grow at each step, so chains are short and end.
    """
    spark = forms.sparkSession
    links, turn, moved = forms.select("word", F.col("form").alias("root")), 0, True
    while moved:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step.write.parquet(f"{folder}/roots{turn}")
        links = spark.read.parquet(f"{folder}/roots{turn}")
        moved, turn = links.filter("moved").limit(1).count() > 0, turn + 1
        links = links.select("word", "root")
    return links


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words(word, n)``.

    Near words differ by exactly one inserted, deleted or replaced character; ``n_near`` counts
    them.  A word's ``form`` is its most frequent near word, in a tie the smallest, if that is at
    least ``ratio`` times as frequent as the word, else null.  ``root`` is reached from the word by
    following forms; it names the group.  A word without a form is its own root.

    Words are unique, not null, and have at least five characters.  An empty table gives an
    empty result.  Columns other than ``word`` and ``n`` are ignored.
    """
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    pairs = near_words(words)
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n")))
    near = pairs.select(F.explode(ways).alias("w")).select("w.*")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("rank"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.rank"))
    accepted = F.col("form_n") >= ratio * F.col("n")
    found = found.select("word", F.when(accepted, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, F.col("form_n")).alias("form_n"))
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    roots = _roots(found.filter("form IS NOT NULL"), folder)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
