"""Quality classification of texts by the perplexity of a model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of UTF-8 text.  Its n-gram
counts come from all trusted documents and are summed by Spark, sharded by n-gram.  All documents
are dealt into two halves with a model each, and one half's model scores the other half, so that
no document is scored by a model that has seen it.  A document is rejected when its perplexity is
higher than nearly all trusted documents of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movielake.llm.words import blocks, return_memory, returning_memory
from movielake.operators.relational import fits_broadcast

#: Order of the model, in bytes.
ORDER = 4
#: Bytes of texts scored at once.
SCORED_BYTES = 1 << 20
#: Share of trusted documents of a language that may lie above its limit.
REJECTED_SHARE = 0.004
#: Bytes of average text added to each document, so that a few odd bytes don't decide.
PRIOR_BYTES = 150
#: Trusted documents that a language needs for a limit below that of all.
LEAST_DOCS = 50
#: The limits' ranks are off by at most one in so many documents.
QUANTILE_ACCURACY = 100_000


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the byte n-grams of each text, closed by a line end, and where each text begins.

    The first n-grams of a text look back on line ends.
    """
    pad = b"\n" * (order - 1)
    parts = [pad + (t.as_buffer().to_pybytes() if t.is_valid else b"") + b"\n" for t in texts]
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    code = np.zeros(max(0, len(data) - order + 1), dtype=np.int64)
    for i in range(order):
        code = (code << 8) | data[i : i + len(code)]
    ends = np.cumsum(sizes)
    inside = np.ones(len(code), dtype=bool)
    for end in ends[:-1]:
        inside[end - order + 1 : end] = False
    return code[inside], np.concatenate([[0], np.cumsum(sizes - order + 1)])


def _discounts(count: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of n-grams seen 0, 1, 2 and 3 or more times."""
    n = [max(1, int((count == i).sum())) for i in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05, i + 0.95) for i in range(3))])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class KneserNey:
    """Probability tables of all orders, made from the counts of the highest-order n-grams."""

    order: int
    levels: list = field(default_factory=list)
    mean: float = 0.0

    @classmethod
    def fit(cls, gram: np.ndarray, count: np.ndarray, order: int) -> KneserNey:
        """``gram`` is sorted and not empty; lower orders count the different n-grams above."""
        levels, total = [], count.sum()
        keys, seen = gram, count
        for k in range(order, 0, -1):
            discount = _discounts(seen)[np.minimum(seen, 3)]
            context, of = np.unique(keys >> 8, return_inverse=True)
            mass = np.bincount(of, seen)
            levels.append((keys, (seen - discount) / mass[of], context, np.bincount(of, discount) / mass))
            keys, seen = np.unique(keys & ((1 << 8 * (k - 1)) - 1), return_counts=True)
        model = cls(order, levels[::-1])
        # The n-grams seen in training get their final probability at once.
        known = np.log10(model._interpolate(gram))
        model.levels.append((gram, known))
        model.mean = float(known @ count / total)
        return model

    def _interpolate(self, gram: np.ndarray) -> np.ndarray:
        p = np.full(len(gram), 1 / 256)
        for k, (keys, own, context, weight) in enumerate(self.levels[: self.order], start=1):
            part = gram & ((1 << 8 * k) - 1)
            at, hit = _find(context, part >> 8)
            lower = np.where(hit, weight[at], 1.0) * p
            at, hit = _find(keys, part)
            p = np.where(hit, own[at], 0.0) + lower
        return p

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each n-gram, given the others."""
        keys, known = self.levels[self.order]
        at, hit = _find(keys, gram)
        out = known[at]
        out[~hit] = np.log10(self._interpolate(gram[~hit]))
        return out


def _count_grams(order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 1 << 20):
                gram, n = np.unique(_grams(block.column("text"), order)[0], return_counts=True)
                yield pa.record_batch([gram, n], names=["gram", "n"])

    return run


def train(trusted: DataFrame, order: int = ORDER) -> KneserNey | None:
    """The model of all texts of ``trusted(text)``; ``None`` if it has no rows."""
    texts = trusted.select(F.col("text").cast("string").cast("binary").alias("text")).filter("text IS NOT NULL")
    counts = texts.mapInArrow(returning_memory(_count_grams(order)), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = counts.orderBy("gram").toArrow()
    if not counts.num_rows:
        return None
    return KneserNey.fit(counts.column("gram").to_numpy(), counts.column("n").to_numpy(), order)


def _half() -> Column:
    """Which half a document belongs to, 0 or 1, by its id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2))


def _mean_log10(texts: pa.Array, model: KneserNey) -> np.ndarray:
    """Mean log10 probability of each text's bytes, drawn to the model's mean for short texts."""
    means = [np.empty(0)]
    for block in blocks(pa.record_batch([texts], names=["text"]), "text", SCORED_BYTES):
        gram, first = _grams(block.column("text"), model.order)
        sums = np.concatenate([[0.0], np.cumsum(model.log10(gram))])
        total = sums[first[1:]] - sums[first[:-1]]
        means.append((total + PRIOR_BYTES * model.mean) / (np.diff(first) + PRIOR_BYTES))
    return np.concatenate(means)


def perplexity(models: list[KneserNey]) -> Column:
    """Perplexity of a document's text by the model for its half.

    One function scores both halves: each further one would run in Python workers of its own.
    """

    @F.arrow_udf("double")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, half in columns:
            of, means = half.to_numpy(), np.empty(len(text))
            for i, model in enumerate(models):
                own = pc.if_else(pa.array(of == i), text, pa.scalar(None, text.type))
                means[of == i] = _mean_log10(own, model)[of == i]
            yield pa.array(means)
        return_memory()

    text = F.col("text").cast("string")
    return F.when(F.length(text) > 0, F.pow(F.lit(10.0), -score(text.cast("binary"), _half())))


def language_limits(trusted: DataFrame, models: list[KneserNey]) -> tuple[dict[str, float], float]:
    """Highest accepted perplexity of each language of ``trusted(doc_id, text, lang)``, and that of all."""
    limit = F.percentile_approx("p", F.lit(1 - REJECTED_SHARE), F.lit(QUANTILE_ACCURACY))
    # Filtering by the perplexity instead would score every text twice.
    scored = trusted.filter(F.length(F.col("text").cast("string")) > 0).select("lang", perplexity(models).alias("p"))
    found = scored.rollup("lang").agg(F.grouping("lang").alias("pooled"), F.count("*").alias("n"), limit.alias("highest")).collect()
    pooled = next((r["highest"] for r in found if r["pooled"]), float("inf"))
    own = {r["lang"]: r for r in found if r["lang"] is not None}
    return {lang: r["highest"] if r["n"] >= LEAST_DOCS else max(r["highest"], pooled) for lang, r in own.items()}, pooled


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity``, ``limit`` and ``accepted``; any such columns are replaced.

    ``docs`` has ``doc_id, text, lang``; ``labels`` has ``doc_id, quality, toxic``.  Trusted
    documents have quality 1 and aren't toxic.  All of them train the models and set the limit of
    their language; one with few of them gets the limit of all if that is higher, and a null
    language always does.  A null or empty text has no perplexity and is accepted, and so is every document
    where no trusted text exists.
    """
    spark = docs.sparkSession
    docs = docs.drop("perplexity", "limit", "accepted")
    ids = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    trusted = docs.select("doc_id", "text", "lang").join(F.broadcast(ids) if fits_broadcast(ids) else ids, "doc_id", "left_semi")
    models = [train(trusted.filter(_half() != i)) for i in (0, 1)]
    # A few trusted documents may all be in one half.
    models = [model or models[1 - i] for i, model in enumerate(models)]
    if models[0] is None:
        return docs.withColumns({"perplexity": F.lit(None).cast("double"), "limit": F.lit(None).cast("double"), "accepted": F.lit(True)})
    limits, pooled = language_limits(trusted, models)
    limits = F.broadcast(spark.createDataFrame(list(limits.items()), "of_lang string, own_limit double"))
    scored = docs.withColumn("perplexity", perplexity(models))
    scored = scored.join(limits, F.col("lang") == F.col("of_lang"), "left").withColumn("limit", F.coalesce("own_limit", F.lit(pooled)))
    return scored.drop("of_lang", "own_limit").withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))
