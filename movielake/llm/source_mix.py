"""Mixing document sources to target weights by cube-method balanced sampling.

A source's target divided by its size is the number of times each of its documents is due.  The
whole part is taken outright; the fraction is an inclusion probability.  The cube method turns
these probabilities into 0 or 1 while it holds two totals: in each step it moves three of them
along the direction that changes neither the sum of probabilities (documents) nor the sum of
probability times size (words), until one reaches 0 or 1.  The largest documents of a group go first, each against all
others, as few small ones couldn't make up for them later.  Groups of documents are treated on
their own; what is left undecided, at most two documents a group, forms the groups of the next
flight.  Only the last two of a source land without keeping both totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.session import cut_lineage

#: Weights of the sources in order of name, repeated; no source is taken more often than CAP.
WEIGHTS, CAP = (5, 2, 1), 3
#: Documents whose probabilities are moved together.
GROUP_DOCS = 8192
#: Largest documents of a group that are decided first, with all others making up for each.
LARGE_DOCS = 64
_EDGE = 1e-9


def targets(sizes: Sequence[int], weights: Sequence[float], cap: float) -> list[float]:
    """Shares of ``sum(sizes)`` by weight, none above ``cap`` times its size.

    What a capped source can't take is shared again by weight among the others until no target
    is above its cap.
    """
    out = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free and left > 0:
        weight = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / weight > cap * sizes[i]}
        for i in over or free:
            out[i] = float(cap * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(out[i] for i in over)
        free -= over
    return out


def fly(chance: list[float], size: list[float], draw: np.random.Generator, land: bool) -> None:
    """Move ``chance`` in place to 0 or 1, all but two at most, or all when ``land`` is set."""
    active: list[int] = []
    for i in range(len(chance)):
        if _EDGE < chance[i] < 1 - _EDGE:
            active.append(i)
            if len(active) == 3:
                a, b, c = active
                step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
                if not any(step):
                    step = (1.0, -1.0, 0.0)
                active = _move(chance, active, step, draw)
    if land and len(active) == 2:
        active = _move(chance, active, (1.0, -1.0), draw)
    if land:
        for i in active:
            chance[i] = float(draw.random() < chance[i])


def _move(chance: list[float], at: list[int], step: Sequence[float], draw: np.random.Generator) -> list[int]:
    """Go along ``step`` or against it to the nearest edge; the means of all chances stay."""
    ahead = min((1 - chance[i] if u > 0 else chance[i]) / abs(u) for i, u in zip(at, step) if u)
    back = min((chance[i] if u > 0 else 1 - chance[i]) / abs(u) for i, u in zip(at, step) if u)
    by = ahead if draw.random() * (ahead + back) < back else -back
    for i, u in zip(at, step):
        chance[i] += by * u
        if chance[i] <= _EDGE or chance[i] >= 1 - _EDGE:
            chance[i] = float(chance[i] > 0.5)
    return [i for i in at if 0 < chance[i] < 1]


def settle_large(chance: list[float], size: list[float], draw: np.random.Generator, most: int = LARGE_DOCS) -> None:
    """Decide the first ``most`` documents in place; the others' chances keep both totals.

    When the others no longer have room for both, the words count and the documents don't.
    """
    p, s = np.array(chance), np.array(size)
    for i in range(min(most, len(p))):
        while 0 < p[i] < 1:
            room = np.minimum(p, 1 - p)
            room[i] = 0
            a, b, c = room.sum(), room @ s, room @ (s * s)
            det = a * c - b * b
            if det > 1e-6 * a * c and np.count_nonzero(room) > 8:
                step = room * ((s[i] * b - c) + (b - s[i] * a) * s) / det
            elif b > 0:
                step = room * (-s[i] / b)
            else:
                break
            step[i] = 1.0
            moved = step != 0
            up = np.where(step > 0, 1 - p, p)[moved] / np.abs(step[moved])
            down = np.where(step > 0, p, 1 - p)[moved] / np.abs(step[moved])
            ahead, back = up.min(), down.min()
            p += step * (ahead if draw.random() * (ahead + back) < back else -back)
            p[p <= _EDGE], p[p >= 1 - _EDGE] = 0.0, 1.0
    chance[:] = p.tolist()


def _flight(pending: DataFrame, seed: int, level: int, group_docs: int) -> DataFrame:
    """One flight over groups of documents of one source; single groups also land."""
    of_source = {r["source"]: r["n"] for r in pending.groupBy("source").agg(F.count("*").alias("n")).collect()}
    groups = {source: -(-n // group_docs) for source, n in of_source.items()}

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        source = None if pd.isna(key[0]) else key[0]
        rows = rows.sort_values(["size", "mark", "doc_id"], ascending=[False, True, True], kind="stable")
        chance, size = rows["chance"].tolist(), rows["size"].astype(float).tolist()
        draw = np.random.default_rng(zlib.crc32(f"{seed}/{level}/{source}/{key[1]}".encode()))
        settle_large(chance, size, draw)
        fly(chance, size, draw, groups.get(source, 1) == 1)
        rows["chance"] = chance
        return rows

    table = pending.sparkSession.createDataFrame(list(groups.items()), "source string, n_groups long")
    dealt = pending.join(table, pending["source"].eqNullSafe(table["source"])).drop(table["source"])
    dealt = dealt.withColumn("part", F.pmod("mark", "n_groups")).drop("n_groups")
    return dealt.groupBy("source", "part").applyInPandas(run, dealt.schema).drop("part")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    cap: int = CAP,
    seed: int = 7,
    group_docs: int = GROUP_DOCS,
) -> DataFrame:
    """How often each document is taken: ``doc_id, source, size, source_size, target, times, taken``.

    ``docs`` has ``doc_id, text, source``.  ``size`` counts the words of the text, 0 for null;
    ``taken`` is ``times * size``.  Sources are ordered by code point, a null source last, and
    weighted by ``weights`` in turn.  A document without words is taken as often as its source
    asks, which adds no words.  Reruns with one ``seed`` agree; repeated rows are documents of
    their own.  Only one row per source reaches the driver.
    """
    sized = cut_lineage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        )
    )
    spark = docs.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    wanted = targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], cap)
    plan = spark.createDataFrame(
        [(r["source"], r["size"], t) for r, t in zip(totals, wanted)],
        "of string, source_size long, target double",
    )
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        sized.join(plan, sized["source"].eqNullSafe(plan["of"]))
        .drop("of")
        .withColumn("due", F.round(due, 12))
        .withColumn("chance", F.col("due") - F.floor("due"))
        .withColumn("mark", F.xxhash64("doc_id", F.lit(seed)))
    )
    edge = (F.col("chance") <= _EDGE) | (F.col("chance") >= 1 - _EDGE)
    decided, pending, level = rows.filter(edge), rows.filter(~edge), 0
    while level == 0 or not pending.isEmpty():
        flown = cut_lineage(_flight(pending, seed, level, group_docs))
        decided = decided.unionByName(flown.filter(edge))
        pending, level = flown.filter(~edge), level + 1
    times = (F.floor("due") + F.round("chance")).cast("long")
    return decided.select(
        "doc_id", "source", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken")
    )
