"""Scoring texts with a Katz back-off model of word n-grams, learned from the corpus itself.

An n-gram seen in training has its Good-Turing discounted share of the occurrences of its
history, the words before its last.  The probability that this frees goes to the words not seen
after that history, in proportion to their probability after the history without its first
word; the back-off weight makes each distribution sum to 1.

N-gram counts are far too many for one machine and most are 1, so they are counted in shards,
each of which is a range of hashes.  A task sends each distinct n-gram of a window of its
documents to a shard once, packed in arrays, and gets back the totals over the corpus in the
same order.  No pass over the documents needs a shuffle of texts or tokens:

1. words are counted, and each task receives the counts of its words;
2. for each order from 2, n-grams are counted, and each task receives the counts of its n-grams,
   and what the back-off weights of their histories depend on;
3. texts are scored.

The answer for an n-gram also tells whether any other window has it.  If none has, then all that
follows it is in this window as well, which counts that itself and sends nothing.  Messages and
answers are compressed, and their shuffle files are removed as soon as they have been read.

Answers are stored partitioned by task in the shared folder.  A repeated task reads them again.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movielake.llm.words import blocks, hash_words, mix, returning_memory
from movielake.session import cut_lineage, freeing_shuffles, new_run_dir, remove_run_dir

#: Words of the longest n-grams.
ORDER = 3
#: Documents for each shard, words of a window, and the highest count that is discounted.
SHARD_DOCS, WINDOW_WORDS, DISCOUNTED = 4096, 500_000, 5
_END, _START = np.uint64(1), np.uint64(2)
#: Step in which probabilities are sent, to be summed.
_UNIT = 2.0**-34
_MESSAGE = "shard int, task int, window int, a binary, b binary, c binary, d binary, e binary, inner array<long>"
_ANSWER = "task int, window int, shard int, a binary, b binary, c binary, totals array<long>"


@dataclass
class Window:
    """Tokens of some documents: ``word`` numbers the sorted distinct hashes in ``keys``."""

    number: int
    doc_ids: pa.Array
    trains: np.ndarray
    owner: np.ndarray
    keys: np.ndarray
    word: np.ndarray
    before: np.ndarray

    def first(self) -> np.ndarray:
        """Whether each token is its text's first."""
        return np.diff(self.owner, prepend=-1) > 0


@dataclass
class Grams:
    """Distinct n-grams of a window, sorted by history, whose history occurs in training.

    ``token`` lists the tokens that end one, ``at`` which; ``one`` is a place in ``token`` for each.
    ``count`` has their occurrences in the window's training texts.  ``inner`` tells which
    histories no other window has.
    """

    histories: np.ndarray
    history: np.ndarray
    last: np.ndarray
    token: np.ndarray
    one: np.ndarray
    at: np.ndarray
    count: np.ndarray
    inner: np.ndarray


def _grams(w: Window, history: np.ndarray, seen: np.ndarray, alone: np.ndarray) -> Grams:
    """N-grams from the hash of each token's history, the count of its next shorter n-gram, and
    whether only this window has that."""
    token = np.flatnonzero(w.first() | (np.concatenate([[0], seen[:-1]]) > 0))
    histories, of = np.unique(history[token], return_inverse=True)
    codes, one, at = np.unique(of.astype(np.int64) * len(w.keys) + w.word[token], return_index=True, return_inverse=True)
    count = np.bincount(at, w.trains[w.owner[token]], len(one)).astype(np.int64)
    inner = np.zeros(len(histories), dtype=bool)
    inner[of] = (~w.first() & np.concatenate([[False], alone[:-1]]))[token]
    return Grams(histories, *np.divmod(codes, len(w.keys)), token, one, at, count, inner)


def _figures(history: np.ndarray, count: np.ndarray, lower: np.ndarray, histories: int) -> np.ndarray:
    """What the back-off weight of each history depends on, from its n-grams.

    These are: the probability of all but its followers by the next lower order, its occurrences, and how
    many followers were seen once, twice and so on up to ``DISCOUNTED``.
    """
    out = np.zeros((histories, 2 + DISCOUNTED))
    out[:, 0] = 1 - np.bincount(history, np.where(count > 0, lower, 0), histories)
    out[:, 1] = np.bincount(history, count, histories)
    for r in range(1, DISCOUNTED + 1):
        out[:, 1 + r] = np.bincount(history[count == r], minlength=histories)
    return out


def _seen_times(count: np.ndarray) -> np.ndarray:
    """The numbers of n-grams seen 1 to DISCOUNTED + 1 times."""
    return np.bincount(count[count <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:]


def _pack(values: np.ndarray, width: int = 1) -> bytes:
    """``values`` compressed by the place of their bytes, as the high bytes of small numbers are equal.

    Each ``width`` values in a row belong together.
    """
    places = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, width * values.itemsize).T)
    return places.size.to_bytes(8, "little") + pa.compress(pa.py_buffer(places), codec="zstd", asbytes=True)


def _unpack(packed: pa.Buffer, kind: type, width: int = 1) -> np.ndarray:
    size = int.from_bytes(packed.slice(0, 8).to_pybytes(), "little")
    if not size:
        return np.empty(0, kind)
    places = np.frombuffer(pa.decompress(packed.slice(8), size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(places.reshape(width * np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _steps(keys: np.ndarray) -> np.ndarray:
    """Sorted hashes as steps from one to the next, which have fewer bits."""
    return np.diff(keys, prepend=keys.dtype.type(0))


def _whole(p: np.ndarray) -> np.ndarray:
    """Probabilities as whole multiples of ``_UNIT``, whose high bytes are mostly 0."""
    return np.rint(p / _UNIT).astype(np.int64)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Window]:
    """Documents of ``doc_id, trains, text`` in windows of bounded size, the same in each pass."""
    held, size, number = [], 0, 0
    for batch in batches:
        for block in blocks(batch, "text"):
            held.append((block.column("doc_id"), block.column("trains"), *hash_words(block.column("text"))))
            size += len(held[-1][2]) + len(block)
            if size >= WINDOW_WORDS:
                yield _window(number, held)
                held, size, number = [], 0, number + 1
    if held:
        yield _window(number, held)


def _window(number: int, held: list[tuple]) -> Window:
    n = np.concatenate([np.diff(bounds) for _, _, _, bounds in held])
    owner = np.repeat(np.arange(len(n)), n + 2)  # a start, the words, an end
    first = np.concatenate([[0], np.cumsum(n + 2)])
    hashes = np.full(len(owner), _START, dtype=np.uint64)
    last = np.zeros(len(owner), dtype=bool)
    last[first[1:] - 1] = True
    inside = ~last
    inside[first[:-1]] = False
    hashes[last], hashes[inside] = _END, np.concatenate([h for _, _, h, _ in held])
    keys, number_of = np.unique(hashes, return_inverse=True)
    token = np.ones(len(owner), dtype=bool)
    token[first[:-1]] = False
    trains = np.concatenate([np.asarray(t.to_numpy(zero_copy_only=False), dtype=bool) for _, t, _, _ in held])
    return Window(
        number, pa.concat_arrays([d for d, _, _, _ in held]), trains, owner[token], keys, number_of[token], number_of[:-1][token[1:]]
    )


def _cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range begins among sorted, well mixed ``keys``."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in schema.split(", ")]
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def _ask_words(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for w in _windows(batches):
            seen = np.bincount(w.word, w.trains[w.owner], len(w.keys)).astype(np.int64)
            cuts = _cuts(w.keys, shards)
            yield _rows(
                [
                    (s, task, w.number, _pack(_steps(w.keys[i:j])), _pack(seen[i:j]), None, None, None, None)
                    for s, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))
                    if i < j
                ],
                _MESSAGE,
            )

    return run


def _arrays(messages: pa.Table, name: str, kind: type, width: int = 1) -> list[np.ndarray]:
    """Packed arrays of a column."""
    return [_unpack(value.as_buffer(), kind, width) for value in messages.column(name)]


def _marked(count: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Answers for the keys ``at``: twice their count, and 1 more if nobody else asked."""
    return (2 * count + (np.bincount(at, minlength=len(count)) == 1))[at]


def _count_words(messages: pa.Table) -> pa.Table:
    """Answers with the corpus count of each word; ``totals`` are tokens and distinct words."""
    rows = messages.select(["task", "window", "shard"]).to_pylist()
    keys = [np.cumsum(steps, dtype=np.uint64) for steps in _arrays(messages, "a", np.uint64)]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.bincount(at, np.concatenate(_arrays(messages, "b", np.int64))).astype(np.int64)
    answers = np.split(_marked(count, at), np.cumsum([len(k) for k in keys])[:-1])
    totals = [[int(count.sum()), int((count > 0).sum())]] + [None] * (len(rows) - 1)
    return pa.Table.from_batches(
        [_rows([(r["task"], r["window"], r["shard"], _pack(a), None, None, t) for r, a, t in zip(rows, answers, totals)], _ANSWER)]
    )


def _ask_grams(shards: int, model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        answers = [_Answers(folder, task) for folder in model.folders]
        for w in _windows(batches):
            _, p, seen, alone, history = model.apply(w, answers)
            g = _grams(w, history, seen, alone)
            sent = np.flatnonzero(~g.inner[g.history])
            of, lower = g.history[sent], _whole(p[g.token[g.one[sent]]])
            short, count = (w.keys[g.last[sent]] >> np.uint64(32)).astype(np.uint32), g.count[sent]
            inner = _seen_times(g.count[g.inner[g.history]]).tolist()
            cuts = np.searchsorted(of, _cuts(g.histories, shards))
            rows = []
            for s, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
                if i < j or s == 0:
                    own, followers = np.unique(of[i:j], return_counts=True)
                    parts = (_steps(g.histories[own]), followers, _steps(short[i:j]), count[i:j], lower[i:j])
                    rows.append((s, task, w.number, *map(_pack, parts), None if s else inner))
            yield _rows(rows, _MESSAGE)

    return run


def _count_grams(messages: pa.Table) -> pa.Table:
    """Answers with each n-gram's count and each history's back-off figures.

    ``totals`` has the numbers of n-grams seen 1 to DISCOUNTED + 1 times, with those that windows
    counted themselves.
    """
    rows = messages.select(["task", "window", "shard"]).to_pylist()
    part = functools.partial(_arrays, messages)
    contexts = [np.cumsum(steps, dtype=np.uint64) for steps in part("a", np.uint64)]
    context_keys, context_at = np.unique(np.concatenate(contexts), return_inverse=True)
    of = np.repeat(context_at, np.concatenate(part("b", np.int64)))
    second = [np.cumsum(steps, dtype=np.uint32) for steps in part("c", np.uint32)]
    codes = mix(mix(of.astype(np.uint64)) + np.concatenate(second).astype(np.uint64))
    distinct, one, at = np.unique(codes, return_index=True, return_inverse=True)
    count = np.bincount(at, np.concatenate(part("d", np.int64)), len(distinct)).astype(np.int64)
    figures = _figures(of[one], count, np.concatenate(part("e", np.int64))[one] * _UNIT, len(context_keys))
    gram_answers = np.split(_marked(count, at), np.cumsum([len(s) for s in second])[:-1])
    history_answers = np.split(context_at, np.cumsum([len(c) for c in contexts])[:-1])
    inner = [t for t in messages.column("inner").to_pylist() if t]
    totals = [np.sum([_seen_times(count), *inner], axis=0).tolist()] + [None] * (len(rows) - 1)
    return pa.Table.from_batches(
        [
            _rows(
                [
                    (
                        *(r["task"], r["window"], r["shard"], _pack(n)),
                        *(_pack(figures[h, 0].astype(np.float32)), _pack(figures[h, 1:].astype(np.int64), 1 + DISCOUNTED), t),
                    )
                    for r, n, h, t in zip(rows, gram_answers, history_answers, totals)
                ],
                _ANSWER,
            )
        ]
    )


class _Answers:
    """Answers for one task, in the order in which it asked.  One window's are held at a time."""

    def __init__(self, folder: str, task: int):
        self.store, path = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        self.path, self.window, self.rows = f"{path}/task={task}", -1, []

    def read(self, window: int, column: str, expected: int, kind: type = np.int64, width: int = 1) -> np.ndarray:
        if window != self.window:
            self.window, self.rows, path = window, [], f"{self.path}/window={window}"
            if self.store.get_file_info(path).type == fs.FileType.Directory:
                table = pq.read_table(path, columns=["shard", "a", "b", "c"], filesystem=self.store, partitioning=None)
                self.rows = table.sort_by("shard")
        parts = _arrays(self.rows, column, kind, width) if len(self.rows) else []
        out = np.concatenate([np.empty(0, kind), *parts])
        if len(out) != expected * width:
            raise RuntimeError("the documents were read in another order than before: score a stored table")
        return out

    def counts(self, window: int, expected: int) -> tuple[np.ndarray, np.ndarray]:
        """The count of each n-gram that the window asked for, and whether no other window did."""
        marked = self.read(window, "a", expected)
        return marked >> 1, (marked & 1).astype(bool)


def discounts(n: list[int]) -> np.ndarray:
    """Factors for counts 0 to DISCOUNTED, from the numbers of n-grams seen 1, 2, ... times.

    Where Good-Turing estimates don't lie between 0 and 1, as in tiny corpora, half an
    occurrence is taken off instead.
    """
    out = np.array([1.0] + [1 - 0.5 / r for r in range(1, DISCOUNTED + 1)])
    if all(n):
        spare = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        for r in range(1, DISCOUNTED + 1):
            d = ((r + 1) * n[r] / (r * n[r - 1]) - spare) / (1 - spare) if spare != 1 else 0
            out[r] = d if 0 < d < 1 else out[r]
    return out


@dataclass
class Model:
    """Where the answers for words and each further order lie, and the discounts of the latter."""

    tokens: int
    types: int
    folders: list[str]
    factors: list[np.ndarray]

    def apply(self, w: Window, answers: list[_Answers]) -> tuple[np.ndarray, ...]:
        """Of each token: probability alone and by the highest order, count of its n-gram, whether
        only this window has that, longer history's hash."""
        seen, alone = (x[w.word] for x in answers[0].counts(w.number, len(w.keys)))
        single = (seen + 0.5) / (self.tokens + 0.5 * (self.types + 1))
        p, before = single.copy(), w.keys[w.before]
        history = before
        for source, factor in zip(answers[1:], self.factors):
            g = _grams(w, history, seen, alone)
            asked, sent = ~g.inner, ~g.inner[g.history]
            figures = _figures(g.history[~sent], g.count[~sent], p[g.token[g.one[~sent]]], len(g.histories))
            figures[asked, 0] = source.read(w.number, "b", asked.sum(), np.float32)
            figures[asked, 1:] = source.read(w.number, "c", asked.sum(), width=1 + DISCOUNTED).reshape(-1, 1 + DISCOUNTED)
            count, only = g.count, np.ones(len(g.one), dtype=bool)
            count[sent], only[sent] = source.counts(w.number, sent.sum())
            total = np.maximum(figures[:, 1], 1)
            freed = figures[:, 2:] @ ((1 - factor[1:]) * np.arange(1, DISCOUNTED + 1)) / total
            # A history whose followers are all frequent frees nothing: it gives up one occurrence.
            scale = np.where(freed > 0, 1.0, figures[:, 1] / (figures[:, 1] + 1))
            weight = np.where(freed > 0, freed, 1 - scale) / figures[:, 0]
            own = np.where(count > DISCOUNTED, 1.0, factor[np.minimum(count, DISCOUNTED)])
            own = scale[g.history] * own * count / total[g.history]
            p[g.token] = np.where(count > 0, own, weight[g.history] * p[g.token[g.one]])[g.at]
            seen, alone = np.zeros(len(p), dtype=np.int64), np.zeros(len(p), dtype=bool)
            seen[g.token], alone[g.token] = count[g.at], only[g.at]
            history = mix(before + mix(np.where(w.first(), _START, np.roll(history, 1))))
        return single, p, seen, alone, history


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        answers = [_Answers(folder, task) for folder in model.folders]
        for w in _windows(batches):
            single, p, *_ = model.apply(w, answers)
            known = answers[0].counts(w.number, len(w.keys))[0][w.word] > 0
            n = len(w.doc_ids)
            yield pa.record_batch(
                [
                    w.doc_ids,
                    pa.array(~w.trains),
                    pa.array(np.bincount(w.owner, minlength=n), pa.int64()),
                    pa.array(np.bincount(w.owner, known, n).astype(np.int64)),
                    pa.array(np.full(n, model.tokens), pa.int64()),
                    pa.array(np.bincount(w.owner, np.log10(single), n)),
                    pa.array(np.bincount(w.owner, np.log10(p), n)),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return run


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    ``docs`` has ``doc_id, text`` and is a stored table, which reads in the same order each time.
    The model learns from the rows where ``held_out`` is false.  Tokens are the words, split at
    ASCII white space and with A-Z lower-cased, and an end after each text; a null text is
    empty.  ``base_score`` is the log10 probability by single words alone, each count raised by
    a half and one place kept for all unknown words; ``score`` is that of the back-off
    model, whose n-grams have up to ``order`` words.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(~held_out, F.lit(True)).alias("trains"), F.col("text").cast("string").alias("text")
    )
    folder = new_run_dir(spark, "word_ngrams")
    shards = -(-max(1, texts.count()) // SHARD_DOCS)

    def exchange(ask, count, name: str) -> list[int]:
        answers = texts.mapInArrow(returning_memory(ask), _MESSAGE).groupBy("shard").applyInArrow(count, _ANSWER)
        # Written first as they come, so that the messages are gone before the answers are dealt to their tasks.
        dealt = new_run_dir(spark, "word_ngram_counts")
        with freeing_shuffles(spark):
            answers.write.parquet(dealt)
            counted = spark.read.schema(_ANSWER).parquet(dealt)
            counted.repartition("task", "window").write.partitionBy("task", "window").parquet(f"{folder}/{name}")
        remove_run_dir(spark, dealt)
        totals = spark.read.schema(_ANSWER).parquet(f"{folder}/{name}").select(F.posexplode("totals").alias("place", "n"))
        return [r["n"] for r in totals.groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").collect()]

    tokens, types = exchange(_ask_words(shards), _count_words, "words") or (0, 0)
    model = Model(tokens, types, [f"{folder}/words"], [])
    for n in range(2, order + 1):
        seen = exchange(_ask_grams(shards, model), _count_grams, f"order_{n}") or [0] * (DISCOUNTED + 1)
        model = Model(tokens, types, [*model.folders, f"{folder}/order_{n}"], [*model.factors, discounts(seen)])
    scored = cut_lineage(
        texts.mapInArrow(
            returning_memory(_score(model)),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
    remove_run_dir(spark, folder)
    return scored
