"""Vectorised word hashing of Arrow text columns, shared by the n-gram operators.

A word is a longest run of bytes outside ``\\x20`` and ``\\x09-\\x0D``; the letters A-Z count as
a-z.  Words are identified by 64-bit hashes, computed for a whole block of texts at once from
prefix sums of a polynomial modulo 2**64, so that no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; bounds the temporary arrays to about 40 bytes each.
WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def return_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks.  Without this, each keeps the most that it ever used, and
    the workers of past stages leave less of the executor's memory to the next.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def returning_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work``, followed by ``return_memory``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            return_memory()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWER = _powers(_BASE, WINDOW)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), WINDOW)


def _hash_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of ``data[first[i]:last[i]]`` for ascending spans that do not overlap."""
    out = np.empty(len(first), dtype=np.uint64)
    i = 0
    while i < len(first):
        start = int(first[i])
        j = max(i + 1, int(np.searchsorted(last, start + WINDOW, side="right")))
        stop = int(last[j - 1])
        power, inverse = _POWER, _INVERSE
        if stop - start > WINDOW:  # one word longer than the window
            power = _powers(_BASE, stop - start)
        sums = np.zeros(stop - start + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data[start:stop]] * power[: stop - start], out=sums[1:])
        a, b = first[i:j] - start, last[i:j] - start
        out[i:j] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def hash_words(texts: pa.Array, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` and, per text, where its words begin.

    The second array has one entry more than there are texts.  A null text has no words.
    ``gaps`` tells for each of the 256 byte values whether it separates words.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, body = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(body, dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    gap = np.ones(len(data) + 1, dtype=bool)  # gap[i]: byte i - 1 ends here or is white space
    word = ~gaps[data]
    gap[1:] = ~word
    begins = word & gap[:-1]
    cut = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cut] = word[cut]
    ends = np.ones(len(data), dtype=bool)
    ends[:-1] = ~word[1:]
    ends[cut - 1] = True
    first, last = np.flatnonzero(begins), np.flatnonzero(ends & word) + 1
    return _hash_spans(data, first, last), np.searchsorted(first, bounds)


def blocks(batch: pa.RecordBatch, column: str, size: int = WINDOW) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds about ``size`` bytes, or one longer text."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(lengths), 0
    while start < len(total):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and each run's text number.

    A text with fewer words, but at least one, gives its whole word sequence as one shingle.
    """
    factor = _powers(_BASE, width + 1)[1:]
    n = np.diff(bounds)
    parts, owners = [], []
    if len(words) >= width:
        total = sum(words[i : len(words) - width + 1 + i] * factor[i] for i in range(width))
        owner = np.repeat(np.arange(len(n)), n)
        inside = owner[: len(total)] == owner[width - 1 :]
        parts.append(mix(total[inside]))
        owners.append(owner[: len(total)][inside])
    for i in np.flatnonzero((n > 0) & (n < width)):
        run = words[bounds[i] : bounds[i + 1]]
        parts.append(mix((run * factor[: len(run)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(run))))
        owners.append(np.array([i]))
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(parts), np.concatenate(owners)
