"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Exact patterns find the usual forms.  A character tagger (``char_tagger``) adds others, such as a
phone number without a country code.  It learns from labelled stretches of text: what the patterns
find in a bounded sample of documents, also rewritten in other forms.

All these data hold a digit or an ``@``, so the tagger looks at the text around those characters.
Long stretches are cut into overlapping windows.  Where windows overlap, the scores of both count,
most where a window's edge is far, and the labels of the whole stretch are then chosen at once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.llm.char_tagger import Tagger, encode
from movielake.llm.words import blocks

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window, and how far windows are apart.
WINDOW, STEP = 64, 32
#: Characters on both sides of a digit or ``@`` that are looked at.
MARGIN = 24
#: Labelled windows that the tagger learns from, each once as it is and once rewritten.
SAMPLE = 1000
EPOCHS = 8
#: How much likelier a found span has to be than none, as a natural logarithm.
LEAST_ODDS = 4.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive and guarded forms: they find the same as plain ones, in time proportional to the text.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_TRIGGER = re.compile("[0-9@]")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def passes_luhn(text: str) -> bool:
    digits = _digits(text)[::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _is_ip(text: str) -> bool:
    # Longer parts than four digits can still be small numbers with zeros in front.
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


_CHECKS = {
    "ip": _is_ip,
    "card": lambda t: 14 <= len(_digits(t)) <= 19 and passes_luhn(t),
    "phone": lambda t: 10 <= len(_digits(t)) <= 15,
}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        head = text[done:at]
        start = done + len(head.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all data in the usual forms, ordered by start, then kind."""
    spans = [(*s, "email") for s in _emails(text)]
    for kind, pattern in _PATTERNS.items():
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _CHECKS[kind](m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text that are within ``MARGIN`` characters of a digit or ``@``."""
    found: list[tuple[int, int]] = []
    for m in _TRIGGER.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], end
        else:
            found.append((start, end))
    return found


def label(length: int, spans: list[tuple[int, int, str]]) -> np.ndarray:
    """Labels of a text's characters: 0 outside, then two for each kind, for its first and other characters."""
    labels = np.zeros(length, np.int64)
    for start, end, kind in reversed(spans):
        labels[start:end] = 2 + 2 * KINDS.index(kind)
        labels[start : start + 1] = 1 + 2 * KINDS.index(kind)
    return labels


def rewrite(kind: str, found: str, draw: random.Random) -> str:
    """The same data in a form that the patterns don't know."""
    gap = draw.choice((" ", "-", ".", "/", ""))
    digits = "".join(map(str, _digits(found)))
    if kind == "phone":
        parts = [digits[-10:-7], digits[-7:-4], digits[-4:]]
        area = draw.choice((parts[0], f"({parts[0]})", f"0{parts[0]}", f"00{digits[:-10]}{gap}{parts[0]}"))
        return area + (gap or " ") + parts[1] + gap + parts[2]
    if kind == "card":
        gap = draw.choice((".", "/", "  ", "_"))
        return gap.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == "email":
        return found.replace("@", draw.choice((" @ ", " @", "@ ", "(@)", "[@]")))
    return found.replace(".", draw.choice((" . ", ". ", ",", "-")))


def _labelled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One window of each text around a digit or ``@`` chosen by the text, with the spans in it."""
    for batch in batches:
        texts, starts, ends, kinds = [], [], [], []
        for text in batch.column("text").to_pylist():
            draw = random.Random(len(text))
            spans = pattern_spans(text)
            start, end, kind = draw.choice(spans) if spans and draw.random() < 0.8 else (draw.choice([m.start() for m in _TRIGGER.finditer(text)]),) * 2 + ("",)
            first = max(0, start - draw.randrange(MARGIN))
            texts.append(text[first : max(end, first + WINDOW)])
            starts.append(start - first)
            ends.append(end - first)
            kinds.append(kind)
        yield pa.record_batch([pa.array(texts, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(kinds, pa.string())], names=["text", "start", "end", "kind"])


def train(docs: DataFrame, sample: int = SAMPLE, epochs: int = EPOCHS) -> Tagger | None:
    """A tagger that learned from windows of about ``sample`` documents; ``None`` if there are none.

    Documents are chosen by a hash of their text among those with a digit or ``@``.
    """
    texts = docs.filter(F.col("text").rlike("[0-9@]")).select(F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("h"))
    n = texts.count()
    share = min(1.0, 1.5 * sample / max(1, n))
    chosen = texts.filter(F.pmod("h", F.lit(1 << 30)) < int(share * (1 << 30)))
    windows = chosen.select("text").mapInArrow(_labelled_windows, "text string, start int, end int, kind string")
    windows = windows.orderBy(F.xxhash64("text", "start"), "text", "start").limit(sample).collect()
    if not windows:
        return None
    draw, codes, labels = random.Random(0), [], []
    for text, start, end, kind in windows:
        forms = [text[start:end]] + ([rewrite(kind, text[start:end], draw)] if kind else [])
        for form in forms:
            whole = text[:start] + form + text[end:]
            spans = [(s, e, k) for s, e, k in pattern_spans(whole) if e <= start or s >= start + len(form)]
            spans += [(start, start + len(form), kind)] if kind else []
            codes.append(encode(whole, WINDOW))
            labels.append(np.pad(label(len(whole), sorted(spans))[:WINDOW], (0, max(0, WINDOW - len(whole)))))
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(np.array(codes), np.array(labels), epochs)
    return tagger


def _plausible(kind: str, text: str) -> bool:
    """Whether a text found by the tagger holds what its kind needs."""
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+\W{0,3}@\W{0,3}[^\s@]+\.[^\s@]+", text))
    if any(c.isalpha() for c in text):
        return False
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and _is_ip(".".join(parts))
    n = len(_digits(text))
    return 14 <= n <= 19 and passes_luhn(text) if kind == "card" else 10 <= n <= 15


def _added_spans(tagger: Tagger, scores: np.ndarray, text: str) -> Iterator[tuple[int, int, str]]:
    """Spans in a stretch of text, from the label scores of all its characters."""
    path, steps = tagger.decode(scores), tagger.parameters["steps"]
    start = 0
    while start < len(path):
        if not path[start]:
            start += 1
            continue
        kind, end = (path[start] - 1) // 2, start + 1
        while end < len(path) and path[end] == 2 + 2 * kind:
            end += 1
        inner = path[start:end]
        odds = scores[np.arange(start, end), inner].sum() - scores[start:end, 0].sum()
        odds += steps[0, inner[0]] + steps[inner[:-1], inner[1:]].sum() + steps[inner[-1], 0] - steps[0, 0] * (len(inner) + 1)
        if odds >= LEAST_ODDS and _plausible(KINDS[kind], text[start:end]):
            yield start, end, KINDS[kind]
        start = end


def tagged_spans(tagger: Tagger, texts: list[str], windows_at_once: int = 1024) -> list[list[tuple[int, int, str]]]:
    """Spans that the tagger finds in each text."""
    parts = [(i, a, b) for i, text in enumerate(texts) for a, b in stretches(text)]
    windows = [(p, s) for p, (_, a, b) in enumerate(parts) for s in range(a, max(a + 1, b - WINDOW + STEP), STEP)]
    edge = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1.0
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    total = weight = None

    def finish(p: int) -> None:
        i, a, b = parts[p]
        found[i].extend((a + s, a + e, kind) for s, e, kind in _added_spans(tagger, total / weight[:, None], texts[i][a:b]))

    for first in range(0, len(windows), windows_at_once):
        some = windows[first : first + windows_at_once]
        emissions = tagger.emissions(np.array([encode(texts[parts[p][0]][s : s + WINDOW], WINDOW) for p, s in some]))
        for (p, s), scores in zip(some, emissions):
            _, a, b = parts[p]
            if s == a:  # windows are in order, so the stretch before is complete
                if p:
                    finish(p - 1)
                total, weight = np.zeros((b - a, scores.shape[1])), np.zeros(b - a)
            n = min(WINDOW, b - s)
            total[s - a : s - a + n] += scores[:n] * edge[:n, None]
            weight[s - a : s - a + n] += edge[:n]
    if parts:
        finish(len(parts) - 1)
    return found


def _find(tagger: Tagger | None):
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("exact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 8 << 20):
                texts = [t or "" for t in block.column("text").to_pylist()]
                added = tagged_spans(tagger, texts) if tagger else [[]] * len(texts)
                rows = []
                for text, more in zip(texts, added):
                    exact = pattern_spans(text)
                    taken = np.zeros(len(text) + 1 if exact and more else 0, bool)
                    for start, end, _ in exact if more else ():
                        taken[start:end] = True
                    free = [s for s in more if not exact or not taken[s[0] : s[1]].any()]
                    spans = [(*s, True) for s in exact] + [(*s, False) for s in free]
                    rows.append([dict(zip(("start", "end", "kind", "exact"), s)) for s in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))])
                yield pa.record_batch([block.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    return run


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``(doc_id, spans)``: where each text of ``docs(doc_id, text)`` holds personal data.

    A span has ``start`` and ``end`` in characters, end exclusive, its ``kind``, and ``exact``: found
    by the patterns.  Spans are ordered by start, then kind.  Spans of the tagger don't overlap
    exact ones; without a tagger there are only those.

    Every row gives one row, also with a repeated or null ``doc_id``.  A null or empty text has no
    spans, an empty table gives an empty result, and other columns are ignored.
    """
    # Most texts have neither a digit nor an @ and needn't be sent to Python.
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text").cast("string")).alias("text")
    spans = "array<struct<start: int, end: int, kind: string, exact: boolean>>"
    return docs.select("doc_id", text).mapInArrow(_find(tagger), f"doc_id long, spans {spans}")
