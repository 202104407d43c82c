"""Language identification by compression.

Each language has a dictionary: raw text of that language.  A text is compressed piece by piece
with every dictionary, and the language whose dictionary gives the smallest total wins.  Where
the runner-up comes close, the answer is marked as not confident.  Only letters count: texts are
lower-cased, and everything between words becomes one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a language's dictionary, made of excerpts of so many characters.
DICTIONARY_BYTES, EXCERPT_CHARS = 64 << 10, 600
#: Bytes of text that are compressed at once, so that long texts keep using the dictionary.
PIECE_BYTES = 8 << 10
#: Compression level; low levels miss the short matches that tell languages apart.
LEVEL = 9
#: Least difference to the runner-up, as a share of its size, for a confident answer.
MIN_MARGIN = 0.01
UNDETERMINED = "und"


def _letters(text: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\P{L}+", " "))


def train_dictionaries(
    labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES, excerpt_chars: int = EXCERPT_CHARS
) -> dict[str, bytes]:
    """A dictionary per value of ``lang``, from a bounded sample of ``labelled(text, lang)``.

    Of each language, the excerpts with the smallest hashes are used: at most
    ``dictionary_bytes`` in all, which bounds what reaches the driver by the number of
    languages.  An excerpt comes from a place in the whole text that its hash chooses, moved on to
    the next letter.  Rows without text, language or letters are not used.  The result starts
    with the language of most rows.
    """
    text = F.col("text").cast("string")
    rows = labelled.filter(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
    # What precedes the place is put last, so that text without letters from there on still counts.
    place = F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.char_length(text) - excerpt_chars)).cast("int")
    turned = F.concat(F.substr(text, place + 1), F.lit(" "), F.substr(text, F.lit(1), place))
    excerpt = F.substring(F.regexp_replace(turned, r"^\P{L}+", ""), 1, excerpt_chars)
    rows = rows.select(F.col("lang").cast("string").alias("lang"), excerpt.alias("text"))
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    sample = (
        rows.withColumn("text", _letters("text"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")))
        .filter(F.col("rank") <= 4 * dictionary_bytes // excerpt_chars)
    )
    parts: dict[str, list[bytes]] = {row["lang"]: [] for row in common}
    for row in sample.orderBy("lang", "rank").toLocalIterator():
        parts[row["lang"]].append(row["text"].encode())
    return {lang: b" ".join(dict.fromkeys(texts))[:dictionary_bytes] for lang, texts in parts.items()}


def identify(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    min_margin: float = MIN_MARGIN,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """``doc_id, lang_pred, score, confident`` for each row of ``docs(doc_id, text)``.

    ``lang_pred`` is the language with the smallest compressed size, ties going to the
    first of ``dictionaries``, or ``und`` where the text is null or has no letter.  ``score`` runs from
    0 to 1, near 1 where no other language comes close.  ``confident`` is false where the margin
    to the runner-up is below ``min_margin`` and for ``und``.  The whole text counts.
    """
    langs = list(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressors = []
        for lang in langs:
            words = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                data = memoryview(text.as_buffer()) if text.is_valid else b""
                if not len(data) or not langs:
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                pieces = [data[i : i + piece_bytes] for i in range(0, len(data), piece_bytes)]
                sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], dtype=float)
                best = int(sizes.argmin())
                score = 1 / np.exp2((sizes[best] - sizes) / 8).sum()
                others = np.delete(sizes, best)
                margin = 1 - sizes[best] / others.min() if len(others) else 1.0
                rows.append((langs[best], float(score), bool(margin >= min_margin)))
            lang_pred, score, confident = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(lang_pred, pa.string()),
                    pa.array(score, pa.float64()),
                    pa.array(confident, pa.bool_()),
                ],
                names=["doc_id", "lang_pred", "score", "confident"],
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _letters("text").alias("text")
    )
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, confident boolean")
