"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of one full sequence and a rest.  The pieces are dealt at random
into groups, and each group is packed on its own by first-fit decreasing: longest piece first,
each into the first sequence with room, found in a tournament tree of the free capacities.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.llm.words import returning_memory
from movielake.session import cut_lineage

#: Tokens of a sequence, the id put after each document, and pieces packed together.
CAPACITY, END_ID, GROUP_PIECES = 1024, 0, 16384
#: Split pattern of the vocabulary and the one special token its texts may hold.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
)


def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def _encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the vocabulary at ``path``."""
    encoding, other = _encoding(path), []

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern matcher gives up on about a million spaces in a row
            if not other:
                from tokenizers import Tokenizer

                other.append(Tokenizer.from_file(path.removesuffix(".tiktoken") + ".json"))
            return np.array(other[0].encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def tokenize(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of tokenised documents: ``doc_id, start, length, ids, doc_tokens``.

    ``vocabulary`` is a file of byte-pair ranks that every executor can open; by default
    ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.  ``ids`` holds unsigned
    32-bit little-endian token ids.  Each document ends with ``END_ID``, so an empty or null
    text gives one piece of one token.  Rows with equal or null ids are separate documents.

    Runs of white space too long for the encoder are encoded by the tokenizers library, from the
    file of the same name that ends in ``.json``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "")
                ids = np.append(ids, END_ID).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    out.append((doc_id, start, len(piece), piece.tobytes(), len(ids)))
                held += 4 * len(ids)
                if held > 8 << 20:
                    yield _record_batch(out)
                    out, held = [], 0
            if out:
                yield _record_batch(out)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(returning_memory(run), "doc_id long, start long, length long, ids binary, doc_tokens long")


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, taken in the given order, each in the first bin with room.

    ``tree[1]`` is the winner of a tournament: the largest free capacity of all bins.  The
    first bin with room is found by going down, to the left where the left side has room.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - tree[node])
        tree[node] -= length
        while node > 1:
            node //= 2
            best = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                break
            tree[node] = best
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; columns ``doc_id, start, length`` are needed.

    Every other column, but ``ids``, is kept as it is.  Pieces are longer than 0 and no longer
    than ``capacity``.  Sequences are filled from offset 0 without gaps, and ``sequence_id`` is
    unique over all groups.
    """
    pieces = cut_lineage(pieces.drop("ids", "sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // group_pieces))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins, offsets = first_fit(rows["length"].tolist(), capacity)
        rows["sequence_id"] = (int(key[0]) << 32) + np.array(bins, dtype=np.int64)
        rows["offset"] = np.array(offsets, dtype=np.int64)
        return rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return pieces.groupBy(dealt).applyInPandas(run, f"{fields}, sequence_id long, offset long")
