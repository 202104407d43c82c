"""Exact deduplication of texts by Grace hashing.

Texts are equal when identical after lower-casing the letters A-Z; a null text counts as empty.

1. Each input task collapses its own copies, so that a text that fills a third of the table
   leaves a task once, with the list of the documents that hold it.
2. The collapsed records are partitioned by content hash.  Each partition runs through an
   open-addressing table that compares complete contents.  When the table is full, contents it
   lacks are partitioned again, by further digits of the digest, into spill files, and each
   file is treated the same way until it fits.
3. Group totals are joined back to the document lists, which carry no text.

Spill files are anonymous and live in the folder that Spark gives its tasks for spilling; they
vanish with the task, and a repeated task writes its own.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.llm.words import returning_memory
from movielake.session import cut_lineage

#: Bytes of text that one table holds before it spills.
TABLE_BYTES = 48 << 20
#: Spill files of one level of partitioning.
FAN_OUT = 16

_COLLAPSED = pa.schema(
    [("bucket", pa.int64()), ("piece", pa.int64()), ("ids", pa.list_(pa.int64())), ("content", pa.binary())]
)
_GROUPED = pa.schema(
    [("sha256", pa.binary()), ("twin", pa.int32()), ("piece", pa.int64()), ("ids", pa.list_(pa.int64()))]
)


class ContentTable:
    """Open-addressing hash table of contents; equal digests are told apart by the content."""

    def __init__(self, limit: int):
        self.limit, self.used, self.bytes = limit, 0, 0
        self.slots: list = [None] * 1024

    def find(self, digest: bytes, content: bytes) -> tuple[int, list | None, int]:
        """Slot, entry (None if absent) and number of other contents seen with this digest."""
        mask, twins = len(self.slots) - 1, 0
        slot = int.from_bytes(digest[:8], "little") & mask
        while (entry := self.slots[slot]) is not None:
            if entry[0] == digest:
                if entry[1] == content:
                    return slot, entry, twins
                twins += 1
            slot = (slot + 1) & mask
        return slot, None, twins

    def full(self, content: bytes) -> bool:
        """Whether one more content would pass the limit; an empty table takes any content."""
        return self.used > 0 and self.bytes + len(content) > self.limit

    def add(self, slot: int, entry: list) -> None:
        """Put an entry (digest, content, ...) into the free slot that ``find`` returned."""
        self.slots[slot] = entry
        self.used += 1
        self.bytes += len(entry[1]) + 200
        if 2 * self.used > len(self.slots):
            old, self.slots = self.slots, [None] * (2 * len(self.slots))
            mask = len(self.slots) - 1
            for moved in filter(None, old):
                slot = int.from_bytes(moved[0][:8], "little") & mask
                while self.slots[slot] is not None:
                    slot = (slot + 1) & mask
                self.slots[slot] = moved


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, cut by the bytes of their texts."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 64 + sum(len(v) * (8 if isinstance(v, list) else 1) for v in row if isinstance(v, (bytes, list)))
        if weight >= size:
            yield _batch(held, schema)
            held, weight = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def _collapse(table_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            piece, table = TaskContext.get().partitionId() << 33, ContentTable(table_bytes)

            def flush() -> Iterator[tuple]:
                nonlocal piece
                for entry in filter(None, table.slots):
                    piece += 1
                    yield int.from_bytes(entry[0][8:16], "little", signed=True), piece, entry[2], entry[1]

            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    content = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower()
                    digest = _digest(content)
                    slot, entry, _ = table.find(digest, content)
                    if entry is None:
                        if table.full(content):
                            yield from flush()
                            table = ContentTable(table_bytes)
                            slot = table.find(digest, content)[0]
                        table.add(slot, entry := [digest, content, []])
                    entry[2].append(doc_id)
            yield from flush()

        return _batches(rows(), _COLLAPSED)

    return run


def grace_groups(records: Iterable[tuple], limit: int, depth: int = 0) -> Iterator[tuple]:
    """Rows (sha256, twin, piece, ids) for records (piece, ids, content), any number of them.

    Records get the same (sha256, twin) exactly when their contents are equal; ``twin`` counts
    different contents with one digest.
    """
    table, spills = ContentTable(limit), []
    for piece, ids, content in records:
        digest = _digest(content)
        slot, entry, twins = table.find(digest, content)
        if entry is None:
            if spills or table.full(content):
                if not spills:
                    spills = [tempfile.TemporaryFile(dir=_spill_folder()) for _ in range(FAN_OUT)]
                part = hashlib.blake2b(digest, digest_size=2, salt=depth.to_bytes(8, "little")).digest()
                pickle.dump((piece, ids, content), spills[part[0] % FAN_OUT], protocol=5)
                continue
            table.add(slot, entry := [digest, content, twins + 1000 * depth])
        yield digest, entry[2], piece, ids
    table = None
    for file in spills:
        with file:
            file.seek(0)
            yield from grace_groups(_read_spill(file), limit, depth + 1)


def _spill_folder() -> str | None:
    """The first of the folders that Spark gives this task for spilling."""
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None


def _read_spill(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _group(table_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (piece, ids, content)
            for batch in batches
            for piece, ids, content in zip(*(batch.column(c).to_pylist() for c in ("piece", "ids", "content")))
        )
        return _batches(grace_groups(records, table_bytes), _GROUPED)

    return run


def deduplicate(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id is kept; of repeated rows with that id, one.  A
    null id is below all others, so ``keep_id`` is null only for a group without ids.  Other
    columns of ``docs`` are ignored; an empty table gives an empty result.  ``text_sha256`` is
    the digest of the lower-cased text in UTF-8.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string").cast("binary"))
    collapsed = texts.mapInArrow(returning_memory(_collapse(table_bytes)), "bucket long, piece long, ids array<long>, content binary")
    groups = cut_lineage(
        collapsed.repartition("bucket").mapInArrow(
            returning_memory(_group(table_bytes)), "sha256 binary, twin int, piece long, ids array<long>"
        )
    )
    # The top id of a piece is its largest; the first place in the sorted list holds it.
    groups = groups.withColumn("ids", F.sort_array("ids", asc=False))
    top = F.struct(F.col("ids")[0].alias("id"), F.col("piece"))
    totals = groups.groupBy("sha256", "twin").agg(
        F.sum(F.size("ids").cast("long")).alias("group_size"), F.max(top).alias("top")
    )
    rows = groups.join(totals, ["sha256", "twin"]).select(
        "sha256", "piece", "group_size", "top", F.posexplode("ids").alias("place", "doc_id")
    )
    return rows.select(
        "doc_id",
        F.col("top.id").alias("keep_id"),
        "group_size",
        ((F.col("piece") == F.col("top.piece")) & (F.col("place") == 0)).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
