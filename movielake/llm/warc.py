"""Writing web pages to WARC archives, and a reader that salvages damaged ones.

Archives hold one gzip member per record.  A page whose payload was stored with another page is
written as a ``revisit`` record, which has the payload's digest and HTTP header but no body.

The reader takes compressed and plain archives, and gzip members that hold many records.  After a member or record that fails its checks
it searches for the next gzip member or ``WARC/`` version line that reads well, goes on from
there, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.session import new_run_dir

RECORDS = (
    "archive string, offset long, length long, kind string, reason string, record_type string, "
    "record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
)
_DATE = "2024-01-01T00:00:00Z"
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
_START = re.compile(_MEMBER + rb"|" + _VERSION.pattern)
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_READ, _CHUNK = 1 << 20, 1 << 14


def page_urn(page_id: int | None) -> str:
    """Record id of a page, the same in every run."""
    return f"urn:page:{'' if page_id is None else page_id}"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = _DATE) -> bytes:
    """One WARC/1.1 record: a response, or a revisit of page ``refers_to``."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{page_urn(page_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{page_urn(refers_to)}>")
    block = http if refers_to is not None else http + payload
    head += [f"WARC-Block-Digest: sha1:{base32_sha1(block)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri) if ":" in uri else f"file://{uri}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to gzip archives in ``folder``; returns ``archive, records``.

    Of equal payloads, that of the largest page id is stored and the others refer to it.  A null
    html is an empty payload.  A page without an id is always stored, and of rows that repeat an
    id, each is written.  ``folder`` is a URI that all executors reach.  Every task attempt has
    a file of its own and only the files of finished tasks are returned, so a lost executor
    leaves at most a file that nothing names.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha1("payload"))
    digests = rows.filter("page_id IS NOT NULL").select("page_id", "digest")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    shared = shared.filter("least < refers_to").drop("least")
    revisits = digests.join(shared, "digest").filter("page_id < refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        path, out, n = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))
            for page_id, url, payload, refers_to in zip(*columns):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(_gzip(record_bytes(page_id, url, payload, refers_to)))
                n += 1
        if out is not None:
            out.close()
            yield pa.record_batch([[f"{folder}/{path.rpartition('/')[2]}"], [n]], names=["archive", "records"])

    return rows.join(revisits, ["page_id", "digest"], "left").mapInArrow(run, "archive string, records long")


class _Window:
    """A moving view of a file: bytes are read on demand and dropped behind."""

    def __init__(self, file):
        self.file, self.data, self.ended = file, bytearray(), False

    def more(self) -> bool:
        got = b"" if self.ended else self.file.read(_READ)
        self.data += got
        self.ended = self.ended or not got
        return bool(got)

    def drop(self, n: int) -> None:
        del self.data[:n]


class _Damaged(Exception):
    """A record that can't be read; the message says why."""


class _BadMember(_Damaged):
    """A gzip member that can't be read on."""


class _Member:
    """The decompressed bytes of the gzip member at a window's start, as a file."""

    def __init__(self, window: _Window):
        self.window, self.reader, self.at = window, zlib.decompressobj(31), 0

    def read(self, size: int) -> bytes:
        """The next bytes, not always ``size``; none only after the member's own checks passed."""
        while not self.reader.eof:
            if self.at == len(self.window.data) and not self.window.more():
                raise _BadMember("cut short")
            chunk = bytes(self.window.data[self.at : self.at + _CHUNK])
            try:
                out = self.reader.decompress(chunk)
            except zlib.error as error:
                raise _BadMember(f"bad gzip member: {error}") from None
            self.at += len(chunk) - len(self.reader.unused_data)
            if out:
                return out
        return b""

    def drop(self) -> int:
        """Drop the compressed bytes that were read; returns their number."""
        used, self.at = self.at, 0
        self.window.drop(used)
        return used


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _differs(stated: str, data: bytes) -> bool:
    """Whether a digest contradicts ``data``; one of unknown algorithm or encoding doesn't."""
    name, _, value = stated.rpartition(":")
    name = name.lower().replace("-", "") or "sha1"
    if name not in _DIGESTS:
        return False
    digest, value = hashlib.new(name, data).digest(), value.rstrip("=")
    known = (digest.hex().upper(), base64.b32encode(digest).decode().rstrip("="))
    return value.upper() not in known and len(value) in map(len, known)


def _parse(head: bytes, block: bytes) -> dict:
    """Fields of a record, after checking the digests it states."""
    fields = _headers(head)
    if _differs(fields.get("warc-block-digest", ""), block):
        raise _Damaged("block digest differs")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _headers(http).get("content-length", "")
        size = int(stated) if stated.isascii() and stated.isdigit() else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    if not revisit and _differs(digest, payload):
        raise _Damaged("payload digest differs")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": digest or base32_sha1(payload),
        "payload_bytes": size if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _split(data: bytes) -> tuple[bytes, int, int]:
    """Header of the record that ``data`` starts with, where its block begins, and its length."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        raise _Damaged("no end of header")
    length = _headers(data[:end]).get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise _Damaged("no content length")
    return data[:end], end + 4, int(length)


def _next_record(window: _Window) -> tuple[dict, int]:
    """The plain record at the window's start and the bytes it takes; raises ``_Damaged``."""
    if not _VERSION.match(window.data):
        raise _Damaged("neither a gzip member nor a version line")
    while b"\r\n\r\n" not in window.data and window.more():
        pass
    head, begin, length = _split(bytes(window.data[: window.data.find(b"\r\n\r\n") + 4]))
    while len(window.data) < begin + length + 4 and window.more():
        pass
    if window.data[begin + length : begin + length + 4] != b"\r\n\r\n":
        raise _Damaged("record length differs")
    return _parse(head, bytes(window.data[begin : begin + length])), begin + length + 4


def _pieces(window: _Window, packed: bool) -> Iterator[tuple[dict | str, int]]:
    """Records, or why bytes were skipped, and the bytes each takes; ``packed`` inside a gzip member."""
    start = _VERSION if packed else _START
    while True:
        while len(window.data) < 16 and window.more():
            pass
        if not window.data:
            return
        try:
            if not packed and window.data[:3] == _MEMBER:
                yield from _unpack(window)
                continue
            record, used = _next_record(window)
            if used == len(window.data):
                window.more()  # the last record of a member counts only if the member's checks pass
        except _Damaged as problem:
            if packed and isinstance(problem, _BadMember):
                raise
            found = start.search(window.data, 1)
            while not found:
                skipped = max(1, len(window.data) - 16)
                window.drop(skipped)
                yield str(problem), skipped
                if not window.more():
                    break
                found = start.search(window.data)
            skipped = found.start() if found else len(window.data)
            window.drop(skipped)
            yield str(problem), skipped
            continue
        window.drop(used)
        yield record, used


def _unpack(window: _Window) -> Iterator[tuple[dict | str, int]]:
    """Pieces of the gzip member at the window's start, with the compressed bytes read for each."""
    member, reason = _Member(window), ""
    for piece, _ in _pieces(_Window(member), True):
        if isinstance(piece, str):
            reason = reason or piece
            continue
        if reason:
            yield reason, 0
        yield piece, member.drop()
        reason = ""
    if reason or member.at:
        yield reason or "empty gzip member", member.drop()


def salvage(file) -> Iterator[dict]:
    """Records and quarantined gaps of an open archive, in order of their offsets.

    Every byte belongs to exactly one record or gap.  Records that share a gzip member divide
    its bytes as they were read for each, so some have none; bytes skipped between them count
    for the next one, and the gap is logged with length 0.  Memory is bounded by the largest
    record or the distance to the next sound one.
    """
    offset, gap = 0, None
    for piece, used in _pieces(_Window(file), False):
        if isinstance(piece, str):
            gap = gap or {"offset": offset, "length": 0, "kind": "gap", "reason": piece}
            gap["length"] += used
        else:
            if gap:
                yield gap
            yield {"offset": offset, "length": used, "kind": "record", **piece}
            gap = None
        offset += used
    if gap:
        yield gap


def read_archives(archives: DataFrame) -> DataFrame:
    """Records and gaps of the files named in column ``archive``; see ``RECORDS`` for the columns.

    Rows of kind ``gap`` log the bytes that were skipped and why the first of them failed.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in filter(None, batch.column("archive").to_pylist()):
                store, path = _filesystem(archive)
                with store.open_input_stream(path, compression=None) as file:
                    rows, held = [], 0
                    for row in salvage(file):
                        rows.append({"archive": archive} | row)
                        held += 500 + row["length"] + len(row.get("payload") or b"")
                        if held > 8 << 20:
                            yield _to_batch(rows, names)
                            rows, held = [], 0
                    if rows:
                        yield _to_batch(rows, names)

    return archives.select("archive").mapInArrow(run, RECORDS)


def _to_batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names], names=names)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives and read them back; by default under the shared folder."""
    folder = folder or new_run_dir(spark, "warc")
    write_archives(pages, f"{folder}/archives").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    return read_archives(index.repartition(max(1, index.count()), "archive"))
