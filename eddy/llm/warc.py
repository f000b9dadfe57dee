"""Write web pages as WARC archives and read archives back, damaged ones included.

Writing: each task writes one archive of gzip members, a member for each record.  Of pages with equal
payloads one is stored whole; the others are revisit records that refer to it.

Reading: every record is checked (compression, header, length, payload digest).  After a failed check
the reader searches for the next member or version line that starts a valid record, goes on from
there, and reports the bytes it skipped.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.native_text import broadcast_if_small
from eddy.session import run_dir

#: Payloads of fewer bytes are always stored whole.
LEAST_SHARED = 100
CHUNK = 1 << 20
#: Archives are dealt to as many tasks as there are archives, up to this number.
MOST_TASKS = 20_000

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_NUMBER = re.compile(rb"[0-9]{1,18}")


class Damaged(Exception):
    """A record that fails a check."""


@dataclass
class Record:
    """A record, or with ``reason`` set the gap of quarantined bytes ``begin`` to ``end``."""

    begin: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    reason: str = ""


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC/1.1 record; null header values are left out."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {k.decode("utf-8", "replace").strip().lower(): v.decode("utf-8", "replace").strip() for k, _, v in pairs}


def parse_record(data: bytes, begin: int, end: int) -> tuple[Record, int]:
    """The record at the start of ``data`` and its length there."""
    split = data.find(b"\r\n\r\n")
    if not data.startswith(_VERSION) or split < 0:
        raise Damaged("no record header")
    headers = _fields(data[:split])
    if not _NUMBER.fullmatch(headers.get("content-length", "").encode()):
        raise Damaged("no content length")
    last = split + 4 + int(headers["content-length"])
    if data[last:last + 4] != b"\r\n\r\n":
        raise Damaged("content length does not fit")
    block = data[split + 4:last]
    http, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(head)
    digest = headers.get("warc-payload-digest", "")
    if (headers.get("warc-type") != "revisit" and digest.startswith("sha256:")
            and digest[7:] != sha256(payload).hexdigest()):
        raise Damaged("payload digest does not fit")
    return Record(begin, end, headers, http, payload), last + 4


class _Source:
    """Random reads from a file through one buffer."""

    def __init__(self, file):
        self._file, self.size, self._at, self._data = file, file.size(), 0, b""
        self._searched, self._blank = 0, -1

    def read(self, at: int, n: int) -> bytes:
        if not self._at <= at or at + n > self._at + len(self._data):
            self._file.seek(at)
            self._at, self._data = at, self._file.read(max(n, CHUNK))
        return self._data[at - self._at:at - self._at + n]

    def blank_line(self, at: int) -> int:
        """Position of the next empty line, or the end of the file.

        The last answer is kept, so many damaged starts before one empty line cost a single search.
        """
        if not self._searched <= at <= self._blank:
            self._searched, self._blank = at, self.size
            while at < self.size:
                data = self.read(at, min(CHUNK // 16, self.size - at))
                if (found := data.find(b"\r\n\r\n")) >= 0:
                    self._blank = at + found
                    break
                at += max(len(data) - 3, 1)
        return self._blank

    def next_start(self, at: int) -> int:
        """Position of the next member or version line, or the end of the file."""
        while at < self.size:
            data = self.read(at, min(CHUNK, self.size - at))
            if found := _START.search(data):
                return at + found.start()
            at += max(len(data) - len(_VERSION) + 1, 1)
        return self.size


def _member(source: _Source, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at a position, and where it ends."""
    inflate, parts, position = zlib.decompressobj(31), [], at
    while not inflate.eof:
        data = source.read(position, min(CHUNK // 16, source.size - position))
        if not data:
            raise Damaged("cut short")
        try:
            parts.append(inflate.decompress(data))
        except zlib.error as error:
            raise Damaged("broken compression") from error
        if position == at and parts[0] and not parts[0].startswith(_VERSION[:len(parts[0])]):
            raise Damaged("no record header")
        position += len(data)
    return b"".join(parts), position - len(inflate.unused_data)


def _plain(source: _Source, at: int) -> tuple[Record, int]:
    """The uncompressed record at a position, and where it ends."""
    split = source.blank_line(at)
    if split == source.size:
        raise Damaged("no record header")
    length = _fields(source.read(at, split - at)).get("content-length", "")
    n = split - at + 8 + (int(length) if _NUMBER.fullmatch(length.encode()) else 0)
    if at + n > source.size:
        raise Damaged("cut short")
    record, length = parse_record(source.read(at, n), at, at + n)
    return record, at + length


def read_archive(file) -> Iterator[Record]:
    """The records and gaps of an archive, plain or compressed by record, in file order.

    ``file`` has ``seek``, ``read`` and ``size``.  One record is held in memory at a time.
    """
    source = _Source(file)
    at, lost, reason = 0, None, ""
    while at < source.size:
        start = source.read(at, min(len(_VERSION), source.size - at))
        try:
            if start.startswith(_MEMBER):
                data, end = _member(source, at)
                record, length = parse_record(data, at, end)
                if length != len(data):
                    raise Damaged("content length does not fit")
            elif start == _VERSION:
                record, end = _plain(source, at)
            else:
                raise Damaged("no record start")
        except Damaged as error:
            lost, reason = (at, str(error)) if lost is None else (lost, reason)
            at = source.next_start(at + 1)
            continue
        if lost is not None:
            yield Record(lost, at, reason=reason)
            lost = None
        yield record
        at = end
    if lost is not None:
        yield Record(lost, source.size, reason=reason)


def _uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"{root}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        n = 0
        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for page_id, url, html, digest, least in zip(*(batch[c] for c in ("id", "url", "html", "digest", "least")), strict=True):
                    payload, page_id, least, url = html.as_py().encode(), page_id.as_py(), least.as_py(), url.as_py()
                    whole = least is None or page_id == least
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                    record = record_bytes({
                        "WARC-Type": "response" if whole else "revisit", "WARC-Record-ID": _uri(page_id), "WARC-Date": date,
                        "WARC-Target-URI": None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
                        "WARC-Payload-Digest": f"sha256:{digest.as_py()}", "Content-Type": "application/http;msgtype=response",
                        "WARC-Refers-To": None if whole else _uri(least),
                        "WARC-Profile": None if whole else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    }, http.encode() + (payload if whole else b""))
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(pack.compress(record) + pack.flush())
                    n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name.rpartition('/')[2]}"]), pa.array([n])], names=["archive", "n_records"])
    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` into new archives in ``folder``; return their paths.

    ``folder`` is a URI or path that all executors share.  Of records with equal payloads of at
    least ``LEAST_SHARED`` bytes, those with the smallest id are responses, the others revisits.
    Null pages have an empty payload.  Pages stay where they are read: only digests are shuffled, unless
    more than a million payloads repeat.  A task that is repeated writes a new file, and only the
    files of successful tasks are returned (``archive``, ``n_records``).
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    manifest, equal = run_dir(pages.sparkSession, "archives-written"), run_dir(pages.sparkSession, "equal-payloads")
    (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.min("id").alias("least"), F.count("*").alias("n"))
     .where("n > 1").drop("n").write.parquet(equal))
    (rows.join(broadcast_if_small(pages.sparkSession.read.parquet(equal)), "digest", "left").select("id", "url", "html", "digest", "least")
     .mapInArrow(_write(folder, date), "archive string, n_records long").write.parquet(manifest))
    return pages.sparkSession.read.parquet(manifest)


_RECORD = ("archive string, begin long, end long, reason string, record_type string, page_id long, url string, "
           "refers_to long, payload_bytes long, payload_digest string, payload binary")


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[dict]:
    for archive in (path.as_py() for batch in batches for path in batch["archive"]):
        system, path = fs.FileSystem.from_uri(archive)
        with system.open_input_file(path) as file:
            for r in read_archive(file):
                digest = r.headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
                size = r.http.get("content-length") if r.headers.get("warc-type") == "revisit" else len(r.payload)
                yield {"archive": archive, "begin": r.begin, "end": r.end, "reason": r.reason or None,
                       "record_type": r.headers.get("warc-type"), "page_id": _page_id(r.headers.get("warc-record-id")),
                       "url": r.headers.get("warc-target-uri"), "refers_to": _page_id(r.headers.get("warc-refers-to")),
                       "payload_bytes": None if r.reason or size is None else int(size), "payload_digest": digest,
                       "payload": r.payload if payloads and not r.reason else None}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column ``archive``, one row each, in parallel by archive.

    Rows with a ``reason`` are quarantined gaps: the bytes ``begin`` to ``end`` hold no valid record.
    Without ``payloads`` these are checked all the same, but not returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rows, size = _arrow_schema(), [], 0
        for row in _read(batches, payloads):
            rows.append(row)
            size += len(row["payload"] or b"")
            if size > 4 * CHUNK or len(rows) >= 2000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
    return archives.select("archive").repartition(max(1, min(archives.count(), MOST_TASKS))).mapInArrow(run, _RECORD)


def store_records(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read archives once into a table in the new ``folder``; return its valid records.

    The table's partition ``quarantined=true`` logs the gaps: archive, bytes ``begin`` to ``end`` and ``reason``.
    """
    found = read_archives(archives, payloads)
    found.withColumn("quarantined", F.col("reason").isNotNull()).write.partitionBy("quarantined").parquet(folder)
    stored = archives.sparkSession.read.schema(f"{_RECORD}, quarantined boolean").parquet(folder)
    return stored.where("NOT quarantined").drop("quarantined", "reason")


def _arrow_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in _RECORD.split(", "))])
