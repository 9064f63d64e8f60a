"""Web archives (WARC 1.1): a deduplicating writer and a reader that salvages damaged files.

Every record is a gzip member of its own. Of records with equal payloads only
the one with the smallest key stores it; the others are revisit records that
name it. Tasks write files under fresh names, and only files of finished tasks
are in the manifest.

The reader checks each record (gzip checksum, lengths, closing lines, SHA-256 or
SHA-1 digests). Where a check fails it searches on for the next member or
version line that begins a valid record, recovers what follows, and logs and
reports the bytes between as a gap with the reason, so each byte of a file is
accounted for. A damaged member may still hold good records: those whose digest
proves them are kept, and the whole member is reported as a gap as well.

Defined results: a null payload is an empty one; a null key stays null, and
such a record is always stored whole; keys that repeat make one record a row.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from povista.llm.tables import one_task_each, shared_folder, written

ARCHIVE_BYTES = 256 << 20
_BLOCK = 1 << 20
_START = re.compile(rb"\x1f\x8b\x08|(?<![^\n])WARC/1\.")
_LOG = logging.getLogger(__name__)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Damaged(ValueError):
    """A record failed a check."""


def build_record(key: str, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record: a response with ``payload``, or a revisit of ``refers_to`` without it."""
    block = b""
    if payload is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    head = [("WARC-Type", "revisit" if payload is None else "response"), ("WARC-Record-ID", f"<urn:record:{key}>"), ("WARC-Date", date),
            ("WARC-Target-URI", url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Profile", _REVISIT if payload is None else None),
            ("WARC-Refers-To", refers_to and f"<urn:record:{refers_to}>"), ("X-Payload-Length", str(size)),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class Archive:
    """A file read block by block, with one block kept."""

    def __init__(self, file):
        self.file, self.size, self.at, self.block = file, file.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        if not self.at <= at <= at + n <= self.at + len(self.block):
            self.file.seek(at)
            self.at, self.block = at, self.file.read(max(n, _BLOCK))
        return self.block[at - self.at:at - self.at + n]


def _digest_fits(stated: str, data: bytes) -> bool | None:
    """Whether ``data`` has the stated ``sha256:`` or ``sha1:`` digest, in hexadecimal or base 32; None if it cannot be told."""
    kind, _, value = stated.partition(":")
    if kind.lower() not in ("sha256", "sha1") or not value:
        return None
    found = hashlib.new(kind.lower(), data).digest()
    return value.lower() in (found.hex(), base64.b32encode(found).decode().lower(), base64.b32encode(found).decode().lower().rstrip("="))


def _proven(headers: dict[str, str], block: bytes, payload: bytes) -> bool:
    """Whether a digest confirms the record; raises :class:`Damaged` if one differs."""
    whole = _digest_fits(headers.get("warc-block-digest", ""), block)
    if whole is False:
        raise Damaged("the block digest differs")
    # A revisit names another record's payload, and chunked payloads are digested in their decoded form.
    if whole or headers.get("warc-type") == "revisit" or re.search(rb"(?i)^transfer-encoding:", block[:len(block) - len(payload)], re.M):
        return bool(whole)
    own = _digest_fits(headers.get("warc-payload-digest", ""), payload)
    if own is False:
        raise Damaged("the payload digest differs")
    return bool(own)


def parse_record(read, at: int, proven: bool = False) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the record at ``at``; ``read(at, n)`` gives bytes. Raises :class:`Damaged`.

    With ``proven``, only a record that a digest confirms is valid.
    """
    size = 1 << 12
    while (end := (head := read(at, size)).find(b"\r\n\r\n")) < 0:
        if len(head) < size or size >= 1 << 20:
            raise Damaged("headers do not end")
        size *= 4
    version, *lines = head[:end].split(b"\r\n")
    if not re.fullmatch(rb"WARC/1\.\d", version):
        raise Damaged("no version line")
    headers = {}
    for line in lines:
        name, found, value = line.decode("utf-8", "replace").partition(":")
        if not found:
            raise Damaged("a header has no name")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise Damaged("no content length")
    start, length = at + end + 4, int(length)
    # The closing lines come first, so a wrong length never loads what it spans.
    if read(start + length, 4) != b"\r\n\r\n":
        raise Damaged("the content length is wrong")
    payload = block = read(start, length)
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    if not _proven(headers, block, payload) and proven:
        raise Damaged("no digest confirms the record")
    return headers, payload, start + length + 4


def _unpack(archive: Archive, at: int, most: int = _BLOCK) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member at ``at``, and what is wrong with it; a broken one ends where it breaks."""
    inflate, out, start, step = zlib.decompressobj(31), [], at, min(most, 1 << 13)
    while not inflate.eof:
        chunk = archive.read(at, min(step, archive.size - at))
        if not chunk:
            return b"".join(out), at, "the member is cut off"
        try:
            out.append(inflate.decompress(chunk))
        except zlib.error:
            # A failed step gives nothing at all: small ones save what comes before the fault.
            return _unpack(archive, start, 256) if most > 256 else (b"".join(out), at, "the member is corrupt")
        at, step = at + len(chunk), min(2 * step, most)
    return b"".join(out), at - len(inflate.unused_data), None


def _records_at(archive: Archive, at: int) -> tuple[list[tuple[dict, bytes]], int, str | None]:
    """The valid records of the record or member at ``at``, where it ends, and what is wrong with it."""
    if archive.read(at, min(3, archive.size - at)) != b"\x1f\x8b\x08":
        headers, payload, end = parse_record(lambda i, n: archive.read(i, max(0, min(n, archive.size - i))), at)
        return [(headers, payload)], end, None
    content, end, fault = _unpack(archive, at)
    found, inner, broken = [], 0, fault is not None
    while inner < len(content):
        try:
            headers, payload, inner = parse_record(lambda i, n: content[i:i + n], inner, proven=broken)
            found.append((headers, payload))
        except Damaged as error:
            fault = fault or str(error)
            after = _START.search(content, inner + 1)
            inner = after.start() if after else len(content)
    # A broken member's end is unknown, so the search for the next one goes on right behind its start.
    return found, _next_start(archive, at + 1) if broken else end, fault


def salvage(file) -> Iterator[tuple[int, int, dict | None, bytes | str]]:
    """Yield (start, end, headers, payload) of each valid record of a seekable file, and (start, end, None, reason) of each gap.

    Good records of a damaged member come right before the gap that covers it.
    """
    archive = Archive(file)
    at, lost, reason = 0, None, ""
    while at < archive.size:
        try:
            found, end, fault = _records_at(archive, at)
        except Damaged as error:
            found, end, fault = [], _next_start(archive, at + 1), str(error)
        if lost is not None and (found or not fault):
            yield lost, at, None, reason
            lost = None
        for headers, payload in found:
            yield at, end, headers, payload
        if fault and lost is None:
            lost, reason = at, fault
        at = end
    if lost is not None:
        yield lost, archive.size, None, reason


def _next_start(archive: Archive, at: int) -> int:
    """The next place from ``at`` on where a member or a version line may begin, or the file's end."""
    while at < archive.size:
        before = archive.read(at - 1, min(_BLOCK, archive.size - at + 1))
        if found := _START.search(before, 1):
            return at - 1 + found.start()
        at += max(1, len(before) - 8)
    return archive.size


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 100,
                   archive_bytes: int = ARCHIVE_BYTES, level: int = 4) -> DataFrame:
    """Write a record per row and return the manifest (path, records).

    Payloads of at least ``least_bytes`` bytes are stored once. They are
    compressed before the shuffle that brings equal ones together.
    """
    folder = shared_folder(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("payload"),
                        F.sha2(body.cast("binary"), 256).alias("digest"), F.octet_length(body).cast("long").alias("size"))
    first = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(0, len(b), 512):
                part = b.slice(k, 512)
                members = []
                for r in part.to_pylist():
                    name = "" if r["key"] is None else str(r["key"])
                    whole = build_record(name, r["url"], r["digest"], r["size"], r["payload"].encode(), None, date)
                    members.append(_member(whole, level))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("key", "url", "digest", "size")), pa.array(members, pa.binary())],
                                                 ["key", "url", "digest", "size", "member"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, where = fs.FileSystem.from_uri(folder)
        out, name, count, held = None, "", 0, 0
        for b in batches:
            for r in b.to_pylist():
                if out is None:
                    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
                    out, count, held = files.open_output_stream(f"{where}/{name}", compression=None), 0, 0
                member = r["member"]
                if r["first"] is not None and r["key"] is not None and r["key"] > r["first"]:
                    member = _member(build_record(str(r["key"]), r["url"], r["digest"], r["size"], None, str(r["first"]), date), level)
                out.write(member)
                count, held = count + 1, held + len(member)
                if held >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    packed = rows.mapInArrow(pack, "key long, url string, digest string, size long, member binary")
    return written(packed.join(first, "digest", "left").mapInArrow(write, "path string, records long"), "archive-manifest")


def _member(record: bytes, level: int) -> bytes:
    squeeze = zlib.compressobj(level, zlib.DEFLATED, 31)
    return squeeze.compress(record) + squeeze.flush()


def read_archives(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """Records and gaps of the archives named in column ``path``, one task's worth of files each.

    A gap has no ``record_type`` and says why in ``gap``; its bytes are
    [``offset``, ``end``) of the file.
    """
    schema = ("path string, offset long, end long, gap string, record_type string, key string, url string, payload_bytes long, "
              "payload_digest string, refers_to string") + ", payload binary" * with_payload
    names = [c.split()[0] for c in schema.split(", ")]

    def urn(value: str | None) -> str | None:
        return value and value.removeprefix("<urn:record:").removesuffix(">")

    def row(path, start, end, headers, payload):
        if headers is None:
            _LOG.warning("%s: bytes %d to %d are no valid record: %s", path, start, end, payload)
            return (path, start, end, payload, *[None] * (len(names) - 4))
        revisit = headers.get("warc-type") == "revisit"
        size = int(headers.get("x-payload-length", 0)) if revisit else len(payload)
        digest = headers.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
        found = (path, start, end, None, headers.get("warc-type"), urn(headers.get("warc-record-id")), headers.get("warc-target-uri"),
                 size, digest, urn(headers.get("warc-refers-to")))
        return (*found, payload) if with_payload else found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.string(), pa.binary()]
        send = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for b in batches:
            for path in b.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with system.open_input_file(name) as file:
                    for found in salvage(file):
                        rows.append(row(path, *found))
                        held += len(found[3]) if with_payload else 100
                        if held > 1 << 23:
                            yield send(rows)
                            rows, held = [], 0
                if rows:
                    yield send(rows)

    return one_task_each(files.select("path")).mapInArrow(run, schema)
