"""Web archives with a two-level capture index.

Pages are written as WARC records, each in a gzip member of its own, in the order of their
reversed-host URL keys. Each task writes one archive and one index file. The index file holds
compressed blocks of sorted capture lines, then a sparse directory with the first key of every
block. A catalogue names the index files and their first keys.

A look-up searches the catalogue, one directory and one block by bisection, then reads just the
bytes of the record. Payloads that are equal are stored once; other captures refer to them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.workspace import new_run_dir

BLOCK_LINES = 256
# Smallest payload, in bytes, for which equal captures are stored once.
LEAST_REVISIT = 0
CATALOGUE = "first string, index string, archive string, start long, length long"
CAPTURES = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def capture_key() -> F.Column:
    """Sort key of a page: reversed host, rest of the URL, page id. Null parts are empty."""
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]*)", 1))
    rest = F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/:?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest, F.lit(" "),
                    F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0"))


def _member(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
              "Payload-Length": str(len(payload))}
    if url is not None:
        fields["WARC-Target-URI"] = _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url)
    if page_id is not None:
        fields["Page-Id"] = str(page_id)
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["Refers-To-Page-Id"] = str(refers_to)
    return _member(fields, _HTTP + (payload if refers_to is None else b""))


def _parse(member: bytes) -> tuple:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest, kind, refers = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"], fields.get("Refers-To-Page-Id")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record of {fields.get('WARC-Target-URI')}")
    page_id = fields.get("Page-Id")
    return (None if page_id is None else int(page_id), fields.get("WARC-Target-URI"), payload if kind == "response" else None,
            int(fields["Payload-Length"]), digest, kind, None if refers is None else int(refers))


def write_archives(pages: DataFrame, name: str = "archives") -> DataFrame:
    """Write every row of `pages` (page_id, url, html) to WARC files; returns their catalogue.

    Of equal payloads, the capture with the largest page_id is stored and the others refer to it.
    A null page has an empty payload. Files of task attempts that failed are not in the catalogue.
    """
    folder = new_run_dir(pages.sparkSession, name)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("same"))
    shared = keyed.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("same").agg(
        F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").select("same", "stored")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    rows = keyed.join(staged(shared, "shared_payloads"), "same", "left").select(
        capture_key().alias("key"), "page_id", "url", "html", refers.alias("refers_to"))

    def write(batches):
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        part = uuid.uuid4().hex
        archive, index = f"{part}.warc.gz", f"{part}.captures"
        lines: list[tuple[str, int, int]] = []
        directory: list[tuple[str, int, int]] = []
        at = index_at = 0
        sink = index_sink = None
        try:
            for batch in batches:
                for key, page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if sink is None:
                        sink, index_sink = (system.open_output_stream(f"{root}/{f}", compression=None) for f in (archive, index))
                    record = _record(page_id, url, text.encode(), refers_to, date)
                    sink.write(record)
                    lines.append((key, at, len(record)))
                    at += len(record)
                    if len(lines) == BLOCK_LINES:
                        index_at += _flush(lines, directory, index_sink, index_at)
            if sink is not None:
                index_at += _flush(lines, directory, index_sink, index_at)
                packed = zlib.compress(json.dumps(directory).encode())
                index_sink.write(packed)
                yield pa.RecordBatch.from_pylist([{"first": directory[0][0], "index": f"{folder}/{index}", "archive": f"{folder}/{archive}",
                                                   "start": index_at, "length": len(packed)}])
        finally:
            for s in (sink, index_sink):
                if s is not None:
                    s.close()

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    return staged(ordered.mapInArrow(write, CATALOGUE), "catalogue")


def _flush(lines: list, directory: list, sink, at: int) -> int:
    """Write the held lines as a block and note it in the directory; returns its size."""
    if not lines:
        return 0
    packed = zlib.compress(json.dumps(lines).encode())
    sink.write(packed)
    directory.append((lines[0][0], at, len(packed)))
    lines.clear()
    return len(packed)


class ArchiveReader:
    """Finds captures by key; keeps the last directory and block it read."""

    def __init__(self, catalogue: list[dict]):
        self.parts = sorted(catalogue, key=lambda p: p["first"].encode())
        self.firsts = [p["first"].encode() for p in self.parts]
        self.files: dict[str, object] = {}
        self.held: dict[str, tuple] = {}

    def _read(self, path: str, start: int, length: int) -> bytes:
        if path not in self.files:
            if len(self.files) > 8:
                for file in self.files.values():
                    file.close()
                self.files.clear()
            system, own = fs.FileSystem.from_uri(path)
            self.files[path] = system.open_input_file(own)
        self.files[path].seek(start)
        return self.files[path].read(length)

    def _lines(self, level: str, path: str, start: int, length: int) -> tuple[list, list]:
        """Entries of a directory or block, and their keys."""
        if self.held.get(level, ((),))[0] != (path, start):
            entries = json.loads(zlib.decompress(self._read(path, start, length)))
            self.held[level] = ((path, start), entries, [e[0].encode() for e in entries])
        return self.held[level][1:]

    def captures(self, key: str) -> Iterator[tuple]:
        """Every capture under a key; equal keys can run over the end of a block or file."""
        wanted = key.encode()
        for part in range(max(0, bisect_left(self.firsts, wanted) - 1), bisect_right(self.firsts, wanted)):
            p = self.parts[part]
            blocks, firsts = self._lines("directory", p["index"], p["start"], p["length"])
            for _, start, length in blocks[max(0, bisect_left(firsts, wanted) - 1) : bisect_right(firsts, wanted)]:
                lines, keys = self._lines("block", p["index"], start, length)
                for _, at, size in lines[bisect_left(keys, wanted) : bisect_right(keys, wanted)]:
                    yield _parse(self._read(p["archive"], at, size))


def look_up(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The captures of the wanted `pages` (page_id, url), read back from the archives.

    The catalogue has one row per archive file, so it is small enough to send to every task.
    """
    parts = [r.asDict() for r in catalogue.collect()]
    names = [c.split()[0] for c in CAPTURES.split(", ")]
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches):
        reader, last = ArchiveReader(parts), None
        for batch in batches:
            for chunk in range(0, batch.num_rows, 1000):
                found = []
                for key in batch.column("key")[chunk : chunk + 1000].to_pylist():
                    if key != last:
                        found.extend(dict(zip(names, c, strict=True)) for c in reader.captures(key))
                    last = key
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    # The keys are few bytes, but the reading follows the archives, so there is a task for each.
    keys = pages.select(F.col("page_id").cast("long"), "url").select(capture_key().alias("key"))
    return keys.repartitionByRange(max(len(parts), 1), "key").sortWithinPartitions("key").mapInArrow(read, CAPTURES)


def archived_captures(pages: DataFrame) -> DataFrame:
    """Archive all pages, look every one up again, and report how each was stored."""
    return look_up(pages, write_archives(pages)).drop("url", "payload")
