"""Web archives in ZIP packages: written from pages, and read in place.

A package follows the WACZ layout: stored members under ``archive/`` hold WARC
records, each compressed on its own, and members under ``indexes/`` list where each
record lies (CDXJ).  The reader parses the ZIP directory (ZIP64 too) and fetches
single records by byte range; nothing is unpacked to disk.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.words import SLICE_BYTES, slices
from grantlens.plans.common import write_table
from grantlens.session import new_table_path

INDEX = "indexes/index.cdx"
RECORDS = "archive/data.warc.gz"
#: Payloads under this many bytes are always stored in full.
LEAST_SHARED = 100
#: Page bytes in a package before the next one is begun.
PACKAGE_BYTES = 256 << 20
#: Compressed record bytes that one task reads.
TASK_BYTES = 8 << 20

_FOUND = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("record_id", pa.string()),
    ("refers_to_record", pa.string()), ("date", pa.string())])
_PAGE = re.compile("<urn:page:(-?[0-9]+)>")


class Member(NamedTuple):
    """A member of a package: where its bytes begin, how many there are, and whether they are packed."""

    offset: int
    size: int
    packed: bool = False

    def content(self, file: BinaryIO) -> bytes:
        data = _read(file, self.offset, self.size)
        return zlib.decompress(data, -zlib.MAX_WBITS) if self.packed else data


def _read(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace values that overflow 32 bits by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def read_directory(file: BinaryIO, length: int) -> dict[str, Member]:
    """Members of a ZIP file of ``length`` bytes, by name."""
    tail_at = max(0, length - 65557)
    tail = _read(file, tail_at, length - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of directory")
    entries, size, start = struct.unpack_from("<10xHII", tail, end)
    if 0xFFFF == entries or 0xFFFFFFFF in (size, start):
        locator = tail.rfind(b"PK\x06\x07", 0, end)
        wide_at, = struct.unpack_from("<8xQ", tail, locator)
        entries, size, start = struct.unpack_from("<32xQQQ", _read(file, wide_at, 56))
    directory, at, members = _read(file, start, size), 0, {}
    for _ in range(entries):
        method, packed, full, name_n, extra_n, note_n, offset = struct.unpack_from(
            "<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + name_n].decode()
        full, packed, offset = _wide(directory[at + 46 + name_n:at + 46 + name_n + extra_n], [full, packed, offset])
        at += 46 + name_n + extra_n + note_n
        if method not in (0, 8):
            raise ValueError(f"member {name} is compressed by an unknown method, {method}")
        local = struct.unpack("<26xHH", _read(file, offset, 30))
        members[name] = Member(offset + 30 + sum(local), packed, method != 0)
    return members


def _open(path: str):
    system, name = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return system, name


def _index_line(url: str, date: str, digest: str, refers_to: int | None, offset: int, size: int) -> str:
    """CDXJ line of a record: reversed host and path, time, and the record's place."""
    try:
        parts = urlsplit(url)
        key = f"{','.join(reversed((parts.hostname or '').split('.')))}){parts.path or '/'}".lower()
    except ValueError:
        key = url.lower()
    fields = {"url": url, "mime": "text/html" if refers_to is None else "warc/revisit", "status": "200",
              "digest": f"sha256:{digest}", "length": str(size), "offset": str(offset),
              "filename": RECORDS.rpartition("/")[2]}
    return f"{'%20'.join(key.split())} {re.sub('[^0-9]', '', date)} {json.dumps(fields)}"


def _record(page: int, url: str, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def _written(folder: str, date: str):
    """Write a partition's pages into packages; a retried task replaces its own files."""
    def finish(name: str, records: list[bytes], index: list[str]) -> pa.RecordBatch:
        system, path = _open(f"{folder}/{name}")
        system.create_dir(path.rpartition("/")[0], recursive=True)
        part = f"{path}.{uuid.uuid4().hex}"
        with system.open_output_stream(part) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                for record in records:
                    member.write(record)
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(sorted(index)))
        system.move(part, path)
        return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        records, index, at, held = [], [], 0, 0
        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                payload, url = row["html"].encode(), " ".join(row["url"].split())
                record = _record(row["page_id"], url, date, payload, row["digest"], row["refers_to"])
                records.append(record)
                index.append(_index_line(url, date, row["digest"], row["refers_to"], at, len(record)))
                at, held = at + len(record), held + len(payload)
                if held >= PACKAGE_BYTES:
                    yield finish(f"part-{task:05d}-{number:04d}.zip", records, index)
                    records, index, at, held, number = [], [], 0, 0, number + 1
        if records:
            yield finish(f"part-{task:05d}-{number:04d}.zip", records, index)
    return write


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, fetched: datetime | None = None) -> DataFrame:
    """Write a WARC record for every page (page_id, url, html) into packages in ``folder``.

    Of pages with equal html of ``LEAST_SHARED`` bytes or more, the smallest id is
    stored in full; the others refer to it.  Returns the paths of the packages.
    ``fetched`` is the records' date (with a time zone; now, if not given).  Null html
    or url count as empty.  Rows with a null id are left out.  Repeated rows are
    written each.  An empty table writes no package.  Other columns are ignored.
    """
    date = (fetched or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).where("page_id is not null").withColumn(
        "digest", F.sha2(F.encode("html", "UTF-8"), 256))
    shared = rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    return rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first"))).drop("first").mapInArrow(
        _written(folder, date), "path string")


def index_entries(file: BinaryIO, members: dict[str, Member]) -> list[tuple[int, int]]:
    """Offset and size in the package of every record that its CDXJ indexes list."""
    archives = {name.rpartition("/")[2]: member for name, member in members.items() if name.startswith("archive/")}
    places = set()
    for name, member in members.items():
        if not name.startswith("indexes/") or not name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
            continue
        data = member.content(file)
        for line in (gzip.decompress(data) if name.endswith(".gz") else data).decode().splitlines():
            start = line.find("{")
            if start < 0 or line.startswith("!"):
                continue
            fields = json.loads(line[start:])
            held = archives[fields["filename"].rpartition("/")[2]]
            if held.packed:
                raise ValueError(f"archive {fields['filename']} is compressed as a whole; records can't be read in place")
            places.add((held.offset + int(fields["offset"]), int(fields["length"])))
    return sorted(places)


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = _open(path)
            with system.open_input_file(name) as file:
                places = index_entries(file, read_directory(file, file.size()))
            yield pa.RecordBatch.from_arrays([
                pa.array([path] * len(places), pa.string()), pa.array([a for a, _ in places], pa.int64()),
                pa.array([n for _, n in places], pa.int64())], names=["path", "offset", "size"])


def _fields(head: bytes) -> dict[str, str]:
    """Header fields below the first line, by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes) -> dict:
    """One WARC record, compressed or not, as a row of ``read_archives``."""
    head, _, body = (gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data).partition(b"\r\n\r\n")
    fields = _fields(head)
    payload, stated = body[:int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = _fields(http).get("content-length")
    full = fields["warc-type"] != "revisit"
    record, refers = fields["warc-record-id"], fields.get("warc-refers-to")
    pages = [int(m[1]) if (m := _PAGE.fullmatch(name or "")) else None for name in (record, refers)]
    return {"page_id": pages[0], "url": fields.get("warc-target-uri"),
            "payload_bytes": len(payload) if full else stated and int(stated),
            "payload_digest": hashlib.sha256(payload).hexdigest() if full
            else fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "record_type": fields["warc-type"], "refers_to": pages[1], "payload": payload if full else None,
            "record_id": record, "refers_to_record": refers, "date": fields.get("warc-date")}


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    for batch in batches:
        found, held = [], 0
        for row in batch.to_pylist():
            if row["path"] != path:
                if file:
                    file.close()
                path = row["path"]
                system, name = _open(path)
                file = system.open_input_file(name)
            found.append(parse_record(_read(file, row["offset"], row["size"])))
            held += len(found[-1]["payload"] or b"")
            if held >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(found, _FOUND)
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, _FOUND)
    if file:
        file.close()


def read_archives(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """Read all indexed records of the packages named in column ``path``.

    Returns one row per record: ``record_id``, ``date``, url, ``payload_bytes``,
    ``payload_digest`` (SHA-256, recomputed for full records; as stated for revisits),
    ``record_type``, ``refers_to_record`` and ``payload`` as it was transferred (null
    for a revisit).  ``page_id`` and ``refers_to`` are the page numbers of records that
    ``write_archives`` wrote, else null.  What a record doesn't state is null.  A path
    named twice is read twice; no paths give no rows.
    """
    records = write_table(spark, paths.select("path").repartition("path").mapInArrow(
        _located, "path string, offset long, size long"), "archive_records")
    tasks = 1 + (records.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES
    return records.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset").mapInArrow(
        _fetched, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                  "refers_to long, payload binary, record_id string, refers_to_record string, date string")


def archive_folder(spark: SparkSession) -> str:
    """A new folder for packages on the storage that all executors share."""
    return new_table_path(spark, "archives")
