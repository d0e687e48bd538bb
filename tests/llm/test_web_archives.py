"""Web archives that other tools may have written, and ours as others read them; all made up."""

import gzip
import hashlib
import json
import zipfile
from datetime import UTC, datetime

from grantlens.llm.web_archives import archive_folder, read_archives, write_archives

PAGES = "page_id long, url string, html string"


def foreign_package(path: str, packed_index: bool) -> None:
    """A package with records of several types, foreign ids and a standard index."""
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n<p>caf\xc3\xa9</p>"
    records = [
        ("response", "<urn:uuid:1>", "WARC-Target-URI:http://a.example/\r\n", "application/http;msgtype=response", http),
        ("revisit", "<urn:uuid:2>", "WARC-Refers-To: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:ABC\r\n",
         "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\n"),
        ("resource", "<urn:uuid:3>", "", "text/plain", b"a\r\n\r\nb")]
    data, lines = b"", [b"!meta {}"]
    for i, (kind, name, more, content, body) in enumerate(records):
        record = (f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n{more}"
                  f"Content-Type: {content}\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
        record = gzip.compress(record) if i else record
        place = {"filename": "crawl.warc.gz", "offset": len(data), "length": str(len(record))}
        lines.append(f"example,a)/ 20200101000000 {json.dumps(place)}".encode())
        data += record
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("archive/crawl.warc.gz", data)
        if packed_index:
            package.writestr("indexes/index.cdx.gz", b"".join(gzip.compress(line + b"\n") for line in lines))
        else:
            package.writestr("indexes/index.cdx", b"\n".join(lines), zipfile.ZIP_DEFLATED)


def test_packages_of_other_tools_are_read(spark, scratch):
    for packed in (True, False):
        foreign_package(f"{scratch}/{packed}.wacz", packed)
        rows = read_archives(spark, spark.createDataFrame([(f"{scratch}/{packed}.wacz", 1)], "path string, size int"))
        got = {r.record_id: r for r in rows.collect()}
        first, second, third = (got[f"<urn:uuid:{i}>"] for i in (1, 2, 3))
        assert bytes(first.payload) == "<p>café</p>".encode() and first.url == "http://a.example/"
        assert first.payload_digest == hashlib.sha256(first.payload).hexdigest() and first.page_id is None
        assert (second.record_type, second.refers_to_record, second.payload_digest, second.payload_bytes) == (
            "revisit", "<urn:uuid:1>", "sha1:ABC", None)
        assert bytes(third.payload) == b"a\r\n\r\nb" and third.date == "2020-01-01T00:00:00Z"


def test_our_packages_follow_the_layout(spark, scratch):
    rows = [(1, "http://B.example/x y", "<p>one</p>"), (1, "http://B.example/x y", "<p>one</p>"), (2, "http://[bad", None),
            (None, "http://c.example", "left out"), (3, None, "é" * 80), (4, None, "é" * 80)]
    written = write_archives(spark, spark.createDataFrame(rows, PAGES).coalesce(1), archive_folder(spark),
                             datetime(2024, 5, 1, 12, tzinfo=UTC)).collect()
    with zipfile.ZipFile(written[0].path.removeprefix("file:")) as package:
        data = package.read("archive/data.warc.gz")
        index = package.read("indexes/index.cdx").decode().splitlines()
    assert len(written) == 1 and len(index) == 5 and index == sorted(index)
    for line in index:
        place = json.loads(line[line.index("{"):])
        start = int(place["offset"])
        record = gzip.decompress(data[start:start + int(place["length"])])
        assert record.startswith(b"WARC/1.1\r\n") and b"\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n" in record
    got = read_archives(spark, spark.createDataFrame([(written[0].path,)], "path string")).collect()
    assert sorted((r.page_id, r.refers_to) for r in got if r.refers_to) == [(4, 3)] and len(got) == 5


def test_no_pages_give_no_records(spark):
    paths = write_archives(spark, spark.createDataFrame([], PAGES), archive_folder(spark))
    assert read_archives(spark, paths).count() == 0
