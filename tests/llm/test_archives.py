"""Tests for ZIP directory parsing against ``zipfile`` output and for page archive round trips."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from shoalbook.llm import zip_directory
from shoalbook.llm.archive_reader import read_index, read_records, resolve_revisits
from shoalbook.llm.archive_writer import write_packages
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_prose, add_conflicting_columns
from tests.tables import make_df

PAGES = [
    (1, "http://a.invalid/", "<p>twice</p>"),
    (7, "https://www.b.invalid/ü x\r\nWARC-Type: forged", "<p>twice</p>"),
    (None, "http://c.invalid/", "<p>twice</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "!meta", "é😀\r\n\r\nWARC/1.1\r\nPK\x05\x06\x00"),
    (4, "!meta", "é😀\r\n\r\nWARC/1.1\r\nPK\x05\x06\x00"),
    (-5, "http://a.invalid/long", generate_prose(1, 50_000)),
]


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id bigint, url, html", *rows).repartition(2)
    )


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 100], ids=["plain", "zip64"])
def test_reads_zip_members_with_range_reads(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {
        "a": b"",
        "ü/b": generate_prose(1, 30_000).encode(),
        "c": b"x" * 999,
        "d": b"d",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 is not where the directory ends"
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "c" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (limit == 100)

    source = pa.BufferReader(buffer.getvalue())
    members = zip_directory.iter_members(source)
    assert {
        m.name: b"".join(zip_directory.iter_chunks(source, m)) for m in members
    } == contents
    for corrupt_zip in (b"", b"PK\x05\x06", buffer.getvalue()[:-70]):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_directory.iter_members(pa.BufferReader(corrupt_zip)))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    packages_df = write_packages(
        make_pages_df(spark, PAGES), str(tmp_path), package_records=3
    )
    records_df = read_records(read_index(packages_df), split_bytes=400)
    revisit_targets = {1: 7, None: 7, 2: 3}
    columns = ("page_id", "payload_bytes", "payload_digest", "refers_to")
    assert_same_rows(
        resolve_revisits(records_df).select(*columns),
        [
            (n, len((html or "").encode()), digest(html), revisit_targets.get(n))
            for n, _, html in PAGES
        ],
    )
    assert_same_rows(
        records_df.select("page_id", "record_type", "payload"),
        [
            (
                (n, "revisit", b"")
                if n in revisit_targets
                else (n, "response", html.encode())
            )
            for n, _, html in PAGES
        ],
    )
    for path, record_count in packages_df.collect():
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None and 0 < record_count <= 3
            warc_bytes = gzip.decompress(package.read("archive/data.warc.gz"))
            assert warc_bytes.count(b"\r\nWARC-Type: ") == record_count


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    packages_df = write_packages(
        make_pages_df(spark, PAGES), str(tmp_path), min_revisit_bytes=1
    )
    revisits_df = read_records(read_index(packages_df).filter("mime = 'warc/revisit'"))
    assert collect_sorted_rows(revisits_df, "page_id") == [(1,), (None,)]


def test_reads_third_party_package(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
    header = (
        b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n"
    )
    response = (
        header % (b"response", b"application/http", len(http)) + http + b"\r\n\r\n"
    )
    resource = header % (b"resource", b"text/plain", 2) + b"hi\r\n\r\n"
    ranges = [("0", str(len(response))), (len(response), len(resource))]
    entries = [
        json.dumps({"filename": "x.warc", "offset": offset, "length": n})
        for offset, n in ranges
    ]
    index = b"".join(gzip.compress(f"key 2024 {entry}\n".encode()) for entry in entries)

    def make_packages_df(compression):
        with zipfile.ZipFile(tmp_path / f"{compression}.zip", "w") as package:
            package.writestr("indexes/index.cdx.gz", index)
            package.writestr("archive/x.warc", response + resource, compression)
        return make_df(
            spark, "package", (package.filename,), (package.filename,), (None,)
        )

    records_df = read_records(read_index(make_packages_df(zipfile.ZIP_STORED)))
    payloads = collect_sorted_rows(records_df, "record_type", "payload")
    assert payloads == [("resource", b"hi"), ("response", b"hello")]
    with pytest.raises(PythonException, match="8.zip.*stored as they are"):
        read_index(make_packages_df(zipfile.ZIP_DEFLATED)).collect()
