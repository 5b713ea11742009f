"""Write web pages to ZIP-packaged WARC archives, deduplicating payloads.

A package contains ``archive/data.warc.gz`` with one gzip member per record, the sorted index
``indexes/index.cdxj`` and a ``datapackage.json``. Each task streams its own packages to storage.
"""

import json
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, sha2, unhex

from shoalbook.llm import files
from shoalbook.llm.batches import iter_slices
from shoalbook.llm.frames import null_to_empty
from shoalbook.llm.warc_records import build_record, to_surt_key
from shoalbook.operators.joins import broadcast_if_small_result

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    package_records: int = 100_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row and return each ``package`` path.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    ID is written as a response and the others as revisits. If few payloads are duplicated, pages
    are not shuffled; otherwise adaptive query execution handles join skew from hot keys.

    A null ``html`` is an empty payload, and a null or empty ``url`` is written as ``about:blank``.
    Null IDs sort lowest. Duplicate rows produce duplicate records, other columns are ignored, and
    empty input produces no packages. ``output_dir`` must not already contain a manifest.
    """
    if package_records < 1:
        raise ValueError("A package holds at least one record.")
    captured_at = (captured_at or datetime.now()).astimezone(UTC)
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("binary").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("content_key", unhex(sha2("payload", 256)))
    duplicates = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("count"))
        .filter(col("count") > 1)
        .drop("count")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in iter_slices(batch["payload"])
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in rows:
            file_name = files.make_attempt_file_name(".wacz")
            with files.create(f"{output_dir}/{file_name}") as sink:
                count = _write_package(
                    sink, chain([first_row], rows), package_records, captured_at
                )
            yield pa.record_batch({"file": [file_name], "n_records": [count]})

    joined = pages.join(broadcast_if_small_result(duplicates), "content_key", "left")
    written_files = joined.mapInArrow(write_partition, "file string, n_records long")
    manifest = files.commit_manifest(written_files, output_dir)
    return manifest.select(
        concat(lit(f"{output_dir}/"), "file").alias("package"), "n_records"
    )


def _write_package(
    sink: pa.NativeFile, pages: Iterator[dict], limit: int, time: datetime
) -> int:
    date = f"{time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{time:%Y%m%d%H%M%S}"
    index_lines, offset = [], 0
    with zipfile.ZipFile(sink, "w") as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for _, page in zip(range(limit), pages):
                record, entry = _build_page_record(page, date)
                entry |= {
                    "filename": "data.warc.gz",
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{to_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                )
                offset += archive.write(record)
        package.writestr(_INDEX, "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED)
        resources = [
            {"path": info.filename, "bytes": info.file_size}
            for info in package.filelist
        ]
        metadata = {"profile": "data-package", "created": date, "resources": resources}
        package.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _build_page_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Build the WARC record and index entry for a page."""

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {page['content_key'].hex()}').urn}>"

    payload = page["payload"]
    is_revisit = page["response_id"] not in (None, page["page_id"])
    url = quote(page["url"] or "about:blank", safe=punctuation)
    digest = f"sha1:{b32encode(sha1(payload).digest()).decode()}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-Number": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["response_id"])
    record = build_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )
    mime = "warc/revisit" if is_revisit else "text/html"
    return record, {"url": url, "mime": mime, "status": 200, "digest": digest}
