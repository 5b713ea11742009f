"""Read ZIP-packaged web archives without extracting them.

A package contains WARC files as stored (uncompressed) members and CDXJ indexes of their records,
as in the WACZ format. :func:`read_index` loads the indexes into a DataFrame of byte ranges, which
can be filtered like any other. :func:`read_records` then fetches only those ranges, splitting large
packages across tasks.
"""

import json
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import chain, groupby
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shoalbook.llm import files, zip_directory
from shoalbook.llm.warc_records import parse_record, iter_text_lines
from shoalbook.operators.joins import join_null_safe
from shoalbook.operators.lineage import checkpoint

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_BATCH_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 512
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "position": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "mime": pa.string(),
        "timestamp": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record and its byte range for the files in the ``package`` column.

    Null and duplicate paths are skipped. If a package is corrupt, has no index or has a compressed
    archive member, the job fails with an error naming it instead of returning partial results.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (_read_index_entries(row["package"]) for row in _iter_rows(batches))
        return _to_record_batches(chain.from_iterable(entries), _INDEX_ENTRY_SCHEMA)

    paths = files.repartition_by_file(packages.select("package").dropna().distinct())
    return paths.mapInArrow(read_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def read_records(index: DataFrame, split_bytes: int = 32 * 2**20) -> DataFrame:
    """Read the record for each index row, with the size and base32 SHA-1 of its payload.

    Adjacent records are read in file order, in splits of about ``split_bytes``. Revisit records
    have an empty ``payload``; see :func:`resolve_revisits`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packages = groupby(_iter_rows(batches), lambda row: row["package"])
        return _to_record_batches(
            chain.from_iterable(
                _read_package_records(*package) for package in packages
            ),
            _RECORD_SCHEMA,
        )

    return (
        index.select("package", "position", "length")
        .repartition(
            int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "package",
            floor(col("position") / split_bytes),
        )
        .sortWithinPartitions("package", "position")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and fill in each revisit's size and digest from the response it refers to.

    ``refers_to`` is that response's ``page_id``. All three are null if the response is missing.
    """
    records = checkpoint(records.drop("payload"))
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = (
        records.where(col("record_type") == "response")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max(struct("page_id", *payload_cols)).alias("response"))
        # Spark estimates the records' size from the small package list and would broadcast them.
        .hint("merge")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = join_null_safe(
        records.where(is_revisit), responses, ["refers_to_record"], "left"
    )
    resolved = revisits.withColumns(
        {
            "refers_to": col("response.page_id"),
            **{c: col("response")[c] for c in payload_cols},
        }
    )
    return resolved.drop("response").unionByName(records.where(~is_revisit), True)


def _read_index_entries(package: str) -> Iterator[dict]:
    with files.open_random_access(package) as source:
        try:
            members = list(zip_directory.iter_members(source))
            indexes = [
                member for member in members if member.name.endswith(_INDEX_SUFFIXES)
            ]
            archives = {
                basename(member.name): (
                    zip_directory.get_data_offset(source, member),
                    member,
                )
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
            }
            if not indexes or any(
                m.method != zip_directory.STORED for _, m in archives.values()
            ):
                raise ValueError(
                    "It needs an index, and archives that are stored as they are."
                )
            for index in indexes:
                chunks = zip_directory.iter_chunks(source, index)
                for line in iter_text_lines(chunks, index.name.endswith(".gz")):
                    if line.strip() and not line.startswith("!meta 0 "):
                        yield {"package": package, **_parse_index_entry(line, archives)}
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"Cannot read the index of {package}: {error}") from error


def _parse_index_entry(
    line: str, archives: dict[str, tuple[int, zip_directory.ZipMember]]
) -> dict:
    _, timestamp, fields = line.split(" ", 2)
    fields = json.loads(fields)
    data_offset, archive = archives[basename(fields["filename"])]
    offset = int(fields["offset"])
    length = int(fields["length"])
    if not 0 <= offset <= offset + length <= archive.stored_size:
        raise ValueError(f"A record lies outside {archive.name}.")
    metadata = {
        "url": fields.get("url"),
        "mime": fields.get("mime"),
        "timestamp": timestamp,
    }
    return {"position": data_offset + offset, "length": length, **metadata}


def _read_package_records(package: str, byte_ranges: Iterable[dict]) -> Iterator[dict]:
    with files.open_random_access(package) as source:
        for row in byte_ranges:
            try:
                headers, payload = parse_record(
                    source.read_at(row["length"], row["position"])
                )
            except (ValueError, zlib.error) as error:
                raise ValueError(
                    f"Cannot read {package} at {row['position']}: {error}"
                ) from error
            yield {
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "refers_to_record": headers.get("warc-refers-to"),
                "page_id": (
                    int(headers["page-number"]) if "page-number" in headers else None
                ),
                "url": headers.get("warc-target-uri"),
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": b32encode(sha1(payload).digest()).decode(),
            }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + row.get("payload_bytes", 0)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
