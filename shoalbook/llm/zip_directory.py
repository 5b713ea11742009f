"""Locate the members of a ZIP file with a few range reads at the end of the file.

Record layouts follow the ZIP specification (APPNOTE), sections 4.3.7 to 4.3.16 and 4.5.3.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_IS_ENCRYPTED, _IS_UTF8 = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**16


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"The ZIP file is damaged: a record {self.signature!r} is missing."
            )
        return struct.unpack_from(self.layout, data, offset + len(self.signature))

    def read(self, source: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(source.read_at(self.size, min(offset, source.size())))


_EOCD = _RecordLayout(b"PK\x05\x06", "<6xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<28xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")


class ZipMember(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    stored_size: int
    header_offset: int


def iter_members(source: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield members in directory order. Raise ``ValueError`` for a corrupt or encrypted file."""
    n_entries, size, offset = _locate_central_directory(source)
    directory, pos = source.read_at(size, offset), 0
    for _ in range(n_entries):
        flags, method, stored_size, raw_size, *lengths, header_offset = (
            _CENTRAL_HEADER.parse(directory, pos)
        )
        name_pos = pos + _CENTRAL_HEADER.size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _IS_UTF8 else "cp437"
        )
        if flags & _IS_ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted.")
        zip64_values = _iter_zip64_values(directory[extra_pos : extra_pos + lengths[1]])
        values = [
            next(zip64_values, n) if n == _ZIP64_SENTINEL else n
            for n in (raw_size, stored_size, header_offset)
        ]
        yield ZipMember(name, method, *values[1:])
        pos = name_pos + sum(lengths)


def get_data_offset(source: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    return (
        member.header_offset
        + _LOCAL_HEADER.size
        + sum(_LOCAL_HEADER.read(source, member.header_offset))
    )


def iter_chunks(source: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"The member {member.name} is neither stored nor deflated.")
    start = get_data_offset(source, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.stored_size, _CHUNK_BYTES):
        chunk = source.read_at(
            min(_CHUNK_BYTES, member.stored_size - bytes_read), start + bytes_read
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def _locate_central_directory(source: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_length = min(
        source.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = source.read_at(tail_length, source.size() - tail_length)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    pos = len(tail) - _EOCD.size + 1
    while (
        pos > 0
        and (pos := tail.rfind(_EOCD.signature, 0, pos + len(_EOCD.signature) - 1)) >= 0
    ):
        *directory_info, comment_length = _EOCD.parse(tail, pos)
        if pos + _EOCD.size + comment_length != len(tail):
            continue
        locator_pos = pos - _ZIP64_EOCD_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, locator_pos
        ):
            return _ZIP64_EOCD.read(
                source, *_ZIP64_EOCD_LOCATOR.parse(tail, locator_pos)
            )
        return tuple(directory_info)
    raise ValueError("This is no ZIP file, or it was cut off.")


def _iter_zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the ZIP64 values that replace an entry's overflowed sizes and offset, in order."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]
