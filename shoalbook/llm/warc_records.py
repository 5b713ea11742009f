"""Build and parse individual WARC 1.1 records, and derive their SURT index keys."""

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

GZIP_MAGIC = b"\x1f\x8b"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, zlib.Z_BEST_SPEED, _GZIP_WBITS
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its fields, keyed by lowercase name, and its payload.

    For an HTTP message, the payload is the body with any chunked transfer encoding decoded.
    """
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, _GZIP_WBITS)
    fields, rest = _split_headers(data)
    length = int(fields.get("content-length", -1))
    if not data.startswith(b"WARC/") or not 0 <= length <= len(rest):
        raise ValueError("This is no whole WARC record.")
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, rest[:length]
    http_headers, body = _split_headers(rest[:length])
    return fields, (
        _decode_chunked_body(body)
        if "chunked" in http_headers.get("transfer-encoding", "")
        else body
    )


def iter_text_lines(chunks: Iterable[bytes], is_gzipped: bool) -> Iterator[str]:
    """Yield decoded lines from a stream of byte chunks, which may be multi-member gzip."""
    partial_line = b""
    for chunk in _decompress_gzip_stream(chunks) if is_gzipped else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (line.decode(errors="replace") for line in lines)
    yield partial_line.decode(errors="replace")


def to_surt_key(url: str) -> str:
    """Convert a URL to a SURT key: lowercase with the host reversed, e.g. ``com,example)/page``."""
    parts = re.fullmatch(r"https?://(?:www\.)?([^/?#]*)([^#]*).*", url.lower())
    return (
        f"{','.join(parts[1].split('.')[::-1])}){parts[2] or '/'}"
        if parts
        else url.lower()
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in lines}, rest


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    chunks = []
    pos = 0
    size_pattern = re.compile(rb"([0-9a-fA-F]+)(?:;[^\r]*)?\r\n")
    while size_match := size_pattern.match(body, pos):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        pos = size_match.end() + size + 2
    return body


def _decompress_gzip_stream(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
