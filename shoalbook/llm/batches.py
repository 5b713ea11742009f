"""Slice and tokenize Arrow text batches inside tasks, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 * 2**20


class TextParts(NamedTuple):
    """Dictionary-encoded parts of several texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    """The index of each part in ``distinct``."""
    bounds: np.ndarray


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole rows of about :data:`SLICE_BYTES` each, to bound task memory usage."""
    _, offsets = to_byte_buffers(texts)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
        stop = max(start + 1, int(max_stop))
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch[row_slice]


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def listed(values: pa.Array) -> list[bytes]:
    """Convert strings or binaries to a list of bytes, several times faster than ``to_pylist``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def dictionary_encode_parts(values: pa.Array, bounds: np.ndarray) -> TextParts:
    """Dictionary-encode the values so that each distinct value is stored once."""
    encoded = values.dictionary_encode()
    return TextParts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> TextParts:
    """Split each text into words on ASCII whitespace."""
    data, offsets = to_byte_buffers(texts)
    in_word = ~is_whitespace(data)
    boundary = np.ones(len(data) + 1, bool)
    boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    boundary[offsets] = True
    starts = np.flatnonzero(in_word & boundary[:-1])
    ends = np.flatnonzero(in_word & boundary[1:]) + 1
    words = from_byte_buffers(data[in_word], prefix_sums(ends - starts))
    return dictionary_encode_parts(words, np.searchsorted(starts, offsets))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of an integer array, with a leading 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array. Empty segments sum to 0."""
    return np.diff(prefix_sums(values)[bounds])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
