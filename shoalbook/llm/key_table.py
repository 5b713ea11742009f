"""A compact hash table for short byte strings, with vectorized batch lookups."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shoalbook.llm.batches import to_byte_buffers

# A key is the zero-padded string itself plus a length byte, so lookups are exact.
MAX_KEY_BYTES = 23

_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class KeyTable(NamedTuple):
    """Maps strings to 1-based ids by open addressing with linear probing. 0 marks an empty slot."""

    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def with_room(cls, capacity: int) -> "KeyTable":
        """Create an empty table for ids up to ``capacity``, using at most 40 bytes per entry."""
        slots = np.zeros(2 << capacity.bit_length(), np.int32)
        return cls(np.zeros((capacity + 1, len(_HASH_MULTIPLIERS)), np.uint64), slots)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the id of each string, or 0 if it is not in the table."""
        query_keys = _pack_keys(strings)
        result = np.zeros(len(query_keys), np.int32)
        pending = np.arange(len(query_keys))
        slots = self._home_slots(query_keys)
        while len(pending):
            result[pending] = ids = self.slots[slots]
            differences = self.keys.take(ids, axis=0) ^ query_keys
            is_collision = (ids > 0) & (np.bitwise_or.reduce(tuple(differences.T)) > 0)
            pending = pending[is_collision]
            query_keys = query_keys[is_collision]
            slots = (slots[is_collision] + 1) % len(self.slots)
        return result

    def add(self, strings: pa.Array, ids: np.ndarray) -> None:
        """Insert distinct new strings with unused ids, skipping any over :data:`MAX_KEY_BYTES`."""
        fits_in_key = np.diff(to_byte_buffers(strings)[1]) <= MAX_KEY_BYTES
        keys = _pack_keys(strings)[fits_in_key]
        ids = ids[fits_in_key]
        self.keys[ids] = keys
        slots = self._home_slots(keys)
        while len(ids):
            is_free = self.slots[slots] == 0
            self.slots[slots[is_free]] = ids[is_free]
            is_collision = self.slots[slots] != ids
            ids = ids[is_collision]
            slots = (slots[is_collision] + 1) % len(self.slots)

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys @ _HASH_MULTIPLIERS >> (65 - len(self.slots).bit_length())).view(
            np.int64
        )


def _pack_keys(strings: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffers(strings)
    width = MAX_KEY_BYTES + 1
    lengths = np.minimum(np.diff(offsets), width)
    keys = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    keys *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)
