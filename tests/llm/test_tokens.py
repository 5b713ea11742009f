"""Tests that token IDs, counts, packed sequences and token files match the reference tokenizers."""

import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from shoalbook.llm import encoding, files, packing
from shoalbook.llm.key_table import KeyTable
from tests.llm.corpus import (
    unpack_token_ids,
    load_reference_encoder,
)

FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x00\x85\xa0 ▁aB1é×ªΣİ漢😀́.,!)'",
    " ",
    "the",
    "'s",
    "<|endoftext|>",
]


@cache
def encoders(name: str):
    path = Path(encoding.resolve_tokenizer_path(name))
    return encoding.Encoder(path.suffix, path.read_bytes()), load_reference_encoder(
        name
    )


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    model = models.BPE(
        {"a": 0, " ": 1, "a ": 2, "e": 3, "e ": 4}, [("a", " "), ("e", " ")]
    )
    encoder = encoding.Encoder(".json", Tokenizer(model).to_str().encode())
    assert unpack_token_ids(encoder.encode(pa.array(["a a"]))[0].as_py()) == [2, 0]


def test_key_table_matches_only_stored_keys():
    keys = [b"", b"a", b"a\0", b"x" * 23, *(b"w%d" % i for i in range(500))]
    table = KeyTable.with_room(len(keys) + 1)
    table.add(pa.array([*keys, b"x" * 24]), np.arange(len(keys) + 1) + 1)
    values = table.find(pa.array([*keys, b"a\0\0", b"x" * 24, b"x" * 23 + b"\x17"]))
    assert values.tolist() == [*range(1, len(keys) + 1), 0, 0, 0]


def test_best_fit_selects_tightest_window_and_emits_fullest():
    chunks = [
        packing.DocumentChunk(None, 0, length, length, b"")
        for length in (6, 7, 2, 5, 10, 4, 8)
    ]
    windows = [
        ([c.length for c in window], is_leftover)
        for window, is_leftover in packing.pack_best_fit(chunks, 10, 2)
    ]
    assert windows == [
        ([7, 2], False),
        ([10], False),
        ([6, 4], False),
        ([8], True),
        ([5], True),
    ]
