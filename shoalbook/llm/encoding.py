"""Tokenize texts into token ids on the executors.

Each text is split into *pre-tokens*, roughly its words, at boundaries that no token can span.
Each worker encodes a pre-token once with the tokenizer's own library and caches the result, which
gives the same ids as encoding the whole text at a fraction of the cost. Ids are serialized as
binary values of little-endian unsigned 32-bit integers.
"""

import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoalbook.llm.batches import (
    TextParts,
    dictionary_encode_parts,
    from_byte_buffers,
    to_byte_buffers,
    is_whitespace,
    listed,
)
from shoalbook.llm.key_table import KeyTable

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_ENTRIES = 1_500_000

_IDS_PER_ENTRY = 6
_PUNCTUATION = ".,;:!?)#$%&*"
# Latin, Greek and Cyrillic.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_UNICODE_SPACES = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace() or code == 0x180E
]
# Covers every kind of boundary where a text is split, or must not be split.
_PROBE_TEXT = (
    " It's  a\ttest:\r\n\n 12 345 é e\u0301 ΟΔΟΣ 漢字 ▁ x▁ y <s> <|endoftext|> "
    + "".join(f"thé{mark}{mark}\nEnd{mark}s{mark}'s " for mark in _PUNCTUATION)
    + "".join(f"a{space} {space}b{space}  c\n" for space in _UNICODE_SPACES)
    + " ".join(f"{letter}n{letter}" for letter in _LETTERS)
    + " of the end "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file to the executors."""
    return spark.sparkContext.broadcast(
        {"suffix": Path(path).suffix, "model": Path(path).read_bytes()}
    )


def get_worker_encoder(tokenizer: Broadcast) -> "Encoder":
    """Return this process's encoder, kept in the broadcast value so that tasks reuse its cache."""
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["suffix"], worker_state["model"])
    return worker_state["encoder"]


class Encoder:
    """A tokenizer with a cache of :data:`MAX_CACHE_ENTRIES` pre-tokens (about 100 MB).

    Falls back to encoding whole texts if the tokenizer merges across pre-token boundaries.
    """

    def __init__(self, suffix: str, model: bytes):
        if suffix not in (".json", ".model"):
            raise ValueError(
                f"A tokenizer file ends in .json or .model, not in {suffix!r}."
            )
        self._codec = (
            _TokenizersCodec(model) if suffix == ".json" else _SentencePieceCodec(model)
        )
        self.vocabulary_size = self._codec.vocabulary_size
        self._cuts_are_safe, self._cache = True, _PreTokenCache(
            self._codec.encode_pre_token
        )
        probe_ids = np.frombuffer(
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py(), TOKEN_ID_DTYPE
        ).tolist()
        if (
            probe_ids != self._codec.encode_text(_PROBE_TEXT)
            or not self._codec.keeps_words_apart()
        ):
            self._cuts_are_safe, self._cache = False, _PreTokenCache(
                self._codec.encode_text
            )

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each text, without adding special tokens."""
        parts = self.pre_tokens(texts)
        data, offsets = to_byte_buffers(
            self._cache.ids_of(parts.distinct).take(parts.codes)
        )
        return from_byte_buffers(data, offsets[parts.bounds])

    def pre_tokens(self, texts: pa.Array) -> TextParts:
        """Split the texts into pre-tokens that can be encoded independently."""
        if not self._cuts_are_safe:
            return dictionary_encode_parts(
                texts.cast(pa.large_binary()), np.arange(len(texts) + 1)
            )
        data, offsets = to_byte_buffers(self._codec.prepare(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = self._codec.may_cut(data[:-2], data[1:-1], data[2:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return dictionary_encode_parts(
            from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def lengths_of(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token. The pre-tokens must be distinct."""
        return (
            np.diff(to_byte_buffers(self._cache.ids_of(pre_tokens))[1])
            // TOKEN_ID_DTYPE.itemsize
        )


class _PreTokenCache:
    """Caches the token ids of pre-tokens in a contiguous buffer, which is cleared when full."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._start_anew(MAX_CACHE_ENTRIES)

    def ids_of(self, pre_tokens: pa.Array) -> pa.LargeBinaryArray:
        is_full = len(self._ends) + len(pre_tokens) > len(self._table.keys)
        if is_full or len(self._ids) > _IDS_PER_ENTRY * MAX_CACHE_ENTRIES:
            self._start_anew(max(MAX_CACHE_ENTRIES, len(pre_tokens)))
        entry_ids = self._table.find(pre_tokens)
        miss_indices = np.flatnonzero(entry_ids == 0)
        uncached = pre_tokens.take(miss_indices)
        token_ids = self._ids
        end_offsets = self._ends
        entry_ids[miss_indices] = len(end_offsets) - 1 + np.arange(len(uncached))
        for text in listed(uncached):
            token_ids.fromlist(self._encode(text.decode(errors="replace")))
            end_offsets.append(len(token_ids) * token_ids.itemsize)
        self._table.add(uncached, entry_ids[miss_indices])
        return from_byte_buffers(
            np.asarray(token_ids, TOKEN_ID_DTYPE), np.asarray(end_offsets)
        ).take(entry_ids)

    def _start_anew(self, capacity: int) -> None:
        self._table = KeyTable.with_room(capacity)
        self._ids, self._ends = array("I"), array("q", [0, 0])


class _TokenizersCodec:
    """Wraps a tokenizer whose pattern splits at whitespace and at punctuation after a letter."""

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.vocabulary_size = self._tokenizer.get_vocab_size()

        self._ends, self._starts = _build_split_tables()

        # Precompute the normalized form of a leading space and of each context-independent letter.
        normalized_a = "".join(self._splits("a"))
        normalized_forms = {
            letter: "".join(self._splits(letter)) for letter in _LETTERS
        }
        context_free_letters = "".join(
            letter
            for letter, form in normalized_forms.items()
            if form
            and self._splits(f"{letter}a{letter}{letter}")
            == [f"{form}{normalized_a}{form}{form}"]
        )
        self._forms = str.maketrans(
            {
                " ": "".join(self._splits(" a")).removesuffix(normalized_a),
                **normalized_forms,
            }
        )
        self._is_plain = re.compile(
            f" ?[{context_free_letters}]+" if context_free_letters else "(?!)"
        ).fullmatch

    def keeps_words_apart(self) -> bool:
        return not any(
            token.rstrip
            or token.single_word
            or token.content.strip().isalpha()
            or set(token.content[1:]) & set(_PUNCTUATION + " \t\r\n")
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def may_cut(
        self, prev2_bytes: np.ndarray, prev_bytes: np.ndarray, next_bytes: np.ndarray
    ) -> np.ndarray:
        return self._ends.take(
            _pack_byte_pairs(prev2_bytes, prev_bytes)
        ) & self._starts.take(next_bytes)

    def encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_pre_token(self, text: str) -> list[int]:
        """Encode a pre-token. Plain words skip preprocessing, which costs more than the model."""
        if self._is_plain(text):
            return [
                token.id for token in self._model.tokenize(text.translate(self._forms))
            ]
        return self.encode_text(text)

    def _splits(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class _SentencePieceCodec:
    """Wraps a SentencePiece model, which implicitly prepends a space to each text."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self.vocabulary_size = self._model.get_piece_size()

    def keeps_words_apart(self) -> bool:
        pieces = self._model.id_to_piece(list(range(self.vocabulary_size)))
        return not any("▁" in piece.lstrip("▁") for piece in pieces)

    def prepare(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def may_cut(
        self, prev2_bytes: np.ndarray, prev_bytes: np.ndarray, next_bytes: np.ndarray
    ) -> np.ndarray:
        follows_metaspace = _pack_byte_pairs(prev2_bytes, prev_bytes) == int.from_bytes(
            "▁".encode()[-2:]
        )
        return (next_bytes == 0x20) & (prev_bytes != 0x20) & ~follows_metaspace

    def encode_text(self, text: str) -> list[int]:
        return self._model.encode(text)

    def encode_pre_token(self, text: str) -> list[int]:
        return self._model.encode(text[1:]) or [self._model.piece_to_id("▁")]


def _build_split_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the two bytes before a split and the byte after it.

    Each entry is a bitmask with one bit per kind of split that those bytes allow.
    """
    end_flags = np.zeros((256, 256), np.uint8)
    start_flags = np.zeros(256, np.uint8)
    latin_letters = [letter.encode() for letter in _LETTERS if ord(letter) < 0x100]

    def suffix_index(char_bytes: bytes) -> tuple:
        return (..., *char_bytes[-2:])

    before_space = 1
    before_punctuation = 2
    after_newline = 4
    end_flags[:, 0x21:] = start_flags[is_whitespace(np.arange(256))] = before_space
    for space in _UNICODE_SPACES:
        end_flags[suffix_index(space.encode())] = 0
    start_flags[list(_PUNCTUATION.encode())] = before_punctuation
    end_flags[0x21:0x7F, ord("\n")] = after_newline
    for letter in latin_letters:
        end_flags[suffix_index(letter)] |= before_punctuation
        start_flags[letter[0]] = after_newline if letter[0] != 0xC2 else 0
    return end_flags.ravel(), start_flags


def _pack_byte_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.uint16) << 8) | low
