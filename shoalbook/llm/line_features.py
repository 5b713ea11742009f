"""Text-level and line-level feature extraction for the quality rules."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shoalbook.llm.batches import (
    dictionary_encode_parts,
    to_byte_buffers,
    segment_ids,
    prefix_sums,
    segment_sums,
    split_words,
)
from shoalbook.llm.common_words import STOP_WORDS

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The weight of each line feature before training. Positive weights indicate content.
PRIOR_WEIGHTS = {
    "bias": -1.5,
    "log_words": 1.0,
    "stop_word_share": 3.0,
    "capitals_share": -4.0,
    "symbol_share": -5.0,
    "letterless_share": -5.0,
    "repeat_share": -2.0,
    "notice_share": -8.0,
    "ends_sentence": 1.0,
    "is_duplicate": -2.0,
    "is_first": -0.3,
    "is_last": -0.3,
}

# Words typical of navigation menus and legal notices.
_BOILERPLATE_WORDS = """
    home menu login logout register subscribe newsletter share contact cookies privacy terms
    copyright rights reserved license licensed impressum datenschutz accueil droits inicio derechos
""".split()
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = ".,;:!?\"'()"
_NGRAM_SIZE = 3


class TextFeatures(NamedTuple):
    """Per-text counts and the features of every non-blank line."""

    counts: dict[str, np.ndarray]
    bounds: np.ndarray
    """The lines of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""
    line_numbers: np.ndarray
    lines: pa.Array
    line_chars: np.ndarray
    features: np.ndarray


def extract_features(texts: pa.Array) -> TextFeatures:
    """Extract features from a batch of whole texts, processing each distinct word only once."""
    lines_by_text = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    all_lines = lines_by_text.flatten()
    all_bounds = prefix_sums(lines_by_text.value_lengths().to_numpy())
    words = split_words(all_lines)
    nonblank_indices = np.flatnonzero(np.diff(words.bounds))
    lines = all_lines.take(nonblank_indices)
    bounds = np.searchsorted(nonblank_indices, all_bounds)
    line_starts = words.bounds[nonblank_indices]
    line_ends = words.bounds[nonblank_indices + 1]
    n_words = line_ends - line_starts
    text_ids = segment_ids(bounds)

    def sum_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, line_starts, dtype=np.int64)

    word_features = _compute_word_features(words.distinct)
    ends_sentence = word_features.pop("ends_sentence")[words.codes[line_ends - 1]]
    line_sums = {
        name: sum_per_line(feature[words.codes])
        for name, feature in word_features.items()
    }
    line_sums["repeat"] = sum_per_line(
        _flag_repeated_ngrams(words.codes, segment_ids(words.bounds[all_bounds]))
    )
    is_duplicate = pd.Index(
        _encode_pairs(text_ids, dictionary_encode_parts(lines, bounds).codes)
    ).duplicated()
    line_indices = np.arange(len(nonblank_indices))
    features = {
        "bias": np.ones(len(nonblank_indices)),
        "log_words": np.log1p(n_words),
        **{f"{name}_share": total / n_words for name, total in line_sums.items()},
        "ends_sentence": ends_sentence,
        "is_duplicate": is_duplicate,
        "is_first": line_indices == bounds[text_ids],
        "is_last": line_indices == bounds[text_ids + 1] - 1,
    }
    line_counts = (
        n_words,
        line_sums["chars"],
        line_sums["symbols"],
        is_duplicate,
        line_sums["repeat"],
    )
    return TextFeatures(
        counts={
            name: segment_sums(values, bounds)
            for name, values in zip(COUNT_COLUMNS, line_counts)
        },
        bounds=bounds,
        line_numbers=nonblank_indices - all_bounds[text_ids],
        lines=lines,
        line_chars=line_sums["chars"],
        features=np.column_stack([features[name] for name in PRIOR_WEIGHTS]),
    )


def _compute_word_features(words: pa.LargeBinaryArray) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffers(words)
    symbol_counts = segment_sums(np.isin(data, list(_SYMBOLS), kind="table"), offsets)
    try:
        words = words.cast(pa.large_string())
    except pa.ArrowInvalid:
        words = pa.array([word.decode(errors="replace") for word in words.to_pylist()])
    normalized = pc.utf8_lower(pc.ascii_trim(words, _PUNCTUATION))
    features = {
        "chars": pc.utf8_length(words),
        "symbols": symbol_counts.astype(np.int32),
        "symbol": symbol_counts > 0,
        "stop_word": pc.is_in(normalized, pa.array(STOP_WORDS)),
        "notice": pc.is_in(normalized, pa.array(_BOILERPLATE_WORDS)),
        "capitals": pc.and_(
            pc.utf8_is_upper(words), pc.greater(pc.utf8_length(normalized), 1)
        ),
        "letterless": pc.invert(pc.match_substring_regex(words, r"\pL")),
        "ends_sentence": np.isin(data[offsets[1:] - 1], list(b'.?!"')),
    }
    return {name: np.asarray(feature) for name, feature in features.items()}


def _flag_repeated_ngrams(word_codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag the words in any n-gram that repeats within its text. Matching is exact, not by hash."""
    word_ids = ngram_ids = pd.factorize(_encode_pairs(text_ids, word_codes))[0]
    for offset in range(1, _NGRAM_SIZE):
        ngram_ids = pd.factorize(_encode_pairs(ngram_ids[:-1], word_ids[offset:]))[0]
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    in_repeated_ngram = np.zeros(len(word_codes), bool)
    for offset in range(_NGRAM_SIZE):
        in_repeated_ngram[offset : offset + len(is_repeated)] |= is_repeated
    return in_repeated_ngram


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * (int(second.max(initial=0)) + 1) + second
