"""Word shingling and Jaccard similarity for comparing texts.

Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set contains its distinct
n-grams of ``size`` words. A shorter text yields a single shingle of all its words, and a text with
no words yields an empty set.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shoalbook.llm.batches import listed, split_words

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's shingle set as a sorted array of 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, listed(words.distinct)), np.uint64
    )[words.codes]
    ngram_hashes = _hash_ngrams(word_hashes, size)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < size:
            shingle_sets.append(_hash_ngrams(word_hashes[start:stop], stop - start))
        else:
            sorted_hashes = np.sort(ngram_hashes[start : stop - size + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def build_shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return a text's shingle set as unhashed word tuples."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def meets_threshold(threshold: Fraction, overlap, first_size, second_size):
    """Check the Jaccard threshold given an overlap and two set sizes, as scalars or arrays."""
    union_size = first_size + second_size - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def are_similar(first: set, second: set, threshold: Fraction) -> bool:
    """Return whether the Jaccard similarity of two sets meets the threshold."""
    return meets_threshold(threshold, len(first & second), len(first), len(second))


def _hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    ngram_hashes = word_hashes
    for offset in range(1, size):
        ngram_hashes = (
            ngram_hashes[:-1] ^ (ngram_hashes[:-1] >> 29)
        ) * HASH_MULTIPLIER + word_hashes[offset:]
    return ngram_hashes
