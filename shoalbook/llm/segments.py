"""Pigeonhole signatures for set similarity joins, based on Deng, Li, Wen and Feng (2015).

Sets are grouped into *bands* by size, and each band hash-partitions the element universe into its
own number of *segments*. Similar sets have a small Hamming distance. If each segment is allocated a
budget of 0, 1 or 2 and the budgets sum to more than that distance, at least one segment must differ
by less than its budget. In that segment, the two subsets are equal or differ by a single deletion.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from shoalbook.llm.batches import segment_ids, prefix_sums, segment_sums
from shoalbook.llm.shingles import HASH_MULTIPLIER, meets_threshold


class SizeBands:
    """Set size bands for a Jaccard similarity threshold.

    A set probes its own (home) band, and is also indexed in any band that may hold a larger match.
    """

    def __init__(self, threshold: Fraction):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.threshold = threshold
        self._part, self._whole = threshold.as_integer_ratio()
        self._starts = [1]
        while len(self._starts) < 3 or self._starts[-3] < 2**31:
            self._starts.append(
                math.ceil(self._starts[-1] * max(threshold**-2, Fraction(5, 4)))
            )

    def home(self, size: int) -> int:
        """Return the band that a set of this size probes for matches of equal or smaller size."""
        return bisect_right(self._starts, size) - 1

    def listed_in(self, size: int) -> range:
        """Return the bands in which a set of this size must be indexed."""
        return range(self.home(size), self.home(size * self._whole // self._part) + 1)

    def distance(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between similar sets of at most these sizes."""
        return (
            (size + other_size)
            * (self._whole - self._part)
            // (self._whole + self._part)
        )

    def n_segments(self, band: int) -> int:
        """Return the number of segments in a band.

        This is about 10% above the pigeonhole minimum, so the costliest segments can be skipped.
        """
        max_size = self._starts[band + 1] - 1
        return self.distance(max_size, max_size) * 11 // 10 + 3

    def equal_segments(self, size: int, band: int) -> int:
        """Return the minimum number of segments a set shares exactly with any match in the band."""
        max_size = min(size * self._whole // self._part, self._starts[band + 1] - 1)
        return self.n_segments(band) - self.distance(size, max_size)

    def spare_segments(self, size: int) -> int:
        """Return how many segments a set can skip in its home band if all others have budget 1."""
        return self.n_segments(self.home(size)) - self.distance(size, size) - 1

    def subsets(self, elements: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature of each segment and the segment id of each element.

        Signatures are additive: subtracting an element gives the signature of the subset without it.
        """
        n_segments = self.n_segments(band)
        segments = ((elements >> 32) * n_segments >> 32).view(np.int64)
        signatures = (
            np.arange(band << 32, (band << 32) + n_segments, dtype=np.uint64)
            * HASH_MULTIPLIER
        )
        np.add.at(signatures, segments, elements)
        return signatures, segments


class SegmentIndex:
    """Inverted index over the segment subsets and one-deletion neighbourhoods of sets in a band."""

    def __init__(self, bands: SizeBands, band: int, sets: Sequence[np.ndarray]):
        self._bands, self._band = bands, band
        self._sizes = np.array([len(elements) for elements in sets])
        self._bounds = prefix_sums(self._sizes)
        subsets = [bands.subsets(elements, band) for elements in sets]
        elements = np.concatenate(sets)
        self._subsets = _PostingLists(
            np.concatenate([signatures for signatures, _ in subsets]),
            np.arange(len(sets)).repeat(bands.n_segments(band)),
        )
        self._deletions = _PostingLists(
            np.concatenate([signatures[segments] for signatures, segments in subsets])
            - elements,
            segment_ids(self._bounds),
        )
        self._universe, self._codes = np.unique(elements, return_inverse=True)

    def candidates(self, elements: np.ndarray) -> np.ndarray:
        """Return a mask of the indexed sets that may be similar to the query set and are no larger.

        Budgets are allocated greedily, one increment at a time, to add the shortest posting lists.
        """
        signatures, segments = self._bands.subsets(elements, self._band)
        exact_hits = self._subsets.find(signatures)
        superset_hits = self._deletions.find(signatures)
        subset_hits = self._subsets.find(signatures[segments] - elements)
        deletion_costs = superset_hits[1] + np.bincount(
            segments, subset_hits[1], len(signatures)
        )
        costs = np.concatenate(
            [exact_hits[1], np.maximum(exact_hits[1], deletion_costs)]
        )
        total_budget = self._bands.distance(len(elements), len(elements)) + 1
        is_selected = np.zeros(len(costs), bool)
        is_selected[np.argsort(costs, kind="stable")[:total_budget]] = True
        probe_exact, probe_deletions = is_selected.reshape(2, -1)

        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[self._subsets.holders(*exact_hits[:, probe_exact])] = True
        is_candidate[self._deletions.holders(*superset_hits[:, probe_deletions])] = True
        is_candidate[
            self._subsets.holders(*subset_hits[:, probe_deletions[segments]])
        ] = True
        large_enough = meets_threshold(
            self._bands.threshold, self._sizes, self._sizes, len(elements)
        )
        return is_candidate & large_enough & (self._sizes <= len(elements))

    def similar(self, elements: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return the ``set_ids`` whose Jaccard similarity to the query set meets the threshold."""
        if not len(set_ids):
            return set_ids
        positions = np.searchsorted(self._universe[:-1], elements)
        in_query = np.zeros(len(self._universe), bool)
        in_query[positions[self._universe[positions] == elements]] = True
        sizes = self._sizes[set_ids]
        codes = self._codes[_concat_ranges(self._bounds[set_ids], sizes)]
        overlaps = segment_sums(in_query[codes], prefix_sums(sizes))
        return set_ids[
            meets_threshold(self._bands.threshold, overlaps, sizes, len(elements))
        ]


class _PostingLists:
    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray):
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._holders = set_ids[order]

    def find(self, signatures: np.ndarray) -> np.ndarray:
        """Return a two-row array of each signature's posting list start offset and length."""
        starts = self._signatures.searchsorted(signatures)
        return np.array(
            [starts, self._signatures.searchsorted(signatures, "right") - starts]
        )

    def holders(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._holders[_concat_ranges(starts, lengths)]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))
