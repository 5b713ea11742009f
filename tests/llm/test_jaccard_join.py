"""Tests that the pigeonhole-based Jaccard join finds the same components as brute force."""

import random
from fractions import Fraction

import numpy as np
import pytest

from shoalbook.llm import jaccard_join
from shoalbook.llm.segments import SizeBands, SegmentIndex
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    documents,
    apply_random_edits,
    generate_prose,
)


def reference_shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    shingles = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    return shingles or ({tuple(words)} if words else set())


@pytest.mark.parametrize("threshold", [Fraction(17, 20), Fraction(1, 2), Fraction(1)])
def test_pigeonhole_filter_has_no_false_negatives(threshold):
    rng = random.Random(2)
    bands = SizeBands(threshold)
    for size in [*range(1, 130), 1000]:
        hashes = [rng.getrandbits(64) for _ in range(size)]
        similar_sets = []
        for other_size in range(int(size * threshold), size + 1):
            min_overlap = -(-(size + other_size) * threshold // (1 + threshold))
            if min_overlap <= other_size:
                unique_hashes = [
                    rng.getrandbits(64) for _ in range(other_size - min_overlap)
                ]
                similar_sets.append(
                    np.array(
                        sorted(rng.sample(hashes, min_overlap) + unique_hashes),
                        np.uint64,
                    )
                )
        probe, band = np.array(sorted(hashes), np.uint64), bands.home(size)
        index = SegmentIndex(bands, band, similar_sets)
        assert len(
            index.similar(probe, np.flatnonzero(index.candidates(probe)))
        ) == len(similar_sets)
        for other in similar_sets:
            num_equal = (
                bands.subsets(other, band)[0] == bands.subsets(probe, band)[0]
            ).sum()
            assert band in bands.listed_in(
                len(other)
            ) and num_equal > bands.spare_segments(size)
            assert num_equal >= max(
                bands.equal_segments(n, band) for n in (size, len(other))
            )


def test_probe_allocation_avoids_posting_lists_of_common_segments():
    rng = np.random.default_rng(1)
    bands = SizeBands(Fraction(17, 20))
    # All sets share the lowest third of the hash space, which spans too many segments to skip.
    common_hashes = rng.integers(0, 2**64 // 3, 100, np.uint64)
    unique_hashes = rng.integers(2**64 // 3, 2**64, (50, 200), np.uint64)
    sets = [np.union1d(common_hashes, hashes) for hashes in unique_hashes]
    assert SegmentIndex(bands, bands.home(300), sets).candidates(sets[0]).sum() == 1


@pytest.mark.parametrize(
    "size, threshold, block_shingles",
    [(4, Fraction(17, 20), 1000), (5, Fraction(4, 5), 100_000)],
)
def test_components_match_brute_force(spark, size, threshold, block_shingles):
    edit_chain = [generate_prose(50, 200)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(
            apply_random_edits(generate_prose(51, 130), seed, seed % 6)
            for seed in range(150)
        ),
        *(
            apply_random_edits(generate_prose(n % 30, 3 + 9 * (n % 30)), n, n % 4)
            for n in range(180)
        ),
        *(generate_prose(52, count) for count in range(1, 90, 2)),
        *(f"{generate_prose(53, 60)} {generate_prose(n, n % 12)}" for n in range(60)),
        *(
            apply_random_edits(generate_prose(54, 20_000), seed, 100)
            for seed in range(2)
        ),
        "ONE",
        "É",
        "é",
    ]
    random.Random(1).shuffle(texts)
    sets = {doc_id: reference_shingles(text, size) for doc_id, text in enumerate(texts)}
    clusters = brute_force_clusters(sets, threshold)
    assert 50 < len(set(clusters.values())) < 350

    docs = documents(spark, list(enumerate(texts)))
    components_df = jaccard_join.find_similar_components(
        docs, size, threshold, block_shingles
    )
    assert_same_rows(
        components_df,
        [(doc_id, len(sets[doc_id]), clusters[doc_id]) for doc_id in sets],
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (3, "c"),
        (4, "c"),
        (None, "a"),
        (5, None),
    ]
    docs = documents(spark, rows)
    components_df = jaccard_join.find_similar_components(docs)
    assert [root for *_, root in collect_sorted_rows(components_df)] == [
        1,
        1,
        2,
        2,
        2,
        2,
        5,
        None,
    ]
    deduplicated_df = jaccard_join.deduplicate_by_component(docs, components_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (2, "b"),
        (5, None),
        (None, "a"),
    ]
    assert deduplicated_df.columns == docs.columns
