"""Tests that spot signatures and duplicate clusters match a brute-force reference implementation."""

import re
from fractions import Fraction
from itertools import groupby

import pytest
import regex
from pyspark.sql.functions import size

from shoalbook.llm import spot_signatures as spot
from shoalbook.llm.common_words import ANCHOR_WORDS, STOP_WORDS
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    brute_force_clusters,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
)
from tests.tables import make_df


def reference_signatures(text: str | None, length: int = 3, distance: int = 1) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    for position, word in enumerate(words):
        if word in ANCHOR_WORDS:
            content_words = [
                w for w in words[position : position + 100] if w not in STOP_WORDS
            ]
            if chain := content_words[distance - 1 :: distance][:length]:
                signatures.add((word, *chain))
    is_sparse = 24 * len(signatures) < len(words)
    for is_anchor, run in groupby(
        range(len(words)), lambda i: words[i] in ANCHOR_WORDS
    ):
        positions = list(run)
        if is_sparse or (not is_anchor and len(positions) > min(24, len(words) / 2)):
            signatures |= {tuple(words[i : i + length]) for i in positions}
    return signatures or {text or ""}


@pytest.mark.parametrize("length, distance", [(3, 1), (2, 2)])
def test_signature_jaccard_similarity_matches_reference(spark, length, distance):
    pairs = [
        (text, apply_random_edits(text or "", 1, 4))
        for _, text in make_edge_case_rows()
    ]
    pairs += [("The cat sat on a mat.", "Home | Login\nthe CAT, sat by a mat")]
    pairs += [(None, ""), ("!", "?")]
    config = spot.SignatureConfig(length, distance)
    sets_df = make_df(spark, "a, b", *pairs).select(
        *(spot.signatures(c, config).alias(c) for c in "ab")
    )
    result = sets_df.select(
        size("a"),
        spot.jaccard_similarity(sets_df.a, sets_df.b),
        spot.jaccard_similarity(sets_df.a, sets_df.b, Fraction(4, 5)),
    )
    expected = []
    for set_a, set_b in (
        (reference_signatures(t, length, distance) for t in pair) for pair in pairs
    ):
        similarity = len(set_a & set_b) / len(set_a | set_b)
        expected.append(
            (len(set_a), similarity, similarity if similarity >= 0.8 else 0.0)
        )
    assert_same_rows(result.toDF("size", "exact", "pruned"), expected)


def test_fingerprints_ignore_boilerplate_and_case(spark):
    texts = [
        generate_prose(1),
        generate_prose(1),
        f"Menu Search 2024\n{generate_prose(1).upper()}",
        generate_prose(2),
        None,
        "",
    ]
    result = spot.compute_fingerprints(documents(spark, list(enumerate(texts))))
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(result, "doc_id", "fingerprint")
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        4,
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))
    assert get_physical_plan(result).count("regexp_extract_all") == 1


@pytest.mark.parametrize("prose_words, items", [(0, 12), (0, 300), (400, 100)])
def test_words_far_from_anchors_affect_similarity(spark, prose_words, items):
    # A synthetic license line followed by a list that contains no anchor words.
    def make_page(prefix: str) -> str:
        item_list = " ".join(f"{prefix}{i}" for i in range(items))
        return f"{generate_prose(3, prose_words)}\nThis list is licensed for free use.\n{item_list}"

    texts_df = make_df(
        spark,
        "a, b, c",
        (make_page("cod"), make_page("eel"), f"{make_page('cod')} more"),
    )
    sets_df = texts_df.select(*(spot.signatures(c).alias(c) for c in "abc"))
    distinct_score, near_duplicate_score = sets_df.select(
        spot.jaccard_similarity(sets_df.a, sets_df.b),
        spot.jaccard_similarity(sets_df.a, sets_df.c),
    ).first()
    assert distinct_score < 0.5 and 0.7 < near_duplicate_score < 1


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_duplicate_clusters_match_brute_force(spark, threshold):
    texts = [
        apply_random_edits(generate_prose(n % 12, 20 + 25 * (n % 12)), n, n % 17)
        for n in range(240)
    ]
    rows = [*enumerate([*texts, None, "", texts[0]])]
    sets = {doc_id: reference_signatures(text) for doc_id, text in rows}
    clusters = brute_force_clusters(sets, threshold)
    assert 12 < len(set(clusters.values())) < len(rows) - 50

    expected = [
        (doc_id, len(sets[doc_id]), clusters[doc_id]) for doc_id, _ in [*rows, rows[5]]
    ]
    result = spot.find_duplicate_classes(
        documents(spark, [*rows, rows[5], (None, "")]), threshold
    )
    assert_same_rows(result, [*expected, (None, 1, None)])


def test_empty_input_returns_no_clusters(spark):
    assert spot.find_duplicate_classes(documents(spark, [])).isEmpty()
