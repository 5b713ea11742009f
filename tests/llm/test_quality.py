"""Tests for CRF decoding and training, and for filtering low-quality documents."""

import itertools

import numpy as np
import pytest

from shoalbook.llm import crf, quality, sql
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_prose, generate_words
from tests.tables import make_df


def score_label_sequence(labels, scores, transitions) -> float:
    transition_scores = (transitions[2 * a + b] for a, b in itertools.pairwise(labels))
    return np.dot(labels, scores) + sum(transition_scores)


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    for length in [1, 2, 3, 7] * 20:
        scores, transitions = (
            rng.normal(size=length).tolist(),
            rng.normal(size=4).tolist(),
        )
        sequences = itertools.product([False, True], repeat=length)
        best = max(
            sequences,
            key=lambda labels: score_label_sequence(labels, scores, transitions),
        )
        assert crf.viterbi(scores, transitions) == list(best)
    assert crf.viterbi([], [0] * 4) == [] and crf.viterbi([0, 0], [0] * 4) == [
        True,
        True,
    ]


def test_forward_backward_matches_brute_force_log_partition_and_gradient():
    rng = np.random.default_rng(2)
    mask = np.arange(5)[:, None] < [5, 1, 3]
    features = rng.normal(size=(5, 3, 2)) * mask[..., None]
    parameters = rng.normal(size=6)

    def reference_log_partition(weights):
        total = 0
        for chain, length in enumerate(mask.sum(axis=0)):
            scores = features[:length, chain] @ weights[:2]
            sequences = itertools.product([0, 1], repeat=length)
            total += np.logaddexp.reduce(
                [
                    score_label_sequence(labels, scores, weights[2:])
                    for labels in sequences
                ]
            )
        return total

    log_partition, gradient = crf.forward_backward(features, mask, parameters)
    assert log_partition == pytest.approx(reference_log_partition(parameters))
    numerical_gradient = [
        (reference_log_partition(parameters + 1e-6 * unit) - log_partition) / 1e-6
        for unit in np.eye(6)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_filters_documents_by_content_ratio(spark):
    def make_menu(num_lines):
        return "\n".join(
            " | ".join(generate_words(seed, 8)) for seed in range(num_lines)
        )

    texts = [
        f"{make_menu(2)}\n\n{generate_prose(99)}\nAll rights reserved",
        f"{make_menu(30)}\n{generate_prose(99, 40)}",
        None,
    ]
    assessed_df = quality.assess_quality(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(
        assessed_df, "doc_id", "base_failed", "kept", "boilerplate_lines"
    ) == [
        (0, False, True, [0, 1, 6]),
        (1, False, False, list(range(30))),
        (2, True, False, []),
    ]


def test_trained_model_rejects_keyword_spam_that_default_model_accepts(spark):
    def make_keyword_spam(seed):
        return (
            " ".join(word for word in generate_words(seed, 200) if len(word) > 4) + "."
        )

    docs = documents(
        spark,
        [(n, generate_prose(n) if n % 2 else make_keyword_spam(n)) for n in range(200)],
    )
    label_rows = [(n, n % 2) for n in range(100)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    labels_df = make_df(spark, "doc_id bigint, quality int", *label_rows)
    holdout_df = docs.filter("doc_id >= 100")
    assert quality.assess_quality(holdout_df).filter("kept").count() == 100
    assessed_df = quality.assess_quality(
        holdout_df, quality.train_quality_model(docs, labels_df, max_chains=80)
    )
    assert collect_sorted_rows(assessed_df, "doc_id", "kept") == [
        (n, n % 2 == 1) for n in range(100, 200)
    ]
    assert (
        quality.train_quality_model(docs, labels_df.limit(0)) == quality.DEFAULT_MODEL
    )
