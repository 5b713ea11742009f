"""Quality filtering that classifies each line of a document as content or boilerplate.

A conditional random field (CRF) combines each line's features with the labels of adjacent lines,
and Viterbi decoding finds the best label sequence for the text. A document is kept if it passes the
base rules and has a high enough share of content. Scoring runs map-side, without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest

from shoalbook.llm import crf
from shoalbook.llm.batches import prefix_sums, iter_slices, split_batches, segment_sums
from shoalbook.llm.frames import prepare_arrow_input, null_to_empty
from shoalbook.llm.line_features import COUNT_COLUMNS, PRIOR_WEIGHTS, extract_features

DEFAULT_MODEL = crf.Crf(tuple(PRIOR_WEIGHTS.values()), (0.5, -0.5, -0.5, 0.5))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_MAX_CHAIN_LINES = 16
_RECURRING_LINE_THRESHOLD = 5
_VERDICT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(COUNT_COLUMNS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "content_share": pa.float64(),
        "boilerplate_lines": pa.list_(pa.int32()),
    }
)
_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "first_line": pa.int64(),
        "is_good": pa.bool_(),
        "line_hashes": pa.list_(pa.binary()),
        "line_chars": pa.list_(pa.int64()),
        "features": pa.list_(pa.float64()),
    }
)


def verdict(
    text: Column | str, model: crf.Crf = DEFAULT_MODEL, min_content_share: float = 0.5
) -> Column:
    """Return a struct column of text statistics and quality filter results.

    ``n_words``, ``word_chars``  number of words, and of code points in those words
    ``n_symbols``                number of characters in ``#*$%&|<>``
    ``n_dup_lines``              number of lines that contain a word and duplicate an earlier line
    ``n_repeat_words``           number of words in trigrams that occur more than once
    ``base_failed``              fewer than :data:`MIN_WORDS` words, or too many repeated words
    ``boilerplate_lines``        zero-based indices of the lines labelled boilerplate
    ``content_share``            fraction of ``word_chars`` in content lines
    ``kept``                     not ``base_failed``, and ``content_share >= min_content_share``

    A null or empty text has zero counts and content share, and is not kept. Ties between label
    sequences go to the one ending in content.
    """

    def score_batch(texts: pa.Array) -> pa.RecordBatch:
        extracted = extract_features(texts)
        scores = (extracted.features @ np.array(model.weights)).tolist()
        chains = (
            scores[start:stop] for start, stop in pairwise(extracted.bounds.tolist())
        )
        labels = (
            label for chain in chains for label in crf.viterbi(chain, model.transitions)
        )
        is_content = np.fromiter(labels, bool)
        content_chars = segment_sums(
            extracted.line_chars * is_content, extracted.bounds
        )
        content_share = content_chars / np.maximum(extracted.counts["word_chars"], 1)
        n_words = extracted.counts["n_words"]
        n_repeats = extracted.counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeats > MAX_REPEAT_PERCENT * n_words
        )
        boilerplate = pa.ListArray.from_arrays(
            prefix_sums(~is_content)[extracted.bounds],
            extracted.line_numbers[~is_content],
        )
        is_kept = ~base_failed & (content_share >= min_content_share)
        return pa.record_batch(
            [
                *extracted.counts.values(),
                base_failed,
                is_kept,
                content_share,
                boilerplate,
            ],
            _VERDICT_SCHEMA,
        )

    @arrow_udf(from_arrow_schema(_VERDICT_SCHEMA))
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_batches(
            [score_batch(texts[rows]) for rows in iter_slices(texts)]
        ).to_struct_array()

    return score_texts(null_to_empty(text))


def assess_quality(
    docs: DataFrame, model: crf.Crf = DEFAULT_MODEL, min_content_share: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id`` with the :func:`verdict` fields as top-level columns.

    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns
    no rows.
    """
    scored = prepare_arrow_input(docs).withColumn(
        "verdict", verdict("text", model, min_content_share)
    )
    return scored.select("doc_id", "verdict.*")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_chains: int = 4000
) -> crf.Crf:
    """Train the CRF on a sample of the documents whose ``quality`` is labelled 0 or 1.

    The hash-based sample contains at most ``max_chains`` chains of up to 16 lines. Only their
    features are collected to the driver, not the text. Lines in low-quality documents are labelled
    boilerplate. Lines in high-quality documents are labelled content, unless they recur in the
    sample and recurring lines make up less than half of their chain's characters.

    A document with multiple labels uses the lowest. Without labels, returns :data:`DEFAULT_MODEL`.
    """
    sampled_labels = (
        labels.where(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_chains)
    )
    sample = prepare_arrow_input(docs).join(broadcast(sampled_labels), "doc_id")
    chains = sample.mapInArrow(_build_line_chains, from_arrow_schema(_CHAIN_SCHEMA))
    sort_key = xxhash64("doc_id", "first_line", "line_hashes")
    rows = chains.orderBy(sort_key).limit(max_chains).toArrow().to_pylist()
    line_frequencies = Counter(
        line_hash for row in rows for line_hash in set(row["line_hashes"])
    )

    def to_training_example(row: dict) -> tuple[np.ndarray, np.ndarray]:
        is_recurring = np.array(
            [
                line_frequencies[line_hash] >= _RECURRING_LINE_THRESHOLD
                for line_hash in row["line_hashes"]
            ]
        )
        is_duplicate = np.average(is_recurring, weights=row["line_chars"]) >= 0.5
        return np.reshape(row["features"], (len(is_recurring), -1)), row["is_good"] & (
            is_duplicate | ~is_recurring
        )

    return crf.fit([to_training_example(row) for row in rows], DEFAULT_MODEL)


def _build_line_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        extracted = extract_features(batch["text"])
        hashes = [xxh3_64_digest(line) for line in extracted.lines.to_pylist()]
        docs = batch.drop_columns("text").to_pylist()
        chains = []
        for doc, (start, stop) in zip(docs, pairwise(extracted.bounds)):
            for chain_start in range(start, stop, _MAX_CHAIN_LINES):
                chain_slice = slice(
                    chain_start, min(chain_start + _MAX_CHAIN_LINES, stop)
                )
                chains.append(
                    {
                        **doc,
                        "first_line": chain_start - start,
                        "line_hashes": hashes[chain_slice],
                        "line_chars": extracted.line_chars[chain_slice],
                        "features": extracted.features[chain_slice].ravel(),
                    }
                )
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)
