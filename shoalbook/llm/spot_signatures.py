"""Document fingerprints by spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a common word, the *anchor*, together with the chain of content words after it.
Anchors are frequent in prose and rare in page boilerplate, so the signature set represents a
page's main content. Implemented entirely with built-in DataFrame functions.
"""

from collections.abc import Collection
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shoalbook.llm.common_words import ANCHOR_WORDS, STOP_WORDS
from shoalbook.llm.frames import select_id_and_text, bind_once, null_to_empty
from shoalbook.operators.components import build_edges_by_key, find_component_roots
from shoalbook.operators.joins import join_null_safe
from shoalbook.operators.lineage import checkpoint

THRESHOLD = Fraction(4, 5)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_POSTING_KEY = ["signature", "partition"]


@dataclass(frozen=True)
class SignatureConfig:
    """Parameters for signature extraction."""

    length: int = 3
    """Number of content words per chain. Chains at the end of a text may be shorter."""
    distance: int = 1
    """Stride between consecutive words of a chain, in content words."""
    anchors: Collection[str] = ANCHOR_WORDS
    stop_words: Collection[str] = STOP_WORDS
    """Words to skip when building chains, in addition to the anchors."""
    max_gap: int = 24
    """Maximum number of words per anchor before falling back to word shingles."""


def signatures(
    text: Column | str, config: SignatureConfig = SignatureConfig()
) -> Column:
    """Return a text's sorted, distinct signatures as 64-bit hashes, ignoring case and punctuation.

    Spans without an anchor that exceed ``max_gap`` words or half of the text fall back to word
    shingles, so lists, tables and other languages are covered too. The whole text is shingled if
    it has fewer than one distinct anchored chain per ``max_gap`` words. A null or empty text, or
    one without letters or digits, gets a single hash of the text, so the result is never empty.
    """
    skip_words = sorted({*config.anchors, *config.stop_words})
    chain_offsets = [config.distance * (i + 1) - 1 for i in range(config.length)]

    def get_positions(words: Column) -> Column:
        return transform(words, lambda _, pos: pos)

    def hash_anchored_chains(words: Column, content_words: Column) -> Column:
        def hash_chain(pos: Column, n_skipped_before: Column) -> Column:
            chain_start = pos - n_skipped_before
            is_anchor = words[pos].isin(sorted(config.anchors))
            has_chain = is_anchor & (
                chain_start + chain_offsets[0] < F.size(content_words)
            )
            chain_words = (
                get(content_words, chain_start + offset) for offset in chain_offsets
            )
            return when(has_chain, xxhash64(words[pos], *chain_words))

        skip_positions = F.filter(
            get_positions(words), lambda pos: words[pos].isin(skip_words)
        )
        return array_distinct(array_compact(transform(skip_positions, hash_chain)))

    def get_long_gap_positions(words: Column) -> Column:
        gap_limit = least(lit(config.max_gap), F.size(words) / 2)

        def expand_gaps(gap_ends: Column) -> Column:
            def expand_gap(end: Column, i: Column) -> Column:
                start = when(i == 0, 0).otherwise(gap_ends[i - 1] + 1)
                return when(end - start > gap_limit, sequence(start, end - 1))

            return flatten(array_compact(transform(gap_ends, expand_gap)))

        anchor_positions = F.filter(
            get_positions(words), lambda pos: words[pos].isin(sorted(config.anchors))
        )
        return bind_once(array_append(anchor_positions, F.size(words)), expand_gaps)

    def build_signatures(words: Column) -> Column:
        def add_shingles(anchored: Column) -> Column:
            is_sparse = F.size(anchored) < F.size(words) / config.max_gap
            starts = when(is_sparse, get_positions(words)).otherwise(
                get_long_gap_positions(words)
            )
            shingles = transform(
                starts, lambda pos: xxhash64(F.slice(words, pos + 1, config.length))
            )
            text_hash = array(xxhash64(null_to_empty(text)))
            return when(F.size(words) > 0, concat(anchored, shingles)).otherwise(
                text_hash
            )

        content_words = F.filter(words, lambda word: ~word.isin(skip_words))
        return bind_once(
            bind_once(content_words, lambda bound: hash_anchored_chains(words, bound)),
            add_shingles,
        )

    words = regexp_extract_all(lower(null_to_empty(text)), lit(_WORD_PATTERN), 0)
    return sort_array(array_distinct(bind_once(words, build_signatures)))


def signatures_to_hex(signature_set: Column | str) -> Column:
    """Encode a signature set as a single string, with 16 hexadecimal digits per signature."""
    return array_join(
        transform(signature_set, lambda sig: lpad(F.hex(sig), 16, "0")), ""
    )


def length_partition(size: Column, threshold: Fraction = THRESHOLD) -> Column:
    """Bucket set sizes on a log scale, so similar sets fall in the same or adjacent partitions."""
    log_base = max(1 / float(threshold), 1.05) + 1e-9
    return floor(log(log_base, size)).cast("int")


def jaccard_similarity(
    left: Column, right: Column, threshold: Fraction = Fraction(0)
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below the threshold.

    The intersection is skipped when the set sizes alone rule out reaching the threshold.
    """
    sizes = F.size(left).cast("long"), F.size(right).cast("long")

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def compute_similarity(overlap: Column) -> Column:
        union_size = sizes[0] + sizes[1] - overlap
        return when(
            meets_threshold(overlap, union_size), overlap / union_size
        ).otherwise(0.0)

    similarity = bind_once(
        F.size(array_intersect(left, right)).cast("long"), compute_similarity
    )
    return when(meets_threshold(least(*sizes), greatest(*sizes)), similarity).otherwise(
        0.0
    )


def compute_fingerprints(
    docs: DataFrame, config: SignatureConfig = SignatureConfig()
) -> DataFrame:
    """Return ``doc_id``, ``signatures`` and a hex ``fingerprint`` per row, without a shuffle.

    Identical texts get the same fingerprint, and null text is treated as empty. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input yields no rows.
    """
    signature_sets = select_id_and_text(docs).select(
        "doc_id", signatures("text", config).alias("signatures")
    )
    return signature_sets.withColumn("fingerprint", signatures_to_hex("signatures"))


def find_duplicate_classes(
    docs: DataFrame,
    threshold: Fraction = THRESHOLD,
    config: SignatureConfig = SignatureConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``class_id`` per row.

    Documents are linked if their :func:`jaccard_similarity` meets the threshold, and ``class_id``
    is the smallest id in the connected component. Identical sets are deduplicated before comparing.
    Each member of a posting list is first compared only with the list's smallest id. A second pass
    compares only members still in different classes, so a group of duplicates costs one comparison
    per member.

    Rows that share an id belong to the same class, and rows with a null id have no class. Other
    edge cases are handled as in :func:`compute_fingerprints`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    fingerprints = checkpoint(
        compute_fingerprints(docs, config).withColumn("fingerprint", md5("fingerprint"))
    )
    distinct_sets = checkpoint(
        fingerprints.filter(col("doc_id").isNotNull())
        .groupBy("fingerprint", "signatures")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    index = checkpoint(_build_prefix_index(distinct_sets, threshold))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.filter(col("a") != col("b"))
            .distinct()
            .join(distinct_sets.toDF("a", "first", "first_id"), "a")
            .join(distinct_sets.toDF("b", "second", "second_id"), "b")
            .filter(jaccard_similarity(col("first"), col("second"), threshold) > 0)
            .select("first_id", "second_id")
        )

    hubs = index.groupBy(*_POSTING_KEY).agg(
        F.min(struct("doc_id", "fingerprint")).alias("hub")
    )
    hub_pairs = join_null_safe(index, hubs, _POSTING_KEY).select(
        "fingerprint", "hub.fingerprint"
    )
    exact_edges = build_edges_by_key(fingerprints, "doc_id", "fingerprint")
    initial_classes = checkpoint(
        find_component_roots(exact_edges.union(verify_pairs(hub_pairs.toDF("a", "b"))))
    )

    def assign_class_ids(df: DataFrame, classes: DataFrame) -> DataFrame:
        joined = df.join(classes.toDF("doc_id", "class_id"), "doc_id", "left")
        return joined.withColumn("class_id", coalesce("class_id", "doc_id"))

    candidate_pairs = _find_candidate_pairs(
        checkpoint(assign_class_ids(index, initial_classes)), threshold
    )
    sizes = fingerprints.select(
        "doc_id", F.size("signatures").cast("long").alias("n_signatures")
    )
    return assign_class_ids(
        sizes,
        find_component_roots(initial_classes.union(verify_pairs(candidate_pairs))),
    )


def _build_prefix_index(signature_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set by its rarest signatures only, in its length partition and the next one.

    This is prefix filtering: with signatures ordered rarest first, two similar sets must share one
    for which ``rest``, the number of signatures from that one onward, is at least
    ``threshold * size`` in both sets.
    """
    set_cols = ["fingerprint", "doc_id", "size"]
    postings = signature_sets.withColumn(
        "size", F.size("signatures").cast("long")
    ).select(*set_cols, explode("signatures").alias("signature"))
    shared_signatures = postings.groupBy("signature").count().filter(col("count") > 1)
    by_frequency_desc = sort_array(
        collect_list(struct("count", "signature")), asc=False
    )
    partition = length_partition(col("size"), threshold)
    return (
        join_null_safe(postings, shared_signatures, ["signature"])
        .groupBy(*set_cols)
        .agg(by_frequency_desc["signature"].alias("signatures"))
        .select(*set_cols, posexplode("signatures").alias("commoner", "signature"))
        .withColumn("rest", col("commoner").cast("long") + 1)
        .filter(
            col("rest") * threshold.denominator >= col("size") * threshold.numerator
        )
        .select(
            *set_cols,
            "rest",
            "signature",
            explode(array(partition, partition + 1)).alias("partition")
        )
    )


def _find_candidate_pairs(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair posting list members that are in different classes and could meet the threshold."""
    other_class = col("class_id").alias("other_class")
    classes = index.select(*_POSTING_KEY, other_class).distinct()
    other_postings = index.select(
        *_POSTING_KEY, other_class, struct("*").alias("other")
    )
    max_overlap = least("rest", "other.rest")
    min_union = col("size") + col("other.size") - max_overlap
    return (
        join_null_safe(index, classes, _POSTING_KEY)
        .filter(col("other_class") < col("class_id"))
        .join(other_postings, [*_POSTING_KEY, "other_class"])
        .filter(max_overlap * threshold.denominator >= min_union * threshold.numerator)
        .select(col("fingerprint").alias("a"), col("other.fingerprint").alias("b"))
    )
