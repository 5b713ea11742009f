"""Remove lines whose template recurs across documents, using only DataFrame functions.

Lines are parsed like log messages, with a fixed-depth parse tree (He, Zhu, Zheng and Lyu, 2017):
the first level is the token count, and the next levels are the leading tokens. Tokens containing a
digit, ``@`` or ``://`` are masked as wildcards up front. Within a leaf, a token is constant if it
occurs at the same position in other documents about as often as the rest of the line; otherwise it
is a variable field. Unlike an incrementally built tree, this is independent of row order.

Long lines are unlikely to repeat by chance, so two texts with an exact match count as a recurrence.
"""

from dataclasses import dataclass
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    repeat,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shoalbook.llm.frames import (
    WORD_PATTERN,
    select_id_and_text,
    bind_once,
    null_to_empty,
    unpack_row,
    pack_row,
)
from shoalbook.operators.joins import (
    broadcast_if_small_result,
    join_null_safe,
    prefilter_if_broadcastable,
)
from shoalbook.operators.lineage import checkpoint

WILDCARD = "<*>"

_VARIABLE_PATTERN = r"[0-9@]|://"
_WHITESPACE = " \t\v\f\r"
_LINE_KEY = ["text_key", "line_no"]


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for detecting recurring line templates."""

    min_documents: int = 10
    """Minimum number of distinct texts containing the template. Exact duplicates count once."""
    leading_tokens: int = 2
    """Number of leading tokens used as parse tree levels below the token count."""
    constant_share: float = 0.6
    """Minimum fraction of a line's tokens that must be constant or masked up front."""
    long_tokens: int = 5
    """Minimum token count at which an exact match in two distinct texts counts as recurring."""


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Word shingle size and Jaccard similarity threshold for near-duplicate detection."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
    spare: NearDuplicateConfig | None = None,
) -> DataFrame:
    """Remove recurring lines from ``text`` and add their count as ``n_dropped_lines``.

    Lines are split on ``\\n``, and lines without tokens are always kept. With ``keep_first``, each
    template or long verbatim line is kept in the text with the smallest ``doc_id`` containing it,
    so it is not lost from the corpus. With ``spare``, a long verbatim line that is too rare to be a
    template is kept in that first text and its near duplicates, so that a later deduplication step
    can still detect and remove those documents.

    Null texts stay null, and a text with all lines removed becomes empty. Identical texts get the
    same result, even with null or duplicate ids. Other columns are unchanged, except that an
    existing ``n_dropped_lines`` column is replaced. Empty input returns no rows.
    """
    lines = checkpoint(
        parse_lines(docs, rules).select(*_LINE_KEY, "holder", "template_key")
    )

    def find_lines_to_drop(lines: DataFrame, key: str, min_documents: int) -> DataFrame:
        matches = join_null_safe(
            lines, _find_recurring(lines, key, min_documents), [key]
        )
        matches = matches.select(*_LINE_KEY, col("first.text_key").alias("first_key"))
        return (
            matches.filter(col("text_key") != col("first_key"))
            if keep_first
            else matches
        )

    template_lines = find_lines_to_drop(lines, "template_key", rules.min_documents)
    verbatim_lines = find_lines_to_drop(
        checkpoint(_hash_long_lines(docs, rules)), "line_key", 2
    )
    if spare:
        template_lines = checkpoint(template_lines)
        verbatim_lines = checkpoint(verbatim_lines)
        verbatim_lines = _exclude_near_duplicates(
            verbatim_lines, template_lines, docs, spare
        )
    return _remove_lines(docs, template_lines.unionByName(verbatim_lines))


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring ``template`` with its ``n_documents`` and ``first_doc_id``."""
    templates = _find_recurring(
        parse_lines(docs, rules), "template", rules.min_documents
    )
    return templates.select(
        "template", "n_documents", col("first.holder").alias("first_doc_id")
    )


def parse_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Extract the ``template`` of each potentially recurring line in each distinct text.

    A token's *support* is the number of texts that contain it at the same position in the same
    leaf. A line's support is the highest support reached by ``constant_share`` of its tokens, and
    tokens with less than half of that become wildcards. Lines whose support is below
    ``min_documents`` are filtered out.
    """
    line_cols = [*_LINE_KEY, "holder", "n_tokens"]
    tokens = (
        checkpoint(_get_frequent_leaf_lines(docs, rules))
        .withColumn("tokens", _explode_non_null(_tokenize("line")))
        .withColumn("n_tokens", F.size("tokens"))
        .select(*line_cols, "leaf", posexplode("tokens").alias("place", "token"))
        .withColumn("token", _mask_variable_token(col("token")))
        .withColumn("node", xxhash64("leaf", "place", "token"))
    )
    supports = tokens.groupBy("node").agg(count_distinct("text_key").alias("support"))
    supports = broadcast_if_small_result(
        supports.filter(col("support") >= rules.min_documents)
    )
    fields = sort_array(collect_list(struct("place", "token", "support")))
    lines = (
        tokens.join(supports, "node").groupBy(*line_cols).agg(fields.alias("fields"))
    )

    def fill_wildcards(constants: Column) -> Column:
        def append_wildcards(field: Column, index: Column) -> Column:
            next_position = coalesce(get(constants, index + 1)["place"], "n_tokens")
            gap = repeat(lit(f" {WILDCARD}"), next_position - field["place"] - 1)
            return concat(field["token"], gap)

        prefix = repeat(lit(f"{WILDCARD} "), constants[0]["place"])
        return concat(prefix, array_join(transform(constants, append_wildcards), " "))

    def build_template(line_support: Column) -> Column:
        constants = F.filter(
            "fields", lambda field: 2 * field["support"] >= line_support
        )
        return when(line_support.isNotNull(), bind_once(constants, fill_wildcards))

    min_constants = greatest(
        lit(1), ceil(F.round(col("n_tokens") * rules.constant_share, 6))
    )
    line_support = try_element_at(
        sort_array("fields.support", asc=False), min_constants.cast("int")
    )
    parsed = lines.select(
        *_LINE_KEY,
        "holder",
        _explode_non_null(bind_once(line_support, build_template)).alias("template"),
    )
    return parsed.withColumn("template_key", _hash_key("template"))


def _get_frequent_leaf_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the lines in parse tree leaves that have at least ``min_documents`` lines.

    Smaller leaves cannot contain a recurring template, so pruning avoids shuffling their tokens.
    """

    def compute_leaf_key(tokens: Column) -> Column:
        leading = transform(
            F.slice(tokens, 1, rules.leading_tokens), _mask_variable_token
        )
        return when(F.size(tokens) > 0, xxhash64(F.size(tokens), leading))

    lines = _explode_lines(docs).select(
        "*",
        _explode_non_null(bind_once(_tokenize("line"), compute_leaf_key)).alias("leaf"),
    )
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= rules.min_documents)
    )
    return (
        lines.join(broadcast_if_small_result(frequent_leaves.select("leaf")), "leaf")
        .groupBy(*_LINE_KEY, "leaf", "line")
        .agg(F.min("doc_id").alias("holder"))
    )


def _hash_long_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Hash each long line, ignoring leading and trailing whitespace."""
    trimmed_line = btrim("line", lit(_WHITESPACE))
    n_tokens = F.size(split(trimmed_line, f"[{_WHITESPACE}]+", rules.long_tokens))
    return (
        _explode_lines(docs)
        .filter((trimmed_line != "") & (n_tokens >= rules.long_tokens))
        .select(
            *_LINE_KEY,
            col("doc_id").alias("holder"),
            _hash_key(trimmed_line).alias("line_key"),
        )
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    return (
        select_id_and_text(docs)
        .withColumn("text_key", _hash_key("text"))
        .select(
            "doc_id",
            "text_key",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
    )


def _exclude_near_duplicates(
    verbatim_lines: DataFrame,
    template_lines: DataFrame,
    docs: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Return verbatim lines whose text is not a near duplicate of the first text containing them.

    Texts are compared after their template lines are removed.
    """
    pair_cols = ["text_key", "first_key"]
    pairs = checkpoint(
        verbatim_lines.join(template_lines, _LINE_KEY, "left_anti")
        .select(*pair_cols)
        .distinct()
    )
    paired_keys = pairs.select(explode(array(*pair_cols)).alias("text_key")).distinct()
    texts = select_id_and_text(docs).select("text", _hash_key("text").alias("text_key"))
    texts = _remove_lines(
        prefilter_if_broadcastable(texts, paired_keys).distinct(), template_lines
    )
    texts = checkpoint(texts.select("text_key", "text"))

    def is_below_threshold(sets: Column) -> Column:
        overlap = F.size(array_intersect(sets[0], sets[1])).cast("long")
        union_size = F.size(sets[0]).cast("long") + F.size(sets[1]) - overlap
        return (
            overlap * config.threshold.denominator
            < union_size * config.threshold.numerator
        )

    shingle_sets = array(
        *(
            _hash_shingles(text_col, config.shingle_words)
            for text_col in ("text", "first_text")
        )
    )
    dissimilar_pairs = (
        pairs.join(texts, "text_key")
        .join(texts.toDF("first_key", "first_text"), "first_key")
        .filter(bind_once(shingle_sets, is_below_threshold))
    )
    return verbatim_lines.join(
        dissimilar_pairs.select(*pair_cols), pair_cols, "left_semi"
    )


def _hash_shingles(text_col: str, size: int) -> Column:
    """Return a text's distinct shingle hashes, tokenized as in :mod:`~shoalbook.llm.shingles`."""

    def hash_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(lit(1), F.size(words) - size + 1))
        return transform(starts, lambda start: xxhash64(F.slice(words, start, size)))

    lowercased = translate(text_col, ascii_uppercase, ascii_lowercase)
    return array_distinct(bind_once(_tokenize(lowercased), hash_ngrams))


def _remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    dropped = lines.groupBy("text_key").agg(collect_set("line_no").alias("dropped"))

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), F.size(all_lines) - 1), "dropped"
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    rows = docs.select(pack_row(), _hash_key(null_to_empty("text")).alias("text_key"))
    cleaned = bind_once(split("row.text", "\n"), join_remaining_lines)
    return unpack_row(
        join_null_safe(rows, dropped, ["text_key"], "left"),
        text=when(col("dropped").isNull(), col("row.text")).otherwise(cleaned),
        n_dropped_lines=zeroifnull(array_size("dropped")).cast("long"),
    )


def _find_recurring(lines: DataFrame, key: str, min_documents: int) -> DataFrame:
    occurrences = lines.groupBy(key, "text_key").agg(F.min("holder").alias("holder"))
    first_occurrence = F.min(struct("holder", "text_key"))
    return (
        occurrences.groupBy(key)
        .agg(count("*").alias("n_documents"), first_occurrence.alias("first"))
        .filter(col("n_documents") >= min_documents)
    )


def _explode_non_null(value: Column) -> Column:
    """Return the value, dropping rows where it is null. A filter would evaluate it twice."""
    return explode(array_compact(array(value)))


def _tokenize(line: Column | str) -> Column:
    return regexp_extract_all(line, lit(WORD_PATTERN), 0)


def _mask_variable_token(token: Column) -> Column:
    return when(token.rlike(_VARIABLE_PATTERN), WILDCARD).otherwise(token)


def _hash_key(text: Column | str) -> Column:
    return unhex(md5(text))
