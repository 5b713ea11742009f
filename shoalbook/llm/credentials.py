"""Detect secrets in text and link the parts of multipart credentials.

*Strong* patterns are always reported. *Weak* ones, such as usernames, hosts and random-looking
strings, are common in harmless text. They are reported only if an interval join finds a
complementary part nearby in the same scope: an identifier or endpoint needs a secret, and a secret
needs an identifier or endpoint. A scope is a paragraph, so the join needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoalbook.llm.batches import split_batches
from shoalbook.llm.frames import prepare_arrow_input, bind_once


class CredentialRule(NamedTuple):
    """A regex whose last capture group (or full match, if it has none) is a credential part."""

    kind: str
    is_secret: bool
    is_strong: bool
    pattern: str
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
RULES = (
    CredentialRule(
        "assign",
        True,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    CredentialRule("access", False, True, r"AKIA[A-Z0-9]{12,}"),
    CredentialRule("hex", True, True, r"[0-9a-f]{32,}"),
    CredentialRule("identifier", False, False, r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16}\b"),
    CredentialRule("identifier", False, False, r"://([^\s:/@]+):[^\s/@]+@"),
    CredentialRule(
        "identifier",
        False,
        False,
        rf"(?i)(?:user(?:_?name|_?id)?|login|uid|(?:client|key|app)_?id|account_?(?:name|s?id))"
        rf"{_ASSIGNMENT_PATTERN}([\w.@+-]{{2,}})",
    ),
    CredentialRule("secret", True, False, r"://[^\s:/@]+:([^\s/@]+)@"),
    CredentialRule(
        "secret",
        True,
        False,
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|account|secret)_?key)"""
        rf"""{_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
    ),
    CredentialRule(
        "secret",
        True,
        False,
        r"""(?:^|[\s"'=,])([A-Za-z0-9+][A-Za-z0-9+/]{31,}={0,2})""",
    ),
    CredentialRule(
        "endpoint", False, False, r"://(?:[^\s/@]+@)?(\w[\w.-]*\w(?::\d+)?)"
    ),
    CredentialRule(
        "endpoint",
        False,
        False,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:\w+://)?(\w[\w.-]*\w(?::\d+)?)",
    ),
    CredentialRule("endpoint", False, False, r"\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b"),
)
STRONG_KINDS = tuple(rule.kind for rule in RULES if rule.is_strong)

_SCOPE_END = r"\n[ \t\r]*\n"
_POSITION_FIELDS = ("start", "end", "partner_start", "match_start")
_SPAN_FIELDS = {"kind": pa.string(), **dict.fromkeys(_POSITION_FIELDS, pa.int64())}
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)


class _RuleMatch(NamedTuple):
    start: int
    rule_no: int
    end: int
    match_start: int


def scan_credentials(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return each row's ``doc_id`` and credential ``spans``, sorted by start and then by rule.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the
    ``partner_start`` of the nearest complementary part within ``max_distance``, with ties going to
    the earlier one. Strong spans may overlap; a weak span that overlaps a strong one is dropped.
    A span covers only the value to redact. ``match_start`` is the start of its rule's full match.

    Null or empty text has no spans. Null IDs and duplicate rows are preserved, other columns are
    ignored, and empty input produces no rows.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"].cast(pa.large_binary())
            # Prefilter with one vectorized regex pass per rule, so most texts skip the span search.
            hits = np.array(
                [pc.match_substring_regex(texts, rule.pattern) for rule in RULES]
            )
            spans = [[] for _ in range(len(texts))]
            for row in np.flatnonzero(hits.any(axis=0)):
                text = texts[row].as_py().decode(errors="replace")
                spans[row] = _link_partner_spans(
                    text,
                    _find_rule_matches(text, np.flatnonzero(hits[:, row])),
                    max_distance,
                )
            yield pa.record_batch([batch["doc_id"], spans], _FINDINGS_SCHEMA)

    return prepare_arrow_input(docs).mapInArrow(
        scan_partition, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def expand_to_full_matches(spans: Column | str) -> Column:
    """Expand each strong span from :func:`scan_credentials` to its full regex match.

    An assignment then starts at its keyword, so spans are re-sorted by ``start`` and then by the
    ``rank`` of their ``kind`` among the rules. Each span's ``end`` is unchanged.
    """

    def expand_span(span: Column) -> Column:
        kind = span["kind"]
        start = when(kind.isin(*STRONG_KINDS), span["match_start"]).otherwise(
            span["start"]
        )
        rank = array_position(lit([rule.kind for rule in RULES]), kind)
        return struct(
            start.alias("start"),
            rank.alias("rank"),
            kind.alias("kind"),
            span["end"].alias("end"),
        )

    return sort_array(transform(spans, expand_span))


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping spans from :func:`scan_credentials` with ``mask``."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(span["start"] >= acc["end"], concat(gap, lit(mask))).otherwise(
            ""
        )
        end = greatest(acc["end"], span["end"].cast("int"))
        return struct(concat(acc["text"], segment).alias("text"), end.alias("end"))

    masked = aggregate(
        spans, struct(lit("").alias("text"), lit(0).alias("end")), mask_span
    )
    return bind_once(
        masked, lambda acc: concat(acc["text"], substr(text, acc["end"] + 1))
    )


def _find_rule_matches(text: str, rule_indices: Iterable[int]) -> list[_RuleMatch]:
    """Return all strong matches, plus weak ones that overlap no strong or earlier kept match."""
    strong, weak = [], []
    for rule_index in rule_indices:
        rule = RULES[rule_index]
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex or 0)
            if end - start >= rule.min_length:
                part = _RuleMatch(start, rule_index, end, match.start())
                (strong if rule.is_strong else weak).append(part)
    strong.sort()
    max_strong_ends = [0, *accumulate((part.end for part in strong), max)]
    accepted_weak, last_weak_end = [], 0
    for part in sorted(weak):
        if (
            max(last_weak_end, max_strong_ends[bisect_left(strong, (part.end,))])
            <= part.start
        ):
            accepted_weak.append(part)
            last_weak_end = part.end
    return sorted(strong + accepted_weak)


def _link_partner_spans(
    text: str, parts: list[_RuleMatch], max_distance: int
) -> list[dict]:
    scope_ends = [match.start() for match in re.finditer(_SCOPE_END, text)]
    groups: dict[tuple[int, bool], list[_RuleMatch]] = defaultdict(list)
    for part in parts:
        groups[
            bisect_left(scope_ends, part.start), RULES[part.rule_no].is_secret
        ].append(part)
    partners = {}
    for (scope, is_secret), group in groups.items():
        partners.update(
            _nearest(group, groups.get((scope, not is_secret), []), max_distance)
        )
    return [
        {
            "kind": RULES[part.rule_no].kind,
            "start": part.start,
            "end": part.end,
            "partner_start": partners.get(part),
            "match_start": part.match_start,
        }
        for part in parts
        if RULES[part.rule_no].is_strong or part in partners
    ]


def _nearest(
    parts: list[_RuleMatch], candidates: list[_RuleMatch], max_distance: int
) -> Iterator[tuple[_RuleMatch, int]]:
    """Pair each part with the start of its nearest non-overlapping candidate, if within range."""
    by_end = sorted(candidates, key=lambda other: other.end)
    for part in parts:
        before = bisect_right(by_end, part.start, key=lambda other: other.end)
        after = bisect_left(candidates, (part.end,))
        gaps = [
            (part.start - other.end, other.start)
            for other in by_end[before - 1 : before]
        ]
        gaps += [
            (other.start - part.end, other.start)
            for other in candidates[after : after + 1]
        ]
        if gaps and min(gaps)[0] <= max_distance:
            yield part, min(gaps)[1]
