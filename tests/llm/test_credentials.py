"""Tests for credential detection and redaction.

Strong matches are always reported; weak matches require a complementary match nearby.
"""

import hashlib
import random
import re

from shoalbook.llm import credentials
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents

# All credentials in this file are fake test values.
ACCESS_KEY_ID = "AKIA" + "TEST" * 4
SECRET_KEY = "made/UpKey0" * 4
CASES = {
    f"é😀 {ACCESS_KEY_ID} {SECRET_KEY}": [
        ("access", ACCESS_KEY_ID),
        ("secret", SECRET_KEY),
    ],
    f"{SECRET_KEY} alone": [],
    f"{ACCESS_KEY_ID}\n \n{SECRET_KEY}": [("access", ACCESS_KEY_ID)],
    f"{ACCESS_KEY_ID}{' ' * 200}{SECRET_KEY}": [
        ("access", ACCESS_KEY_ID),
        ("secret", SECRET_KEY),
    ],
    f"{ACCESS_KEY_ID}{' ' * 201}{SECRET_KEY}": [("access", ACCESS_KEY_ID)],
    "user=ann host=db.invalid": [],
    "pwd=h4x!": [],
    "user=ann\npwd=h4x!\nhost = 'db.invalid:5432'": [
        ("identifier", "ann"),
        ("secret", "h4x!"),
        ("endpoint", "db.invalid:5432"),
    ],
    "see sql://ann:h4x@db.invalid/x": [
        ("identifier", "ann"),
        ("secret", "h4x"),
        ("endpoint", "db.invalid"),
    ],
    "https://a.invalid/ API_KEY: 'abcd1234'": [
        ("endpoint", "a.invalid"),
        ("assign", "abcd1234"),
    ],
    f"token={'0f' * 16}": [("assign", "0f" * 16), ("hex", "0f" * 16)],
    "token=secret: abcdefghij": [],
    "to\N{KELVIN SIGN}en=abcdefghij": [],
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    spans_by_doc = dict(
        credentials.scan_credentials(documents(spark, list(enumerate(CASES)))).collect()
    )
    for doc_id, (text, expected) in enumerate(CASES.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]
        ] == expected
    assert [span.partner_start for span in spans_by_doc[0]] == [24, 3]


def test_redaction_merges_overlapping_spans(spark):
    docs = documents(
        spark, [(1, f"😀 token={'0f' * 16}, {ACCESS_KEY_ID}."), (2, "clean"), (3, None)]
    )
    spans_df = credentials.scan_credentials(docs).withColumnRenamed("spans", "found")
    redacted_text = credentials.redact(docs.text, spans_df.found)
    redacted_df = docs.join(spans_df, "doc_id").select("doc_id", redacted_text)
    assert collect_sorted_rows(redacted_df) == [
        (1, "😀 token=[REDACTED], [REDACTED]."),
        (2, "clean"),
        (3, None),
    ]
