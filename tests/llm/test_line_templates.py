"""Tests that lines matching recurring templates are dropped and all other lines are preserved."""

import re

import pytest

from shoalbook.llm.line_templates import (
    NearDuplicateConfig,
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
)

RULES = TemplateRules(min_documents=3)
NAMES = ["ann", "bob", "cem", "dee", "ann", "eve", "ann", "fay"]


def make_page_lines(page_index: int) -> list[str]:
    return [
        f"Posted by {NAMES[page_index]} on 2024-01-0{page_index + 1} in News",
        "",
        generate_prose(100 + page_index, 40),
        f"{page_index + 7} people  like this" + "\r" * (page_index % 2),
        "All rights reserved.",
    ]


@pytest.fixture(scope="module")
def pages():
    return [(100 + i, "\n".join(make_page_lines(i))) for i in range(8)]


def test_variable_fields_become_wildcards(spark, pages):
    assert collect_sorted_rows(
        find_recurring_templates(documents(spark, pages), RULES)
    ) == [
        ("<*> people like this", 8, 100),
        ("All rights reserved.", 8, 100),
        ("Posted by <*> on <*> in News", 8, 100),
    ]


def test_drops_only_lines_recurring_across_distinct_texts(spark, pages):
    unchanged_rows = [
        *make_edge_case_rows(),
        (200, "Posted by mistake and never seen again"),
        (201, "once more\n" * 20),
        (202, "in two texts\nonly"),
        (203, "in two texts"),
        *((300 + i, "an exact copy\nof two lines") for i in range(5)),
    ]
    template_only_rows = [
        (400, "All rights reserved.\nAll rights reserved."),
        (None, "All rights reserved."),
    ]
    docs = documents(spark, [*pages, pages[0], *unchanged_rows, *template_only_rows])
    result = drop_template_lines(docs.withColumn("n_dropped_lines", docs.text), RULES)
    assert_same_rows(
        result.select("doc_id", "text", "n_dropped_lines"),
        [
            *((100 + i, "\n".join(make_page_lines(i)[1:3]), 3) for i in [0, *range(8)]),
            *((*row, 0) for row in unchanged_rows),
            (400, "", 2),
            (None, "", 1),
        ],
    )
    assert result.columns == [*docs.columns, "n_dropped_lines"]
    assert (
        set(result.first()[2:-1]) == {"mine"}
        and len(result.columns) == len(CONFLICTING_COLUMNS) + 3
    )
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))


def test_keep_first_preserves_templates_in_first_document_and_its_duplicates(
    spark, pages
):
    docs = documents(spark, [*pages, (500, pages[0][1])])
    result = drop_template_lines(docs, RULES, keep_first=True)
    dropped_counts = collect_sorted_rows(result, "doc_id", "n_dropped_lines")
    assert dropped_counts == [(100, 0), *((100 + i, 3) for i in range(1, 8)), (500, 0)]


def test_drops_long_shared_passage_differing_by_one_word(spark):
    passage = generate_prose(7, 3000).replace("\n", " ")
    rows = [
        (doc_id, f"{name} alone\n{passage} {name}")
        for doc_id, name in enumerate(NAMES[:4])
    ]
    texts = collect_sorted_rows(
        drop_template_lines(documents(spark, rows), RULES), "text"
    )
    assert texts == [(f"{name} alone",) for name in NAMES[:4]]


@pytest.mark.parametrize("count", [10, 50])
def test_field_value_repeated_within_one_document_becomes_wildcard(spark, count):
    # Synthetic bylines: one thread with 60 posts by the same author, plus single-post documents.
    def make_byline(author: str, day: int) -> str:
        return f"Posted by {author} on 2024-01-{day % 28 + 1:02} in News"

    thread = "\n".join(make_byline("ann", day) for day in range(60))
    docs = documents(
        spark, [(0, thread), *((n, make_byline("x" * n, n)) for n in range(1, count))]
    )
    assert collect_sorted_rows(find_recurring_templates(docs)) == [
        ("Posted by <*> on <*> in News", count, 0)
    ]
    dropped_counts = collect_sorted_rows(
        drop_template_lines(docs), "doc_id", "n_dropped_lines"
    )
    assert dropped_counts == [(0, 60), *((n, 1) for n in range(1, count))]


def test_drops_long_verbatim_line_shared_by_two_distinct_texts(spark):
    passage = generate_prose(8, 60).replace("\n", " ")
    five_words = "five words are long enough"
    four_words = "a b c d"
    duplicates = [(4, generate_prose(9)), (5, generate_prose(9))]
    rows = [
        (1, f"one\n{passage}"),
        (2, f"{passage}\r\n{five_words}\n{four_words}"),
        (3, f"{four_words}\n{five_words}"),
    ]
    result = drop_template_lines(documents(spark, [*rows, rows[0], *duplicates]))
    assert_same_rows(
        result.select("doc_id", "text", "n_dropped_lines"),
        [
            (1, "one", 1),
            (1, "one", 1),
            (2, four_words, 2),
            (3, four_words, 1),
            *((*row, 0) for row in duplicates),
        ],
    )


def test_can_preserve_near_duplicates_while_dropping_quoted_lines(spark):
    original = generate_prose(10, 200)
    other = generate_prose(11, 200)
    rows = [
        (1, original),
        (2, f"{original} Indeed."),
        (3, f"{other}\n{original.splitlines()[1]}"),
    ]
    result = drop_template_lines(
        documents(spark, rows), keep_first=True, spare=NearDuplicateConfig()
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [*rows[:2], (3, other)]
