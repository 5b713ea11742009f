"""End-to-end tests for the corpus pipeline, including handling of empty input."""

import pytest

import corpus_pipeline
from tests.llm.corpus import write_corpus

NOTICE_TEMPLATE = "Shared on day {} by the editors."


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []
