"""Tests for source mixing: Poisson resampling, target weights and seeded shuffling."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shoalbook.llm.mixing import mix, poisson_quantile, compute_source_rates
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'123456789' AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        log_pmf = (
            k * math.log(mean) - mean - math.lgamma(k + 1) for k in itertools.count()
        )
        cdf = itertools.accumulate(map(math.exp, log_pmf))
        return next(k for k, cumulative in enumerate(cdf) if cumulative >= probability)

    cases = list(
        itertools.product([1e-12, 0.1, 0.5, 0.9, 1 - 1e-9], [0.01, 1.0, 3.7, 2000.0])
    )
    df = spark.createDataFrame([*cases, (0.999, 0.0)], "p double, mean double")
    expected = [(*case, reference_quantile(*case)) for case in cases] + [
        (0.999, 0.0, 0)
    ]
    assert_same_rows(df.select("*", poisson_quantile(df.p, df.mean)), expected)


def test_computes_rates_from_weights_or_temperature(docs):
    weighted_df = compute_source_rates(
        docs, {"web": 3, None: 1, "absent": 9}, epochs=1.2
    )
    expected = [
        ("web", 90_000, 0.75, 1.0),
        ("books", 9000, 0.0, 0.0),
        (None, 1000, 0.25, 30.0),
    ]
    assert_same_rows(weighted_df, expected)
    temperature_scaled_df = compute_source_rates(docs.where("doc_id >= 9000")).select(
        "source", "weight"
    )
    assert_same_rows(temperature_scaled_df, [("books", 0.75), (None, 0.25)])
    with pytest.raises(ValueError, match="Weights"):
        compute_source_rates(docs, {"web": -1})


def test_mix_matches_target_weights_and_is_deterministic_per_seed(docs):
    rates_df = compute_source_rates(docs, {"web": 0.5, "books": 0.3, None: 0.2})
    mixed_pdf = mix(docs, rates_df).toPandas()
    proportions = mixed_pdf.source.fillna("null").value_counts() / 10_000
    assert proportions.to_dict() == pytest.approx(
        {"web": 0.5, "books": 0.3, "null": 0.2}, abs=0.02
    )
    book_copy_counts = np.bincount(mixed_pdf.doc_id)[9000:9900]
    assert book_copy_counts.var() == pytest.approx(book_copy_counts.mean(), rel=0.15)
    copies_by_doc = mixed_pdf.groupby("doc_id")
    assert (copies_by_doc.copy_no.nunique() == copies_by_doc.n_copies.max()).all()
    assert (
        mixed_pdf.shuffle_key.is_monotonic_increasing
        and abs(mixed_pdf.doc_id.autocorr()) < 0.05
    )

    assert mix(docs.repartition(5), rates_df).toPandas().equals(mixed_pdf)
    assert not mix(docs, rates_df, seed=1).toPandas().doc_id.equals(mixed_pdf.doc_id)


def test_edge_case_rows_are_copied_unchanged(spark):
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {"source": lit("s"), "copy_no": lit("x")}
    )
    mixed_df = mix(docs, compute_source_rates(docs, epochs=12))
    assert mixed_df.columns == [*docs.columns, "n_copies", "shuffle_key"]
    added_columns = ("copy_no", "n_copies", "shuffle_key")
    assert set(collect_sorted_rows(mixed_df.drop(*added_columns))) == set(
        collect_sorted_rows(docs.drop(*added_columns))
    )
