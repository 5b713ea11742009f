"""Test that sketch estimates stay within their error bounds."""

import pytest
from pyspark.sql.functions import col, lit

from shoalbook.analysis import sketches
from tests.comparing import connect, collect_sorted_rows


def test_duplicates_do_not_affect_high_cardinality_estimate(spark):
    df = spark.range(50_000, numPartitions=1).withColumns(
        {
            "reporter": col("id").cast("string"),
            "area_code": lit("31"),
            "year": lit(2001),
        }
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            sketches.estimate_distinct_reporters(catches_df, 14), "reporters"
        )
        for catches_df in (df, df.union(df).repartition(5))
    )
    assert baseline == with_duplicates and baseline[0][0] == pytest.approx(
        50_000, rel=0.03
    )
