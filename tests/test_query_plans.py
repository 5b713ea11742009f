"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from shoalbook.cli import discover_jobs
from shoalbook.loads import jobs as loads
from shoalbook.operators import joins
from shoalbook.reports.catch_matrix import MATRIX_TABLES, build_matrix_cells
from tests.tables import lines


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_aqe_splits_skewed_self_join_with_aggregate(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000, numPartitions=8).withColumn(
        "key", expr("least(id, 1000)")
    )
    agg_df = df.groupBy("key").agg(F.min("id").alias("first"))
    joined_df = joins.join_null_safe(df, agg_df, ["key"]).filter("id > first + 98000")
    assert len(joined_df.collect()) == 999
    assert "skew=true" in get_physical_plan(joined_df)
