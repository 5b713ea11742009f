"""Helpers for joining large tables to dimension tables and to their own aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import BinaryType, StringType

from shoalbook.operators.lineage import checkpoint

BROADCAST_MAX_INPUT_BYTES = 16 * 2**20
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_TEXT_BYTES = 32 * 2**20


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables in the query plan, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_if_small_input(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if its source tables are small.

    Spark estimates a join's size as the product of its inputs, so it would otherwise shuffle the
    fact table to join a lookup of a few thousand rows. Above the threshold the join does shuffle,
    and adaptive query execution (AQE) handles skewed keys.
    """
    return broadcast(df) if get_input_bytes(df) <= BROADCAST_MAX_INPUT_BYTES else df


def broadcast_if_small_result(df: DataFrame) -> DataFrame:
    """Checkpoint a flat DataFrame derived from unbounded inputs, and broadcast it if it is small.

    Checks both the row count and the size of string and binary columns. If either exceeds its
    threshold, a sort-merge join is hinted instead.
    """
    df = checkpoint(df)
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def prefilter_if_broadcastable(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on ``keys_df`` to reduce a later shuffle, but only if the keys can be broadcast."""
    keys_df = checkpoint(keys_df)
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if is_broadcastable(keys_df)
        else df
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, how: str = "left", **join_keys: Column
) -> DataFrame:
    """Join a lookup table on computed join keys, then drop the key columns.

    Each keyword argument maps a column of ``lookup_df`` to the expression on ``df`` it must equal.
    """
    return (
        df.withColumns(join_keys)
        .join(broadcast_if_small_input(lookup_df), list(join_keys), how)
        .drop(*join_keys)
    )


def flag_lookup_matches(
    df: DataFrame, lookup_df: DataFrame, flag_col: str, **join_keys: Column
) -> DataFrame:
    """Add a boolean column for whether :func:`join_lookup` would match, without duplicating rows."""
    distinct_keys = (
        lookup_df.select(*join_keys).distinct().withColumn(flag_col, lit(True))
    )
    return join_lookup(df, distinct_keys, **join_keys).fillna(False, [flag_col])


def join_null_safe(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table with one row per key, using null-safe equality.

    Use this instead of a window function when a group's size is unbounded. The null-safe
    comparison reshuffles a summary even if it is grouped by the same keys, which lets AQE split
    skewed partitions.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(summary_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialised DataFrame with a flat schema is small enough to broadcast."""
    text_cols = (
        f.name for f in df.schema if isinstance(f.dataType, StringType | BinaryType)
    )
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in text_cols), lit(0).cast("long")
    )
    row_count, text_bytes = df.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    return row_count <= BROADCAST_MAX_ROWS and text_bytes <= BROADCAST_MAX_TEXT_BYTES
