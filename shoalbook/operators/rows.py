"""Helpers for filtering, combining, deduplicating and updating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when


def filled(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it pushes down to Parquet."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_config_rows(
    df: DataFrame, table_name: str, limit: int = 10_000
) -> list[Row]:
    """Collect a hand-maintained config table. Raises above ``limit`` rows instead of truncating."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"The table {table_name} may have at most {limit} rows.")
    return rows


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Map-side aggregation keeps hot keys cheap."""
    return _extreme_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key; the counterpart of :func:`latest_per_key`."""
    return _extreme_per_key(df, keys, order_by, F.min)


def _extreme_per_key(df, keys, order_by, agg_func) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def update_where(df: DataFrame, condition: Column, **values) -> DataFrame:
    """Update columns on the rows matching ``condition``, preserving the column types."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: when(condition, lit(value).cast(dtypes[name])).otherwise(col(name))
            for name, value in values.items()
        }
    )
