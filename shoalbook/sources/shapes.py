"""Helpers for conforming DataFrames to a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from shoalbook.sources.schemas import Schema


def conform_to_schema(df: DataFrame, target_schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, in order, filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        [
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in target_schema.items()
        ]
    )


def empty_table(spark: SparkSession, target_schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).limit(0), target_schema)
