"""Build the citations and species groups that are referenced but missing from the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shoalbook.functions.text import match_key
from shoalbook.operators.numbering import consecutive_ids
from shoalbook.operators.rows import union_all
from shoalbook.sources.deliveries import records


def build_missing_citations(
    stored_df: DataFrame,
    supplied_df: DataFrame,
    file_lines: DataFrame,
    *fact_dfs: DataFrame
) -> DataFrame:
    """Return the supplied citations plus a placeholder per unknown id, with reference counts."""
    delivered_dfs = (
        records(file_lines, layout, "citation_id") for layout in ("results", "sources")
    )
    referenced_ids = union_all(
        df.select("citation_id") for df in (*fact_dfs, *delivered_dfs)
    ).dropna()
    reference_counts = referenced_ids.groupBy("citation_id").agg(
        count("*").alias("referring_rows")
    )
    is_placeholder = col("is_supplied").isNull()
    return (
        reference_counts.join(stored_df, "citation_id", "left_anti")
        .join(supplied_df.withColumn("is_supplied", lit(True)), "citation_id", "full")
        .withColumn("text", when(is_placeholder, "Placeholder").otherwise(col("text")))
        .withColumn("status", when(is_placeholder, "current").otherwise(col("status")))
    )


def build_missing_groups(
    stored_df: DataFrame, supplied_df: DataFrame, file_lines: DataFrame
) -> DataFrame:
    """Return the supplied groups plus one per unknown name in the results, with reference counts."""
    join_key = match_key("group_name").alias("key")
    known_groups = stored_df.union(supplied_df)
    name_counts = (
        records(file_lines, "results", "group_name")
        .groupBy("group_name")
        .count()
        .dropna()
    )
    reference_counts = name_counts.groupBy(join_key).agg(
        F.min("group_name").alias("group_name"), F.sum("count").alias("referring_rows")
    )
    missing_groups = reference_counts.join(
        known_groups.select(join_key), "key", "left_anti"
    )
    missing_groups = missing_groups.withColumn("status", lit("current"))
    first_id = (known_groups.agg(F.max("group_id")).first()[0] or 0) + 1
    return union_all(
        [
            consecutive_ids(missing_groups, "group_id", first_id, ["group_name"]),
            supplied_df.select("*", join_key).join(
                reference_counts.drop("group_name"), "key", "left"
            ),
        ]
    )
