"""Integrity checks for the stored tables. Fact tables are aggregated by key before any join."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from shoalbook.functions.numbers import total
from shoalbook.operators.joins import broadcast_if_small_input
from shoalbook.operators.rows import union_all
from shoalbook.sources.schemas import id_column


def count_invalid_foreign_keys(
    facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and dangling foreign keys for each pair of fact table and dimension.

    Both mappings are keyed by table name. Each fact table is scanned once for all dimensions.
    """
    fk_columns = [id_column(name) for name in dimensions]
    fk_array = array(*fk_columns)
    dimension_keys = union_all(
        dim_df.select(lit(position), column, lit(True)).toDF("pos", "id", "known")
        for position, (column, dim_df) in enumerate(
            zip(fk_columns, dimensions.values())
        )
    )
    fk_counts = union_all(
        fact_df.select(
            lit(name).alias("table_name"), posexplode(fk_array).alias("pos", "id")
        )
        .groupBy("table_name", "pos", "id")
        .count()
        for name, fact_df in facts.items()
    )
    # Placeholder rows keep empty tables in the report without affecting the counts.
    placeholder_rows = (
        dimension_keys.sparkSession.range(len(fk_columns), numPartitions=1)
        .select(col("id").cast("int").alias("pos"))
        .withColumn("table_name", explode(lit(list(facts))))
    )
    is_dangling = col("id").isNotNull() & col("known").isNull()
    return (
        union_all(
            [fk_counts.join(dimension_keys, ["pos", "id"], "left"), placeholder_rows]
        )
        .groupBy("table_name", get(lit(fk_columns), "pos").alias("column_name"))
        .agg(
            total(when(col("id").isNull(), col("count"))).alias("null_rows"),
            total(when(is_dangling, col("count"))).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_ids"),
        )
    )


def compute_bridge_coverage(captures: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute the catch per area that reports drop (no bridge row) or duplicate (several rows)."""
    stock_key = ["area_id", "species_id"]
    catch_totals = captures.groupBy(*stock_key).agg(
        count("*").alias("n"), F.sum("quantity").alias("quantity")
    )
    bridge_counts = bridge.groupBy(*stock_key).agg(count("*").alias("copies"))
    row_count = col("n")
    quantity = col("quantity")
    match_count = col("copies")
    return (
        catch_totals.join(broadcast_if_small_input(bridge_counts), stock_key, "left")
        .groupBy("area_id")
        .agg(
            F.sum(row_count).alias("stored_rows"),
            total(when(match_count.isNull(), row_count)).alias("dropped_rows"),
            total(when(match_count > 1, row_count)).alias("multiplied_rows"),
            total(quantity).alias("stored_quantity"),
            total(when(match_count.isNull(), quantity)).alias("dropped_quantity"),
            total(quantity * match_count).alias("reported_quantity"),
        )
    )


def count_citation_usage(
    citations: DataFrame, captures: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Count the stored rows that reference each citation, directly or through its group."""
    facts = union_all(
        fact_df.select(
            "citation_id", "citation_group_id", "year", lit(1).alias(count_col)
        )
        for count_col, fact_df in (
            ("capture_rows", captures),
            ("assessment_rows", assessments),
        )
    )
    count_exprs = [
        total(name).alias(name) for name in ("capture_rows", "assessment_rows")
    ]
    reference_counts = facts.groupBy(
        col("citation_id").alias("cited_id"), "citation_group_id"
    ).agg(
        *count_exprs,
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year")
    )
    groups = citations.groupBy("citation_group_id").agg(
        collect_list("citation_id").alias("ids")
    )
    direct_ids = array("cited_id")
    usage_df = reference_counts.join(
        broadcast_if_small_input(groups), "citation_group_id", "left"
    ).withColumn(
        "citation_id", explode(array_union(direct_ids, coalesce("ids", direct_ids)))
    )
    return (
        citations.join(usage_df, "citation_id", "left")
        .groupBy("citation_id", "status")
        .agg(
            *count_exprs,
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year")
        )
    )
