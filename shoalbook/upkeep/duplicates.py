"""Deduplicate locations that were registered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from shoalbook.loads.locations import location_ids_by_code
from shoalbook.operators.components import build_edges_by_key
from shoalbook.operators.joins import join_null_safe
from shoalbook.operators.rows import filled, union_all

_CATCH_DEDUP_KEY = [
    "kept_id",
    "area_id",
    "species_id",
    "year",
    "quantity",
    "citation_id",
]


def find_duplicate_locations(locations: DataFrame) -> DataFrame:
    """Map each location that shares a normalized code to the lowest id in its group, ``kept_id``."""
    keyed_locations = location_ids_by_code(locations.filter(col("location_code") != ""))
    return build_edges_by_key(keyed_locations, "location_id", "location_key").toDF(
        "location_id", "kept_id"
    )


def get_duplicate_location_catches(
    captures: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return the catches of the duplicate locations.

    ``is_double`` flags catches that also exist under a lower location id in the same group.
    """
    mapped_df = captures.join(id_mapping, "location_id")
    lowest_ids = mapped_df.groupBy(*_CATCH_DEDUP_KEY).agg(
        F.min("location_id").alias("lowest_id")
    )
    is_duplicate = col("location_id") > col("lowest_id")
    return join_null_safe(mapped_df, lowest_ids, _CATCH_DEDUP_KEY).withColumn(
        "is_double", is_duplicate
    )


def remap_location_ids(
    df: DataFrame, id_mapping: DataFrame, mapped_df: DataFrame
) -> DataFrame:
    """Replace the rows of duplicate locations with ``mapped_df``, remapped to ``kept_id``.

    Rows with a null location id bypass the join.
    """
    has_location = filled("location_id")
    unaffected_df = df.filter(has_location).join(id_mapping, "location_id", "left_anti")
    remapped_df = mapped_df.withColumn("location_id", col("kept_id"))
    return union_all([df.filter(~has_location), unaffected_df, remapped_df])


def count_rows_per_location(
    id_mapping: DataFrame, catches: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Count the catches, duplicate catches and assessments of each location in the mapping."""
    id_columns = ("location_id", "kept_id")
    count_dfs = [
        id_mapping,
        catches.selectExpr(
            *id_columns, "1 AS catch_rows", "int(is_double) AS dropped_rows"
        ),
        assessments.selectExpr(*id_columns, "1 AS assessment_rows"),
    ]
    count_columns = ("catch_rows", "dropped_rows", "assessment_rows")
    return (
        union_all(count_dfs)
        .groupBy(*id_columns)
        .agg(*(zeroifnull(F.sum(n)).alias(n) for n in count_columns))
    )
