"""Parse tier-1 status sheets, where rows inherit values from headings and preceding rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shoalbook.functions.names import (
    heading_group_id,
    is_heading,
    extract_common_name,
    extract_scientific_name,
)
from shoalbook.functions.text import match_key
from shoalbook.loads import locations
from shoalbook.operators.joins import broadcast_if_small_input, join_lookup
from shoalbook.operators.ordered import forward_fill
from shoalbook.sources.deliveries import records
from shoalbook.species import lookups

STATUS_KEY = ("location_id", "species_id", "alias_id", "group_id", "year", "status")


def flatten_sheets(file_lines_df: DataFrame) -> DataFrame:
    """Return one row per sheet record, with its heading's group and its label's species names.

    Empty labels are forward-filled, even across headings. The fill is partitioned by delivery, so
    values never carry over to another file or to a resent copy of the same file.
    """
    is_heading_row = is_heading("label")
    lines_df = records(file_lines_df, "sheet").withColumns(
        {
            "heading": when(is_heading_row, col("label")),
            "label": when(~is_heading_row, col("label")),
        }
    )
    lines_df = lines_df.withColumns(
        {"is_data": col("heading").isNull(), "delivery": struct("file_name", "sent_at")}
    )
    return (
        forward_fill(lines_df, "delivery", "line_no", ["heading", "label"])
        .filter("is_data")
        .select(
            "row_id",
            "layout",
            "file_name",
            "sent_at",
            "line_no",
            heading_group_id("heading").alias("group_id"),
            extract_common_name("label").alias("common_name"),
            extract_scientific_name("label").alias("scientific_name"),
            "place",
            "location_id",
            "status",
            "assessed",
            "citation_group_id",
            "year",
        )
    )


def resolve_current_ratings(
    sheets_df: DataFrame,
    locations_df: DataFrame,
    citations_df: DataFrame,
    species_df: DataFrame,
    aliases_df: DataFrame,
) -> DataFrame:
    """Return the deduplicated ratings that reference an existing location id and citation group.

    A label may be a scientific or a common name, and yields one row per matching dictionary entry.
    """
    dictionary_df = lookups.dictionary(species_df, aliases_df)
    species_lookup = lookups.index_by_match_key(
        dictionary_df, "scientific_name", "common_name"
    )
    citation_groups_df = broadcast_if_small_input(
        citations_df.select("citation_group_id")
    )
    valid_df = sheets_df.join(
        citation_groups_df, "citation_group_id", "left_semi"
    ).join(locations_df, "location_id", "left_semi")
    return (
        join_lookup(
            valid_df.drop("group_id"), species_lookup, key=match_key("scientific_name")
        )
        .groupBy(*STATUS_KEY, "citation_group_id")
        .agg(F.max("row_id").alias("row_id"))
    )


def resolve_historic_ratings(
    sheets_df: DataFrame,
    locations_df: DataFrame,
    species_df: DataFrame,
    aliases_df: DataFrame,
) -> DataFrame:
    """Join ratings to locations by common name and place, and to species by scientific name.

    Returns one row per matching location and dictionary entry.
    """
    species_lookup = lookups.index_by_match_key(
        lookups.dictionary(species_df, aliases_df), "scientific_name"
    )
    ratings_df = locations.with_place_keys(sheets_df, "place").select(
        "row_id", "scientific_name", "year", "status", *locations.PLACE_KEYS
    )
    return (
        join_lookup(
            ratings_df,
            species_lookup.drop("group_id"),
            key=match_key("scientific_name"),
        )
        .join(locations.location_ids_by_place(locations_df), locations.PLACE_KEYS)
        .drop(*locations.PLACE_KEYS)
    )
