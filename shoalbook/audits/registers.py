"""Audits for watchlist, source and location registrations that cause silent load errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shoalbook.areas import flag_known_area
from shoalbook.functions.names import (
    extract_source_area_code,
    extract_source_group,
    extract_source_name,
)
from shoalbook.functions.text import match_key, pad_area_code
from shoalbook.loads.locations import location_ids_by_code
from shoalbook.operators.joins import join_null_safe, flag_lookup_matches
from shoalbook.operators.rows import filled
from shoalbook.sources.deliveries import records


def find_unused_watchlist_entries(
    file_lines: DataFrame,
    bridge: DataFrame,
    areas: DataFrame,
    species: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Return distinct watchlist entries that match no bridge row, with the first failed check."""
    area_key = match_key("area_code")
    name_key = match_key("scientific_name")
    areas = areas.select("area_id", area_key.alias("area"))
    master_names = species.select("species_id", name_key.alias("name"))
    stocks = bridge.join(areas, "area_id").join(master_names, "species_id")

    entries = (
        records(file_lines, "watchlist").groupBy("area_code", "scientific_name").count()
    )
    entries = flag_lookup_matches(entries, areas, "is_area", area=area_key)
    entries = flag_lookup_matches(
        entries, areas, "if_padded", area=match_key(pad_area_code("area_code"))
    )
    entries = flag_lookup_matches(entries, master_names, "is_master", name=name_key)
    entries = flag_lookup_matches(
        entries, aliases.select(name_key.alias("name")), "is_alias", name=name_key
    )
    entries = flag_lookup_matches(
        entries, stocks, "in_bridge", area=area_key, name=name_key
    )
    reason = (
        when(~col("is_area") & col("if_padded"), "unpadded_area")
        .when(~col("is_area"), "unknown_area")
        .when(~col("is_master") & col("is_alias"), "alias_name")
        .when(~col("is_master"), "unknown_name")
        .otherwise("not_in_bridge")
    )
    return entries.filter(~col("in_bridge")).select(
        "area_code",
        "scientific_name",
        reason.alias("reason"),
        col("count").alias("records"),
    )


def audit_source_registration(
    file_lines: DataFrame, catalogue: DataFrame, areas: DataFrame, groups: DataFrame
) -> DataFrame:
    """Check that each source with files or a registration has a name the loads can resolve.

    The current-status load skips sources without a group and resolves no species for sources
    with an unknown group. The source results import skips unregistered sources.
    """
    status_files = (
        file_lines.filter(col("layout") == "status").select("file_name").distinct()
    )
    file_counts = status_files.groupBy(
        extract_source_name("file_name").alias("source")
    ).count()
    sources = file_counts.join(
        catalogue.select("source", "registrations"), "source", "full"
    ).select(
        "source",
        coalesce("count", lit(0)).alias("files"),
        filled("registrations").alias("registered"),
        pad_area_code(extract_source_area_code("source")).alias("area_code"),
        extract_source_group("source").alias("group_label"),
    )
    group_keys = groups.select(match_key("short_name").alias("key"))
    sources = flag_known_area(sources, areas)
    return flag_lookup_matches(
        sources, group_keys, "group_known", key=match_key("group_label")
    )


def find_duplicate_locations(
    locations: DataFrame, captures: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Return locations that duplicate an earlier location's code, with referencing row counts."""
    keyed_locations = location_ids_by_code(locations).filter(filled("location_key"))
    first_ids = keyed_locations.groupBy("location_key").agg(
        F.min("location_id").alias("first_id")
    )
    duplicates = join_null_safe(keyed_locations, first_ids, ["location_key"]).filter(
        "location_id != first_id"
    )
    for count_col, fact_df in (
        ("capture_rows", captures),
        ("assessment_rows", assessments),
    ):
        reference_counts = fact_df.groupBy("location_id").agg(
            count("*").alias(count_col)
        )
        duplicates = duplicates.join(reference_counts, "location_id", "left").fillna(
            0, [count_col]
        )
    return duplicates
