"""Load published assessment results and the result files of analysis sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from shoalbook.functions.names import (
    extract_source_area_code,
    extract_source_group,
    extract_source_name,
)
from shoalbook.functions.status import STATUS_MAP, status_code
from shoalbook.functions.text import loose_name_key, match_key, pad_area_code
from shoalbook.operators.joins import broadcast_if_small_input, join_lookup
from shoalbook.operators.rows import filled, latest_per_key
from shoalbook.sources.deliveries import DELIVERY_ORDER, records
from shoalbook.species import lookups

CATALOGUE_TAGS = (
    "area_code",
    "method",
    "grade",
    "run_year",
    "tier",
    "citation_id",
    "result_flag",
)
RESULT_FIELDS = ("stock", "scientific_name", "variable", "year", "mean", "sd", "status")

_DELIVERY_KEY = ["file_name", "sent_at"]


def published_results(
    file_lines: DataFrame, species: DataFrame, aliases: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return published results with species ids resolved by scientific name and group name."""
    results = records(file_lines, "results").withColumns(
        {"area_code": pad_area_code("area_code"), "group_label": col("group_name")}
    )
    return _resolve_species_by_group(
        results, lookups.build_group_lookup(species, aliases), groups, "group_name"
    )


def current_status(
    file_lines: DataFrame,
    species: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    status_map: Mapping[str, str] = STATUS_MAP,
) -> DataFrame:
    """Return the results of all sources whose name contains a group, with species ids resolved.

    Area and group are parsed from the source name. Each record holds one ratio (B/BMSY or F/FMSY),
    and a stock's two records are not merged.
    """
    variable = match_key("variable")
    results = (
        records(file_lines, "status", *RESULT_FIELDS)
        .withColumn("source", extract_source_name("file_name"))
        .withColumns(
            {
                "area_code": pad_area_code(extract_source_area_code("source")),
                "group_label": extract_source_group("source"),
                "status": status_code("status", status_map),
                "bbmsy": when(variable.contains("bmsy"), col("mean")),
                "ffmsy": when(variable.contains("fmsy"), col("mean")),
                "uncertainty": col("sd"),
            }
        )
        .filter(filled("group_label"))
    )
    species_lookup = lookups.build_override_lookup(species, aliases, groups)
    return _resolve_species_by_group(results, species_lookup, groups, "short_name")


def source_catalogue(file_lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert the latest delivered registration of each analysis source into the stored rows."""
    registrations = records(file_lines, "sources").filter(filled("source"))
    updates = (
        registrations.withColumn("area_code", pad_area_code("area_code"))
        .groupBy("source")
        .agg(
            max_by(struct(*CATALOGUE_TAGS), struct(*DELIVERY_ORDER)).alias("latest"),
            count("*").alias("registrations"),
        )
        .select("source", "latest.*", "registrations")
    )
    return updates.unionByName(stored.join(updates, "source", "left_anti"))


def get_latest_source_files(file_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the latest result file, if any, of each catalogued source, with the source's tags."""
    files = (
        file_lines.filter(col("layout") == "status")
        .groupBy(*_DELIVERY_KEY)
        .agg(F.max("row_id").alias("row_id"))
        .withColumn("source", extract_source_name("file_name"))
    )
    latest_files = latest_per_key(files, ["source"], DELIVERY_ORDER)
    return latest_files.join(catalogue, "source").select(
        "source", *_DELIVERY_KEY, *CATALOGUE_TAGS
    )


def source_results(file_lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Return the raw records of the files from :func:`get_latest_source_files`, with their tags."""
    results = records(file_lines, "status", *RESULT_FIELDS)
    results = results.join(broadcast_if_small_input(source_files), _DELIVERY_KEY)
    return results.select("source", "line_no", *RESULT_FIELDS, *CATALOGUE_TAGS)


def _resolve_species_by_group(
    results: DataFrame,
    species_lookup: DataFrame,
    groups: DataFrame,
    group_name_col: str,
) -> DataFrame:
    """Add species, alias and group ids. All three are null unless both name and group match."""
    name_key = loose_name_key("scientific_name")
    group_keys = groups.select("group_id", match_key(group_name_col).alias("group_key"))
    keyed_lookup = species_lookup.join(group_keys, "group_id").select(
        "species_id", "alias_id", "group_id", "group_key", name_key.alias("name_key")
    )
    return join_lookup(
        results, keyed_lookup, name_key=name_key, group_key=match_key("group_label")
    )
