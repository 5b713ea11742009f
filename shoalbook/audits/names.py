"""Audits for species codes and names that have no lookup match or multiple matches.

Each audit first counts the rows per spelling, so only distinct values are joined to the lookups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, countDistinct, when

from shoalbook.functions.text import loose_name_key, match_key
from shoalbook.operators.joins import join_lookup, flag_lookup_matches
from shoalbook.species import lookups


def find_unmatched_codes(
    captures: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the species codes in delivered catches that do not resolve to a species."""
    lookup_df = lookups.index_by_match_key(lookups.dictionary(species, aliases), "code")
    return _find_unmatched(captures, ["species_code"], lookup_df, "feed_rows")


def find_unmatched_names(
    series: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the scientific names in delivered series that do not resolve to a species."""
    lookup_df = lookups.index_by_match_key(
        lookups.dictionary(species, aliases), "scientific_name"
    )
    return _find_unmatched(series, ["scientific_name"], lookup_df, "feed_rows")


def find_unmatched_name_pairs(
    sheet_rows: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the unresolved scientific names on sheets, each with its common names."""
    lookup_df = lookups.index_by_match_key(
        lookups.dictionary(species, aliases), "scientific_name"
    )
    return _find_unmatched(
        sheet_rows, ["scientific_name", "common_name"], lookup_df, "sheet_rows"
    )


def find_unmatched_labels(
    sheet_rows: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the sheet labels that do not resolve to a species by scientific or common name."""
    lookup_df = lookups.index_by_match_key(
        lookups.dictionary(species, aliases), "scientific_name", "common_name"
    )
    return _find_unmatched(sheet_rows, ["scientific_name"], lookup_df, "sheet_rows")


def find_misclassified_records(
    results: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the assessment records whose ``species_id`` is null after resolution.

    ``name_known`` is true if the name is in the lookup and only the group failed to match.
    """
    join_key = loose_name_key("scientific_name")
    lookup_df = lookups.build_group_lookup(species, aliases).withColumn("key", join_key)
    unresolved_df = results.filter(col("species_id").isNull()).select(
        "row_id", "layout", "scientific_name", "group_label"
    )
    return flag_lookup_matches(unresolved_df, lookup_df, "name_known", key=join_key)


def find_shadowed_names(
    series: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the species whose valid master name is used in a series but shadowed by an alias."""
    lookup_df = lookups.index_by_match_key(
        lookups.by_name(species, aliases), "scientific_name"
    )
    master_names = species.withColumn("key", match_key("scientific_name"))
    shadowed_names = master_names.join(lookup_df, "key", "left_anti")
    name_counts = series.groupBy(
        col("scientific_name").alias("spelling"), "file_name"
    ).count()
    return (
        join_lookup(name_counts, shadowed_names, "inner", key=match_key("spelling"))
        .groupBy("species_id", "scientific_name")
        .agg(
            F.sum("count").alias("feed_rows"), countDistinct("file_name").alias("files")
        )
    )


def find_ambiguous_codes(
    captures: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return delivered codes with multiple lookup entries and the extra row count they cause."""
    ambiguous_keys = (
        lookups.index_by_match_key(lookups.by_code(species, aliases), "code")
        .groupBy("key")
        .agg(
            count("*").alias("entries"),
            countDistinct("species_id").alias("species_count"),
        )
        .filter(col("entries") > 1)
    )
    code_counts = captures.groupBy("species_code").agg(count("*").alias("feed_rows"))
    return join_lookup(
        code_counts, ambiguous_keys, "inner", key=match_key("species_code")
    ).select(
        "species_code",
        "entries",
        "species_count",
        "feed_rows",
        (col("feed_rows") * (col("entries") - 1)).alias("extra_rows"),
    )


def _find_unmatched(
    df: DataFrame, columns: list[str], lookup_df: DataFrame, count_col: str
) -> DataFrame:
    """Return the values of ``columns[0]`` that are unknown or match an alias with no species."""
    lookup_keys = lookup_df.groupBy("key").agg(
        bool_or(col("species_id").isNull()).alias("orphaned")
    )
    value_counts = df.groupBy(*columns).agg(count("*").alias(count_col))
    reason = when(col("orphaned").isNull(), "unknown").when(
        col("orphaned"), "orphan_alias"
    )
    return (
        join_lookup(value_counts, lookup_keys, key=match_key(columns[0]))
        .select(*columns, reason.alias("reason"), count_col)
        .filter(col("reason").isNotNull())
    )
