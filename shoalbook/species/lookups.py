"""Lookup tables that map species codes and names to ids.

The lookups are similar but not interchangeable. An alias shadows the master entry, and each
lookup has its own rule for when that entry is restored. Lookup keys are not unique, and all
lookups ignore the area of an alias.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, coalesce, col, explode, expr

from shoalbook.functions.text import match_key
from shoalbook.operators.rows import filled, union_all

_MATCH_COLUMNS = ("code", "scientific_name", "common_name")
_ID_COLUMNS = ("species_id", "alias_id")


def by_code(species: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map codes to ids. The master code stays valid when an alias uses a different code."""
    return _build_lookup_entries(species, aliases, "code", restored_by="code").drop(
        "group_id"
    )


def by_name(species: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map scientific names to ids. An alias that only renames a species shadows the master name."""
    return _build_lookup_entries(
        species, aliases, "scientific_name", restored_by="code"
    ).drop("group_id")


def build_group_lookup(species: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map scientific names within the master's group to ids. The master name always stays valid."""
    return _build_lookup_entries(
        species, aliases, "scientific_name", restored_by="scientific_name"
    )


def build_override_lookup(
    species: DataFrame, aliases: DataFrame, groups: DataFrame
) -> DataFrame:
    """Apply group overrides to :func:`build_group_lookup`.

    A species is reassigned to every group that lists its code in ``override_codes``.
    """
    override_codes = groups.select(
        col("group_id").alias("override"),
        explode(array_distinct("override_codes")).alias("code"),
    )
    overrides = override_codes.join(species, "code").select("species_id", "override")
    return (
        build_group_lookup(species, aliases)
        .join(overrides, "species_id", "left")
        .select(
            *_ID_COLUMNS,
            coalesce("override", "group_id").alias("group_id"),
            "scientific_name",
        )
    )


def build_regional_view(species: DataFrame, aliases: DataFrame) -> DataFrame:
    """List every species with its regional names, plus the master name for each regional code."""
    joined = species.join(
        _prefix_alias_columns(aliases), expr("species_id = alias_species_id"), "left"
    )
    regional_names = joined.select(
        *_ID_COLUMNS,
        _alias_or_master("scientific_name").alias("species_name"),
        _alias_or_master("common_name"),
        _alias_or_master("code"),
    )
    regional_codes = joined.filter(_alias_differs("code")).select(
        "species_id",
        col("scientific_name").alias("species_name"),
        col("alias_common_name").alias("common_name"),
        col("alias_code").alias("code"),
    )
    return union_all([regional_names, regional_codes.distinct()])


def dictionary(species: DataFrame, aliases: DataFrame) -> DataFrame:
    """Union all master and alias rows unmodified, including orphaned aliases."""
    attributes = ("group_id", *_MATCH_COLUMNS)
    return union_all(
        [
            aliases.select(*_ID_COLUMNS, *attributes),
            species.select("species_id", *attributes),
        ]
    )


def index_by_match_key(entries: DataFrame, *columns: str) -> DataFrame:
    """Index the entries' ids by a normalized join ``key`` built from the given columns.

    With several columns, each entry gets one row per distinct key, which turns an OR join
    condition into an equi-join.
    """
    keys = array_distinct(array(*map(match_key, columns)))
    return (
        entries.withColumn("key", explode(keys))
        .filter(filled("key"))
        .drop(*_MATCH_COLUMNS)
    )


def _build_lookup_entries(
    species: DataFrame, aliases: DataFrame, column: str, restored_by: str
) -> DataFrame:
    """Return all aliases, plus master rows with no alias or one that differs in ``restored_by``."""
    aliases = _prefix_alias_columns(aliases)
    same_species = expr("species_id = alias_species_id")
    entries = species.join(aliases, same_species, "left").select(
        *_ID_COLUMNS, "group_id", _alias_or_master(column)
    )
    restored_masters = species.join(
        aliases, same_species & _alias_differs(restored_by), "left_semi"
    )
    return union_all(
        [entries, restored_masters.select("species_id", "group_id", column)]
    )


def _prefix_alias_columns(aliases: DataFrame) -> DataFrame:
    renamed = (
        f"{column} AS alias_{column}" for column in ("species_id", *_MATCH_COLUMNS)
    )
    return aliases.selectExpr("alias_id", *renamed)


def _alias_or_master(column: str) -> Column:
    return coalesce(f"alias_{column}", column).alias(column)


def _alias_differs(column: str) -> Column:
    return match_key(f"alias_{column}") != match_key(column)
