"""Lookups that resolve area codes to area ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoalbook.functions.text import match_key, matches
from shoalbook.operators.joins import join_lookup, flag_lookup_matches


def resolve_area(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``area_id`` by looking up each row's ``area_code``. Unmatched rows get null."""
    return join_lookup(df, _build_area_lookup(areas), key=match_key("area_code"))


def flag_known_area(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add an ``area_known`` flag indicating whether the row's ``area_code`` matches an area."""
    return flag_lookup_matches(
        df, _build_area_lookup(areas), "area_known", key=match_key("area_code")
    )


def find_area_id(areas: DataFrame, area_code: str | None) -> int | None:
    """Return the id for an area code, or None if it is unknown.

    Filtering on the id as a literal enables predicate pushdown and data skipping.
    """
    matched_rows = (
        areas.filter(matches("area_code", area_code)).select("area_id").take(2)
    )
    if len(matched_rows) > 1:
        raise ValueError(f"The code {area_code!r} names several areas.")
    return matched_rows[0].area_id if matched_rows else None


def filter_by_area(df: DataFrame, areas: DataFrame, area_code: str | None) -> DataFrame:
    """Filter rows to one area. The result is empty if the area code is unknown."""
    return df.filter(col("area_id") == lit(find_area_id(areas, area_code)))


def _build_area_lookup(areas: DataFrame) -> DataFrame:
    return areas.select("area_id", match_key("area_code").alias("key"))
