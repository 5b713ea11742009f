"""Find new locations in deliveries. New locations are returned without an id assigned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shoalbook.functions.names import location_code, location_name
from shoalbook.functions.text import match_key
from shoalbook.operators.joins import join_null_safe
from shoalbook.operators.rows import filled, first_per_key

PLACE_KEYS = ["name_key", "place_key"]


def location_ids_by_code(locations_df: DataFrame) -> DataFrame:
    """Return location ids with the match key of their code as ``location_key``."""
    return locations_df.select(
        "location_id", match_key("location_code").alias("location_key")
    )


def with_place_keys(df: DataFrame, place_column: str) -> DataFrame:
    """Add the common name and place match keys used to join sheet rows to locations."""
    return df.withColumns(
        {"name_key": match_key("common_name"), "place_key": match_key(place_column)}
    )


def location_ids_by_place(locations_df: DataFrame) -> DataFrame:
    """Return location ids and codes with their ``PLACE_KEYS`` join keys."""
    keyed_df = with_place_keys(locations_df, "location_name")
    return keyed_df.select("location_id", "location_code", *PLACE_KEYS)


def find_new_locations_by_code(
    series_df: DataFrame,
    locations_df: DataFrame,
    area_code: str,
    normalize_name: Column | bool = True,
) -> DataFrame:
    """Return one location per new code match key, keeping the code and name that sort first."""
    variants_df = series_df.filter(filled("location_code")).select(
        "location_code", "common_name", lit(normalize_name).alias("tidy")
    )
    derived_name = location_name(area_code, "location_code", "common_name", col("tidy"))
    candidates_df = variants_df.distinct().select(
        match_key("location_code").alias("location_key"),
        "location_code",
        derived_name.isNull().alias("unnamed"),
        derived_name.alias("location_name"),
    )
    return (
        first_per_key(
            candidates_df,
            ["location_key"],
            ["location_code", "unnamed", "location_name"],
        )
        .join(location_ids_by_code(locations_df), "location_key", "left_anti")
        .select("location_code", "location_name")
    )


def find_new_locations_by_name(
    series_df: DataFrame, locations_df: DataFrame, area_code: str
) -> DataFrame:
    """Return one location per code and unnormalized name, excluding names that already exist."""
    variants_df = series_df.select("location_code", "common_name").dropna().distinct()
    candidates_df = variants_df.select(
        "location_code",
        location_name(area_code, "location_code", "common_name", tidy=False).alias(
            "location_name"
        ),
    )
    join_key = match_key("location_name").alias("key")
    existing_keys_df = locations_df.select(join_key).distinct()
    new_df = join_null_safe(
        candidates_df.select("*", join_key), existing_keys_df, ["key"], "left_anti"
    )
    return new_df.drop("key").distinct()


def find_new_locations_by_place(
    sheets_df: DataFrame, locations_df: DataFrame, area_code: str, area_id: int
) -> DataFrame:
    """Return one location per new common name and place, keeping the spelling that sorts first."""
    candidates_df = with_place_keys(
        sheets_df.select("common_name", "place").dropna(), "place"
    )
    return (
        first_per_key(candidates_df, PLACE_KEYS, ["common_name", "place"])
        .join(location_ids_by_place(locations_df), PLACE_KEYS, "left_anti")
        .select(
            "common_name",
            col("place").alias("location_name"),
            location_code(area_code, "common_name", "place").alias("location_code"),
            lit(area_id).alias("area_id"),
        )
    )


def flag_known_codes(df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add a ``code_known`` flag indicating whether the row's code matches an existing location."""
    existing_keys_df = (
        location_ids_by_code(locations_df).select("location_key").distinct()
    )
    return df.join(
        existing_keys_df,
        match_key("location_code") == existing_keys_df.location_key,
        "left",
    ).select(*df.columns, col("location_key").isNotNull().alias("code_known"))
