"""Handle deliveries that revise previously delivered data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from shoalbook.analysis.points import MEASURES, POINT_KEY
from shoalbook.functions.numbers import total
from shoalbook.functions.text import match_key
from shoalbook.loads.dimensions import SPECIES_ATTRIBUTES
from shoalbook.loads.locations import location_ids_by_code
from shoalbook.operators.joins import (
    broadcast_if_small_input,
    join_null_safe,
    join_lookup,
    flag_lookup_matches,
)
from shoalbook.operators.ordered import build_scd2_versions
from shoalbook.operators.rows import filled, latest_per_key
from shoalbook.sources.deliveries import DELIVERY_ORDER
from shoalbook.species import lookups

# Natural key that identifies a reported catch across deliveries.
CATCH_KEY = ("reporter", "species_code", "area_code", "unit", "year")


def build_catch_versions(captures: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the delivered catches that have no null key columns."""
    valid_df = captures.filter(filled(*CATCH_KEY))
    return build_scd2_versions(
        valid_df, CATCH_KEY, ["quantity", "qualifier"], *DELIVERY_ORDER
    )


def compute_release_changes(captures: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the totals per area, unit and year at ``as_of``, and the changes since then."""
    delivery_order = struct(*DELIVERY_ORDER)
    in_release = col("sent_at") <= lit(as_of.isoformat()).cast("timestamp_ntz")
    quantity = coalesce("quantity", lit(0.0))
    catches = (
        captures.filter(filled(*CATCH_KEY))
        .groupBy(*CATCH_KEY)
        .agg(
            max_by(quantity, when(in_release, delivery_order)).alias("released"),
            max_by(quantity, delivery_order).alias("latest"),
        )
    )
    released = col("released")
    latest = col("latest")
    return catches.groupBy("area_code", "unit", "year").agg(
        total(released).alias("released_quantity"),
        count_if(latest != released).alias("revised_catches"),
        total(latest - released).alias("revised_quantity"),
        count_if(released.isNull()).alias("added_catches"),
        total(when(released.isNull(), latest)).alias("added_quantity"),
        total(latest).alias("latest_quantity"),
    )


def resolve_point_keys(
    series: DataFrame, locations: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the lowest matching location and species id to each series row, without join fan-out."""
    species_ids = (
        lookups.index_by_match_key(lookups.by_name(species, aliases), "scientific_name")
        .groupBy("key")
        .agg(F.min("species_id").alias("species_id"))
    )
    location_ids = (
        location_ids_by_code(locations.filter(filled("location_code")))
        .groupBy("location_key")
        .agg(F.min("location_id").alias("location_id"))
    )
    with_species_df = join_lookup(series, species_ids, key=match_key("scientific_name"))
    keyed_df = with_species_df.withColumn("location_key", match_key("location_code"))
    return join_null_safe(keyed_df, location_ids, ["location_key"], "left").drop(
        "location_key"
    )


def upsert_points(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Upsert the latest delivered row for each point into the stored points.

    A null measure does not overwrite the stored value. ``action`` records whether each point was
    inserted, updated or unchanged.
    """
    valid_df = delivered_df.filter(filled(*POINT_KEY)).select(
        *POINT_KEY, *DELIVERY_ORDER, *MEASURES
    )
    incoming_df = latest_per_key(valid_df, POINT_KEY, DELIVERY_ORDER)
    existing_df = stored_df.select(*POINT_KEY, struct(*MEASURES).alias("old"))
    merged_df = existing_df.join(incoming_df, list(POINT_KEY), "full").withColumns(
        {name: coalesce(name, f"old.{name}") for name in MEASURES}
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*MEASURES), "unchanged")
        .otherwise("updated")
    )
    return merged_df.select(*POINT_KEY, *MEASURES, action.alias("action"))


def detect_species_changes(delivered_df: DataFrame, species: DataFrame) -> DataFrame:
    """Return the latest delivered record per code, if it is new or differs from the master list."""
    latest_df = latest_per_key(
        delivered_df.withColumn("key", match_key("code")), ["key"], DELIVERY_ORDER
    )
    master_df = species.select(
        "species_id",
        match_key("code").alias("key"),
        struct(*SPECIES_ATTRIBUTES).alias("master"),
    )
    changed_attributes = (
        when(~col(name).eqNullSafe(col(f"master.{name}")), name)
        for name in SPECIES_ATTRIBUTES
    )
    change = when(col("species_id").isNull(), "new").otherwise(
        concat_ws(",", *changed_attributes)
    )
    return (
        latest_df.join(broadcast_if_small_input(master_df), "key", "left")
        .select("code", "species_id", change.alias("change"), *SPECIES_ATTRIBUTES)
        .filter(col("change") != "")
    )


def apply_species_changes(
    species: DataFrame, changes: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Apply the output of :func:`detect_species_changes` to the stored species.

    Nulls do not overwrite stored values. ``action`` records whether a row was updated.
    ``former_name`` holds a replaced scientific name that is not yet an alias of the species, and so
    would no longer match it in lookups.
    """
    updates_df = changes.select("species_id", struct(*SPECIES_ATTRIBUTES).alias("new"))
    old_name = col("old.scientific_name")
    updated_df = (
        species.withColumn("old", struct(*SPECIES_ATTRIBUTES))
        .join(updates_df, "species_id", "left")
        .withColumns(
            {name: coalesce(f"new.{name}", name) for name in SPECIES_ATTRIBUTES}
        )
    )
    name_key = match_key("scientific_name")
    old_name_key = match_key(old_name)
    alias_lookup = aliases.select("species_id", name_key).toDF("owner", "key")
    flagged_df = flag_lookup_matches(
        updated_df, alias_lookup, "is_alias", owner=col("species_id"), key=old_name_key
    )
    needs_alias = ~col("is_alias") & (old_name_key != name_key)
    action = when(col("old") == struct(*SPECIES_ATTRIBUTES), "unchanged").otherwise(
        "updated"
    )
    return flagged_df.select(
        *species.columns,
        action.alias("action"),
        when(needs_alias, old_name).alias("former_name"),
    )
