"""Load local catch, effort and abundance index series."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from shoalbook.areas import find_area_id
from shoalbook.audits.files import build_quarantine_report
from shoalbook.audits.names import find_unmatched_names
from shoalbook.defaults import LOCAL_AREA_CODE, SERIES_CITATION, SERIES_UNIT
from shoalbook.functions.text import match_key
from shoalbook.loads import locations
from shoalbook.operators.joins import (
    join_null_safe,
    join_lookup,
    prefilter_if_broadcastable,
)
from shoalbook.operators.rows import filled
from shoalbook.sources.deliveries import parse_series_rows
from shoalbook.sources.store import Store
from shoalbook.species import lookups

MEASURED_LAYOUTS = ("effort", "index", "effort_index")

# Key for deduplicating incoming rows against stored rows. It excludes effort and index.
SERIES_DEDUP_KEY = ("area_id", "location_id", "species_id", "year", "quantity")


def resolve_series(
    series_df: DataFrame,
    locations_df: DataFrame,
    species_df: DataFrame,
    aliases_df: DataFrame,
) -> DataFrame:
    """Join series rows to locations by code and to species by scientific name.

    Returns one row per matching location and species. Rows without a matching location are dropped.
    """
    species_lookup = lookups.index_by_match_key(
        lookups.by_name(species_df, aliases_df), "scientific_name"
    )
    # The explode stops Spark from evaluating each join key a second time for its null check.
    return (
        join_lookup(series_df, species_lookup, key=match_key("scientific_name"))
        .withColumn("location_key", explode(array(match_key("location_code"))))
        .join(locations.location_ids_by_code(locations_df), "location_key")
        .drop("location_key")
    )


def exclude_stored_rows(
    incoming_df: DataFrame, existing_df: DataFrame, null_safe: bool
) -> DataFrame:
    """Drop rows whose key is already stored. Keys with a null match only if ``null_safe``."""
    existing_keys_df = existing_df.select(*SERIES_DEDUP_KEY)
    if not null_safe:
        existing_keys_df = existing_keys_df.filter(filled(*SERIES_DEDUP_KEY))
    # Force a sort-merge join: the keys compress so well that Spark, estimating from file size,
    # would otherwise broadcast millions of them.
    return join_null_safe(
        incoming_df,
        existing_keys_df.distinct().hint("merge"),
        SERIES_DEDUP_KEY,
        "left_anti",
    )


class SeriesLoader:
    """Load the given series layouts in two rerunnable steps: register locations, then append rows.

    Effort-and-index series get a null tier, and the names of their new locations are not
    normalized. Without ``null_safe``, rows with a null species, year or quantity are appended
    again on every run.
    """

    def __init__(
        self,
        store: Store,
        layouts: Collection[str],
        area_code: str = LOCAL_AREA_CODE,
        citation_id: int = SERIES_CITATION,
        null_safe: bool = False,
    ):
        self.store = store
        self.area_code = area_code
        self.citation_id = citation_id
        self.null_safe = null_safe
        self.rows = parse_series_rows(store.read("series_feed"), *layouts)
        self.species = store.read_all("species", "species_alias")

    def run(self) -> DataFrame:
        """Run both steps, write the ``unmatched_series_names`` report and return the new rows."""
        reports = {
            "unmatched_series_names": find_unmatched_names(self.rows, *self.species)
        }
        with self.store.alongside(**reports, **build_quarantine_report(self.store)):
            self.register_locations()
            return self.append_rows()

    def register_locations(self, series_df: DataFrame | None = None) -> DataFrame:
        """Insert the new locations in ``series_df``, which defaults to all incoming rows.

        This must run before appending any catch rows that reference their ids.
        """
        locations_df = self.store.read("stock_location")
        normalize_name = col("layout") != "effort_index"
        new_df = locations.find_new_locations_by_code(
            series_df or self.rows, locations_df, self.area_code, normalize_name
        )
        return self.store.insert("stock_location", new_df, order_by=["location_code"])

    def append_rows(self) -> DataFrame:
        """Append new rows in delivery order, so that revisions follow the rows they revise."""
        new_df = self.unseen_rows(self.rows, self.store.read("stock_location"))
        return self.store.insert("capture_fact", new_df, order_by=["row_id"])

    def unseen_rows(
        self,
        incoming_df: DataFrame,
        locations_df: DataFrame,
        location_codes_df: DataFrame | None = None,
    ) -> DataFrame:
        """Resolve incoming rows against ``locations_df`` and return those not in ``capture_fact``.

        Pass ``location_codes_df``, a smaller table containing every incoming ``location_code``, to
        avoid an extra scan of ``incoming_df``.
        """
        areas_df, captures_df = self.store.read_all("fishing_area", "capture_fact")
        resolved_df = resolve_series(
            incoming_df, locations_df, *self.species
        ).withColumns(
            {
                "area_id": lit(find_area_id(areas_df, self.area_code)).cast("bigint"),
                "unit": lit(SERIES_UNIT),
                "tier": when(col("layout") != "effort_index", 2),
                "citation_id": lit(self.citation_id),
            }
        )
        existing_df = captures_df.filter(
            (col("citation_id") == self.citation_id) & filled("location_id")
        )
        location_keys_df = (location_codes_df or incoming_df).select(
            match_key("location_code").alias("location_key")
        )
        matched_locations_df = locations.location_ids_by_code(locations_df).join(
            location_keys_df.distinct(), "location_key"
        )
        prefiltered_df = prefilter_if_broadcastable(
            existing_df, matched_locations_df.select("location_id").distinct()
        )
        return exclude_stored_rows(resolved_df, prefiltered_df, self.null_safe)
