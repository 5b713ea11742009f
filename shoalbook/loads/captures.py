"""Load official catch records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoalbook.areas import resolve_area
from shoalbook.defaults import CAPTURE_CITATION_GROUP
from shoalbook.functions.text import match_key
from shoalbook.operators.joins import join_lookup
from shoalbook.operators.rows import filled
from shoalbook.sources.store import Store
from shoalbook.species import lookups

CAPTURE_DIMENSIONS = ("fishing_area", "species", "species_alias")
CAPTURE_COLUMNS = (
    "area_id",
    "species_id",
    "alias_id",
    "year",
    "quantity",
    "unit",
    "qualifier",
    "citation_group_id",
)


def resolve_captures(
    captures: DataFrame,
    areas: DataFrame,
    species: DataFrame,
    aliases: DataFrame,
    citation_group_id: int = CAPTURE_CITATION_GROUP,
) -> DataFrame:
    """Add area and species ids to delivered catches, without shuffling the catches.

    A code with several lookup entries yields one row per match. Supports batch and streaming input.
    """
    captures_with_area = resolve_area(captures, areas)
    code_lookup = lookups.index_by_match_key(lookups.by_code(species, aliases), "code")
    return join_lookup(
        captures_with_area, code_lookup, key=match_key("species_code")
    ).withColumn("citation_group_id", lit(citation_group_id).cast("bigint"))


def read_loaded_captures(store: Store) -> DataFrame:
    """Read the official catches that loads have added to the store, with their ``file_name``."""
    loaded = store.read_written("capture_fact").filter(
        filled("file_name") & ~filled("location_id")
    )
    return loaded.select("file_name", *CAPTURE_COLUMNS)
