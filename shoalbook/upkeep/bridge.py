"""Build the ``area_species`` bridge table, which lists the stocks included in catch reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoalbook.areas import resolve_area
from shoalbook.functions.text import match_key
from shoalbook.operators.joins import broadcast_if_small_input, join_lookup
from shoalbook.operators.rows import update_where
from shoalbook.sources.deliveries import records
from shoalbook.species.lookups import index_by_match_key

_STOCK_KEY = ["area_id", "species_id"]


def build_bridge_from_captures(
    captures: DataFrame,
    areas: DataFrame,
    species: DataFrame,
    aliases: DataFrame,
    require_alias: bool = True,
) -> DataFrame:
    """Build bridge rows for the known stocks that have catches, as unmonitored and tier 2.

    With ``require_alias``, a stock gets one row per alias in its area, so reports omit stocks with
    no alias and double-count those with two. Otherwise each stock gets one row, with its lowest
    alias id.
    """
    regional_aliases = resolve_area(aliases, areas).select(*_STOCK_KEY, "alias_id")
    if not require_alias:
        regional_aliases = regional_aliases.groupBy(*_STOCK_KEY).agg(
            F.min("alias_id").alias("alias_id")
        )
    return (
        captures.select(*_STOCK_KEY)
        .distinct()
        .join(
            broadcast_if_small_input(regional_aliases),
            _STOCK_KEY,
            "inner" if require_alias else "left",
        )
        .join(broadcast_if_small_input(areas), "area_id")
        .join(broadcast_if_small_input(species), "species_id")
        .select(*_STOCK_KEY, "alias_id", "group_id")
        .withColumns({"tier": lit(2), "monitoring": lit(0)})
    )


def flag_monitored(
    bridge: DataFrame, file_lines: DataFrame, areas: DataFrame, species: DataFrame
) -> DataFrame:
    """Set ``monitoring`` on the bridge rows of watchlisted stocks. Existing flags are never cleared.

    A watchlist entry must use the full area code and the scientific name from the master list.
    """
    watchlist = resolve_area(records(file_lines, "watchlist"), areas)
    species_lookup = index_by_match_key(
        species.select("species_id", "scientific_name"), "scientific_name"
    )
    watched_stocks = (
        join_lookup(
            watchlist, species_lookup, "inner", key=match_key("scientific_name")
        )
        .select(*_STOCK_KEY, lit(True).alias("watched"))
        .distinct()
    )
    flagged_df = update_where(
        bridge.join(watched_stocks, _STOCK_KEY, "left"), col("watched"), monitoring=1
    )
    return flagged_df.select(*bridge.columns)
