"""Jobs that publish the species lookups and run entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoalbook.functions.text import match_key
from shoalbook.operators.lineage import checkpoint
from shoalbook.sources.deliveries import parse_series_rows
from shoalbook.sources.store import Store
from shoalbook.species import identities, lookups, new_aliases


def species_view(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    name: str = "species_view",
) -> DataFrame:
    """Register a temporary SQL view of every species with its regional names and codes.

    The view is session-scoped. For later sessions, see :mod:`shoalbook.catalog`.
    """
    store = Store(spark, input_dir, output_dir)
    view = lookups.build_regional_view(*store.read_all("species", "species_alias"))
    view.createOrReplaceTempView(name)
    return view


def species_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all master and alias entries unmodified. Sheets and audits match against these."""
    store = Store(spark, input_dir, output_dir)
    return lookups.dictionary(*store.read_all("species", "species_alias"))


def species_lookup_by_code(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the master and regional codes that the catch load resolves, with their ids."""
    store = Store(spark, input_dir, output_dir)
    return lookups.by_code(*store.read_all("species", "species_alias"))


def species_lookup_by_name(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the scientific names that the series loads resolve, with their ids."""
    store = Store(spark, input_dir, output_dir)
    return lookups.by_name(*store.read_all("species", "species_alias"))


def species_lookup_by_group(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the names and groups that the published-results load resolves, with their ids."""
    store = Store(spark, input_dir, output_dir)
    return lookups.build_group_lookup(*store.read_all("species", "species_alias"))


def species_lookup_with_overrides(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the names and override groups that the current-status load resolves, with their ids."""
    store = Store(spark, input_dir, output_dir)
    return lookups.build_override_lookup(
        *store.read_all("species", "species_alias", "species_group")
    )


def suggest_species_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_distance: int = 2,
) -> DataFrame:
    """Suggest the closest species for each unknown name in the series, as a candidate alias."""
    store = Store(spark, input_dir, output_dir)
    feed, species, aliases = store.read_all("series_feed", "species", "species_alias")
    suggestions = identities.find_closest_species(
        parse_series_rows(feed), species, aliases, max_distance
    )
    return suggestions.drop("feed_rows", "contested")


def accept_species_aliases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_distance: int = 2,
) -> DataFrame:
    """Store unambiguous matches for misspelt names as aliases, so the next load resolves them.

    Unmatched and ambiguous names are written to ``names_for_review``. The table
    ``grown_matches`` reports the master codes and names that now match more lookup rows.
    """
    store = Store(spark, input_dir, output_dir)
    feed, species, aliases = store.read_all("series_feed", "species", "species_alias")
    suggestions = identities.find_closest_species(
        parse_series_rows(feed), species, aliases, max_distance
    )
    suggestions = checkpoint(suggestions)
    is_unambiguous = col("contested").eqNullSafe(False)
    accepted = (
        suggestions.filter(is_unambiguous)
        .groupBy(match_key("scientific_name").alias("key"), "species_id")
        .agg(F.min("scientific_name"), F.sum("feed_rows"))
        .toDF("key", "species_id", "scientific_name", "feed_rows")
        .join(species.select("species_id", "common_name", "group_id"), "species_id")
    )
    with store.alongside(names_for_review=suggestions.filter(~is_unambiguous)):
        added_aliases = new_aliases.append_aliases(store, accepted)
    fanout_report = new_aliases.grown_matches(
        species, aliases, store.read("species_alias")
    )
    store.replace("grown_matches", fanout_report)
    return added_aliases.select(*aliases.drop("updated_at").columns, "feed_rows")


def species_synonym_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster species that share codes or names, directly or transitively through aliases."""
    store = Store(spark, input_dir, output_dir)
    return identities.build_synonym_clusters(
        *store.read_all("species", "species_alias")
    )


def link_stock_identities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link the source stock ids that refer to the same stock after renumbering."""
    store = Store(spark, input_dir, output_dir)
    return identities.resolve_stock_identities(
        parse_series_rows(store.read("series_feed"))
    )
