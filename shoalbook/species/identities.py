"""Entity resolution for scientific names, species and stocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
)

from shoalbook.audits.names import find_unmatched_names
from shoalbook.functions.text import blank_to_null, match_key
from shoalbook.operators.components import connected_components
from shoalbook.operators.joins import join_null_safe
from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.rows import filled
from shoalbook.operators.similarity import fuzzy_join
from shoalbook.species import lookups
from shoalbook.species.new_aliases import is_generated


def find_closest_species(
    series: DataFrame, species: DataFrame, aliases: DataFrame, max_distance: int
) -> DataFrame:
    """Fuzzy-match each unknown ``scientific_name`` to the closest known name.

    The match is null if no name is within ``max_distance``. Ties are broken by lowest species id,
    then by name. ``contested`` flags ambiguous matches, where another species is equally close.
    Generated aliases count as known names but are never suggested.
    """
    unknown_names = (
        find_unmatched_names(series, species, aliases)
        .filter((col("reason") == "unknown") & filled("scientific_name"))
        .select(
            "scientific_name", "feed_rows", match_key("scientific_name").alias("wanted")
        )
    )
    known_names = lookups.build_group_lookup(
        species, aliases.filter(~is_generated())
    ).select(
        "species_id",
        col("scientific_name").alias("suggested_name"),
        match_key("scientific_name").alias("known"),
    )
    matches = fuzzy_join(
        unknown_names, "wanted", known_names, "known", max_distance, last_tied="rival"
    )
    is_ambiguous = col("rival.species_id") != col("species_id")
    return matches.withColumn("contested", is_ambiguous).drop("wanted", "rival")


def build_synonym_clusters(species: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cluster species into connected components linked by shared codes or scientific names."""
    entries = lookups.dictionary(
        species, aliases.join(species, "species_id", "left_semi")
    )
    code_key = match_key(blank_to_null("code"))
    name_key = nullif(match_key(blank_to_null("scientific_name")), lit("na"))
    keys = array(concat(lit("code "), code_key), concat(lit("name "), name_key))
    species_keys = entries.select("species_id", explode(keys).alias("key"))
    clusters = connected_components(species_keys, "species_id", "key", "cluster_id")
    cluster_sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    clusters_with_size = join_null_safe(clusters, cluster_sizes, ["cluster_id"])
    return species.join(clusters_with_size, "species_id", "left").select(
        "species_id",
        coalesce("cluster_id", "species_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def resolve_stock_identities(series: DataFrame) -> DataFrame:
    """Map each ``stock_ref`` to a canonical stock, linking refs that share a location code."""
    series_with_ref = series.filter(filled("stock_ref"))
    usage_counts = checkpoint(
        series_with_ref.groupBy("stock_ref", "location_code").count()
    )
    stocks = connected_components(
        usage_counts.withColumn("key", match_key("location_code")),
        "stock_ref",
        "key",
        "stock_key",
    )
    refs = (
        usage_counts.groupBy("stock_ref")
        .agg(F.sum("count").alias("own_rows"))
        .join(stocks, "stock_ref", "left")
        .withColumn("stock_key", coalesce("stock_key", "stock_ref"))
    )
    stock_counts = refs.groupBy("stock_key").agg(
        count("*").alias("ref_count"), F.sum("own_rows").alias("feed_rows")
    )
    return join_null_safe(refs.drop("own_rows"), stock_counts, ["stock_key"])
