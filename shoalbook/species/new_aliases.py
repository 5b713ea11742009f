"""Aliases that jobs generate for alternative species names.

Each gets a unique code, ``alias-<id>``, since reusing the master code would shadow the master name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, localtimestamp, regexp_extract

from shoalbook.defaults import SPECIES_REGISTER_CITATION
from shoalbook.functions.text import match_key
from shoalbook.operators.numbering import consecutive_ids
from shoalbook.operators.rows import union_all
from shoalbook.sources.store import Store
from shoalbook.species import lookups

_GENERATED_ALIAS_PREFIX = "alias-"


def is_generated() -> Column:
    """Return a predicate for the alias rows generated by this module."""
    return col("code").eqNullSafe(concat(lit(_GENERATED_ALIAS_PREFIX), "alias_id"))


def append_aliases(store: Store, names: DataFrame) -> DataFrame:
    """Append one alias per row of ``names`` and return the new aliases.

    ``names`` must have ``species_id``, ``scientific_name``, ``common_name`` and ``group_id``.
    """
    id_from_code = regexp_extract(
        match_key("code"), rf"^{_GENERATED_ALIAS_PREFIX}(\d{{1,18}})$", 1
    ).try_cast("long")
    max_id_in_codes = (
        store.read("species_alias").agg(F.max(id_from_code)).first()[0] or 0
    )
    first_id = max(store.highest_id("species_alias"), max_id_in_codes) + 1
    aliases = consecutive_ids(
        names, "alias_id", first_id, ["scientific_name", "species_id"]
    )
    aliases = aliases.withColumns(
        {
            "code": concat(lit(_GENERATED_ALIAS_PREFIX), "alias_id"),
            "area_code": lit(None).cast("string"),
            "citation_id": lit(SPECIES_REGISTER_CITATION).cast("bigint"),
        }
    )
    if not aliases.isEmpty():
        store.append(
            "species_alias", aliases.withColumn("updated_at", localtimestamp())
        )
    return aliases


def grown_matches(
    species: DataFrame, aliases_before: DataFrame, aliases_after: DataFrame
) -> DataFrame:
    """Report the master codes and names that match more lookup rows after the alias update."""
    reports = []
    for column, build_lookup in (
        ("code", lookups.by_code),
        ("scientific_name", lookups.by_name),
    ):
        masters = species.select(
            "species_id",
            lit(column).alias("column_name"),
            col(column).alias("spelling"),
            match_key(column).alias("key"),
        )
        for count_col, aliases in (
            ("rows_before", aliases_before),
            ("rows_after", aliases_after),
        ):
            counts = (
                lookups.index_by_match_key(build_lookup(species, aliases), column)
                .groupBy("key")
                .count()
            )
            masters = masters.join(counts.toDF("key", count_col), "key", "left").fillna(
                0, [count_col]
            )
        reports.append(masters.filter("rows_after > rows_before").drop("key"))
    return union_all(reports)
