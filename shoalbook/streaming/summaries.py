"""Transformations for the streaming jobs. Each function also works on a batch DataFrame.

The aggregations have no watermark, because files can arrive weeks late and must still be counted.
State is still bounded by the cardinality of the dimensions, time periods and file names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    struct,
    trunc,
    when,
)

from shoalbook.areas import flag_known_area
from shoalbook.functions.csv_lines import is_damaged, split_fields
from shoalbook.functions.names import extract_source_name
from shoalbook.functions.numbers import total
from shoalbook.functions.status import STATUS_COLUMNS, STATUS_MAP
from shoalbook.functions.text import match_key
from shoalbook.loads.locations import location_ids_by_code
from shoalbook.operators.joins import broadcast_if_small_result, flag_lookup_matches
from shoalbook.operators.rows import filled
from shoalbook.sources.deliveries import (
    DELIVERY_ORDER,
    is_body_line,
    layout_field,
    with_fields,
)
from shoalbook.species import lookups

OBSERVATION_KEY = ["location_key", "year", "quantity"]


def catch_totals(resolved_captures: DataFrame) -> DataFrame:
    """Aggregate row count, quantity and latest delivery time by area, species, unit and year."""
    return resolved_captures.groupBy("area_id", "species_id", "unit", "year").agg(
        count("*").alias("row_count"),
        total("quantity").alias("quantity"),
        F.max("sent_at").alias("last_sent_at"),
    )


def count_unmatched_per_week(
    captures: DataFrame, areas: DataFrame, species: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Count the rows delivered each week, and those with an unmatched species or area code."""
    code_lookup = lookups.index_by_match_key(lookups.by_code(species, aliases), "code")
    flagged_df = flag_lookup_matches(
        captures, code_lookup, "species_known", key=match_key("species_code")
    )
    return (
        flag_known_area(flagged_df, areas)
        .groupBy(trunc(col("sent_at").cast("date"), "week").alias("week_start"))
        .agg(
            count("*").alias("feed_rows"),
            count_if(~col("species_known")).alias("no_species_rows"),
            count_if(~col("area_known")).alias("no_area_rows"),
        )
    )


def count_statuses_per_file(file_lines: DataFrame) -> DataFrame:
    """Count each status file's records by status, with its source and last line's delivery order."""
    line = col("line")
    parsed_lines = with_fields(
        file_lines.filter(col("layout") == "status"),
        when(is_body_line() & ~is_damaged(line), split_fields(line)),
    ).withColumn("label", match_key(layout_field("status", "status")))
    status_counts = (
        count_if(col("label").isin(code.lower(), label.lower())).alias(
            STATUS_COLUMNS[code]
        )
        for label, code in STATUS_MAP.items()
    )
    last_line = F.max(struct(*DELIVERY_ORDER))
    return (
        parsed_lines.groupBy("file_name")
        .agg(last_line.alias("last"), count("fields").alias("records"), *status_counts)
        .select(extract_source_name("file_name").alias("source"), "*", "last.*")
        .drop("last")
        .filter(filled("source"))
    )


def extract_observations(series: DataFrame) -> DataFrame:
    """Select the location key, year and quantity of series rows where all three are non-null."""
    keyed_df = series.withColumn("location_key", match_key("location_code"))
    return keyed_df.filter(filled("location_code", "year", "quantity")).select(
        *OBSERVATION_KEY
    )


def find_new_observations(
    incoming_df: DataFrame,
    emitted_df: DataFrame,
    captures: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Return the distinct incoming observations that have not already been emitted or stored.

    Only the history of the incoming locations is shuffled. A single aggregation replaces two anti
    joins and a ``distinct``, and partial aggregation collapses duplicates from every input before
    its shuffle.
    """
    batch_locations = incoming_df.select("location_key").distinct()
    batch_locations = broadcast_if_small_result(
        batch_locations.join(location_ids_by_code(locations), "location_key", "left")
    )
    stored_df = captures.join(batch_locations, "location_id").select(*OBSERVATION_KEY)
    emitted_df = emitted_df.join(batch_locations, "location_key", "left_semi")
    seen_df = stored_df.unionByName(emitted_df).withColumn("is_new", lit(False))
    return (
        incoming_df.withColumn("is_new", lit(True))
        .unionByName(seen_df)
        .groupBy(*OBSERVATION_KEY)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
