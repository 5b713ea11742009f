"""Maintenance jobs for stored tables.

Each job updates its tables atomically. For catches and assessments, only the area partitions with
changed rows are rewritten, so a run with no changes copies no data.
"""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from shoalbook import defaults
from shoalbook.analysis.points import POINT_KEY, get_series_points
from shoalbook.functions.status import STATUS_ALIASES, STATUS_MAP, status_code
from shoalbook.functions.text import match_key
from shoalbook.loads.dimensions import validate_unique_ids, parse_species_records
from shoalbook.loads.series import MEASURED_LAYOUTS, SeriesLoader
from shoalbook.loads.status_map import load_status_map
from shoalbook.operators.joins import broadcast_if_small_result, flag_lookup_matches
from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.numbering import consecutive_ids
from shoalbook.operators.rows import filled, union_all, update_where
from shoalbook.sources.deliveries import capture_rows, records, parse_series_rows
from shoalbook.sources.schemas import DELIVERY_METADATA_COLUMNS, SCHEMAS
from shoalbook.sources.shapes import empty_table
from shoalbook.sources.store import Store
from shoalbook.species.new_aliases import append_aliases
from shoalbook.upkeep import (
    bridge,
    correction_lists,
    corrections,
    duplicates,
    extensions,
    revisions,
)
from shoalbook.upkeep.citations import with_new_edition


def rebuild_area_species(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the bridge table from regional aliases with catches, and flag watchlisted stocks."""
    store = Store(spark, input_dir, output_dir, run_id).step("rebuild_area_species")
    return _rebuild_bridge(store, require_alias=True)


def rebuild_bridge_from_all_catches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the bridge table with one row per stock with catches, so reports count each once."""
    return _rebuild_bridge(Store(spark, input_dir, output_dir), require_alias=False)


def flag_monitored_stocks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the watchlists to the stored bridge table without rebuilding it."""
    store = Store(spark, input_dir, output_dir)
    tables = store.read_all("area_species", "file_lines", "fishing_area", "species")
    return store.replace("area_species", bridge.flag_monitored(*tables))


def supersede_citation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    citation_id: int = defaults.SPECIES_REGISTER_CITATION,
    text: str = defaults.EDITION_TEXT,
    url: str = defaults.EDITION_URL,
    run_id: str | None = None,
) -> DataFrame:
    """Supersede a citation with a new edition, retain the old row, and return the table."""
    store = Store(spark, input_dir, output_dir, run_id).step("supersede_citation")
    citations = with_new_edition(store.read("citation"), citation_id, text, url)
    return store.replace("citation", citations)


def correct_stored_captures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    fixes: Sequence[corrections.Correction] = corrections.CAPTURE_CORRECTIONS,
) -> DataFrame:
    """Apply manual corrections to the catch table in one pass, and return the changed rows."""
    store = Store(spark, input_dir, output_dir)
    captures = corrections.apply_corrections(store.read("capture_fact"), fixes)
    store.rewrite("capture_fact", captures, corrections.before_and_after_rows(captures))
    output_columns = [
        "capture_id",
        "species_id",
        *(name for fix in fixes for name in fix.values),
    ]
    return captures.filter("changed").select(*dict.fromkeys(output_columns))


def deduplicate_series_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove the duplicate series rows left by repeated loads, and return them.

    Each removed row is logged in ``removed_captures`` with the id of the retained row.
    """
    store = Store(spark, input_dir, output_dir)
    captures = store.read("capture_fact")
    duplicates_df = checkpoint(corrections.find_duplicate_series_rows(captures))
    if not duplicates_df.isEmpty():
        with store.together():
            store.append("removed_captures", duplicates_df)
            deduplicated_df = corrections.remove_series_rows(captures, duplicates_df)
            store.rewrite("capture_fact", deduplicated_df, duplicates_df)
    return duplicates_df.drop("area_id")


def compact_catch_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the catch table and all its appends into evenly sized files, sorted by stock.

    Single-area reports then benefit from data skipping on the original table's rows too. The sort
    key includes the id, so even a single heavily skewed stock is spread over many files.
    """
    store = Store(spark, input_dir, output_dir)
    sorted_df = store.read("capture_fact").orderBy(
        "area_id", "species_id", "capture_id"
    )
    return store.replace("capture_fact", sorted_df).drop(*DELIVERY_METADATA_COLUMNS)


def supersede_old_assessments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Supersede and return the history rows whose stock has a newer result of the same tier."""
    store = Store(spark, input_dir, output_dir)
    history = store.read("assessment_history")
    history = corrections.superseded(
        history, checkpoint(corrections.get_latest_rated_years(history))
    )
    store.rewrite("assessment_history", history, history.filter("changed"))
    return history.filter("changed").select("assessment_id", "year", "latest_year")


def merge_series_revisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    citation_id: int = defaults.SERIES_CITATION,
) -> DataFrame:
    """Upsert the delivered series into ``merged_series``, so that revisions replace old values.

    Points not yet in ``merged_series`` are seeded from the catch table. Rows without a location,
    species or year are written to ``unmerged_series``.
    """
    store = Store(spark, input_dir, output_dir)
    delivered_df = revisions.resolve_point_keys(
        parse_series_rows(store.read("series_feed")),
        *store.read_all("stock_location", "species", "species_alias"),
    )
    merged_points = store.read("merged_series")
    loaded_points = get_series_points(
        store.read("capture_fact").filter(col("citation_id") == citation_id)
    )
    stored_points = union_all(
        [merged_points, loaded_points.join(merged_points, list(POINT_KEY), "left_anti")]
    )
    with store.alongside(unmerged_series=delivered_df.filter(~filled(*POINT_KEY))):
        return store.replace(
            "merged_series", revisions.upsert_points(stored_points, delivered_df)
        )


def build_capture_revision_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``capture_versions``, the SCD Type 2 history of each reported catch."""
    store = Store(spark, input_dir, output_dir)
    versions = revisions.build_catch_versions(capture_rows(store.read("capture_feed")))
    return store.replace("capture_versions", versions)


def catch_release_as_of(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    moment: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Compare the totals per area, unit and year as of ``moment`` with the current totals.

    Each reported catch is counted once, using its latest quantity. The difference between the two
    totals is split into revisions and catches first reported after ``moment``.
    """
    store = Store(spark, input_dir, output_dir)
    return revisions.compute_release_changes(
        capture_rows(store.read("capture_feed")), moment
    )


def preview_species_list_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview the changes in the delivered species lists, including renames that loads ignore."""
    store = Store(spark, input_dir, output_dir)
    delivered_df = parse_species_records(store.read("file_lines"))
    return revisions.detect_species_changes(delivered_df, store.read("species"))


def adopt_species_edition(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    citation_id: int = defaults.SPECIES_REGISTER_CITATION,
    text: str = defaults.EDITION_TEXT,
    url: str = defaults.EDITION_URL,
) -> DataFrame:
    """Upsert the delivered species lists as a new edition, and return the full master list.

    Inserted and updated species get the edition's citation, which supersedes the old one. Replaced
    names are retained as aliases. Rerunning with the same text and URL reuses the edition.
    """
    store = Store(spark, input_dir, output_dir)
    file_lines, species, aliases = store.read_all(
        "file_lines", "species", "species_alias"
    )
    changes = checkpoint(
        revisions.detect_species_changes(parse_species_records(file_lines), species)
    )
    new_species = (
        changes.filter("change = 'new'")
        .drop("change")
        .withColumn("action", lit("added"))
    )
    inserts_df = consecutive_ids(
        new_species, "species_id", store.highest_id("species") + 1, ["code"]
    )
    merged_df = union_all(
        [revisions.apply_species_changes(species, changes, aliases), inserts_df]
    )
    is_changed = col("action") != "unchanged"
    with store.together():
        edition_citation_id = _get_or_create_edition_citation(
            store, citation_id, text, url
        )
        merged_df = checkpoint(
            update_where(merged_df, is_changed, citation_id=edition_citation_id)
        )
        store.rewrite("species", merged_df, merged_df.filter(is_changed))
        renamed_species = merged_df.filter(filled("former_name"))
        append_aliases(
            store, renamed_species.withColumn("scientific_name", col("former_name"))
        )
    return merged_df


def apply_correction_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the ``corrections`` table to the stored tables, and return every changed value.

    Falls back to ``APPROVED_CORRECTIONS`` if that table is missing. The changes are appended to
    ``correction_log``.
    """
    store = Store(spark, input_dir, output_dir)
    corrections_by_table = correction_lists.APPROVED_CORRECTIONS
    if store.has("corrections"):
        corrections_by_table = correction_lists.read_corrections(
            store.read("corrections")
        )
    log_dfs = [empty_table(spark, SCHEMAS["correction_log"])]
    with store.together():
        for table, table_corrections in corrections_by_table.items():
            corrected_df = corrections.apply_corrections(
                store.read(table), table_corrections
            )
            store.rewrite(
                table, corrected_df, corrections.before_and_after_rows(corrected_df)
            )
            log_dfs.append(correction_lists.diff_corrected_values(table, corrected_df))
        return store.append("correction_log", union_all(log_dfs))


def apply_status_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the status label-to-code mapping, recode the assessments, and count rows per label.

    The mapping comes from ``status_map`` in the input directory, falling back to the stored mapping
    and then to the built-in defaults. Subsequent loads of current statuses use it.
    """
    store = Store(spark, input_dir, output_dir)
    input_store = Store(spark, input_dir)
    source_store = input_store if input_store.has("status_map") else store
    label_to_code = load_status_map(source_store, STATUS_MAP | STATUS_ALIASES)
    columns = [
        pa.array(list(values), pa.string())
        for values in (label_to_code, label_to_code.values())
    ]
    mapping_df = spark.createDataFrame(pa.table(columns, list(SCHEMAS["status_map"])))
    assessments, file_lines = store.read_all("assessment", "file_lines")
    recoded_df = assessments.withColumns(
        {"label": col("status"), "status": status_code("status", label_to_code)}
    )
    with store.together():
        stored_map = store.replace("status_map", mapping_df)
        store.rewrite("assessment", recoded_df, recoded_df.filter("status != label"))

    dfs_by_origin = {
        "stored": assessments,
        "delivered": records(file_lines, "status", "status"),
    }
    label_counts = union_all(
        df.groupBy(lit(origin).alias("origin"), col("status").alias("label")).count()
        for origin, df in dfs_by_origin.items()
    )
    join_key = match_key("label")
    return flag_lookup_matches(
        label_counts, stored_map.select(join_key.alias("key")), "mapped", key=join_key
    ).select(
        "origin",
        "label",
        status_code("label", label_to_code).alias("status"),
        "mapped",
        col("count").alias("row_count"),
    )


def add_missing_groups_and_citations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the citations and species groups that are referenced but missing.

    Rows from the optional input tables ``new_citation`` and ``new_species_group`` are inserted too.
    Nothing is written if any of their ids conflicts with another row.
    """
    store = Store(spark, input_dir, output_dir)
    stored_dfs = {table: store.read(table) for table in ("citation", "species_group")}
    supplied_dfs = {
        table: store.read(f"new_{table}").subtract(df)
        for table, df in stored_dfs.items()
    }
    validate_unique_ids(
        {table: df.union(supplied_dfs[table]) for table, df in stored_dfs.items()}
    )
    file_lines, *fact_dfs = store.read_all("file_lines", "capture_fact", "assessment")
    citations = extensions.build_missing_citations(
        stored_dfs["citation"], supplied_dfs["citation"], file_lines, *fact_dfs
    )
    groups = extensions.build_missing_groups(
        stored_dfs["species_group"], supplied_dfs["species_group"], file_lines
    )

    def append_rows(
        table: str, df: DataFrame, id_column: str, name_column: str
    ) -> DataFrame:
        df = checkpoint(df)
        if not df.isEmpty():
            store.append(table, df)
        return df.select(
            lit(table), id_column, name_column, "status", zeroifnull("referring_rows")
        )

    with store.together():
        added_df = append_rows("citation", citations, "citation_id", "text")
        added_df = added_df.union(
            append_rows("species_group", groups, "group_id", "group_name")
        )
    return added_df.toDF("table_name", "id", "name", "status", "referring_rows")


def merge_duplicate_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    load_series: bool = True,
) -> DataFrame:
    """Merge locations with matching codes into the lowest id, and drop the duplicate catches.

    With ``load_series``, pending measured series are loaded first. The ``merged_locations`` table
    maps removed ids to retained ids. Returns the pre-merge row counts of each location.
    """
    store = Store(spark, input_dir, output_dir)
    if load_series:
        SeriesLoader(store.step("series"), MEASURED_LAYOUTS, null_safe=True).run()
    locations = store.read("stock_location")
    captures, assessments = store.read_all("capture_fact", "assessment")
    id_mapping = broadcast_if_small_result(
        duplicates.find_duplicate_locations(locations)
    )
    mapped_catches = checkpoint(
        duplicates.get_duplicate_location_catches(captures, id_mapping)
    )
    mapped_assessments = checkpoint(assessments.join(id_mapping, "location_id"))
    is_removed = col("location_id") != col("kept_id")
    removed_locations = id_mapping.filter(is_removed)
    if not removed_locations.isEmpty():
        with store.together():
            store.append("merged_locations", removed_locations)
            store.replace(
                "stock_location",
                locations.join(removed_locations, "location_id", "left_anti"),
            )
            remapped_df = duplicates.remap_location_ids(
                captures, id_mapping, mapped_catches.filter("NOT is_double")
            )
            store.rewrite(
                "capture_fact", remapped_df, mapped_catches.filter(is_removed)
            )
            remapped_df = duplicates.remap_location_ids(
                assessments, id_mapping, mapped_assessments
            )
            store.rewrite(
                "assessment", remapped_df, mapped_assessments.filter(is_removed)
            )
    return duplicates.count_rows_per_location(
        id_mapping, mapped_catches, mapped_assessments
    )


def _get_or_create_edition_citation(
    store: Store, citation_id: int, text: str, url: str
) -> int | None:
    """Return the edition's citation id, creating the citation when the edition is first adopted."""
    is_same_edition = (col("text") == text) & (col("url") == url)
    editions = store.read("species_editions").filter(is_same_edition)
    if editions.isEmpty():
        existing_citations = store.read("citation")
        citations = with_new_edition(existing_citations, citation_id, text, url)
        editions = citations.join(existing_citations, "citation_id", "left_anti")
        if not editions.isEmpty():
            store.replace("citation", citations)
            editions = store.append("species_editions", editions)
    return editions.agg(F.max("citation_id")).first()[0]


def _rebuild_bridge(store: Store, require_alias: bool) -> DataFrame:
    captures, areas, species, aliases, file_lines = store.read_all(
        "capture_fact", "fishing_area", "species", "species_alias", "file_lines"
    )
    stocks = bridge.build_bridge_from_captures(
        captures, areas, species, aliases, require_alias
    )
    return store.replace(
        "area_species", bridge.flag_monitored(stocks, file_lines, areas, species)
    )
