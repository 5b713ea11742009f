"""Jobs that audit delivered files and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from shoalbook.audits import files, names, published, registers, stored
from shoalbook.loads.assessments import (
    current_status,
    published_results,
    source_catalogue,
)
from shoalbook.loads.sheets import flatten_sheets
from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.rows import union_all
from shoalbook.reports.catch_matrix import MATRIX_TABLES, build_matrix_cells
from shoalbook.sources.deliveries import capture_rows, parse_series_rows
from shoalbook.sources.store import Store


def audit_capture_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the species codes in the catch files that do not resolve to a species."""
    store = Store(spark, input_dir, output_dir)
    captures = capture_rows(store.read("capture_feed"))
    return names.find_unmatched_codes(
        captures, *store.read_all("species", "species_alias")
    )


def audit_ambiguous_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the ambiguous species codes that cause duplicate rows in the catch load."""
    store = Store(spark, input_dir, output_dir)
    captures = capture_rows(store.read("capture_feed"))
    return names.find_ambiguous_codes(
        captures, *store.read_all("species", "species_alias")
    )


def audit_series_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the scientific names in the series files that do not resolve to a species."""
    store = Store(spark, input_dir, output_dir)
    series = parse_series_rows(store.read("series_feed"))
    return names.find_unmatched_names(
        series, *store.read_all("species", "species_alias")
    )


def audit_hidden_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the valid master names that series loads cannot resolve, as an alias shadows them."""
    store = Store(spark, input_dir, output_dir)
    series = parse_series_rows(store.read("series_feed"))
    return names.find_shadowed_names(
        series, *store.read_all("species", "species_alias")
    )


def audit_sheet_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the labels on status sheets that match neither a scientific nor a common name."""
    store = Store(spark, input_dir, output_dir)
    sheet_rows = flatten_sheets(store.read("file_lines"))
    return names.find_unmatched_labels(
        sheet_rows, *store.read_all("species", "species_alias")
    )


def audit_sheet_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the scientific names that the history load cannot resolve, with their common names."""
    store = Store(spark, input_dir, output_dir)
    sheet_rows = flatten_sheets(store.read("file_lines"))
    return names.find_unmatched_name_pairs(
        sheet_rows, *store.read_all("species", "species_alias")
    )


def audit_assessment_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the assessment records whose species is not in their declared species group."""
    store = Store(spark, input_dir, output_dir)
    lines, species, aliases, groups = store.read_all(
        "file_lines", "species", "species_alias", "species_group"
    )
    results = union_all(
        resolve(lines, species, aliases, groups)
        for resolve in (published_results, current_status)
    )
    return names.find_misclassified_records(results, species, aliases)


def audit_watchlists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the watchlist entries that match no stock, with the reason for each."""
    store = Store(spark, input_dir, output_dir)
    return registers.find_unused_watchlist_entries(
        *store.read_all(
            "file_lines", "area_species", "fishing_area", "species", "species_alias"
        )
    )


def audit_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each analysis source has files, a registration, and a known area and group."""
    store = Store(spark, input_dir, output_dir)
    lines, areas, groups = store.read_all("file_lines", "fishing_area", "species_group")
    catalogue = source_catalogue(lines, store.read("source_catalogue"))
    return registers.audit_source_registration(lines, catalogue, areas, groups)


def audit_duplicate_locations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List duplicate location registrations, which cause duplicate rows in series loads."""
    store = Store(spark, input_dir, output_dir)
    tables = store.read_all("stock_location", "capture_fact", "assessment")
    return registers.find_duplicate_locations(*tables)


def profile_capture_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each catch file: row count, areas, years, unparseable numbers and duplicate lines."""
    store = Store(spark, input_dir, output_dir)
    return files.capture_file_profiles(*store.read_all("capture_feed", "fishing_area"))


def validate_delivered_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the lines that fail layout validation and write them to the ``quarantine`` folder."""
    store = Store(spark, input_dir, output_dir)
    invalid_dfs = [files.find_malformed_records(store.read("damaged_lines"))]
    if store.has("file_lines") or not store.has("damaged_lines"):
        invalid_dfs.append(files.find_invalid_lines(store.read("file_lines")))
    return store.replace("quarantine", union_all(invalid_dfs)).drop("line")


def audit_stored_references(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the null and dangling foreign keys in the stored catches and assessments."""
    store = Store(spark, input_dir, output_dir)
    dimensions = (
        "fishing_area",
        "stock_location",
        "species",
        "species_alias",
        "citation",
    )
    return stored.count_invalid_foreign_keys(
        {name: store.read(name) for name in ("capture_fact", "assessment")},
        {name: store.read(name) for name in dimensions},
    )


def audit_bridge_coverage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Show how much catch per area the bridge table join drops or duplicates in reports."""
    store = Store(spark, input_dir, output_dir)
    return stored.compute_bridge_coverage(
        *store.read_all("capture_fact", "area_species")
    )


def provenance_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the stored rows that reference each citation, including superseded citations."""
    store = Store(spark, input_dir, output_dir)
    return stored.count_citation_usage(
        *store.read_all("citation", "capture_fact", "assessment")
    )


def compare_published_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile delivered wide-format catch tables, cell by cell, against the stored catches."""
    store = Store(spark, input_dir, output_dir)
    cells = checkpoint(build_matrix_cells(*store.read_all(*MATRIX_TABLES)))
    return published.compare_cells(
        published.parse_published_cells(store.read("file_lines")), cells
    )
