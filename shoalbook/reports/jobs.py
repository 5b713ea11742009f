"""Jobs that export the reports as CSV. Each job returns the exported data.

Official catches and local series can overlap. To avoid double counting, pass a ``citation_id``
to restrict a catch report to the rows sourced from that citation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoalbook.areas import filter_by_area
from shoalbook.defaults import EXCLUDED_SPECIES_ID, LOCAL_AREA_CODE
from shoalbook.operators.lineage import checkpoint
from shoalbook.reports import catch_matrix
from shoalbook.reports.status_summary import (
    SUMMARY_LABELS,
    filter_report_ratings,
    compute_status_shares,
)
from shoalbook.sources.exports import export_csv
from shoalbook.sources.store import Store
from shoalbook.upkeep.citations import filter_by_citation

# Name prefixes for matrix exports, and the area code placeholder for exports covering all areas.
MATRIX_LABEL = "capall"
MONITORED_MATRIX_LABEL = "capflagged"
ALL_AREAS_LABEL = "comp"


def export_wide_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str | None = None,
    monitoring: int | None = None,
    citation_id: int | None = None,
) -> DataFrame:
    """Export the species-by-year catch matrix, with one column per year found in the data.

    Covers all areas if ``area_code`` is None, and all listed stocks if ``monitoring`` is None.
    """
    return _export_matrix(
        Store(spark, input_dir, output_dir), area_code, monitoring, citation_id
    )


def export_capture_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str | None = None,
    monitoring: int | None = None,
    citation_id: int | None = None,
) -> DataFrame:
    """Export the wide catch matrix, and return it in long format with a fixed schema."""
    store = Store(spark, input_dir, output_dir)
    return catch_matrix.unpivot_matrix(
        _export_matrix(store, area_code, monitoring, citation_id)
    )


def export_monitored_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = LOCAL_AREA_CODE,
    first_year: int = 2014,
    last_year: int = 2023,
    citation_id: int | None = None,
) -> DataFrame:
    """Export the matrix of one area's monitored stocks for a range of years.

    The returned year columns are named ``y2014`` and so on, so they need no quoting in SQL.
    """
    years = range(first_year, last_year + 1)
    matrix = _export_matrix(
        Store(spark, input_dir, output_dir), area_code, 1, citation_id, years
    )
    return matrix.withColumnsRenamed({str(year): f"y{year}" for year in years})


def export_capture_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = "37",
    monitoring: int = 1,
    citation_id: int | None = None,
) -> DataFrame:
    """Export the unaggregated catches of one area's monitored stocks, for stock assessment."""
    store = Store(spark, input_dir, output_dir)
    captures, bridge, areas, species, _ = _read_catch_tables(store, citation_id)
    extract = catch_matrix.build_capture_extract(
        captures, bridge, areas, species, area_code, monitoring
    )
    return export_csv(store, f"capture_extract_{area_code}_", extract)


def export_status_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = "37",
    tier1_adjustment: float | None = None,
    tier2_adjustment: float | None = None,
    excluded_species_id: int = EXCLUDED_SPECIES_ID,
) -> DataFrame:
    """Export the tier-weighted status shares of one area's assessment history."""
    store = Store(spark, input_dir, output_dir)
    adjustments = (tier1_adjustment, tier2_adjustment)
    return _export_summary(
        store, "history", area_code, adjustments, excluded_species_id
    )


def export_current_status_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = LOCAL_AREA_CODE,
    tier1_adjustment: float | None = 1.25,
    tier2_adjustment: float | None = 0.75,
    excluded_species_id: int = EXCLUDED_SPECIES_ID,
) -> DataFrame:
    """Export one area's tier-weighted status shares over its tier-1 history and current rows."""
    store = Store(spark, input_dir, output_dir)
    adjustments = (tier1_adjustment, tier2_adjustment)
    return _export_summary(
        store, "current", area_code, adjustments, excluded_species_id
    )


def _read_catch_tables(store: Store, citation_id: int | None) -> list[DataFrame]:
    captures, *dimensions = store.read_all(*catch_matrix.MATRIX_TABLES)
    if citation_id is not None:
        captures = filter_by_citation(captures, store.read("citation"), citation_id)
    return [captures, *dimensions]


def _export_matrix(
    store: Store,
    area_code: str | None,
    monitoring: int | None,
    citation_id: int | None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    tables = _read_catch_tables(store, citation_id)
    cells = catch_matrix.build_matrix_cells(*tables, area_code, monitoring, years)
    if years is None:
        cells = checkpoint(cells)
        years = catch_matrix.collect_years(cells)
    matrix = catch_matrix.pivot_matrix(cells, years)
    label = (MONITORED_MATRIX_LABEL if monitoring == 1 else MATRIX_LABEL) + (
        area_code or ALL_AREAS_LABEL
    )
    export_df = matrix.withColumnsRenamed(catch_matrix.MATRIX_HEADERS)
    return export_csv(store, label, export_df).toDF(*matrix.columns)


def _export_summary(
    store: Store,
    report: str,
    area_code: str,
    adjustments: tuple[float | None, float | None],
    excluded_species_id: int,
) -> DataFrame:
    assessments = filter_by_area(
        *store.read_all("assessment", "fishing_area"), area_code
    )
    ratings = filter_report_ratings(assessments, report, excluded_species_id)
    summary = compute_status_shares(ratings, (), *adjustments).select(
        lit(area_code).cast("string").alias("area_code"), "*"
    )
    return export_csv(store, f"{SUMMARY_LABELS[report]}{area_code}", summary)
