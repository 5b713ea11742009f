"""Jobs that load deliveries into the store.

Each delivery is read from its Parquet table in the input directory, falling back to the raw CSV
files if that table does not exist; see :mod:`shoalbook.sources.csv_files`.

Append jobs take a ``run_id``, which several jobs may share. Reruns with the same id are idempotent:
they complete any missing writes without duplicating rows. Jobs that would otherwise append the same
file on every new run also take ``new_files_only``; see :mod:`shoalbook.loads.ledger`. For the
``null_safe`` option of the series jobs, see :class:`shoalbook.loads.series.SeriesLoader`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from shoalbook import defaults
from shoalbook.areas import find_area_id, resolve_area
from shoalbook.audits import names
from shoalbook.audits.files import build_quarantine_report, count_rows_per_area_code
from shoalbook.loads import assessments, dimensions, locations, sheets
from shoalbook.loads.captures import (
    CAPTURE_COLUMNS,
    CAPTURE_DIMENSIONS,
    resolve_captures,
)
from shoalbook.loads.ledger import claim_files
from shoalbook.loads.series import SeriesLoader
from shoalbook.loads.status_map import load_status_map
from shoalbook.operators.lineage import cached
from shoalbook.sources.deliveries import capture_rows, parse_series_rows
from shoalbook.sources.layouts import SERIES_LAYOUTS
from shoalbook.sources.schemas import ASSESSMENT_KINDS, SCHEMAS, STORED_TABLES
from shoalbook.sources.shapes import empty_table
from shoalbook.sources.store import Store

_SPECIES_TABLES = ("species", "species_alias", "species_group")
_LOCAL_STOCK_YEAR_COLUMNS = (
    "area_id",
    "location_id",
    "location_code",
    "species_id",
    "alias_id",
    "year",
)
_UNUSED_RESULT_COLUMNS = ("assessment_id", "kind", "location_id", "citation_group_id")


def initialize_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the group, alias and citation tables of a new store and return an id summary.

    Nothing is written if any of the three contains duplicate ids. Other stored tables that do not
    exist yet are created empty, because jobs treat a missing table as an error.
    """
    store = Store(spark, input_dir, output_dir)
    input_store = Store(spark, input_dir)
    tables = {
        name: input_store.read(name)
        for name in ("species_group", "species_alias", "citation")
    }
    dimensions.validate_unique_ids(tables)
    written_tables = {name: store.replace(name, df) for name, df in tables.items()}
    for name in [
        name for name in (*STORED_TABLES, *ASSESSMENT_KINDS) if not store.has(name)
    ]:
        if name != "assessment":
            store.replace(name, empty_table(spark, SCHEMAS[name]))
    return dimensions.describe_ids(written_tables)


def build_year_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = defaults.FIRST_YEAR,
    last_year: int = defaults.LAST_YEAR,
) -> DataFrame:
    """Write the year dimension with catch and assessment counts per year."""
    store = Store(spark, input_dir, output_dir)
    fact_dfs = store.read_all("capture_fact", "assessment")
    return store.replace(
        "year_dimension", dimensions.year_dimension(*fact_dfs, first_year, last_year)
    )


def import_areas(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    citation_id: int = defaults.AREA_LIST_CITATION,
    run_id: str | None = None,
) -> DataFrame:
    """Insert incoming areas with new codes and return the full area table."""
    store = Store(spark, input_dir, output_dir, run_id).step("import_areas")
    incoming_df = dimensions.parse_area_records(store.read("file_lines"))
    return _append_new_codes(
        store, "fishing_area", "area_code", incoming_df, citation_id
    )


def import_species(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    citation_id: int = defaults.SPECIES_LIST_CITATION,
    run_id: str | None = None,
) -> DataFrame:
    """Insert incoming species with new codes and return the full species table."""
    store = Store(spark, input_dir, output_dir, run_id).step("import_species")
    incoming_df = dimensions.parse_species_records(store.read("file_lines"))
    return _append_new_codes(store, "species", "code", incoming_df, citation_id)


def import_captures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    citation_group_id: int = defaults.CAPTURE_CITATION_GROUP,
    new_files_only: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Append all rows of the official catch files to ``capture_fact`` and return the new rows.

    Input row counts per area are reported in ``staged_capture_areas``, and unmatched species codes
    in ``unmatched_capture_codes``.
    """
    store = Store(spark, input_dir, output_dir, run_id).step("import_captures")
    feed_df, areas_df, species_df, aliases_df = store.read_all(
        "capture_feed", *CAPTURE_DIMENSIONS
    )
    staged_df = capture_rows(feed_df)
    with store.alongside(
        staged_capture_areas=count_rows_per_area_code(staged_df),
        unmatched_capture_codes=names.find_unmatched_codes(
            staged_df, species_df, aliases_df
        ),
        **build_quarantine_report(store),
    ):
        staged_df = claim_files(store, "capture_fact", staged_df, new_files_only)
        captures_df = resolve_captures(
            staged_df, areas_df, species_df, aliases_df, citation_group_id
        )
        return store.insert("capture_fact", captures_df).select(*CAPTURE_COLUMNS)


def stage_catch_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``staged_series`` with the typed catch-only series, without resolving ids."""
    store = Store(spark, input_dir, output_dir)
    series_df = parse_series_rows(store.read("series_feed"), "catch")
    return store.replace(
        "staged_series", series_df.drop("file_name", "sent_at", "layout", "stock_ref")
    )


def register_series_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = defaults.LOCAL_AREA_CODE,
) -> DataFrame:
    """Insert and return a location for each new code in the series, with a name derived from it."""
    store = Store(spark, input_dir, output_dir)
    feed_df, locations_df = store.read_all("series_feed", "stock_location")
    new_df = locations.find_new_locations_by_code(
        parse_series_rows(feed_df), locations_df, area_code
    )
    inserted_df = store.insert("stock_location", new_df, order_by=["location_code"])
    return inserted_df.select("location_id", *new_df.columns)


def register_locations_by_name(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = defaults.LOCAL_AREA_CODE,
) -> DataFrame:
    """Insert and return the locations of effort-and-index series whose derived names are new.

    ``code_known`` flags inserted rows that duplicate an existing location code.
    """
    store = Store(spark, input_dir, output_dir)
    feed_df, locations_df = store.read_all("series_feed", "stock_location")
    new_df = locations.find_new_locations_by_name(
        parse_series_rows(feed_df, "effort_index"), locations_df, area_code
    )
    inserted_df = store.insert("stock_location", new_df, order_by=new_df.columns)
    return locations.flag_known_codes(
        inserted_df.select("location_id", *new_df.columns), locations_df
    )


def import_catch_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = defaults.LOCAL_AREA_CODE,
    citation_id: int = defaults.SERIES_CITATION,
    null_safe: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Load catch-only series: register new locations, then append and return the new rows."""
    store = Store(spark, input_dir, output_dir, run_id).step("import_catch_series")
    return _import_series(store, "catch", area_code, citation_id, null_safe)


def import_effort_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = defaults.LOCAL_AREA_CODE,
    citation_id: int = defaults.SERIES_CITATION,
    null_safe: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Load effort series: register new locations, then append and return the new rows."""
    store = Store(spark, input_dir, output_dir, run_id).step("import_effort_series")
    return _import_series(store, "effort", area_code, citation_id, null_safe)


def import_index_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = defaults.LOCAL_AREA_CODE,
    citation_id: int = defaults.SERIES_CITATION,
    null_safe: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Load index series: register new locations, then append and return the new rows."""
    store = Store(spark, input_dir, output_dir, run_id).step("import_index_series")
    return _import_series(store, "index", area_code, citation_id, null_safe)


def import_effort_index_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = defaults.LOCAL_AREA_CODE,
    citation_id: int = defaults.SERIES_CITATION,
    null_safe: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Load effort-and-index series like the other series layouts, but with a null tier."""
    store = Store(spark, input_dir, output_dir, run_id).step(
        "import_effort_index_series"
    )
    return _import_series(store, "effort_index", area_code, citation_id, null_safe)


def import_published_results(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    new_files_only: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Append the published assessments to ``assessment_history`` and return the new rows.

    Input row counts per area are reported in ``staged_result_areas``, and records whose species is
    not in their group in ``unmatched_results``.
    """
    store = Store(spark, input_dir, output_dir, run_id).step("import_published_results")
    results_df = assessments.published_results(
        *store.read_all("file_lines", *_SPECIES_TABLES)
    )
    with (
        cached(resolve_area(results_df, store.read("fishing_area"))) as df,
        store.alongside(
            staged_result_areas=count_rows_per_area_code(df),
            unmatched_results=_find_misfiled_records(store, df),
        ),
    ):
        df = claim_files(store, "assessment_history", df, new_files_only)
        df = _with_literal_columns(df, result_flag="current")
        return store.insert("assessment_history", df, ["row_id"]).drop(
            *_UNUSED_RESULT_COLUMNS
        )


def import_current_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    citation_id: int = defaults.CURRENT_STATUS_CITATION,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite ``assessment_current`` with the tier-2 results of all analysis sources.

    The history is left unchanged. Labels are recoded using the ``status_map`` table, if it exists.
    Records whose species is not in their group are reported in ``unmatched_status``.
    """
    store = Store(spark, input_dir, output_dir, run_id).step("import_current_status")
    if not store.has("file_lines", "status"):
        raise FileNotFoundError(f"The input folder {input_dir} has no status files.")
    input_dfs = store.read_all("file_lines", *_SPECIES_TABLES)
    results_df = assessments.current_status(*input_dfs, load_status_map(store))
    with (
        cached(resolve_area(results_df, store.read("fishing_area"))) as df,
        store.alongside(unmatched_status=_find_misfiled_records(store, df)),
    ):
        df = _with_literal_columns(
            df, tier=2, result_flag="current", citation_id=citation_id
        )
        inserted_df = store.insert("assessment_current", df, ["row_id"], mode="replace")
        return inserted_df.drop(*_UNUSED_RESULT_COLUMNS)


def flatten_tier1_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``staged_sheets`` with the flattened status sheets."""
    return _stage_sheets(Store(spark, input_dir, output_dir)).drop(
        "row_id", "layout", "sent_at"
    )


def import_tier1_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_id: int = defaults.LOCAL_AREA_ID,
    run_id: str | None = None,
) -> DataFrame:
    """Append the status sheets to ``assessment_current`` as tier 1 and return the new rows.

    Labels that match neither a scientific nor a common name are reported in
    ``unmatched_sheet_labels``.
    """
    run_store = Store(spark, input_dir, output_dir, run_id)
    store = run_store.step("import_tier1_status")
    sheets_df = _stage_sheets(run_store)
    species_dfs = store.read_all("species", "species_alias")
    with store.alongside(
        unmatched_sheet_labels=names.find_unmatched_labels(sheets_df, *species_dfs)
    ):
        lookup_dfs = store.read_all("stock_location", "citation")
        ratings_df = _with_literal_columns(
            sheets.resolve_current_ratings(sheets_df, *lookup_dfs, *species_dfs),
            area_id=area_id,
            tier=1,
        )
        inserted_df = store.insert("assessment_current", ratings_df, ["row_id"])
    return inserted_df.drop(
        "assessment_id",
        "kind",
        "bbmsy",
        "ffmsy",
        "uncertainty",
        "result_flag",
        "citation_id",
    )


def import_tier1_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    area_code: str = defaults.LOCAL_AREA_CODE,
    location_area_id: int = defaults.LOCAL_AREA_ID,
    citation_id: int = defaults.SERIES_CITATION,
    new_files_only: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Append the status sheets to ``assessment_history`` and return the new rows.

    New locations are registered first. Unmatched scientific names are reported with their common
    names in ``unmatched_sheet_names``.
    """
    run_store = Store(spark, input_dir, output_dir, run_id)
    store = run_store.step("import_tier1_history")
    sheets_df = _stage_sheets(run_store)
    species_dfs = store.read_all("species", "species_alias")
    with store.alongside(
        unmatched_sheet_names=names.find_unmatched_name_pairs(sheets_df, *species_dfs)
    ):
        sheets_df = claim_files(store, "assessment_history", sheets_df, new_files_only)
        locations_df = store.read("stock_location")
        new_locations_df = locations.find_new_locations_by_place(
            sheets_df, locations_df, area_code, location_area_id
        )
        store.insert(
            "stock_location", new_locations_df, ["common_name", "location_name"]
        )

        locations_df = store.read("stock_location")
        ratings_df = _with_literal_columns(
            sheets.resolve_historic_ratings(sheets_df, locations_df, *species_dfs),
            area_id=find_area_id(store.read("fishing_area"), area_code),
            citation_id=citation_id,
        )
        inserted_df = store.insert("assessment_history", ratings_df, ["row_id"])
    return inserted_df.join(
        locations_df.select("location_id", "location_code"), "location_id"
    ).select(*_LOCAL_STOCK_YEAR_COLUMNS, "tier", "status", "citation_id")


def register_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue of analysis sources, each with its area, method and quality grade."""
    store = Store(spark, input_dir, output_dir)
    return store.replace("source_catalogue", _build_source_catalogue(store))


def import_source_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Import the latest results of each registered source and return all current results.

    ``source_results`` is partitioned by source. The import overwrites only the partitions of
    sources that delivered files, without reading or writing the others.
    """
    store = Store(spark, input_dir, output_dir, run_id).step("import_source_series")
    lines_df = store.read("file_lines")
    source_key = xxhash64("source").alias("source_key")
    latest_files_df = assessments.get_latest_source_files(
        lines_df, _build_source_catalogue(store)
    )
    staged_files_df = store.replace("staged_sources", latest_files_df)
    results_df = assessments.source_results(lines_df, staged_files_df).select(
        "*", source_key
    )
    store.rewrite(
        "source_results",
        results_df.hint("rebalance", "source_key"),
        staged_files_df.select(source_key),
    )
    return store.read("source_results").drop("source_key")


def _with_literal_columns(df: DataFrame, **literals) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in literals.items()})


def _append_new_codes(
    store: Store, table: str, code_column: str, incoming_df: DataFrame, citation_id: int
) -> DataFrame:
    new_df = dimensions.find_new_codes(incoming_df, store.read(table), code_column)
    store.insert(
        table,
        _with_literal_columns(new_df, citation_id=citation_id),
        order_by=["row_id"],
    )
    return store.read(table)


def _import_series(
    store: Store, layout: str, area_code: str, citation_id: int, null_safe: bool
) -> DataFrame:
    inserted_df = SeriesLoader(store, [layout], area_code, citation_id, null_safe).run()
    measure_columns = [
        name
        for name, data_type in SERIES_LAYOUTS[layout].items()
        if data_type == "double"
    ]
    return inserted_df.select(
        *_LOCAL_STOCK_YEAR_COLUMNS, *measure_columns, "unit", "tier", "citation_id"
    )


def _find_misfiled_records(store: Store, df: DataFrame) -> DataFrame:
    return names.find_misclassified_records(
        df, *store.read_all("species", "species_alias")
    )


def _stage_sheets(run_store: Store) -> DataFrame:
    """Flatten and stage the sheets once per run, so all of its loads share the result."""
    return run_store.replace(
        "staged_sheets", sheets.flatten_sheets(run_store.read("file_lines"))
    )


def _build_source_catalogue(store: Store) -> DataFrame:
    return assessments.source_catalogue(
        *store.read_all("file_lines", "source_catalogue")
    )
