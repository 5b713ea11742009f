"""Entry points for end-to-end workflows and resumable loads.

To resume after an interruption or pick up new files, call the same function with the same
directories. The jobs are idempotent: no file is appended twice. A workflow restarted with the
same ``run_id`` also skips its completed steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shoalbook import catalog
from shoalbook.analysis.points import get_series_points
from shoalbook.functions.numbers import total
from shoalbook.loads import jobs as loads
from shoalbook.loads.captures import (
    CAPTURE_DIMENSIONS,
    read_loaded_captures,
    resolve_captures,
)
from shoalbook.loads.ledger import claim_files
from shoalbook.loads.named import DELIVERY_LOG_TABLE, NamedDeliveryLoader
from shoalbook.loads.series import MEASURED_LAYOUTS, SeriesLoader
from shoalbook.models.results import compare_with_stored, refit_and_store
from shoalbook.operators.rows import union_all
from shoalbook.reports.jobs import ALL_AREAS_LABEL, export_capture_matrix
from shoalbook.reports.status_summary import SUMMARY_LABELS, build_all_summaries
from shoalbook.sources.deliveries import capture_rows
from shoalbook.sources.exports import export_csv
from shoalbook.sources.layouts import SERIES_LAYOUTS
from shoalbook.sources.store import Store
from shoalbook.upkeep.jobs import rebuild_area_species


def refresh_catch_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Load areas, species and catches, rebuild the bridge table and export the catch matrix.

    Returns a reconciliation per area: catch row counts, bridge row counts and the matrix total.
    """
    store = Store(spark, input_dir, output_dir, run_id)
    job_args = (spark, input_dir, store.output_dir)
    loads.import_areas(*job_args, run_id=store.run_id)
    loads.import_species(*job_args, run_id=store.run_id)
    loads.import_captures(*job_args, new_files_only=True, run_id=store.run_id)
    rebuild_area_species(*job_args, run_id=store.run_id)
    matrix = export_capture_matrix(*job_args)

    areas, captures, bridge = store.read_all(
        "fishing_area", "capture_fact", "area_species"
    )
    capture_counts = captures.groupBy("area_id").agg(
        count("*").alias("catch_rows"),
        count_if(col("species_id").isNull()).alias("unresolved_rows"),
    )
    bridge_counts = bridge.groupBy("area_id").agg(
        count("*").alias("bridge_rows"),
        count_if(col("monitoring") == 1).alias("monitored_rows"),
    )
    matrix_totals = matrix.groupBy("area_code").agg(
        F.sum("quantity").alias("matrix_total")
    )
    return (
        areas.select("area_id", "area_code")
        .join(capture_counts, "area_id", "left")
        .join(bridge_counts, "area_id", "left")
        .join(matrix_totals, "area_code", "left")
        .drop("area_id")
        .fillna(0)
    )


def refresh_status_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Load all assessment files, then export and return both status summaries for every area."""
    store = Store(spark, input_dir, output_dir, run_id)
    job_args = (spark, input_dir, store.output_dir)
    loads.import_published_results(*job_args, new_files_only=True, run_id=store.run_id)
    loads.import_tier1_history(*job_args, new_files_only=True, run_id=store.run_id)
    loads.import_current_status(*job_args, run_id=store.run_id)
    loads.import_tier1_status(*job_args, run_id=store.run_id)

    assessments, areas = store.read_all("assessment", "fishing_area")
    summaries = []
    for report, summary in build_all_summaries(assessments, areas).items():
        label = SUMMARY_LABELS[report]
        exported = export_csv(store, label + ALL_AREAS_LABEL, summary).withColumn(
            "report", lit(report)
        )
        summaries.append(exported.select("area_code", "report", *summary.columns[1:]))
    return union_all(summaries)


def resume_capture_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trial_files: int = 3,
    files_per_instalment: int = 100_000,
) -> DataFrame:
    """Incrementally load new catch files, and return statistics for every loaded file.

    A small trial batch runs first to surface misconfiguration early, followed by full batches
    until no files remain. Each batch depends only on persisted state, so it can run in the same
    process or a later one.
    """
    store = Store(spark, input_dir, output_dir)
    max_files = trial_files
    while _load_next_batch(Store(spark, input_dir, store.output_dir), max_files):
        max_files = files_per_instalment
    return (
        read_loaded_captures(store)
        .groupBy("file_name")
        .agg(
            count("*").alias("stored_rows"),
            count_if(col("species_id").isNull()).alias("no_species_rows"),
            count_if(col("area_id").isNull()).alias("no_area_rows"),
            total("quantity").alias("quantity"),
        )
    )


def resume_series_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    verify: bool = True,
) -> DataFrame:
    """Load all measured series idempotently, including rows with unresolved keys.

    Locations are written first, then the load resumes from persisted state. With ``verify``, the
    load is rerun and fails if the rerun adds anything. Returns statistics per layout and year for
    all rows appended to this output directory.
    """
    store = Store(spark, input_dir, output_dir)

    def create_loader(step: str) -> SeriesLoader:
        return SeriesLoader(store.step(step), MEASURED_LAYOUTS, null_safe=True)

    create_loader("locations").register_locations()
    create_loader("rows").run()
    if verify:
        rerun_loader = create_loader("repeat")
        if not (
            rerun_loader.register_locations().isEmpty()
            and rerun_loader.append_rows().isEmpty()
        ):
            raise RuntimeError("The series files changed while they were being loaded.")

    input_locations = Store(spark, input_dir).read("stock_location")
    return (
        store.read_written("capture_fact")
        .filter(col("layout").isin(*MEASURED_LAYOUTS))
        .join(
            input_locations.select("location_id", lit(True).alias("known")),
            "location_id",
            "left",
        )
        .groupBy("layout", "year")
        .agg(
            count("*").alias("appended_rows"),
            count_if(col("species_id").isNull()).alias("no_species_rows"),
            count_if(col("known").isNull()).alias("new_location_rows"),
            total("quantity").alias("quantity"),
        )
    )


def refresh_series_assessments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Load all series, fit their biomass models and store the estimates as tier-2 history.

    Returns every data point with its estimates and the ratios from the original assessments.
    Locations missing from the input directory are identified by ``new_location_code``.
    """
    store = Store(spark, input_dir, output_dir, run_id)
    input_store = Store(spark, input_dir)
    SeriesLoader(store.step("series"), SERIES_LAYOUTS, null_safe=True).run()
    estimates = refit_and_store(store.step("import_model_results"))

    captures, locations = store.read_all("capture_fact", "stock_location")
    points = compare_with_stored(
        get_series_points(captures), estimates, input_store.read("assessment")
    )
    new_locations = locations.join(
        input_store.read("stock_location"), "location_id", "left_anti"
    )
    return points.join(
        new_locations.select("location_id", "location_code"), "location_id", "left"
    ).select(
        when(col("location_code").isNull(), col("location_id")).alias(
            "stored_location_id"
        ),
        col("location_code").alias("new_location_code"),
        *points.columns[1:],
    )


def load_named_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    file_names: Sequence[str] = (),
) -> DataFrame:
    """Load the given catch, series and result files, and return the full delivery log.

    Nothing is written if any named file is missing, and already loaded deliveries are skipped.
    Without ``file_names``, one file per layout is loaded as a trial, followed by all the others.
    """
    store = Store(spark, input_dir, output_dir)
    loader = NamedDeliveryLoader(store)
    loader.load("named", file_names or loader.first_names())
    if not file_names:
        loader.load("others", None)
    return store.read(DELIVERY_LOG_TABLE)


def publish_sql_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    load: bool = True,
) -> DataFrame:
    """Publish the stored tables and the species view so later sessions can query them with SQL.

    With ``load``, pending species lists and catch files are loaded afterwards. Returns each
    object's row count before and after the load, as seen from a new session.
    """
    store = Store(spark, input_dir, output_dir)
    catalog.publish_catalog(store)
    counts_before = catalog.open_catalog(spark.newSession(), store.output_dir).toArrow()
    if load:
        loads.import_species(spark, input_dir, store.output_dir)
        loads.import_captures(spark, input_dir, store.output_dir, new_files_only=True)
    counts_after = catalog.open_catalog(spark.newSession(), store.output_dir).toArrow()
    join_keys = ["object_name", "object_type"]
    before_df = spark.createDataFrame(counts_before, [*join_keys, "rows_before"])
    return before_df.join(
        spark.createDataFrame(counts_after, [*join_keys, "rows_after"]), join_keys
    )


def _load_next_batch(store: Store, max_files: int) -> bool:
    """Atomically load the next batch of new catch files. Return False if none remain."""
    feed = claim_files(
        store, "capture_fact", store.read("capture_feed"), True, max_files
    )
    if feed.isEmpty():
        return False
    dimensions = store.read_all(*CAPTURE_DIMENSIONS)
    store.insert("capture_fact", resolve_captures(capture_rows(feed), *dimensions))
    return True
