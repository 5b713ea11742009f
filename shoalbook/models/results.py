"""Persist surplus-production model estimates as assessments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, max_by, when

from shoalbook.analysis.points import POINT_KEY, SERIES_KEY, get_series_points
from shoalbook.models.production import fits_to_assessments, fit_production
from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.numbering import increasing_ids
from shoalbook.operators.rows import filled, union_all
from shoalbook.sources.store import Store

CITATION_TEXT = "Surplus-production models fitted to the local series"

_RATIO_COLUMNS = ("bbmsy", "ffmsy")


def refit_and_store(store: Store) -> DataFrame:
    """Fit all series, overwrite any previously stored estimates and return the new ones."""
    captures_df, species_df, history_df = store.read_all(
        "capture_fact", "species", "assessment_history"
    )
    citation_id = _get_model_citation_id(store)
    results_df = fits_to_assessments(
        fit_production(get_series_points(captures_df)), captures_df, species_df
    )
    results_df = results_df.withColumn("citation_id", lit(citation_id).cast("bigint"))
    first_id = store.highest_id("assessment_history") + 1
    results_df = checkpoint(increasing_ids(results_df, "assessment_id", first_id))

    is_previous_estimate = col("citation_id").eqNullSafe(citation_id)
    if history_df.filter(is_previous_estimate).isEmpty():
        store.append("assessment_history", results_df)
    elif not store.finished("assessment_history", "append"):
        changes_df = union_all([history_df.filter(is_previous_estimate), results_df])
        updated_history_df = union_all(
            [history_df.filter(~is_previous_estimate), results_df]
        )
        store.rewrite("assessment_history", updated_history_df, changes_df)
    return results_df.drop("assessment_id")


def compare_with_stored(
    points_df: DataFrame, estimates_df: DataFrame, assessments_df: DataFrame
) -> DataFrame:
    """Join each point to its estimated ratios and the latest non-null ratios in the history.

    ``catches`` counts the series' points with a positive catch, and ``measured`` counts those
    that also have a positive effort or index value.
    """
    latest_ratios = (
        max_by(ratio, when(filled(ratio), col("assessment_id"))).alias(
            f"stored_{ratio}"
        )
        for ratio in _RATIO_COLUMNS
    )
    history_df = assessments_df.filter((col("kind") == "history") & filled(*POINT_KEY))
    series_window = Window.partitionBy(*SERIES_KEY)
    has_catch = col("quantity") > 0
    is_measured = has_catch & (greatest("effort", "index_value") > 0)
    return (
        points_df.select(
            *POINT_KEY,
            "quantity",
            count_if(has_catch).over(series_window).alias("catches"),
            count_if(is_measured).over(series_window).alias("measured"),
        )
        .join(estimates_df.select(*POINT_KEY, *_RATIO_COLUMNS), list(POINT_KEY), "left")
        .join(
            history_df.groupBy(*POINT_KEY).agg(*latest_ratios), list(POINT_KEY), "left"
        )
    )


def _get_model_citation_id(store: Store) -> int:
    citation_df = store.read("citation").filter(col("text") == CITATION_TEXT)
    if citation_df.isEmpty():
        row = {"text": lit(CITATION_TEXT), "status": lit("current")}
        citation_df = store.insert(
            "citation", store.spark.range(1, numPartitions=1).withColumns(row)
        )
    return citation_df.agg(F.min("citation_id")).first()[0]
