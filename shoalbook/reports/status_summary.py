"""Compute the percentages of underfished, fully fished and overfished ratings.

Percentages are based on row counts, not distinct stocks. Only tiers 1 and 2 contribute to the
numerator, but the denominator includes every row with a status, so they may not sum to 100.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, try_divide, when

from shoalbook.defaults import EXCLUDED_SPECIES_ID
from shoalbook.functions.numbers import total
from shoalbook.functions.status import FULL_CREDIT, STATUS_COLUMNS, status_credit
from shoalbook.operators.lineage import checkpoint

# Maps each summary report to its export file name prefix.
SUMMARY_LABELS = {"history": "overall_results_", "current": "current_overall_results_"}


def filter_report_ratings(
    assessments_df: DataFrame,
    report: str,
    excluded_species_id: int = EXCLUDED_SPECIES_ID,
) -> DataFrame:
    """Filter assessments to a report's input rows. Rows with a null species are always dropped.

    ``history`` selects all history rows. ``current`` selects tier 1 history rows and all
    current rows. ``either`` selects rows that match at least one of the two.
    """
    return assessments_df.filter(
        _report_filter(report) & (col("species_id") != excluded_species_id)
    )


def compute_status_shares(
    ratings_df: DataFrame,
    group_cols: Sequence[str] = (),
    tier1_adjustment: float | None = None,
    tier2_adjustment: float | None = None,
    counted: bool = False,
) -> DataFrame:
    """Compute the three status percentages and the rated row count, per group or globally.

    Each adjustment scales its tier's credit; None means 1. Rows are pre-aggregated by status, so
    the credit is evaluated per distinct value rather than per row. Set ``counted`` if the input
    is already aggregated, with row counts in the ``rated`` column.
    """
    tier_weights = {
        tier: 1.0 if adjustment is None else float(adjustment)
        for tier, adjustment in ((1, tier1_adjustment), (2, tier2_adjustment))
    }
    rated_count = total("rated")

    def compute_share(status_code: str) -> Column:
        credit = status_credit("status", status_code) * col("rated")
        weighted_credit = sum(
            total(when(col("tier") == tier, credit)) * weight
            for tier, weight in tier_weights.items()
        )
        return try_divide(
            weighted_credit * 100, rated_count.cast("double") * FULL_CREDIT
        )

    share_cols = (
        compute_share(status_code).alias(name)
        for status_code, name in STATUS_COLUMNS.items()
    )
    counts_df = ratings_df if counted else _count_ratings(ratings_df, group_cols)
    return counts_df.groupBy(*group_cols).agg(*share_cols, rated_count.alias("totals"))


def summarize_by_area(
    ratings_df: DataFrame, areas_df: DataFrame, counted: bool = False
) -> DataFrame:
    """Return the unadjusted status summary for every area, including areas with no ratings."""
    return (
        areas_df.join(
            compute_status_shares(ratings_df, ["area_id"], counted=counted),
            "area_id",
            "left",
        )
        .select("area_code", *STATUS_COLUMNS.values(), "totals")
        .fillna(0, ["totals"])
    )


def build_all_summaries(
    assessments_df: DataFrame, areas_df: DataFrame
) -> dict[str, DataFrame]:
    """Run :func:`summarize_by_area` for each report, scanning the assessments only once."""
    ratings_df = filter_report_ratings(assessments_df, "either")
    counts_df = checkpoint(_count_ratings(ratings_df, ["kind", "area_id"]))
    return {
        report: summarize_by_area(
            counts_df.filter(_report_filter(report)), areas_df, counted=True
        )
        for report in SUMMARY_LABELS
    }


def _report_filter(report: str) -> Column:
    is_history = col("kind") == "history"
    is_current = col("kind") == "current"
    return {
        "history": is_history,
        "current": is_current | (is_history & (col("tier") == 1)),
        "either": is_history | is_current,
    }[report]


def _count_ratings(ratings_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return ratings_df.groupBy(*group_cols, "tier", "status").agg(
        count("status").alias("rated")
    )
