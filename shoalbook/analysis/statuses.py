"""Analyses of stock status over time, across tiers and across sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    char,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    grouping,
    last,
    lead,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from shoalbook.analysis.points import (
    POINT_KEY,
    SERIES_KEY,
    get_latest_status,
    get_single_letter_ratings,
)
from shoalbook.functions.numbers import share_of_group_total, total
from shoalbook.functions.status import STATUS_COLUMNS, quadrant
from shoalbook.operators.joins import broadcast_if_small_input
from shoalbook.operators.rows import filled

# Quality grades of analysis sources, from best to worst.
GRADES = ("high", "medium", "low")

# A null location_id denotes an area-wide stock.
_STOCK_KEY = ["area_id", "species_id", "location_id"]


def count_stocks_by_latest_status(
    assessments: DataFrame, areas: DataFrame
) -> DataFrame:
    """Count stocks by their latest status per area, per region and overall."""
    latest_statuses = (
        get_single_letter_ratings(assessments)
        .groupBy(*_STOCK_KEY)
        .agg(max_by("status", struct("year", "assessment_id")).alias("status"))
    )
    level = when(grouping("region") == 1, "all").when(
        grouping("area_code") == 1, "region"
    )
    status_count_exprs = (
        count_if(col("status") == code).alias(name)
        for code, name in STATUS_COLUMNS.items()
    )
    counts = (
        latest_statuses.join(broadcast_if_small_input(areas), "area_id")
        .rollup("region", "area_code")
        .agg(
            level.otherwise("area").alias("level"),
            count("*").alias("stocks"),
            *status_count_exprs,
        )
    )
    sustainable_pct = 100 * (col("underfished") + col("fullyfished")) / col("stocks")
    return counts.select(
        "level",
        "region",
        "area_code",
        "stocks",
        *STATUS_COLUMNS.values(),
        sustainable_pct.alias("sustainable_pct"),
    )


def transitions(assessments: DataFrame) -> DataFrame:
    """Compute status transition counts and probabilities between a stock's successive ratings."""
    ratings = get_latest_status(
        get_single_letter_ratings(assessments).filter(filled("area_id")),
        [*_STOCK_KEY, "year"],
    )
    year_window = Window.partitionBy(_STOCK_KEY).orderBy("year")
    return (
        ratings.select(
            "area_id",
            col("status").alias("from_status"),
            lead("status").over(year_window).alias("to_status"),
            (lead("year").over(year_window).cast("bigint") - col("year")).alias(
                "years"
            ),
        )
        .filter(filled("to_status"))
        .groupBy("area_id", "from_status", "to_status")
        .agg(count("*").alias("transitions"), avg("years").alias("mean_years"))
        .withColumn(
            "probability", share_of_group_total("transitions", "area_id", "from_status")
        )
    )


def get_tier_status_pairs(assessments: DataFrame) -> DataFrame:
    """Count stock-years by tier-1 and tier-2 status, and compute each area's agreement rate."""
    ratings = get_single_letter_ratings(assessments).filter(
        filled("area_id") & col("tier").isin(1, 2)
    )

    def latest_status_for_tier(tier: int) -> Column:
        tier_assessment_id = when(col("tier") == tier, col("assessment_id"))
        return char(max_by(F.ascii("status"), tier_assessment_id)).alias(
            f"tier{tier}_status"
        )

    area_window = Window.partitionBy("area_id")
    agreement_count = when(
        col("tier1_status") == col("tier2_status"), col("stock_years")
    )
    return (
        ratings.groupBy(*_STOCK_KEY, "year")
        .agg(latest_status_for_tier(1), latest_status_for_tier(2))
        .filter(filled("tier1_status", "tier2_status"))
        .groupBy("area_id", "tier1_status", "tier2_status")
        .agg(count("*").alias("stock_years"))
        .withColumn(
            "area_agreement",
            F.sum(agreement_count.otherwise(0)).over(area_window)
            / F.sum("stock_years").over(area_window),
        )
    )


def sum_landings_by_status(points: DataFrame, ratings: DataFrame) -> DataFrame:
    """Sum local landings by year and the stock's last known status.

    Points and ratings are full-outer-joined and the status is forward-filled within each series.
    This avoids an as-of join on ``rating year <= point year``.
    """
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    return (
        points.join(ratings, list(POINT_KEY), "full")
        .withColumn(
            "status", coalesce(last("status", True).over(year_window), lit("unrated"))
        )
        .filter(filled("capture_id"))
        .groupBy("year", "status")
        .agg(count("*").alias("points"), total("quantity").alias("quantity"))
        .withColumn("share", share_of_group_total("quantity", "year"))
    )


def pair_stock_ratios(status_records: DataFrame) -> DataFrame:
    """Return the last B/Bmsy and F/Fmsy ratios per file, stock and year, with their quadrant."""
    return (
        status_records.filter(filled("stock", "year", "mean"))
        .filter(_variable_contains("bmsy") | _variable_contains("fmsy"))
        .groupBy("file_name", "stock", "year")
        .agg(
            max_by("mean", when(_variable_contains("bmsy"), col("line_no"))).alias(
                "bbmsy"
            ),
            max_by("mean", when(_variable_contains("fmsy"), col("line_no"))).alias(
                "ffmsy"
            ),
        )
        .withColumn("quadrant", quadrant("bbmsy", "ffmsy"))
    )


def select_best_graded_results(source_results: DataFrame) -> DataFrame:
    """Select one current biomass result per area and species, by best grade then latest year."""
    stock_key = ["area_code", "scientific_name"]
    candidates = source_results.filter(
        (col("result_flag") == "current")
        & _variable_contains("bmsy")
        & filled(*stock_key, "year", "mean")
    )
    grade_score = coalesce(
        array_position(lit(list(reversed(GRADES))), lower("grade")), lit(0)
    )
    sort_keys = [-grade_score, -col("year").cast("bigint"), "source", "line_no"]
    result_struct = struct(*sort_keys, "grade", "year", "status", "mean")
    return (
        candidates.groupBy(*stock_key)
        .agg(
            F.min(result_struct).alias("winner"),
            countDistinct("source").alias("sources"),
            F.min("mean").alias("lowest_bbmsy"),
            F.max("mean").alias("highest_bbmsy"),
        )
        .select(
            *stock_key,
            *(f"winner.{name}" for name in ("source", "grade", "year", "status")),
            col("winner.mean").alias("bbmsy"),
            "sources",
            "lowest_bbmsy",
            "highest_bbmsy",
        )
    )


def _variable_contains(substring: str) -> Column:
    return lower("variable").contains(substring)
