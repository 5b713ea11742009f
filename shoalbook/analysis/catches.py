"""Analyses of official catches by weight.

Every analysis first aggregates by stock, or by stock and year. Map-side partial aggregation
absorbs skew from hot species and area keys, so joins and windows only process aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    get,
    grouping_id,
    lag,
    lit,
    max_by,
    row_number,
    try_divide,
    when,
)

from shoalbook.defaults import EXCLUDED_SPECIES_ID, TONNES
from shoalbook.functions.numbers import decade, share_of_group_total, total
from shoalbook.operators.joins import broadcast_if_small_input
from shoalbook.operators.rows import filled

_STOCK_KEY = ["area_id", "species_id"]


def rollup_by_area_and_group(captures: DataFrame, species: DataFrame) -> DataFrame:
    """Return yearly totals by area and species group, with subtotals and an overall total."""
    yearly_totals = (
        _filter_tonnage_rows(captures, "year")
        .groupBy(*_STOCK_KEY, "year")
        .agg(_sum_tonnes(), count("*").alias("n"))
    )
    level_names = lit(["area_group", "area", "group", "all"])
    return (
        yearly_totals.join(broadcast_if_small_input(species), "species_id", "left")
        .groupingSets(
            [
                ["year", "area_id", "group_id"],
                ["year", "area_id"],
                ["year", "group_id"],
                ["year"],
            ],
            "year",
            "area_id",
            "group_id",
        )
        .agg(
            get(level_names, grouping_id().cast("int")).alias("level"),
            F.sum("tonnes").alias("tonnes"),
            F.sum("n").alias("row_count"),
            countDistinct("species_id").alias("species_count"),
        )
        .select(
            "level",
            "year",
            "area_id",
            "group_id",
            "tonnes",
            "row_count",
            "species_count",
        )
    )


def rank_top_species(captures: DataFrame, species: DataFrame, top_n: int) -> DataFrame:
    """Return the top species by catch per area and decade, with their share of the total."""
    partition_cols = ["area_id", "decade"]
    totals = (
        _filter_tonnage_rows(captures, *_STOCK_KEY, "year")
        .groupBy(*_STOCK_KEY, decade("year").alias("decade"))
        .agg(_sum_tonnes())
        .withColumn("share", share_of_group_total("tonnes", *partition_cols))
    )
    return _largest(totals, partition_cols, top_n, species, "share")


def rank_unassessed_stocks(
    captures: DataFrame,
    assessments: DataFrame,
    species: DataFrame,
    first_year: int,
    last_year: int,
    top_n: int,
) -> DataFrame:
    """Return each area's top stocks by catch in the period that never had an area-wide rating."""
    assessed = assessments.filter(col("location_id").isNull() & (col("status") != ""))
    totals = (
        _filter_tonnage_rows(captures, *_STOCK_KEY)
        .filter(col("year").between(first_year, last_year))
        .filter(col("species_id") != EXCLUDED_SPECIES_ID)
        .groupBy(*_STOCK_KEY)
        .agg(_sum_tonnes())
    )
    unassessed = totals.join(
        assessed.select(*_STOCK_KEY).distinct(), _STOCK_KEY, "left_anti"
    )
    return _largest(unassessed, ["area_id"], top_n, species)


def compute_monitored_shares(captures: DataFrame, area_species: DataFrame) -> DataFrame:
    """Compute the monitored and estimated shares of each area's yearly catch."""
    estimated_quantity = when(col("qualifier") == "E", col("quantity"))
    yearly_totals = (
        _filter_tonnage_rows(captures, "area_id", "year")
        .groupBy(*_STOCK_KEY, "year")
        .agg(_sum_tonnes(), F.sum(estimated_quantity).alias("estimated"))
    )
    monitored_stocks = (
        area_species.filter(col("monitoring") == 1)
        .select(*_STOCK_KEY, "monitoring")
        .distinct()
    )
    tonnes = F.sum("tonnes")
    monitored_tonnes = total(col("tonnes") * col("monitoring"))
    return (
        yearly_totals.join(
            broadcast_if_small_input(monitored_stocks), _STOCK_KEY, "left"
        )
        .groupBy("area_id", "year")
        .agg(
            tonnes.alias("tonnes"),
            try_divide(monitored_tonnes, tonnes).alias("monitored_share"),
            try_divide(total("estimated"), tonnes).alias("estimated_share"),
            count("monitoring").alias("monitored_species"),
        )
    )


def compute_yearly_trends(captures: DataFrame) -> DataFrame:
    """Compute year-over-year growth, five-year rolling mean and running peak catch per stock."""
    year_window = Window.partitionBy(_STOCK_KEY).orderBy(col("year").cast("bigint"))
    is_consecutive = lag("year").over(year_window) + 1 == col("year")
    prev_year_tonnes = when(is_consecutive, lag("tonnes").over(year_window))
    return (
        _filter_tonnage_rows(captures, *_STOCK_KEY, "year")
        .groupBy(*_STOCK_KEY, "year")
        .agg(_sum_tonnes())
        .withColumns(
            {
                "growth_factor": try_divide("tonnes", prev_year_tonnes),
                "mean_5y": avg("tonnes").over(year_window.rangeBetween(-4, 0)),
                "peak_tonnes": F.max("tonnes").over(year_window),
            }
        )
        .withColumn("peak_ratio", try_divide("tonnes", "peak_tonnes"))
    )


def compare_official_to_local(captures: DataFrame) -> DataFrame:
    """Compare each stock's official yearly catch with the sum of its local series, in one scan."""
    stock_year_key = [*_STOCK_KEY, "year"]
    is_local = filled("location_id")
    return (
        captures.filter(
            filled(*stock_year_key, "quantity") & (is_local | (col("unit") == TONNES))
        )
        .groupBy(*stock_year_key, "location_id")
        .agg(_sum_tonnes(), max_by("quantity", "capture_id").alias("latest"))
        .groupBy(*stock_year_key)
        .agg(
            F.sum(when(~is_local, col("tonnes"))).alias("official_tonnes"),
            F.sum(when(is_local, col("latest"))).alias("local_tonnes"),
            count("location_id").alias("locations"),
        )
        .withColumn("ratio", try_divide("local_tonnes", "official_tonnes"))
    )


def _filter_tonnage_rows(captures: DataFrame, *required_cols: str) -> DataFrame:
    return captures.filter((col("unit") == TONNES) & filled("quantity", *required_cols))


def _sum_tonnes() -> Column:
    return F.sum("quantity").alias("tonnes")


def _largest(
    totals: DataFrame,
    partition_cols: list[str],
    top_n: int,
    species: DataFrame,
    *extra_cols: str
) -> DataFrame:
    """Return the ``top_n`` species by tonnes in each window partition.

    Ranking rounds to three decimals so that floating-point summation order cannot break ties.
    """
    rank_window = Window.partitionBy(partition_cols).orderBy(
        F.round("tonnes", 3).desc(), "species_id"
    )
    return (
        totals.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(broadcast_if_small_input(species), "species_id", "left")
        .select(
            *partition_cols,
            "position",
            "species_id",
            "scientific_name",
            "tonnes",
            *extra_cols
        )
    )
