"""Local time series analyses. All functions take points from :mod:`shoalbook.analysis.points`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    last,
    lead,
    log,
    regr_slope,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from shoalbook.analysis.points import POINT_KEY, SERIES_KEY
from shoalbook.defaults import FIRST_YEAR, LAST_YEAR
from shoalbook.operators.rows import filled

# Values more than this factor off their series' level are treated as unit or data entry errors.
OUTLIER_FACTOR = 64.0


def compute_catch_rates(points: DataFrame) -> DataFrame:
    """Compute catch per unit effort and normalise it and the abundance index by series mean."""
    series_window = Window.partitionBy(*SERIES_KEY)
    return (
        points.filter((col("quantity") >= 0) & (col("effort") > 0))
        .withColumn("rate", col("quantity") / col("effort"))
        .select(
            *POINT_KEY,
            "rate",
            try_divide("rate", avg("rate").over(series_window)).alias("relative_rate"),
            try_divide("index_value", avg("index_value").over(series_window)).alias(
                "relative_index"
            ),
        )
    )


def fill_gaps(points: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolate missing years between the first and last catch of each series.

    Columns in ``keep`` are passed through and are null for years that have no input point.
    """
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    valid_points = points.filter(col("year").between(FIRST_YEAR, LAST_YEAR)).withColumn(
        "observed", when(filled("quantity"), struct("year", "quantity"))
    )
    intervals = valid_points.withColumns(
        {
            "start": last("observed", True).over(year_window),
            "end": expr("lead(observed) IGNORE NULLS").over(year_window),
            "until": coalesce(lead("year").over(year_window) - 1, "year"),
        }
    )
    start = col("start")
    end = col("end")
    year = col("each_year")
    slope = (end.quantity - start.quantity) / (end.year - start.year)
    interpolated = when(year > start.year, start.quantity + slope * (year - start.year))
    return (
        intervals.withColumn("each_year", explode(sequence("year", "until")))
        .filter((year == start.year) | filled("start", "end"))
        .select(
            *SERIES_KEY,
            year.alias("year"),
            interpolated.otherwise(start.quantity).alias("quantity"),
            (year > start.year).alias("filled"),
            *(when(year == col("year"), col(name)).alias(name) for name in keep),
        )
    )


def abundance_trends(points: DataFrame, min_points: int) -> DataFrame:
    """Fit a least-squares log-linear trend to each series' index, as a yearly growth factor."""
    log_index = log("index_value")
    slope = regr_slope(log_index, "year")
    return (
        points.filter(col("index_value") > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("points"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            exp(slope).alias("yearly_factor"),
            exp(avg(log_index) + slope * (F.max("year") - avg("year"))).alias(
                "fitted_last"
            ),
        )
        .filter(col("points") >= min_points)
    )


def find_outliers(points: DataFrame, factor: float, min_points: int) -> DataFrame:
    """Return catches more than ``factor`` times above or below their series' lower median.

    Only series with at least ``min_points`` positive catches are checked.
    """
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy("quantity")
    series_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantity = col("quantity")
    median = col("median")
    quantity_at_median_rank = when(expr("rank = (size + 1) div 2"), quantity)
    return (
        points.filter(quantity > 0)
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "size": count("*").over(series_window),
            }
        )
        .withColumn("median", F.max(quantity_at_median_rank).over(series_window))
        .filter(col("size") >= min_points)
        .filter((quantity > median * factor) | (quantity < median / factor))
        .select(
            "capture_id",
            *POINT_KEY,
            "quantity",
            "median",
            (quantity / median).alias("ratio"),
        )
    )
