"""Forecast each local stock's next catch with a single regression pooled across all series."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    lead,
    lit,
    log,
    row_number,
    sort_array,
)

from shoalbook.analysis.points import POINT_KEY, SERIES_KEY
from shoalbook.functions.numbers import clamp
from shoalbook.operators.lineage import checkpoint

NUM_LAGS = 7

_FEATURE_COLUMNS = [f"lag{lag}" for lag in range(1, NUM_LAGS + 1)]

# Clip log deviations so that 1000x data errors distort neither the fit nor the forecasts.
_LOG_CLIP_LIMIT = 0.75


def forecast_latest(points_df: DataFrame, min_points: int) -> DataFrame:
    """Hold out the latest catch of each series and predict it from the preceding catches.

    The baseline (``anchor``) is the median of the previous three log catches. The regression is
    trained on all other points to predict the deviation from it, using the lagged deviations.
    """
    if min_points < NUM_LAGS + 2:
        raise ValueError(
            f"A series needs at least {NUM_LAGS + 2} points to learn and test on."
        )
    features_df = checkpoint(_build_lag_features(points_df))
    holdout_df = features_df.filter(col("is_latest") & (col("position") >= min_points))
    deviation = lit(0.0)
    if not holdout_df.isEmpty():
        assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
        regression = GeneralizedLinearRegression(labelCol="deviation", regParam=1e-4)
        model = regression.fit(
            assembler.transform(features_df.filter(~col("is_latest")))
        )
        holdout_df = model.transform(assembler.transform(holdout_df))
        deviation = col("prediction")
    forecast = exp(col("anchor") + clamp(deviation, _LOG_CLIP_LIMIT))
    return holdout_df.select(
        *POINT_KEY, "actual", "previous", forecast.alias("forecast")
    )


def _build_lag_features(points_df: DataFrame) -> DataFrame:
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    log_catch = log("quantity")
    lagged_df = points_df.filter(col("quantity") > 0).select(
        *POINT_KEY,
        col("quantity").alias("actual"),
        F.lag("quantity").over(year_window).alias("previous"),
        row_number().over(year_window).alias("position"),
        lead("year").over(year_window).isNull().alias("is_latest"),
        log_catch.alias("deviation"),
        *(
            F.lag(log_catch, lag).over(year_window).alias(name)
            for lag, name in enumerate(_FEATURE_COLUMNS, 1)
        ),
    )
    clipped_deviations = {
        name: clamp(col(name) - col("anchor"), _LOG_CLIP_LIMIT)
        for name in ("deviation", *_FEATURE_COLUMNS)
    }
    return (
        lagged_df.filter(col("position") > NUM_LAGS)
        .withColumn("anchor", sort_array(array(*_FEATURE_COLUMNS[:3]))[1])
        .withColumns(clipped_deviations)
    )
