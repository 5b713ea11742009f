"""Classify whether a stock is overfished from its catch, effort and index history."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, last, lit, log, trim, when

from shoalbook.analysis.points import POINT_KEY, SERIES_KEY
from shoalbook.functions.numbers import clamp
from shoalbook.operators.rows import filled

MIN_CATCHES = 5

_SIGNALS = ("catch", "effort", "index", "rate", "abundance")
_FEATURE_COLUMNS = [
    f"{signal}_{kind}" for signal in _SIGNALS for kind in ("level", "change", "known")
]

# Clip log ratios to limit the influence of outliers such as 1000x data errors.
_LOG_CLIP_LIMIT = 2.0


def build_stock_features(points_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Build features and a running ``catches`` count for each stock-year with a point or rating.

    Each signal's three-year rolling mean is compared on the log scale with its cumulative mean
    (``level``) and with the mean of its earliest years (``change``). The features have no
    lookahead and are independent of units and of which years are rated.
    """
    year_window = Window.partitionBy(*SERIES_KEY).orderBy(col("year").cast("bigint"))
    log_catch = log("quantity")
    log_effort = log("effort")
    log_index = log("index_value")
    signals = {
        "catch": log_catch,
        "effort": log_effort,
        "index": log_index,
        "rate": log_catch - log_effort,
    }
    stock_years_df = points_df.join(ratings_df, list(POINT_KEY), "full").withColumn(
        "catches", count(log_catch).over(year_window)
    )

    ratio_features = {}
    for name, signal in signals.items():
        recent_mean = avg(signal).over(year_window.rangeBetween(-2, 0))
        recent_mean = coalesce(recent_mean, last(signal, True).over(year_window))
        early_signal = when(col("catches") <= MIN_CATCHES, signal)
        ratio_features[f"{name}_level"] = recent_mean - avg(signal).over(year_window)
        ratio_features[f"{name}_change"] = recent_mean - avg(early_signal).over(
            year_window
        )
    abundance_features = {
        f"abundance_{kind}": coalesce(f"index_{kind}", f"rate_{kind}")
        for kind in ("level", "change")
    }
    not_null_flags = {
        f"{name}_known": filled(f"{name}_level").cast("double") for name in _SIGNALS
    }
    return (
        stock_years_df.withColumns(ratio_features)
        .withColumns(abundance_features)
        .withColumns(not_null_flags)
        .select(
            *POINT_KEY,
            "catches",
            (col("status") == "O").alias("overfished"),
            *(
                clamp(col(name), _LOG_CLIP_LIMIT).alias(name)
                for name in _FEATURE_COLUMNS
            ),
        )
        .fillna(0.0, _FEATURE_COLUMNS)
    )


def select_labeled_examples(features_df: DataFrame) -> DataFrame:
    """Return the rated stock-years with at least ``MIN_CATCHES`` catches up to that year."""
    return features_df.filter(filled("overfished") & (col("catches") >= MIN_CATCHES))


def train_model(labeled_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that outputs the probability of being overfished as ``score``.

    Iteratively reweighted least squares converges in a few passes. One all-zero example per class
    is added as a prior, which keeps the fit defined when a class is missing from the data.
    """
    prior_df = labeled_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), *(lit(0.0) for _ in _FEATURE_COLUMNS)
    )
    training_df = labeled_df.select(
        col("overfished").cast("double").alias("label"), *_FEATURE_COLUMNS
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-4, predictionCol="score"
    )
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(training_df.union(prior_df))


def get_latest_unrated(features_df: DataFrame, assessments_df: DataFrame) -> DataFrame:
    """Return the latest feature row of each stock with no status in either kind of assessment."""
    rated_keys_df = (
        assessments_df.filter(trim("status") != "").select(*SERIES_KEY).distinct()
    )
    latest_year = F.max("year").over(Window.partitionBy(*SERIES_KEY))
    return (
        features_df.withColumn("is_last", col("year") == latest_year)
        .filter("is_last")
        .join(rated_keys_df, list(SERIES_KEY), "left_anti")
        .drop("is_last")
    )
